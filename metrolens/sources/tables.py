"""Readers and writers for the Parquet, CSV and JDBC tables the jobs use.

Schemas come from the file footers; ``conform`` then checks the declared
columns and casts them, so monthly files whose types drift still line up and
columns the job does not know about pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.sources import schemas
from metrolens.sources.footers import file_layouts


def require_columns(
    df: DataFrame,
    names: Iterable[str],
    aliases: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Check that ``df`` has every column in ``names``.

    ``aliases`` maps a wanted name to other spellings; a column matching an
    alias (case-insensitively) is renamed to the wanted name. Raises
    ``ValueError`` that lists every missing column.
    """
    lower = {c.lower(): c for c in df.columns}
    missing = []
    for name in names:
        if name in df.columns:
            continue
        candidates = [name, *(aliases or {}).get(name, ())]
        found = next((lower[c.lower()] for c in candidates if c.lower() in lower), None)
        if found is None:
            missing.append(name)
        else:
            df = df.withColumnRenamed(found, name)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def conform(
    df: DataFrame,
    columns: Mapping[str, T.DataType],
    required: Iterable[str] | None = None,
    aliases: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Check ``required`` columns (all declared ones by default) and cast declared columns.

    Declared columns come first in declared order, other columns follow
    unchanged. Optional declared columns may be spelled in any case; those that
    are absent are added as nulls.
    """
    df = require_columns(df, list(required if required is not None else columns), aliases)
    present = {c.lower() for c in df.columns}
    df = require_columns(df, [name for name in columns if name.lower() in present])
    declared = []
    for name, dtype in columns.items():
        if name in df.columns:
            declared.append(F.col(name).cast(dtype).alias(name))
        else:
            declared.append(F.lit(None).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*declared, *extra)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet files (a file, a folder or a glob)."""
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset is at ``path``; any fault other than a missing one is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that later steps don't compute it again."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


ROW_POSITION = "_row_position"
PATTERN_CHARACTERS = re.compile(r"[*?{}\[\]\\]")


def _literal(file: str) -> str:
    """An input file's location as a path that stands for that file alone."""
    return PATTERN_CHARACTERS.sub(r"\\\g<0>", unquote(file))


def read_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """The Parquet files under ``path``, one DataFrame for all files of a layout.

    Layouts are learnt from the footers in one job, however many files there
    are. Folder names such as ``source_month=2024-01`` below ``path``, or below
    its part without patterns, give columns.
    """
    pattern = PATTERN_CHARACTERS.search(path)
    base = path[: pattern.start()].rpartition("/")[0] if pattern else path
    whole = (spark.read.option("basePath", base) if pattern else spark.read).parquet(path)
    files = whole.inputFiles()
    if len(files) < 2:
        return [whole]
    layouts = group_by_layout(file_layouts(spark, files))
    return [whole] if len(layouts) < 2 else [spark.read.option("basePath", base).parquet(*paths) for paths in layouts]


def group_by_layout(footers: DataFrame) -> list[list[str]]:
    """Paths of the files of each layout, from the result of ``file_layouts``."""
    layouts: dict[str, list[str]] = {}
    for row in footers.select("file", "layout").collect():
        layouts.setdefault(row["layout"], []).append(_literal(row["file"]))
    return [layouts[layout] for layout in sorted(layouts)]


def _place_in_table(path: str) -> Column:
    """Hash of a row's file, named from the table's folder on, and of its place in that file."""
    folder = quote(PATTERN_CHARACTERS.split(path)[0].rstrip("/").rpartition("/")[2])
    file = F.col("_metadata.file_path")
    below = F.when(file.contains(f"/{folder}/"), F.substring_index(file, f"/{folder}/", -1)).otherwise(F.col("_metadata.file_name"))
    return F.xxhash64(below, "_metadata.row_index")


def read_trips(spark: SparkSession, path: str, positions: bool = False) -> DataFrame:
    """Raw trips of all files under ``path`` with the declared types.

    Monthly files may differ in column types, column case and extra columns:
    files of one layout are read together, each layout is conformed on its own,
    and the results are joined by column name. Fails listing any missing
    required column. With ``positions``, ``ROW_POSITION`` tells rows apart by
    file and place in it.
    """
    parts = read_layouts(spark, path)
    if positions:
        parts = [part.select("*", _place_in_table(path).alias(ROW_POSITION)) for part in parts]
    conformed = [conform(part, schemas.TRIP_COLUMNS, schemas.TRIP_REQUIRED) for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed)


ZONE_ALIASES = {"LocationID": ("locationid", "location_id")}


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from Parquet; ``LocationID`` may be spelled in any case or as location_id."""
    return conform(read_parquet(spark, path), schemas.ZONE_COLUMNS, ["LocationID"], ZONE_ALIASES)


BAD_LINE = "bad_line"
#: Quotes are doubled inside quotes and outer spaces belong to a value, when written and when read.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CENTROID_COLUMNS = {"PU_zone": T.StringType(), "lat": T.DoubleType(), "lon": T.DoubleType()}
CENTROID_ALIASES = {"PU_zone": ("zone",), "lat": ("latitude",), "lon": ("lng", "longitude")}


def read_csv_lookup(
    spark: SparkSession, path: str, columns: Mapping[str, T.DataType], aliases: Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """A CSV lookup with a header: ``columns`` and ``BAD_LINE``, one row per record.

    A record with too few or too many fields, or with text where a number
    belongs, gives its line in ``BAD_LINE`` and nulls elsewhere. An empty field
    is null, a quoted empty one is an empty text. Columns may be spelled in any
    case or as in ``aliases``; fails listing those that are missing. Store the
    result before picking columns from it: Spark only checks the fields it reads.
    """
    # With a null mark that no text has, quoted empty fields are not taken for nulls.
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, nullValue="\u0000", columnNameOfCorruptRecord=BAD_LINE)
    header = reader.csv(path).limit(0)
    wanted = require_columns(header, columns, aliases).columns
    fields = [T.StructField(f"field{i}", columns.get(name, T.StringType())) for i, name in enumerate(wanted)]
    records = reader.schema(T.StructType([*fields, T.StructField(BAD_LINE, T.StringType())])).csv(path)
    good = F.col(BAD_LINE).isNull()
    return records.select(*(F.when(good, F.col(f"field{wanted.index(name)}")).alias(name) for name in columns), BAD_LINE)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from a CSV file, malformed lines in ``BAD_LINE``."""
    return read_csv_lookup(spark, path, schemas.ZONE_COLUMNS, ZONE_ALIASES)


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Zone centroids from a CSV file, malformed lines in ``BAD_LINE``."""
    return read_csv_lookup(spark, path, CENTROID_COLUMNS, CENTROID_ALIASES)


def read_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Zone polygons stored as Parquet coordinate arrays (polygon, ring, vertex)."""
    return conform(read_parquet(spark, path), schemas.SHAPE_COLUMNS, ["geometry"], ZONE_ALIASES)


def read_surveyed_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Surveyed zone outlines: as ``read_shapes``, but with long record ids and a required ``LocationID``."""
    columns = schemas.SHAPE_COLUMNS | {"shape_id": T.LongType()}
    return conform(read_parquet(spark, path), columns, ["LocationID", "geometry"], ZONE_ALIASES)


def read_geojson_shapes(spark: SparkSession, path: str, id_property: str = "LocationID") -> DataFrame:
    """Zone polygons from GeoJSON features (Polygon or MultiPolygon), one record per feature.

    The reader expects one feature per line (GeoJSON text sequences); each
    feature becomes ``shape_id`` (its position among the input files' rows is
    not stable, so the id is a hash of the feature), ``LocationID`` and
    ``geometry`` as polygon / ring / vertex arrays.
    """
    feature_schema = T.StructType(
        [
            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
            T.StructField(
                "geometry",
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("coordinates", T.StringType()),
                    ]
                ),
            ),
        ]
    )
    raw = spark.read.schema(feature_schema).json(path)
    polygon = "array<array<array<double>>>"
    multi = "array<array<array<array<double>>>>"
    geom = F.col("geometry")
    as_multi = F.when(
        geom["type"] == "Polygon", F.array(F.from_json(geom["coordinates"], polygon))
    ).otherwise(F.from_json(geom["coordinates"], multi))
    vertices = F.transform(
        as_multi,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))
            ),
        ),
    )
    return raw.select(
        F.pmod(F.xxhash64(F.to_json(F.col("properties")), geom["coordinates"]), F.lit(2**31 - 1)).cast("int").alias("shape_id"),
        F.col("properties")[id_property].cast("int").alias("LocationID"),
        vertices.alias("geometry"),
    )


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Replace the dataset at ``path``.

    Overwrite removes whatever an interrupted earlier run left there, so a
    rerun ends with exactly this run's rows.
    """
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
    """Add or replace whole partitions of the dataset at ``path``.

    Partitions present in ``df`` are rewritten and all others are kept, so
    writing the same run twice (say after a restart) leaves one copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a UTF-8 CSV with a header row as one file in folder ``path``."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    columns: Iterable[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a mart over JDBC, optionally split into ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Replace (or append to) a mart over JDBC."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
