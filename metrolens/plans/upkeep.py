"""Stored marts kept up to date while monthly trip files land or are published again.

Each landed file leaves its hourly sums; the marts are made from these sums, so
trips are read once. ``TripMarts`` notes which landings a mart takes in and
recomputes only what later ones touch: the dates of the fact mart, the series
of the training mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import marts
from metrolens.operators.trips import describe_trips
from metrolens.sources.parts import PartTable

FILE = "source_month"
GROUP_TYPES = {name: marts.FACT_TYPES[name] for name in marts.FACT_GROUP}
SUM_TYPES = {
    FILE: "string",
    **GROUP_TYPES,
    "trips_count": "bigint",
    **dict.fromkeys(marts.SUMMED, "double"),
    "airport_pickups_count": "bigint",
    "airport_dropoffs_count": "bigint",
}
TRAINING_TYPES = {
    "pickup_ts": "timestamp_ntz",
    **GROUP_TYPES,
    "trips_count": "bigint",
    "trips_lag_1d": "bigint",
    "trips_lag_7d": "bigint",
    "trips_ma_7d": "double",
    "hour_sin": "double",
    "hour_cos": "double",
    "last_change": "string",
}
#: Values of a training row that trips can change.
LEARNT = ["trips_count", "trips_lag_1d", "trips_lag_7d", "trips_ma_7d"]


def _ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


def series_name() -> Column:
    """A series as text; null names are told from empty ones."""
    return F.to_json(F.struct(*marts.SERIES_KEY))


class TripMarts:
    """The fact and training marts of all trip files landed in ``store``."""

    def __init__(self, spark: SparkSession, store: str, zones: DataFrame):
        self.zones = zones
        self.files = PartTable(spark, f"{store}/hourly_sums", FILE, _ddl(SUM_TYPES))
        self.fact_table = PartTable(spark, f"{store}/fact_trips_agg", "pickup_date", _ddl(marts.FACT_TYPES))
        self.training_table = PartTable(
            spark, f"{store}/ml_trips_hourly", "series", _ddl({"series": "string"} | TRAINING_TYPES), folders=False
        )

    def land(self, trips: DataFrame) -> None:
        """Take in the trips of one or more monthly files, named by ``source_month``.

        A file that landed before is replaced as a whole.
        """
        sums = marts.sum_trips(describe_trips(trips, self.zones), FILE)
        self.files.replace(sums, trips.select(FILE))

    def _touched(self, landing: Column) -> DataFrame:
        """Hourly sums that a landing brought, and those it took away."""
        changes = self.files.notes().where(landing).select(FILE, F.explode(F.array("change", "before")).alias("change"))
        return self.files.versions().join(changes, [FILE, "change"], "left_semi")

    def fact(self) -> DataFrame:
        """The hourly fact mart, first brought up to date where a landed file is missing from it.

        Dates without a trip in such a file, old or new, stay as stored.
        """
        landed = self.files.newest()
        covered = self.fact_table.newest("covers")
        if covered < landed:
            dates = self._touched(F.col("number") > covered).select("pickup_date").distinct()
            sums = self.files.rows().join(dates, "pickup_date", "left_semi")
            self.fact_table.replace(marts.merge_sums(sums), dates, covers=landed)
        return self.fact_table.rows()

    def training(self) -> DataFrame:
        """The training mart with ``last_change``, the file that added a row or last changed its values.

        Landings are taken in one by one. Each recomputes the series that have
        trips in its file; all others stay as stored.
        """
        for landing in range(self.training_table.newest("covers") + 1, self.files.newest() + 1):
            self._extend_training(landing)
        return self.training_table.rows().select(*marts.MART_COLUMNS, "last_change")

    def _extend_training(self, landing: int) -> None:
        series = self._touched(F.col("number") == landing).select(series_name().alias("series")).distinct()
        sums = self.files.rows(upto=landing).withColumn("series", series_name()).join(series, "series", "left_semi")
        counts = sums.groupBy(*marts.FACT_GROUP).agg(F.sum("trips_count").alias("trips_count"))
        rows = marts.build_training_mart(counts).withColumn("series", series_name())
        before = self.training_table.rows().select(
            "series", "pickup_date", F.struct(*LEARNT).alias("learnt_before"), F.col("last_change").alias("changed_before")
        )
        file = self.files.notes().where(F.col("number") == landing).agg(F.max(FILE)).first()[0]
        same = F.struct(*LEARNT) == F.col("learnt_before")
        dated = rows.join(before, ["series", "pickup_date"], "left").withColumn(
            "last_change", F.when(same, F.col("changed_before")).otherwise(file)
        )
        self.training_table.replace(dated, series, covers=landing)
