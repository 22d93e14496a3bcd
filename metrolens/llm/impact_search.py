"""Exact top-k inner products over an impact-ordered, score-at-a-time index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in an index block and queries scored against it at once.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
#: Components from this size on, in steps, raise an error, as do scores that a long can't hold.
LARGEST_IMPACT = 1 << 62
#: Candidates left for each wanted result at which exact scoring costs less than another segment.
RESCORED_PER_RESULT = 16


def quantised(vector: F.Column, steps: int) -> F.Column:
    """Components as whole numbers of ``1/steps``, rounded down.

    Null where the vector is null or has a component that is null or not
    finite. Fails on components of ``LARGEST_IMPACT`` steps or more.
    """

    def impact(x: F.Column) -> F.Column:
        scaled = x.cast("double") * steps
        too_large = F.raise_error(F.lit("a vector component is too large for an exact score")).cast("long")
        return F.when(F.abs(scaled) < LARGEST_IMPACT, F.floor(scaled)).otherwise(too_large)

    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, impact))


def build_index(vectors: DataFrame, id_col: str, impacts_col: str) -> DataFrame:
    """Posting segments of all vectors, in blocks of about ``BLOCK_VECTORS``.

    A row is one segment: ``block``, ``level`` and its postings, as parallel
    arrays ``member`` (place in ``ids``), ``dim`` and ``impact``. Level ``n``
    holds the components from ``2**(n-1)`` up to ``2**n`` in size. The block's
    ``ids`` stand in its row of level 0, which has no postings. Vectors without
    impacts are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(impacts_col).alias("impacts")).where("id is not null and impacts is not null")
    blocks = max(1, math.ceil(rows.count() / BLOCK_VECTORS))

    def segments(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", ignore_index=True)
        sizes = block["impacts"].str.len().to_numpy(np.int64)
        impact = np.concatenate([np.asarray(x, np.int64) for x in block["impacts"]])
        member = np.repeat(np.arange(len(block)), sizes)
        dim = np.arange(len(impact)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        level = np.frexp(np.abs(impact).astype(float))[1]
        out = [(int(block["block"][0]), 0, block["id"].to_numpy(), [], [], [])]
        for n in np.unique(level[level > 0]):
            at = np.flatnonzero(level == n)
            out.append((out[0][0], int(n), [], member[at], dim[at], impact[at]))
        return pd.DataFrame(out, columns=["block", "level", "ids", "member", "dim", "impact"])

    return (
        rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .applyInPandas(segments, "block int, level int, ids array<long>, member array<int>, dim array<int>, impact array<long>")
    )


def _sum_type(largest: float) -> tuple[type, float]:
    """Narrowest number type for sums up to ``largest``, and how far rounding can put them off."""
    return (np.float32, 0.0) if largest < 2**24 else (np.float64, 0.0 if largest < 2**53 else largest * 2**-40)


def score_block(segments: pd.DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best ``(query, id, score)`` of each query in one block, ties to the smaller id.

    Segments are taken from the largest impacts down. What the rest can still
    add to a score is at most the product of the lengths of the query and of
    the vector's remaining part. A vector whose best possible score is under
    the worst possible score of ``k`` others is out for good; once few are
    left, these are scored exactly and the other segments stay unread.
    """
    segments = segments.sort_values("level", ascending=False)
    ids = np.asarray(segments["ids"].iloc[-1], np.int64)
    postings = [(np.asarray(m, np.int64), np.asarray(d, np.int64), np.asarray(i, np.int64)) for m, d, i in zip(segments["member"], segments["dim"], segments["impact"]) if len(m)]
    width = max([queries.shape[1], *(d.max() + 1 for _, d, _ in postings)])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    whole = np.zeros((len(ids), width), np.int64)
    for member, dim, impact in postings:
        whole[member, dim] = impact
    kind, rounding = _sum_type(float(np.abs(whole).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width)
    q, wanted = queries.astype(kind), min(k, len(ids))
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    squares = [np.bincount(member, impact.astype(float) ** 2, len(ids)) for member, _, impact in postings]
    rests = np.cumsum([np.zeros(len(ids)), *squares[:0:-1]], axis=0)[::-1]
    scores = np.zeros((len(queries), len(ids)), kind)
    own = query_ids[:, None] == ids
    possible = ~own
    for (member, dim, impact), rest in zip(postings, rests):
        part = np.zeros((len(ids), width), kind)
        part[member, dim] = impact
        scores += q @ part.T
        # Rounding of the lengths must not tip a bound: one unit is more than it can be off.
        slack = lengths[:, None] * np.sqrt(rest) * (1 + 1e-9) + 1 + rounding
        if slack.mean() > 0.25 * np.abs(scores[:64]).max(initial=1):
            continue  # too much is open for any proof
        worst = np.where(own, -np.inf, scores - slack)
        bar = np.partition(worst, len(ids) - wanted, axis=1)[:, len(ids) - wanted]
        possible = ~own & (scores + slack >= bar[:, None])
        if possible.sum() <= RESCORED_PER_RESULT * k * len(queries):
            break
    row, column = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[row[i : i + 65536]], whole[column[i : i + 65536]]) for i in range(0, len(row), 65536)] or [np.zeros(0, np.int64)])
    if rounding and any(abs(queries[r].astype(float) @ whole[c]) >= 2**63 for r, c in zip(row, column)):
        raise OverflowError("an inner product is too large for a long")
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = place < k
    return zip(query_ids[row[best]], ids[column[best]], exact[best])


def top_k(index: DataFrame, queries: DataFrame, id_col: str, impacts_col: str, k: int) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query, its own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. Fewer rows come back where the index has fewer vectors.
    Queries without impacts get none. Vectors of unequal length count as if the
    shorter one ended in zeros. ``index`` comes from ``build_index``.

    Queries meet the index in pairs of blocks, so a task never holds more than
    one block of each; only its best ``k`` rows a query go on.
    """
    rows = queries.select(F.col(id_col).alias("id"), F.col(impacts_col).alias("impacts")).where("id is not null and impacts is not null")
    groups = max(1, math.ceil(rows.count() / BLOCK_QUERIES))
    blocks = index.select(F.col("block").alias("against")).distinct()
    asked = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    asked = asked.groupBy("part").agg(F.collect_list(F.struct("id", "impacts")).alias("queries"))
    pairs = asked.join(blocks.withColumn("parts", F.sequence(F.lit(0), F.lit(groups - 1))).select("against", F.explode("parts").alias("part")), "part")
    offered = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def scored(segments: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if segments.empty or asked.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
        questions = list(asked["queries"].iloc[0])
        width = max(len(x["impacts"]) for x in questions)
        matrix = np.zeros((len(questions), width), np.int64)
        for row, x in zip(matrix, questions):
            row[: len(x["impacts"])] = x["impacts"]
        found = score_block(segments, np.array([x["id"] for x in questions], np.int64), matrix, k)
        return pd.DataFrame(found, columns=columns)

    best = (
        offered.groupBy("block", "part")
        .cogroup(pairs.groupBy("against", "part"))
        .applyInPandas(scored, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
