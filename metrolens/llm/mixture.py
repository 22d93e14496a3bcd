"""Mix documents of several sources to target weights on a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import checkpointed, running_start, unused, word_count

BLOCK_WORDS = 1024
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHUFFLE_SEED = 11
#: Documents of a source that are put in order by one task, on average.
SLICE_DOCS = 2_000
SLICE_SLOTS = 1 << 12
#: Points lie on a circle of 2**31 steps; successive ones are a golden section of it apart.
CIRCLE_BITS = 31
GOLDEN_STEP = 1327217885
#: Equal arcs of the circle, by which points find their source.
ARC_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size out among sources by weight.

    ``sizes`` has one row a source: ``source`` and ``source_size``. Sources take
    the weights in turn, by code point, a null source last. A target stops at
    ``max_repeats`` times the source's size, and what is over goes to the others
    by weight. Adds ``source_no``, ``weight`` and ``target``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(in_order) - 1
    weighed = sizes.withColumn("source_no", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    # Sources that reach their limit first come first; the limits found up to one decide whether it reaches its own.
    limit = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), "source_no")
    earlier, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(shared * F.col("weight"))).drop("level", "full")


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Order in which sources hand over their blocks: ``slot``, ``source_no`` and ``turn``, from 0 per source.

    ``sources`` has ``source_no`` and ``slots``, the number of blocks it hands
    over. Golden-ratio points fall on the sources' arcs of a circle, so that any
    stretch of the schedule holds all sources in about their shares. The few
    blocks that a source still owes at the end follow there.
    """
    circle = 1 << CIRCLE_BITS
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    upto = F.sum("slots").over(Window.orderBy("source_no"))
    scale = lambda slots: F.floor(slots.cast("double") / max(total, 1) * circle)
    arcs = sources.where("slots > 0").select(
        "source_no", "slots", scale(upto - F.col("slots")).alias("from"), scale(upto).alias("to")
    )
    cell = CIRCLE_BITS - ARC_BITS
    cells = F.sequence(F.shiftright("from", cell), F.shiftright(F.greatest("from", F.col("to") - 1), cell))
    points = sources.sparkSession.range(total).select(
        F.col("id").alias("slot"), (F.col("id") % circle * GOLDEN_STEP % circle).alias("point")
    )
    hits = points.withColumn("arc", F.shiftright("point", cell)).join(arcs.withColumn("arc", F.explode(cells)), "arc")
    hits = hits.where("point >= `from` and point < `to`").select(
        "slot", "source_no", F.floor(F.col("slot") / SLICE_SLOTS).alias("slice"), F.lit(1).alias("one")
    )
    turns = running_start(hits, ["source_no"], "slice", ["slot"], "one", "turn").select("slot", "source_no", "turn")
    served = turns.groupBy("source_no").agg(F.count("*").alias("served"))
    owed = arcs.join(served, "source_no", "left").withColumn("served", F.coalesce("served", F.lit(0))).where("served < slots")
    late = owed.select("source_no", F.explode(F.sequence(F.col("served"), F.col("slots") - 1)).alias("turn"))
    on_time = turns.join(arcs.select("source_no", "slots"), "source_no").where("turn < slots").select("slot", "source_no", "turn")
    return on_time.union(late.select(F.lit(total) + F.col("turn"), "source_no", "turn"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SHUFFLE_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Schedule of document parts that brings every source to its target size in words.

    Returns two tables. The first has a row per document: ``row``, its number in
    this mix, ``id``, ``text_hash``, ``size`` in words, ``source_size`` and
    ``target``. The second has the mix: a row per part of a document in a slot,
    with ``row``, ``id``, ``text_hash``, ``slot``, ``repeat`` (0 for a source's
    first pass) and the words ``first_word`` up to ``end_word``, exclusive.

    Each source's documents stand in a seeded random order, cut into blocks of
    ``block_words``; the schedule takes them in turn, from the start again when
    all are used. The last block ends where the target is met, so every source
    gives its target, rounded down, and no document more than ``max_repeats``
    times its size. A null source is a source. Null and blank texts have no
    words and don't appear in the mix. Repeated rows and rows without an id
    count like any other. Reruns give the same rows but for their numbers.
    """
    listed = checkpointed(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.xxhash64(F.col(text_col)).alias("text_hash"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        )
    )
    sources = source_targets(
        listed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs")), weights, max_repeats
    )
    blocks = F.ceil(F.col("source_size") / block_words)
    goal = F.floor(F.col("target") + 1e-6)
    left = goal % F.greatest("source_size", F.lit(1))
    whole = F.floor(goal / F.greatest("source_size", F.lit(1)))
    sources = checkpointed(
        sources.withColumns({"blocks": blocks, "goal": goal, "slots": whole * blocks + F.ceil(left / block_words)})
    )
    rows = listed.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "id", "text_hash"))
    rows = rows.withColumn("slice", F.pmod("order", F.ceil(F.col("source_docs") / SLICE_DOCS)))
    placed = checkpointed(
        running_start(rows, ["source_no"], "slice", ["order", "id", "size"], "size", "start").select(
            "row", "id", "text_hash", "size", "source_no", "source_size", "target", "start"
        )
    )
    end = F.col("start") + F.col("size")
    parts = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    )
    slots = schedule_slots(sources.select("source_no", "slots")).join(
        sources.where("blocks > 0").select("source_no", "blocks", "goal", F.col("source_size").alias("all_words")), "source_no"
    )
    slots = slots.select(
        "slot",
        "source_no",
        F.floor(F.col("turn") / F.col("blocks")).alias("repeat"),
        (F.col("turn") % F.col("blocks")).alias("block"),
        (F.col("goal") - F.floor(F.col("turn") / F.col("blocks")) * F.col("all_words")).alias("stop"),
    )
    from_word = F.greatest("start", F.col("block") * block_words)
    to_word = F.least(end, (F.col("block") + 1) * block_words, "stop")
    mix = parts.join(slots, ["source_no", "block"]).where(from_word < to_word)
    return placed.drop("start", "source_no"), mix.select(
        "row", "id", "text_hash", "slot", "repeat", (from_word - F.col("start")).alias("first_word"), (to_word - F.col("start")).alias("end_word")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, in the order of the schedule, with the columns of ``docs``.

    A document appears once for every pass that takes it, at its first slot,
    and always as it is in ``docs``. Where a source's target ends inside a
    document, that copy stays if at least half of its words are within the
    target, and is left out otherwise, whichever comes nearer to the target.
    ``id_col`` and the text must tell rows apart.
    """
    _, mix = mix_sources(docs, id_col, text_col, **options)
    copies = mix.groupBy("id", "text_hash", "repeat").agg(F.min("slot").alias("slot"), F.max("end_word").alias("words"))
    number, text_hash, slot, words = unused(docs, "_id", "_hash", "_slot", "_words")
    copies = copies.select("id", "text_hash", "slot", "words").toDF(number, text_hash, slot, words)
    same = F.col(id_col).eqNullSafe(F.col(number)) & (F.xxhash64(F.col(text_col)) == F.col(text_hash))
    taken = docs.join(copies, same).where(F.col(words) * 2 >= word_count(F.col(text_col)))
    return taken.orderBy(slot, number).select(*(F.col(f"`{c}`") for c in docs.columns))
