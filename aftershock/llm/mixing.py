"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` times its own size. What a capped source leaves over
is shared again among the others by weight, until no target is above its cap.
Documents are then repeated whole as often as the target allows, and the rest
of the target is filled by a seeded sample of one repetition more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftershock.session import persist_table

SAMPLE_BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of
    ``cycle`` in turn. ``sources`` has one row per ``source``.

    The ranks come from a range-partitioned sort and one count per partition,
    so no task sees all sources.
    """
    ranked = persist_table(
        sources.repartitionByRange(F.col("source").asc_nulls_last())
        .withColumn("_part", F.spark_partition_id()), "ranked-sources")
    within = Window.partitionBy("_part").orderBy(F.col("source").asc_nulls_last())
    # One row per partition of the sort above: as many as the shuffle has partitions.
    before = (ranked.groupBy("_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")))
    rank = F.row_number().over(within) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (ranked.withColumn("_rank", rank).join(before, "_part")
            .withColumn("weight", F.element_at(weights, ((F.col("_before") + F.col("_rank")) % len(cycle) + 1).cast("int")))
            .select(*sources.columns, "weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The level is the target per unit of weight. Each round clamps the sources
    whose share is above ``max_epochs * source_size`` and spreads the rest of
    the budget over the others; the level only rises, so it ends after at most
    as many rounds as there are distinct ratios of cap to weight. Two sums per
    round reach the driver. Without free sources all targets are at their caps.
    """
    cap = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("weight")).first()[0] or 0.0
    level = budget / total if total else 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        used, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        raised = (budget - (used or 0.0)) / free
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), cap))


def mix_sources(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                cycle: tuple[float, ...] = (3.0, 1.0, 2.0), seed: int = 7, bins: int = SAMPLE_BINS) -> DataFrame:
    """Say for each document how many of its words the mix takes.

    ``docs`` has doc_id, source and text. Returns ``doc_id, source, size,
    source_size, target, taken``: ``taken // size`` whole repetitions and then
    the first ``taken % size`` words. A source's ``taken`` sums to its target,
    rounded down.

    One more repetition goes to the documents whose seeded hash comes first.
    The hash range is cut into ``bins`` per source; bins are taken or left whole
    by their summed sizes, and only the bin at the edge is put in order, so a
    large source is never sorted in one task. Reruns give the same result.
    Rows with the same id and text count each; a null text has size 0. A null
    source is a source of its own. An empty table gives an empty result.
    """
    sized = persist_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                    F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("_order"))
        .withColumn("_bin", F.pmod("_order", F.lit(bins))), "mix-sizes")
    filled = sized.groupBy("source", "_bin").agg(F.sum("size").alias("_bin_size"))
    sources = persist_table(cyclic_weights(
        filled.groupBy("source").agg(F.sum("_bin_size").alias("source_size")), cycle), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, total * float(share), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("_whole", whole.cast("long"))
               .withColumn("_rest", F.floor(F.col("target")).cast("long") - F.col("_whole") * F.col("source_size")))

    before = F.sum("_bin_size").over(Window.partitionBy("source").orderBy("_bin")) - F.col("_bin_size")
    edges = (filled.withColumn("_before", before).alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
             .select("b.source", "b._bin", "b._bin_size", "t.source_size", "t.target", "t._whole",
                     (F.col("t._rest") - F.col("b._before")).alias("_left")))
    rows = (sized.alias("s").join(edges.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
                                  & (F.col("s._bin") == F.col("e._bin")))
            .select("s.doc_id", "s.source", "s.size", "s._order", "s._bin", "e.source_size", "e.target",
                    "e._whole", "e._left", "e._bin_size"))
    edge = (F.col("_left") > 0) & (F.col("_left") < F.col("_bin_size"))
    running = Window.partitionBy("source", "_bin").orderBy("_order", "doc_id", "size")
    cut = (rows.filter(edge)
           .withColumn("_past", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
           .withColumn("_more", F.greatest(F.lit(0), F.least("size", F.col("_left") - F.col("_past")))).drop("_past"))
    full = rows.filter(~edge).withColumn("_more", F.when(F.col("_left") > 0, F.col("size")).otherwise(0))
    return (full.unionByName(cut)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_whole") * F.col("size") + F.col("_more")).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` repeated as `mix_sources` says,
    the last repetition of a document cut after its share of words."""
    mixed = mix_sources(docs, **options).select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    mixed = mixed.filter("_taken > 0").groupBy("doc_id").agg(F.max("_size").alias("_size"), F.max("_taken").alias("_taken"))
    copies = F.expr("explode(sequence(1, cast(ceil(_taken / _size) as int)))")
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), words), " ")
    rows = docs.join(mixed, "doc_id").withColumn("_copy", copies).withColumn("_words", words)
    return (rows.withColumn("text", F.when(F.col("_words") < F.col("_size"), head).otherwise(F.col("text")))
            .select(*docs.columns))
