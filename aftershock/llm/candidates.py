"""Finding links inside buckets of similar rows without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftershock.llm.components import connected_components
from aftershock.session import persist_table

CENTRES = 16


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of (bucket, id) whose bucket holds more than one row, with the ``size`` of the bucket."""
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return members.join(shared, "bucket")


def link_buckets(members: DataFrame, compare: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """The classes of rows that are connected by similar pairs within buckets:
    ``node, component``, as `connected_components` returns them.

    ``members`` has distinct rows (bucket, id, spare) of `shared_buckets`;
    ``compare`` takes distinct pairs (id, centre) and returns them with their
    Jaccard ``similarity``; it may leave out those under `worth_knowing`. Many
    pairs share a centre, so it should join the centre's data first: rows sorted
    by centre compress well on their way to the next join.
    ``spare`` holds four further 16-bit minima of the row's signature, or the same
    number for all rows if buckets are not to be split.

    The first round compares every member of a bucket with the smallest one.
    Later rounds go on where a member was similar to no centre so far, with up to
    ``CENTRES`` new centres for each bucket, then twice as many each round, so
    rounds grow with the logarithm of a bucket. Centres leave after their round. So
    a bucket of n copies takes about n comparisons, not n squared. Dissimilar rows
    that met over a shared passage are split after each of the first rounds by
    one more minimum, on which similar rows mostly agree; rows that agree on all
    of them are compared until none is left. After the fourth, eighth, sixteenth
    round and so on, buckets whose rows are all connected already, over whatever
    buckets, are closed.

    Two similar rows that were each similar to another centre have not met by
    then. Jaccard distance obeys the triangle inequality, so one of them was at
    least `worth_knowing` similar to the other's centre. Those pairs are compared
    at the end where no other path connects them.
    """
    open_rows = persist_table(members.select("bucket", "id", "spare", F.lit(False).alias("linked")), "members")
    rounds, joined, classes = [], 0, None

    def connect() -> DataFrame:
        """The classes so far, joined by the links of the rounds since."""
        edges = [scored.filter(F.col("similarity") >= similarity).select(F.col("id").alias("a"), F.col("centre").alias("b")) for _, scored in rounds[joined:]]
        if classes is not None:
            edges.append(classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return persist_table(connected_components(reduce(DataFrame.unionByName, edges)), "classes")

    while not open_rows.isEmpty():
        turn = len(rounds)
        slot = F.pmod(F.xxhash64("id", "bucket"), F.lit(CENTRES << min(turn - 1, 20) if turn else 1))
        centres = open_rows.filter("not linked").groupBy("bucket", slot.alias("_slot")).agg(F.min("id").alias("centre"))
        pairs = persist_table(open_rows.join(centres.select("bucket", "centre"), "bucket").filter("id <> centre"), "pairs")
        scored = (persist_table(compare(pairs.select("id", "centre").distinct()).select("id", "centre", "similarity"), "links")
                  .filter(F.col("similarity") >= worth_knowing(similarity)))
        rounds.append((pairs, scored))
        part = F.shiftrightunsigned("spare", 16 * turn).bitwiseAND(F.lit(0xFFFF))
        split = F.xxhash64("bucket", part) if turn < 4 else F.col("bucket")
        similar = F.coalesce(F.col("similarity") >= similarity, F.lit(False))
        marked = (pairs.join(scored, ["id", "centre"], "left")
                  .groupBy("bucket", "id", "spare").agg(F.max(F.col("linked") | similar).alias("linked"))
                  .join(centres.select("bucket", F.col("centre").alias("id")), ["bucket", "id"], "left_anti")
                  .select(split.alias("bucket"), "id", "spare", "linked"))
        unlinked = (marked.groupBy("bucket").agg(F.count("*").alias("_n"), F.min("linked").alias("_all"))
                    .filter("_n > 1 and not _all").select("bucket"))
        open_rows = persist_table(marked.join(unlinked, "bucket"), "members")
        if turn > 1 and turn & (turn + 1) == 0 and not open_rows.isEmpty():
            classes, joined = connect(), len(rounds)
            component = F.coalesce("component", "id")
            apart = (open_rows.join(classes, F.col("id") == F.col("node"), "left").groupBy("bucket")
                     .agg(F.min(component).alias("_low"), F.max(component).alias("_high")).filter("_low <> _high").select("bucket"))
            open_rows = persist_table(open_rows.join(apart, "bucket"), "members")
    if not rounds:
        return members.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    if joined < len(rounds):
        classes = connect()

    def missed(pairs: DataFrame, scored: DataFrame) -> DataFrame:
        """Pairs of a row and the rows similar to a centre of another class that is not far from it."""
        outside = (pairs.join(scored.filter(F.col("similarity") < similarity), ["id", "centre"]).select("bucket", "centre", F.col("id").alias("_row"))
                   .join(classes.select(F.col("node").alias("_row"), F.col("component").alias("_class")), "_row", "left")
                   .withColumn("_class", F.coalesce("_class", "_row"))
                   .join(classes.select(F.col("node").alias("centre"), "component"), "centre").filter("_class <> component"))
        around = pairs.join(scored.filter(F.col("similarity") >= similarity), ["id", "centre"]).select("bucket", "centre", "id")
        return outside.join(around, ["bucket", "centre"]).select(F.least("id", "_row").alias("id"), F.greatest("id", "_row").alias("centre"))

    # A table for each round, since one plan over all rounds takes too much of the driver's memory.
    rest = reduce(DataFrame.unionByName, [persist_table(missed(*r).distinct(), "pairs") for r in rounds]).distinct()
    if rest.isEmpty():
        return classes
    bridges = persist_table(compare(rest).select("id", "centre", "similarity"), "links").filter(F.col("similarity") >= similarity).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    return connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(bridges))


def worth_knowing(similarity: float) -> float:
    """The least similarity of two sets that are both this similar to a third."""
    return 2 * similarity - 1 - 1e-9
