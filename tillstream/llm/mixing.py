"""Interleaving sources to target weights by a proportionate fair schedule.

Each source's documents form blocks of equal size.  A source with weight w owes
its k-th block (from 0) within the slots floor(k / w) to ceil((k + 1) / w) - 1:
the first is the block's release time, the last its deadline.  Filling every slot
with the released block of the earliest deadline keeps each source within less
than one block of its target at every point.

Slots of a source that has run out stay empty, which keeps the others'
proportions; no document is dropped or repeated.  Release times and deadlines are
whole-number arithmetic, so nothing adds up over a long corpus.

Weights are whole-number shares of a cycle of at most ``CYCLE`` slots.  All release
times and deadlines repeat from cycle to cycle, hence so does the schedule: the driver
fills one cycle, whatever the size of the corpus, and tasks place every block by it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import takewhile
from math import gcd, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.session import stored

BLOCK_CHARS = 32_768
# Weights that don't fit into a cycle of this length count to a millionth.
CYCLE = 1_000_000
# Below 1 this raises small sources above their share of the corpus.
TEMPER = 0.7
# Parts of a source whose sizes are summed apart, so that no task holds a source.
PARTS = 1024


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot) by earliest deadline among released blocks.

    ``blocks`` has each source's number of blocks.  Sources without a weight above
    0 follow after all others, in equal shares.
    """
    exact = {s: Fraction(weights.get(s, 0)) for s in blocks}
    exact = {s: w for s, w in exact.items() if w > 0} or dict.fromkeys(blocks, Fraction(1))
    unit = lcm(*[w.denominator for w in exact.values()])
    share = {s: int(w * unit) for s, w in exact.items()}
    total = sum(share.values())
    waiting = [(0, s, 0) for s in sorted(share)]
    ready: list[tuple[int, str, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // share[source]), source, k))
        _, source, k = heapq.heappop(ready)
        yield source, k, slot
        slot += 1
        if k + 1 < blocks[source]:
            heapq.heappush(waiting, ((k + 1) * total // share[source], source, k + 1))
    rest = {s: n for s, n in blocks.items() if s not in share}
    if rest:
        yield from ((source, k, slot + at) for source, k, at in schedule(rest, {}))


def cycle_shares(weights: dict[str, float]) -> dict[str, int]:
    """Slots of each source in one cycle of the schedule; sources without a weight above 0 have none."""
    exact = {s: Fraction(str(w)) for s, w in weights.items() if w > 0}
    unit = lcm(*[w.denominator for w in exact.values()])
    whole = {s: int(w * unit) for s, w in exact.items()}
    common, total = gcd(*whole.values()), sum(whole.values())
    if total > CYCLE * common:
        return {s: max(1, round(Fraction(n * CYCLE, total))) for s, n in whole.items()}
    return {s: n // common for s, n in whole.items()}


def cycles(blocks: dict[str, int], weights: dict[str, float]) -> tuple[list[tuple], list[tuple]]:
    """The schedule as (source, share, cycle, first) and (source, turn, place).

    Block k of a source has slot ``first + k // share * cycle + place``, with the place
    of turn ``k % share``.  Sources without a weight follow after all others, in equal shares.
    """
    shares = cycle_shares({s: weights.get(s, 0) for s in blocks})
    groups = [shares, {s: 1 for s in sorted(blocks) if s not in shares}]
    sources, turns, first = [], [], 0
    for group in filter(None, groups):
        cycle = sum(group.values())
        sources += [(s, n, cycle, first) for s, n in group.items()]
        # A small corpus ends within the first cycle.
        needed = max(-(-blocks[s] * cycle // n) for s, n in group.items())
        turns += takewhile(lambda turn: turn[2] < needed, schedule(group, group))
        first += -(-needed // cycle) * cycle
    return sources, turns


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``block`` and ``slot``; reading by slot gives the mix.

    Without ``weights`` each source gets its number of characters to the power of
    ``TEMPER``.  Sources missing from ``weights`` come after all others.  A null
    source counts as the source "".  Within a source documents come in a fixed
    random order.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id", "text")  # the text tells rows without an id apart
    sized = stored(docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"), order.alias("order"),
        F.shiftrightunsigned(order, 54).cast("int").alias("part")), "sizes")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("total"))
    found = {r["source"]: r["chars"] for r in parts.groupBy("source").agg(F.sum("total").alias("chars")).collect()}
    if not found:
        return sized.select("doc_id", "source", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("slot"))
    sources, turns = cycles({s: n // BLOCK_CHARS + 1 for s, n in found.items()},
                            weights or {s: n ** TEMPER for s, n in found.items()})
    plan = stored(spark.createDataFrame(pa.table(dict(zip(("source", "turn", "place"), map(list, zip(*turns)))))), "turns")
    rates = spark.createDataFrame(sources, "source string, share long, cycle long, first long")
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("source", "part", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("before")).join(rates, "source")
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (sized.withColumn("sum", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(before, ["source", "part"])
              .withColumn("block", F.floor((F.col("before") + F.col("sum")) / BLOCK_CHARS)))
    slot = F.col("first") + F.floor(F.col("block") / F.col("share")) * F.col("cycle") + F.col("place")
    return (blocks.withColumn("turn", F.col("block") % F.col("share")).join(plan, ["source", "turn"])
            .select("doc_id", "source", "block", slot.alias("slot")))


def interleave(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents with their columns unchanged, stored in the order of the mix."""
    places = mixed(docs, weights).groupBy("doc_id").agg(F.min("slot").alias("slot"))
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    return (rows.join(places.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
            .repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id").select("doc.*"))


def stored_place() -> Column:
    """Where a row stands in the mix, once ``interleave``'s result is written as Parquet and read again.

    Spark numbers the files in their order but reads them in any.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.coalesce(file, F.lit(0)) * (1 << 40) + F.col("_metadata.row_index")


def mixing_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The block and slot of every document in the mix of all sources."""
    return mixed(spark.read.parquet(f"{source_dir}/documents.parquet"))
