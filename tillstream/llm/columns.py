"""Column helpers shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but these six ASCII separators.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_CLASS = r"[ \t-\r]"

SPAN_ARRAY = "array<struct<start:int,end:int,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SEPARATOR_CLASS + "+"))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each array element combined with all before it: every pass takes in what stands twice as far back."""
    passes = F.ceil(F.log2(F.size(values) + 1)).cast("int")
    steps = F.transform(F.sequence(F.lit(0), passes), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, values, lambda found, step: F.transform(
        found, lambda x, i: combine(x, F.get(found, i - step))))


def running_sum(values: Column) -> Column:
    """Each array element plus all before it."""
    return _running(values, lambda x, before: x + F.coalesce(before, F.lit(0)))


def running_max(values: Column) -> Column:
    """The greatest array element up to each one."""
    return _running(values, F.greatest)


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points.

    A match ends behind all matches and pieces between them up to it, so its place
    follows from their lengths.
    """
    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                      F.split(text, pattern, -1).alias("gaps"))

    def located(p: Column) -> Column:
        sizes = F.zip_with(p["hits"], F.slice(p["gaps"], 1, F.size(p["hits"])), lambda hit, gap: F.length(hit) + F.length(gap))
        return F.zip_with(running_sum(sizes), p["hits"], lambda end, hit: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))

    return F.when(text.rlike(pattern), let(pieces, located)).otherwise(F.array().cast(SPAN_ARRAY))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans with their kind's name; ``rank`` orders kinds that start together."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def in_order(*groups: Column) -> Column:
    """Labelled spans of several kinds merged by start, then by kind rank."""
    return F.sort_array(F.concat(*groups))


def spelled(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of labelled spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
