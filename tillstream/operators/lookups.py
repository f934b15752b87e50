"""Lookups and joins.

Every join here is an equi-join; time bands are extra conditions on top of
the key.  Lookup sides are left to the planner: a dictionary or a dimension
that is measured small (``spark.sql.autoBroadcastJoinThreshold``, and AQE at
runtime) is broadcast, anything larger is shuffled, and AQE splits skewed
partitions of the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode(df: DataFrame, dictionary: DataFrame, code: Column | str, name: str) -> DataFrame:
    """Inner lookup of a code's dictionary name; unknown codes drop the row."""
    code_col = F.col(code) if isinstance(code, str) else code
    dic = dictionary.select(F.col("dic_code").alias(f"_{name}_code"), F.col("dic_name").alias(name))
    return (df.join(dic, code_col == F.col(f"_{name}_code"), "inner")
            .drop(f"_{name}_code"))


def enrich(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]] | str,
           columns: dict[str, str], dim_key: str | None = None) -> DataFrame:
    """Left lookup of dimension columns; a miss keeps the row with nulls.

    ``on`` is a fact column matched to ``dim_key`` (or pairs of fact and
    dimension columns); ``columns`` maps dimension columns to output names.
    The dimension is first reduced to its key and the wanted columns.
    """
    pairs = [(on, dim_key or on)] if isinstance(on, str) else list(on)
    keys = [F.col(d).alias(f"_k{i}") for i, (_, d) in enumerate(pairs)]
    vals = [F.col(src).alias(dst) for src, dst in columns.items()]
    side = dim.select(*keys, *vals)
    cond = None
    for i, (fact_col, _) in enumerate(pairs):
        c = df[fact_col] == side[f"_k{i}"]
        cond = c if cond is None else cond & c
    out = df.join(side, cond, "left")
    return out.drop(*[f"_k{i}" for i in range(len(pairs))])


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                  left_time: str, right_time: str, lower: int, upper: int,
                  how: str = "inner", bucket: int | None = None) -> DataFrame:
    """Join on keys where ``right_time`` lies in ``[left_time+lower, left_time+upper]``.

    Bounds are inclusive and in the unit of the time columns.  Nulls never
    match.  Time is part of the equi-join key: left rows carry the bucket of
    their time (``bucket`` wide, by default the band width), right rows are
    copied to the buckets their band can reach (at most two), so a key with
    very many rows only compares rows that are close in time.  ``how`` is
    ``inner`` or ``left_semi``.
    """
    width = bucket or max(upper - lower, 1)
    lb = left.withColumn("_lb", F.floor(F.col(left_time) / F.lit(width)))
    first = F.floor((F.col(right_time) - F.lit(upper)) / F.lit(width))
    last = F.floor((F.col(right_time) - F.lit(lower)) / F.lit(width))
    rb = right.withColumn("_rb", F.explode(F.sequence(first, last)))
    cond = lb["_lb"] == rb["_rb"]
    for lk, rk in keys:
        cond = cond & (lb[lk] == rb[rk])
    band = rb[right_time].between(lb[left_time] + lower, lb[left_time] + upper)
    out = lb.join(rb, cond & band, how)
    return out.drop("_lb", "_rb")
