"""Parsing and routing of raw records.

``parse_json`` gives every raw value a typed record or marks it malformed in
a single JSON pass; ``keep_first_copy`` collapses equal value texts;
``flatten`` and ``route`` split records into outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

# Declared schema of one behaviour-log record.
LOG_SCHEMA = (
    "common struct<ar:string,uid:string,os:string,ch:string,is_new:string,md:string,"
    "mid:string,vc:string,ba:string>, "
    "page struct<page_id:string,last_page_id:string,item:string,item_type:string,during_time:bigint>, "
    "start struct<entry:string,loading_time:bigint,open_ad_id:bigint,open_ad_ms:bigint,"
    "open_ad_skip_ms:bigint>, "
    "err struct<error_code:bigint,msg:string>, "
    "actions array<struct<action_id:string,item:string,item_type:string,ts:bigint>>, "
    "displays array<struct<display_type:string,item:string,item_type:string,order:bigint,pos_id:bigint>>, "
    "ts bigint"
)


def parse_json(df: DataFrame, column: str = "value", schema: str = LOG_SCHEMA,
               alias: str = "r") -> DataFrame:
    """Parse JSON text into a typed struct ``alias`` plus a ``is_record`` flag.

    A value is a record when it is exactly one JSON object: cut-off text, the
    empty string, ``null``, arrays, scalars, plain words, single-quoted names,
    ``NaN`` and anything after the object's end are not.  Spark's parser stops at
    the end of the first object, so the value is checked as the only element of
    an array.  An object whose field has an unexpected type still counts as a
    record; that field reads as null.
    """
    parsed = F.from_json(F.col(column), f"{schema}, {CORRUPT} string",
                         {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    alone = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), "array<struct<_:string>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    is_record = F.transform(alone, lambda e: e.isNotNull()) == F.array(F.lit(True))  # names ``alone`` once
    return df.withColumn(alias, parsed).withColumn("is_record", F.coalesce(is_record, F.lit(False)))


def keep_first_copy(df: DataFrame, text: str, order: Sequence[str], carry: dict[str, Column]) -> DataFrame:
    """One row per distinct ``text``: its earliest ``order`` values and ``carry``.

    ``carry`` holds expressions that follow from the text alone, so any copy's
    values will do.  Rows are grouped by the text's SHA-256 digest: the text
    itself is never shuffled, and carried columns nobody reads are pruned.  The
    aggregate is partial, so a text sent many times is reduced inside each task.
    """
    picked = df.groupBy(F.unhex(F.sha2(text, 256)).alias("_digest")).agg(
        F.min(F.struct(*order)).alias("_first"), *[F.first(c).alias(n) for n, c in carry.items()])
    return picked.select(*[F.col(f"_first.{c}").alias(c) for c in order], *carry)


def flatten(df: DataFrame, array: str, carry: Sequence[str | Column], element: str = "e",
            index: str = "element") -> DataFrame:
    """One row per array element with parent columns; null or empty arrays give none."""
    return df.select(*carry, F.posexplode(F.col(array)).alias(index, element))


def route(df: DataFrame, predicates: dict[str, Column]) -> dict[str, DataFrame]:
    """Split one DataFrame into named outputs; a row may go to several."""
    return {name: df.filter(pred) for name, pred in predicates.items()}


def parse_delimited(df: DataFrame, column: str = "value",
                    fields: Sequence[tuple[str, str]] = (("id", "string"), ("value", "string"),
                                                         ("ts", "bigint"))) -> DataFrame:
    """Comma-delimited text lines to typed rows; malformed lines are dropped.

    A line is kept when it has exactly the declared number of fields, none
    empty, and every typed field casts.
    """
    parts = F.split(F.col(column), ",", -1)
    cols = []
    ok = F.size(parts) == len(fields)
    for i, (name, kind) in enumerate(fields):
        raw = F.trim(F.get(parts, i))
        val = raw if kind == "string" else raw.try_cast(kind)
        ok = ok & (raw != "") & val.isNotNull()
        cols.append(val.alias(name))
    return df.filter(F.col(column).isNotNull()).select(*cols, ok.alias("_ok")).filter("_ok").drop("_ok")
