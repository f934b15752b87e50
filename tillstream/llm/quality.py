"""Rule-based document quality: a threshold table compiled into one projection.

Every measure and every rule is a Spark SQL expression over the document's own
row, so a corpus is judged in a single scan without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.columns import let, words

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

# Frequent function words by language.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "that", "is", "was", "it", "for", "with", "as", "be", "on", "by"),
    "de": ("der", "die", "das", "und", "den", "von", "zu", "ist", "mit", "sich", "des", "nicht", "ein", "eine"),
    "fr": ("le", "la", "les", "de", "des", "et", "du", "un", "une", "en", "que", "est", "pour", "dans"),
    "es": ("el", "la", "los", "las", "de", "del", "y", "en", "que", "no", "se", "por", "con", "un", "al", "para"),
}


class Rule(NamedTuple):
    """A measure that must lie within its bounds; None leaves a side open."""

    name: str
    measure: Callable[[Column], Column]
    least: float | None = None
    most: float | None = None
    base: bool = False


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: F.try_divide(m[part], m[whole])


RULES = (
    Rule("words", lambda m: m["n_words"], least=10, base=True),
    # In whole numbers, so that exactly a fifth passes.
    Rule("repeated passages", lambda m: 100 * m["n_repeat_words"] - 20 * m["n_words"], most=0, base=True),
    Rule("repeated lines", _ratio("n_dup_lines", "n_lines"), most=0.5),
    Rule("word length", _ratio("word_chars", "n_words"), least=2, most=20),
    Rule("symbols per word", _ratio("n_symbols", "n_words"), most=0.1),
    Rule("capital letters", _ratio("n_capitals", "word_chars"), most=0.4),
    # One is added so that a few lines without any stop word still pass.
    Rule("stop words", lambda m: F.try_divide(m["n_stop_words"] + 1, m["n_words"]), least=0.02),
)


def _repeated_words(w: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text."""
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    def twice(g: Column) -> Column:
        numbered = F.sort_array(F.transform(g, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return let(numbered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.coalesce(x["h"] == F.get(o, i + 1)["h"], F.lit(False))
                     | ((i > 0) & (x["h"] == F.get(o, i - 1)["h"]))),
            lambda x: x["k"])))

    def count(g: Column) -> Column:
        return F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(let(twice(g), covered))

    return F.when(F.size(w) <= WINDOW, 0).otherwise(
        let(let(F.transform(w, lambda x: F.xxhash64(x)), windows), count))


def measures(text: Column, lang: Column) -> Column:
    """Struct of the counts that the rules refer to, for one text (null: no words).

    Stop words are only counted in languages that have a list; elsewhere the count is null.
    """
    stops = sorted({word for listed in STOP_WORDS.values() for word in listed})
    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^ \t-\r]"))
    return let(F.struct(words(text).alias("w"), full_lines.alias("lines")), lambda d: F.struct(
        F.size(d["w"]).cast("long").alias("n_words"),
        F.length(F.array_join(d["w"], "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(d["lines"]) - F.size(F.array_distinct(d["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(d["w"]).cast("long").alias("n_repeat_words"),
        F.size(d["lines"]).cast("long").alias("n_lines"),
        F.when(F.lower(F.substring(lang, 1, 2)).isin(*STOP_WORDS), F.size(F.filter(
            d["w"], lambda x: F.lower(x).isin(*stops)))).cast("long").alias("n_stop_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals")))


def judged(text: Column, lang: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of a text with ``base_failed`` and ``kept``, as one struct.

    A text without words fails the length rule; rules that divide by a zero
    count don't apply to it.  A text of an unknown language passes the stop-word rule.
    """
    def verdict(m: Column) -> Column:
        def holds(rule: Rule) -> Column:
            value = rule.measure(m)
            bounds = [value >= rule.least] if rule.least is not None else []
            bounds += [value <= rule.most] if rule.most is not None else []
            return F.coalesce(reduce(and_, bounds), F.lit(True))

        base = reduce(and_, [holds(r) for r in rules if r.base])
        return m.withField("base_failed", ~base).withField("kept", reduce(and_, map(holds, rules)))

    return let(measures(text, lang), verdict)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return docs.filter(judged(F.col("text"), F.col("lang"), rules)["kept"])


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = docs.select("doc_id", judged(F.col("text"), F.col("lang")).alias("q"))
    return found.select("doc_id", *[F.col(f"q.{name}").alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
