"""Quotation linking: who answers whom, from the passages that messages quote.

Every line of a message has a quote level, the number of ``>`` before it.  Lines
of level 0 are the author's own.  The lines of a level are joined to one passage, so
that it doesn't matter where a mail program broke them, and every five words in a row
are hashed.  A quoted passage's hashes are joined to the first message of the same
conversation whose own text has them.  A message answers the one it quotes most at its
shallowest linked level.  Chains of answers are followed by doubling steps to the
message that began them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import let
from tillstream.session import stored

# One quote mark at a line's start or right after another one.
MARK = r"(?m)(?:^|\G)\x20?>"
SHINGLE = 5


def _lines(text: Column) -> Column:
    """The text's lines as (level, body), quote marks removed."""
    return F.transform(F.split(F.regexp_replace(text, MARK, ">"), "\n"), lambda line: F.struct(
        F.length(F.regexp_extract(line, "^>*", 0)).alias("level"), F.regexp_replace(line, "^>+ ?", "").alias("body")))


def own_text(text: Column) -> Column:
    """The message without the lines it quotes."""
    kept = F.transform(F.filter(_lines(text), lambda x: x["level"] == 0), lambda x: x["body"])
    return F.btrim(F.array_join(kept, "\n"), F.lit("\n"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashes(lines: Column) -> Column:
    """(level, hash) of every ``SHINGLE`` words in a row, and of each shorter line as a whole."""
    def hashed(level: Column) -> Column:
        bodies = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"])
        runs = let(_words(F.array_join(bodies, " ")), lambda words: F.when(F.size(words) >= SHINGLE, F.transform(
            F.sequence(F.lit(1), F.size(words) - SHINGLE + 1),
            lambda k: F.array_join(F.slice(words, k, SHINGLE), " "))).otherwise(F.array().cast("array<string>")))
        short = F.filter(F.transform(bodies, _words), lambda words: F.size(words).between(1, SHINGLE - 1))
        return F.transform(F.concat(runs, F.transform(short, lambda words: F.array_join(words, " "))), lambda run: F.struct(
            level.alias("level"), F.xxhash64(run).alias("hash")))

    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), hashed))


def replies(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``parent``, the turn answered, for messages that quote an earlier one."""
    def hashes(wanted: Callable[[Column], Column]) -> DataFrame:
        lines = F.filter(_lines(F.col("text")), lambda x: wanted(x["level"]))
        return messages.select("conv_id", "turn", F.inline(let(lines, _hashes)))

    origin = hashes(lambda level: level == 0).groupBy("conv_id", "hash").agg(F.min("turn").alias("parent"))
    quoted = hashes(lambda level: level > 0).groupBy("conv_id", "hash", "turn").agg(F.min("level").alias("level"))
    votes = quoted.join(origin, ["conv_id", "hash"]).filter("parent < turn").groupBy("conv_id", "turn", "level", "parent").agg(
        F.count("*").alias("n"))
    return votes.groupBy("conv_id", "turn").agg(
        F.min_by("parent", F.struct("level", -F.col("n"), -F.col("parent"))).alias("parent"))


def threads(links: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``parent``, ``root`` and ``depth`` of every answering message."""
    state = stored(links.select("conv_id", "turn", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth"),
                                F.lit(False).alias("ended")), "threads")
    while (climbing := state.filter("not ended")).limit(1).count():
        further = state.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"),
                               F.col("depth").alias("more"))
        climbed = climbing.join(further, ["conv_id", "root"], "left").select(
            "conv_id", "turn", "parent", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNull().alias("ended"))
        # Messages whose thread's beginning is known aren't joined again.
        state = stored(state.filter("ended").union(climbed), "threads")
    return state.drop("ended")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes and with their place in the thread of answers.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``.  Sorting a conversation by
    ``root``, ``depth`` and ``turn`` puts every message after the one it answers.
    A message that quotes nothing known begins a thread.  Null texts stay null;
    messages with a null conversation or turn are never linked.
    """
    found = threads(replies(messages.select("conv_id", "turn", "text")))
    return (messages.select("conv_id", "turn", "role", own_text(F.col("text")).alias("text"))
            .join(found, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "parent", F.coalesce("root", "turn").alias("root"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "text"))
