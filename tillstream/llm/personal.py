"""Personal data: known formats plus spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers are
matched by format.  Other number groups and address-like words are candidates, on
which three labelers vote or abstain: formats, a gazetteer of prefixes and
domains, and the words just before.  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is and, from that, how likely
each pattern marks personal data.  Those likelihoods train a naive Bayes
classifier on the votes and the span's shape, which decides on every candidate.

Votes and shapes take few values, so the table of their counts that reaches the
driver has a fixed bound while it covers every candidate of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.columns import count_of, in_order, labelled, let, match_spans, spelled

# A match starts where a run starts or the last match ended, which keeps long runs
# linear; possessive quantifiers never step back.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"

CANDIDATE = (r"(?<![A-Za-z0-9._%+@-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++"
             r"|(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?![A-Za-z0-9])"
             r"|(?<![A-Za-z0-9.])[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}+(?![A-Za-z0-9])")
FORMATS = (
    r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+$",  # e-mail
    r"^[A-Z]{2}[0-9]{2}[A-Z0-9\x20]+$",  # bank account
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",  # social security number
    r"^\+[0-9]{1,3}[\x20(.-][0-9\x20().-]+$",  # international phone
    r"^\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}$",  # national phone
    r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",  # IP address
)
CARD_FORMAT = r"^[3-6][0-9]{3}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}$"  # with a valid check digit
# Starts of personal numbers (dialling codes, bank countries) and mail domains.
KNOWN = (r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|^(?:DE|FR|ES|IT|NL|GB|AT|CH|BE)[0-9]{2}"
         r"|@(?:gmail|yahoo|hotmail|outlook|gmx|mail|web|free|orange)[A-Za-z0-9]*\.")
BEFORE = 32
CUES = r"(?i)\b(?:tel|phone|call|mobile|fax|e-?mail|mailto|contact|iban|account|ssn|card|address|born)\b"
COUNTER_CUES = r"(?i)\b(?:version|isbn|issn|doi|order|invoice|page|part|serial|build|rfc|no|nr)\b"
ROUNDS = 50


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(k % 2 == 0, c.cast("int")).otherwise(
        F.floor(2 * c.cast("int") / 10).cast("int") + (2 * c.cast("int")) % 10))
    return F.aggregate(doubled, F.lit(0), lambda t, x: t + x) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the known formats by kind."""
    return {
        "email": match_spans(text, EMAIL),
        "ip": F.filter(match_spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda x: x.rlike(BYTE))),
        "card": F.filter(match_spans(text, CARD), lambda s: F.when(
            F.length(_digits(s)).between(14, 19), _luhn(_digits(s))).otherwise(False)),
        "phone": F.filter(match_spans(text, PHONE), lambda s: F.length(_digits(s)).between(10, 15)),
    }


def candidates(text: Column) -> Column:
    """Candidate spans with the labelers' votes (1, 0, or -1 for none) and their shape."""
    def seen(s: Column) -> Column:
        value = s["value"]
        start = F.greatest(s["start"] - BEFORE, F.lit(0))
        before = F.substring(text, start + 1, s["start"] - start)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), value.alias("value"),
            F.when(value.rlike("|".join(FORMATS)), 1)
            .when(value.rlike(CARD_FORMAT), _luhn(_digits(s)).cast("int")).otherwise(0).alias("format"),
            F.when(value.rlike(KNOWN), 1).otherwise(-1).alias("known"),
            F.when(before.rlike(CUES), 1).when(before.rlike(COUNTER_CUES), 0).otherwise(-1).alias("context"),
            F.least(F.regexp_count(value, F.lit("[0-9]")), F.lit(20)).alias("digits"),
            F.coalesce(*[F.when(value.contains(c), F.lit(c)) for c in "@+/.-( "], F.lit("")).alias("mark"))

    return F.transform(match_spans(text, CANDIDATE), seen)


VOTES = ("format", "known", "context")
FEATURES = (*VOTES, "digits", "mark")


def reliabilities(counts: dict[tuple, int], rounds: int = ROUNDS) -> dict[tuple, float]:
    """Chance that each vote pattern marks personal data, by expectation-maximisation.

    Starts from labelers that are right more often than not; every estimate is
    smoothed by one vote, so unseen votes keep a small chance.
    """
    chance = {v: (1 + 2 * v.count(1)) / (2 + 2 * (v.count(1) + v.count(0))) for v in counts}
    for _ in range(rounds):
        mass = [1.0, 1.0]
        votes: list[dict] = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
        for v, n in counts.items():
            for side, share in enumerate((1 - chance[v], chance[v])):
                mass[side] += n * share
                for k, x in enumerate(v):
                    votes[side][k, x] += n * share
        for v in counts:
            odds = math.log(mass[1] / mass[0]) + sum(
                math.log(votes[1][k, x] / (mass[1] + 2)) - math.log(votes[0][k, x] / (mass[0] + 2))
                for k, x in enumerate(v))
            chance[v] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return chance


def span_classifier(docs: DataFrame) -> dict[str, float]:
    """Log-odds per feature value (``feature=value``, and ``prior``) learned from all candidates."""
    rows = (docs.select(F.explode(candidates(F.col("text"))).alias("c"))
            .groupBy(*[F.col(f"c.{f}") for f in FEATURES]).count().collect())  # few distinct values
    by_votes: dict[tuple, int] = defaultdict(int)
    for r in rows:
        by_votes[tuple(r[v] for v in VOTES)] += r["count"]
    chance = reliabilities(by_votes)
    mass, found = [1.0, 1.0], [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    for r in rows:
        p = chance[tuple(r[v] for v in VOTES)]
        for side, share in enumerate((1 - p, p)):
            mass[side] += r["count"] * share
            for f in FEATURES:
                found[side][f"{f}={r[f]}"] += r["count"] * share
    weights = {key: math.log(found[1][key] / (mass[1] + 2)) - math.log(found[0][key] / (mass[0] + 2))
               for key in {*found[0], *found[1]}}
    return weights | {"prior": math.log(mass[1] / mass[0])}


def personal_spans(text: Column, weights: dict[str, float]) -> Column:
    """Struct of ``base`` and ``all`` labelled spans of one text."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

    def score(c: Column) -> Column:
        return sum((F.coalesce(F.try_element_at(table, F.concat(F.lit(f"{f}="), c[f].cast("string"))), F.lit(0.0))
                    for f in FEATURES), F.lit(weights["prior"]))

    def joined(base: Column) -> Column:
        more = F.filter(candidates(text), lambda c: (score(c) > 0) & ~F.exists(
            base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
        return F.struct(base.alias("base"), in_order(base, labelled(more, "other", 4)).alias("all"))

    return let(in_order(*[labelled(s, kind, k) for k, (kind, s) in enumerate(base_spans(text).items())]), joined)


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's personal data: counts of known formats, their digest and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", personal_spans(F.col("text"), span_classifier(docs)).alias("s"))
    kinds = [count_of(F.col("s.base"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *kinds, F.sha2(spelled(F.col("s.base")), 256).alias("base_sha256"),
                        spelled(F.col("s.all")).alias("spans"))
