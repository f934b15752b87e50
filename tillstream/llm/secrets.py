"""Secret scan: known credential formats plus a randomness test battery.

Known formats are matched by pattern.  Beyond them, every long run of code-like
characters is a candidate.  Its alphabet is inferred from the characters seen, and
two questions are asked of it:

* Could it be random?  A chi-squared test of even use of the alphabet, a runs
  test around the alphabet's middle and a lag-1 serial correlation reject
  padding, sequences such as ``abcdefgh`` and repeated patterns.
* Could it be ordinary writing?  Writing repeats its letters and rarely changes
  between capitals, small letters and digits.  The chance that writing of the same
  length looks so uneven is the candidate's p-value, and within each length band
  the false-discovery rate over all candidates of the corpus is held at ``RATE``.

The scan reads the texts twice: once for the corpus-wide histogram of p-values,
once to report.  Only that histogram, of bounded size, leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.columns import count_of, in_order, labelled, let, match_spans, running_max, spelled

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
SECRET = "[SECRET]"
# Texts are cut into blocks of this many characters, so that a part is found without reading all before it.
BLOCK = 1024

RATE = 0.01
LEAST_P = 0.001
# Length bands start here; each has a false-discovery threshold of its own.
BANDS = (16, 20, 28, 40, 64)
BINS_PER_DECADE = 8
MOST_DECADES = 30

# Inferred encodings from the narrowest: pattern and ordered alphabet.  Each one that
# random strings are written in needs its own, or long ones look uneven.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
BASE62 = UPPER + LOWER + DIGITS
ENCODINGS = (
    ("[0-9]+", DIGITS),
    ("[0-9a-f]+", DIGITS + LOWER[:6]),
    ("[0-9A-F]+", DIGITS + UPPER[:6]),
    ("[a-z]+", LOWER),
    ("[A-Z]+", UPPER),
    ("[A-Z2-7]+", UPPER + "234567"),
    ("[0-9a-z]+", DIGITS + LOWER),
    ("[0-9A-Z]+", DIGITS + UPPER),
    ("[A-Za-z]+", UPPER + LOWER),
    ("[1-9A-HJ-NP-Za-km-z]+", "".join(c for c in DIGITS + UPPER + LOWER if c not in "0OIl")),
    ("[A-Za-z0-9]+", BASE62),
    ("[A-Za-z0-9+/]+", BASE62 + "+/"),
    ("[A-Za-z0-9_-]+", BASE62 + "-_"),
    (".+", BASE62 + "+/-_"),
)
# Chances for European writing: two letters are equal, three are, and the kind of
# character changes from one to the next.
PAIR, TRIPLE, CHANGE = 0.065, 0.0055, 0.05


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(9.0)), F.lit(-9.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _tested(span: Column) -> Column:
    """A candidate with its p-value for writing and whether it may be random."""
    value = span["value"]
    alphabet = F.coalesce(*[F.when(value.rlike(f"^{p}$"), F.lit(a)) for p, a in ENCODINGS])

    def moments(s: Column) -> Column:
        # Squared counts of each character, from how much shorter the text is without it.
        squares = F.aggregate(F.array_distinct(s["chars"]), F.lit(0.0), lambda t, c: t + F.pow(
            s["n"] - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
        codes = F.transform(s["chars"], lambda c: (F.instr(s["alphabet"], c) - 1 - (F.length(s["alphabet"]) - 1) / 2))
        return F.struct(s["n"].alias("n"), F.length(s["alphabet"]).cast("double").alias("size"),
                        squares.alias("squares"), codes.alias("codes"))

    def judged(m: Column) -> Column:
        n, size, codes = m["n"], m["size"], m["codes"]
        chi = (size * m["squares"] / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        sides = F.aggregate(F.zip_with(codes, F.slice(codes, 2, 1 << 30), lambda a, b: F.when(a * b < 0, 1.0).otherwise(0.0)),
                            F.lit(0.0), lambda t, x: t + F.coalesce(x, F.lit(0.0)))
        runs = (sides - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        products = F.aggregate(F.zip_with(codes, F.slice(codes, 2, 1 << 30), lambda a, b: a * b),
                               F.lit(0.0), lambda t, x: t + F.coalesce(x, F.lit(0.0)))
        serial = products / ((size * size - 1) / 12) / F.sqrt(n - 1)
        pairs = (m["squares"] - n) / 2
        expected = n * (n - 1) / 2 * PAIR
        spread = F.sqrt(expected * (1 - PAIR) + n * (n - 1) * (n - 2) * (TRIPLE - PAIR ** 2))
        changes = F.regexp_count(value, F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
        uneven = (expected - pairs) / spread
        mixed = (changes - (n - 1) * CHANGE) / F.sqrt((n - 1) * CHANGE * (1 - CHANGE))
        least = F.least(_tail(chi), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), value.alias("value"),
            _tail((uneven + mixed) / 2 ** 0.5).alias("p"), (least >= LEAST_P / 3).alias("random"),
            F.aggregate(F.array(*[F.lit(b) for b in BANDS]), F.lit(0),
                        lambda t, b: t + F.when(n >= b, 1).otherwise(0)).alias("band"))

    start = F.struct(F.length(value).cast("double").alias("n"), F.split(value, "").alias("chars"),
                     alphabet.alias("alphabet"))
    return let(let(start, moments), judged)


def candidates(text: Column) -> Column:
    """Long code-like runs with their test results; digits alone are no secrets."""
    spans = F.filter(match_spans(text, CANDIDATE), lambda s: ~s["value"].rlike("^[0-9]+$"))
    return F.transform(spans, _tested)


def thresholds(docs: DataFrame) -> dict[int, float]:
    """Largest p-value per length band at which at most ``RATE`` of the finds are false."""
    bins = F.least(F.floor(-F.log10("c.p") * BINS_PER_DECADE), F.lit(MOST_DECADES * BINS_PER_DECADE)).cast("int")
    counts = (docs.select(F.explode(candidates(F.col("text"))).alias("c"))
              .groupBy("c.band", bins.alias("bin")).count().collect())  # bands x bins rows at most
    limit = {}
    for band in range(1, len(BANDS) + 1):
        own = sorted(((r["bin"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        total, seen = sum(n for _, n in own), 0
        limit[band] = 0.0
        for b, n in own:
            seen += n
            p = 10 ** (-b / BINS_PER_DECADE)
            if p <= RATE * seen / total:
                limit[band] = p
    return limit


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the known formats by kind."""
    assigned = F.filter(match_spans(text, ASSIGN),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12)
    return {"assign": assigned, "access": match_spans(text, ACCESS), "hex": match_spans(text, HEX)}


def _without_overlaps(spans: Column) -> Column:
    """Ordered spans without the random strings that overlap a known format."""
    def known(value: Callable[[Column], Column], other: int) -> Column:
        return F.transform(spans, lambda s: F.when(s["kind"] != "random", value(s)).otherwise(other))

    ends = running_max(known(lambda s: s["end"], 0))
    starts = F.reverse(running_max(F.reverse(known(lambda s: -s["start"], -(1 << 31) + 1))))
    return let(F.struct(ends.alias("before"), starts.alias("after")), lambda near: F.filter(
        spans, lambda s, i: (s["kind"] != "random") | (
            (F.get(near["before"], i) <= s["start"]) & (-F.get(near["after"], i) >= s["end"]))))


def secret_spans(text: Column, limit: dict[int, float]) -> Column:
    """Struct of ``base`` and ``all`` labelled spans of one text."""
    allowed = F.create_map(*[F.lit(x) for pair in limit.items() for x in pair])

    def joined(base: Column) -> Column:
        random = F.filter(candidates(text), lambda c: c["random"] & (c["p"] <= F.element_at(allowed, c["band"])))
        return F.struct(base.alias("base"), let(in_order(base, labelled(random, "random", 3)), _without_overlaps).alias("all"))

    kinds = base_spans(text)
    return let(in_order(*[labelled(s, kind, k) for k, (kind, s) in enumerate(kinds.items())]), joined)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or group of overlapping spans, replaced by a mark."""
    def joined(p: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            blocks = F.slice(p["blocks"], first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(blocks, ""), start % BLOCK + 1, end - start)

        def replaced(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(p["ends"], i - 1), F.lit(0))
            return F.when(s["start"] >= before, F.concat(part(before, s["start"]), F.lit(SECRET))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, replaced), ""), part(F.element_at(p["ends"], -1), F.length(text)))

    parts = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
                     running_max(F.transform(spans, lambda s: s["end"])).alias("ends"))
    return F.when(F.size(spans) == 0, text).otherwise(let(parts, joined))


def redact(docs: DataFrame) -> DataFrame:
    """All documents, with the secrets in their texts replaced (null texts stay null)."""
    text = F.col("text")
    limit = thresholds(docs)
    clean = F.when(text.isNull(), text).otherwise(
        let(secret_spans(text, limit), lambda s: redacted(text, s["all"])))
    return docs.withColumn("text", clean)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts of known formats, their digest and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", secret_spans(F.col("text"), thresholds(docs)).alias("s"))
    kinds = [count_of(F.col("s.base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *kinds, F.sha2(spelled(F.col("s.base")), 256).alias("base_sha256"),
                        spelled(F.col("s.all")).alias("spans"))
