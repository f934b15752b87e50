"""The Merkle manifest against a plain version that builds the tree level by level."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstream.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _sides(levels, at):
    found = []
    for nodes in levels[:-1]:
        start = at - at % 8
        found.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 8])))
        at //= 8
    return found


def plain_report(rows):
    """Rows of the report from (doc_id, source, lang, n_chars, text) with unique ids."""
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append((row, _hash(*map(_field, row))))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    levels = {lang: _levels([leaf for _, leaf in trees[lang]]) for lang in langs}
    top = _levels([levels[lang][-1][0] for lang in langs])
    found = []
    for k, lang in enumerate(langs):
        for at, (row, leaf) in enumerate(trees[lang]):
            sides = _sides(levels[lang], at) + _sides(top, k)
            node = leaf
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                node = _hash(*map(_field, row[:4]), _field("".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])))
            for before, after in sides:
                node = _hash(before, node, after)
            found.append((row[0], leaf, levels[lang][-1][0], top[-1][0], _hash(*[b + a for b, a in sides]), node,
                          node == top[-1][0]))
    return sorted(found)


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 73, 513, 5000])
def test_log_places_follow_completion_order(leaves):
    done, widths = [], [leaves]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // 8))
    for leaf in range(leaves):
        for level, width in enumerate(widths):
            index = leaf // 8 ** level
            if leaf + 1 == min((index + 1) * 8 ** level, leaves):
                done.append((level, index))
    want = {node: at for at, node in enumerate(done)}
    for level, width in enumerate(widths):
        assert manifest.log_place(level, np.arange(width), leaves).tolist() == [want[level, i] for i in range(width)]


def test_report_matches_plain_version(spark, tmp_path):
    rng = random.Random(3)
    # Eleven languages, one with more leaves than one builder takes; made-up texts.
    langs = ["en"] * 5000 + [None] * 9 + ["de"] * 70 + [f"l{i}é" for i in range(8)] + [""]
    rows = [(i * 3 - 50, rng.choice([None, "a", ""]), lang, rng.choice([None, i]), rng.choice(
        [None, "", "Same Text", f"Nr {i} ÄÖ É"])) for i, lang in enumerate(rng.sample(langs, len(langs)))]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn(
        "index", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in manifest.manifest_report(spark, str(tmp_path)).collect())
    assert got == plain_report(rows)
    assert 0 < sum(r[-1] for r in got) < len(rows)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    leaves = spark.createDataFrame([(None, None, "aa"), ("x", 1, "aa"), ("x", 1, "aa"), ("x", None, "bb"), ("x", 1, "00")],
                                   "tree string, doc_id long, leaf string")
    found = manifest.manifest(leaves)
    top = _hash("aa", _hash("bb", "00", "aa", "aa"))
    rows = found.withColumn("up", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 5 and {(r["root"], r["up"]) for r in rows} == {(top, top)}
    assert manifest.manifest(leaves.filter("false")).count() == 0
