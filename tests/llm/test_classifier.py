"""The byte network: chunks, gradients, accuracy on texts it hasn't seen, and odd rows."""

import random
import zlib

import numpy as np
import pytest

from tillstream.llm import classifier


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain sentences (1) and the same kind of words with signs or capitals (0)."""
    rng = random.Random(1)
    made = []
    for i in range(900):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 400))]
        good = i % 3 > 0
        if not good:
            words = [w + "$$" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
        made.append((i, " ".join(words), int(good)))
    return made


@pytest.mark.parametrize("size", [0, 1, 64, 1023, 1024, 1025, 1984, 1985, 50_000])
def test_chunks_cover_every_window(size):
    text = "".join(random.Random(size).choices("abcdefgh", k=size))
    rows = classifier.chunks(text)
    assert rows.shape[1] == classifier.CHUNK
    data = b"".join(r[:classifier.CHUNK - classifier.OVERLAP].tobytes() for r in rows) + rows[-1][-classifier.OVERLAP:].tobytes()
    assert data.rstrip(b"\0").decode() == text
    assert len(data) - len(text) < classifier.CHUNK or size == 0
    assert all((a[-classifier.OVERLAP:] == b[:classifier.OVERLAP]).all() for a, b in zip(rows, rows[1:]))


def test_gradients_match_differences(rows):
    network = classifier.Network()
    rng = np.random.default_rng(0)
    for name, value in list(network.__dict__.items()):
        setattr(network, name, value.astype(np.float64))
    network.weights += rng.normal(0, 0.5, network.weights.shape)
    documents = [classifier.chunks(r[1] * 3) for r in rows[:8]]
    labels = np.array([r[2] for r in rows[:8]], float)

    def loss():
        p = network.scores(documents)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = network.gradients(documents, labels)
    for name, slope in found.items():
        value = getattr(network, name)
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, step = value[at], 1e-6
        value[at] = kept + step
        above = loss()
        value[at] = kept - step
        below = loss()
        value[at] = kept
        assert (above - below) / (2 * step) == pytest.approx(slope[at], rel=1e-3)


def test_scores_of_texts_kept_from_training(spark, rows, tmp_path):
    odd = [(-1, None), (-2, ""), (-3, "word"), (None, "no id"), (None, "no id"), (-4, rows[1][1] * 3000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").selectExpr("*", "'x' AS score")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (1, None), (10 ** 6, 0)], "doc_id long, quality int")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = classifier.quality_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    kept = {r["doc_id"]: r["predicted"] for r in found if r["held_out"]}
    assert {i for i in kept if i >= 0} == {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1}
    hits = [kept[r[0]] == r[2] for r in rows if r[0] in kept]
    assert np.mean(hits) > 0.97
    assert {r["doc_id"]: r["predicted"] for r in found}[-4] == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    untrained = classifier.fit(docs, labels)
    assert [r["score"] for r in classifier.scored(docs, untrained).collect()] == [0.5]
    assert classifier.scored(docs.filter("false"), untrained).count() == 0
