"""Text quality scored by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.  Every byte has
a learned vector, and learned filters slide over each chunk; a filter's greatest response
in a chunk says how clearly its pattern occurs there.  A document's features are each
filter's mean and maximum over the chunks, and a logistic unit turns them into one
probability.  Nothing but the bytes enters a score, so it works for any language.

The network is trained with numpy in one task on a sample of bounded size; scoring runs in
all tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.blocks import in_blocks

CHUNK = 1024
OVERLAP = 64
# A filter sees this many bytes and moves on by half of them.
WINDOW = 8
VECTOR = 8
FILTERS = 32
# The training sample: so many labelled documents, and so many chunks, spread evenly, of a longer one.
SAMPLE_DOCUMENTS = 6000
SAMPLE_CHUNKS = 8


def chunks(text: str | None) -> np.ndarray:
    """A text's bytes as rows of overlapping chunks; the last is filled up with zeros.  An empty text has one."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(count * step + OVERLAP, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


class Network:
    """The filters and weights; all arrays are small."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32)
        self.filters = rng.normal(0, (WINDOW * VECTOR) ** -0.5, (WINDOW * VECTOR, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = np.zeros(2 * FILTERS, np.float32)
        self.offset = np.zeros(1, np.float32)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's response at every place of some chunks."""
        half = WINDOW // 2
        seen = self.vectors[rows].reshape(len(rows), CHUNK // half, half * VECTOR)
        first, second = self.filters[:half * VECTOR], self.filters[half * VECTOR:]
        return seen[:, :-1] @ first + seen[:, 1:] @ second

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's greatest response in each chunk, zero at least."""
        best = [self.responses(rows[i:i + 64]).max(axis=1) for i in range(0, len(rows), 64)]
        return np.maximum(np.concatenate(best) + self.bias, 0)

    def features(self, pooled: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Mean and maximum over each document's chunks, ``sizes`` at a time."""
        starts = np.cumsum(sizes) - sizes
        return np.hstack([np.add.reduceat(pooled, starts) / sizes[:, None], np.maximum.reduceat(pooled, starts)])

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for documents given as chunks."""
        sizes = np.array([*map(len, documents)])
        return _logistic(self.features(self.pooled(np.concatenate(documents)), sizes) @ self.weights + self.offset)

    def gradients(self, documents: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss; only the places of the greatest responses matter."""
        rows, sizes = np.concatenate(documents), np.array([*map(len, documents)])
        responses = self.responses(rows)
        place = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, place[:, None], 1)[:, 0] + self.bias, 0)
        features = self.features(pooled, sizes)
        error = (_logistic(features @ self.weights + self.offset) - labels) / len(labels)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        by_mean, by_most = self.weights[:FILTERS], self.weights[FILTERS:]
        most = pooled == features[owner, FILTERS:]
        ties = np.add.reduceat(most, np.cumsum(sizes) - sizes, dtype=np.float32)[owner]
        pull = error[owner, None] * (by_mean / sizes[owner, None] + by_most * most / ties) * (pooled > 0)
        seen = np.lib.stride_tricks.sliding_window_view(rows, WINDOW, axis=1)[
            np.arange(len(rows))[:, None], place * (WINDOW // 2)]  # chunk, filter, byte
        filters = np.einsum("cf,cfwv->wvf", pull, self.vectors[seen], optimize=True)
        back = pull[..., None, None] * self.filters.reshape(WINDOW, VECTOR, FILTERS).transpose(2, 0, 1)
        vectors = np.stack([np.bincount(seen.ravel(), back[..., v].ravel(), 256) for v in range(VECTOR)], 1)
        return {"vectors": vectors, "filters": filters.reshape(-1, FILTERS), "bias": pull.sum(0),
                "weights": features.T @ error, "offset": error.sum(keepdims=True)}

    def train(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = 1200, batch: int = 32,
              rate: float = 0.006, decay: float = 1e-4, seed: int = 7) -> None:
        """Fit by Adam with a falling rate; all documents come by before one comes again."""
        rng = np.random.default_rng(seed)
        names = ["vectors", "filters", "bias", "weights", "offset"]
        mean, square = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        order = np.empty(0, int)
        for step in range(1, steps + 1):
            while len(order) < batch:
                order = np.append(order, rng.permutation(len(documents)))
            picked, order = order[:batch], order[batch:]
            found = self.gradients([documents[i] for i in picked], labels[picked])
            pace = rate * (1 - (step - 1) / steps) / (1 - 0.9 ** step)
            for n in names:
                value = getattr(self, n)
                slope = found[n] + decay * value
                mean[n] = 0.9 * mean[n] + 0.1 * slope
                square[n] = 0.99 * square[n] + 0.01 * slope ** 2
                value -= (pace * mean[n] / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Network:
    """Train a network on labelled documents (``labels``: ``doc_id``, ``label`` 0 or 1).

    Takes at most ``documents`` of them, chosen by a hash of their id, and at most
    ``SAMPLE_CHUNKS`` chunks of each.  They meet in one task; only the network leaves it.
    Rows without an id, text or label teach nothing.  Without any, the untrained network
    gives every document 0.5.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in in_blocks(batch.column("text")):
                spread = []
                for rows in map(chunks, texts):
                    picked = np.linspace(0, len(rows) - 1, min(len(rows), SAMPLE_CHUNKS)).astype(int)
                    spread.append(rows[picked].tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("place").slice(start, len(texts)), batch.column(
                    "label").slice(start, len(texts)), pa.array(spread, pa.binary())], ["place", "label", "chunks"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        network = Network()
        if rows:
            rows.sort()
            network.train([np.frombuffer(r[2], np.uint8).reshape(-1, CHUNK) for r in rows],
                          np.array([r[1] for r in rows], np.float32))
        yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network.__dict__)]})

    place = F.xxhash64("doc_id")
    chosen = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", F.col("label").cast("int").alias("label"), place.alias("place")).orderBy("place", "label").limit(documents)
    sample = docs.select("doc_id", "text").filter("text IS NOT NULL").join(chosen, "doc_id").select(
        "place", "label", "text").mapInArrow(cut, "place long, label int, chunks binary")
    network = Network()
    for row in sample.repartition(1).mapInArrow(learn, "network binary").collect():
        network.__dict__.update(pickle.loads(row["network"]))
    return network


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every document's whole text.

    A null text counts as empty; an empty one has the score of a chunk without bytes.
    Repeated rows and null ids stay; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in in_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(
                    network.scores([*map(chunks, texts)]), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents; a third of the ids is kept from training and marked as held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out)
    network = fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
