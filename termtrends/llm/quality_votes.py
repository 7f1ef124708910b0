"""Text quality by a vote of the nearest labelled documents.

Texts are counted by the character triples they use, weighted by rarity, and
projected on the leading directions of the labelled texts (latent semantic
analysis).  The labelled vectors are broadcast; every document is compared
with all of them by cosine, in blocks, and its nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import crc_of_id, documents
from termtrends.operators.filters import sample_exact
from termtrends.session import read_table, ship_by_value

# The model is fitted on at most this many labelled documents.
LABELLED = 8000
TERMS = 2048
DIRECTIONS = 48
NEIGHBOURS = 15
GOOD = 0.7
PIECE = 1_000_000


def term_counts(text: str | None) -> np.ndarray:
    """How often each hashed term occurs in a text, on a log scale.

    Terms are three bytes in a row, with case and punctuation; digits count as
    one digit.  The first term counts words equal to the word before.
    """
    data = (text or "").encode()
    counts = np.zeros(TERMS)
    for at in range(0, max(0, len(data) - 2), PIECE):
        piece = np.frombuffer(data[at:at + PIECE + 2], np.uint8).astype(np.uint32)
        piece[(piece >= 48) & (piece <= 57)] = 48
        triples = (piece[:-2] << np.uint32(16)) + (piece[1:-1] << np.uint32(8)) + piece[2:]
        counts += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(21), minlength=TERMS)
    words = data.split()
    counts[0] = sum(map(bytes.__eq__, words, words[1:]))
    return np.log1p(counts).astype(np.float32)


@dataclass
class Votes:
    """Labelled documents in the latent space."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Votes:
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
        terms = _unit(counts * rarity)
        # Subspace iteration converges to the leading singular directions.
        directions = np.random.default_rng(0).normal(size=(TERMS, min(DIRECTIONS, len(counts)))).astype(np.float32)
        for _ in range(8):
            directions = np.linalg.qr(terms.T @ (terms @ directions))[0]
        return cls(rarity.astype(np.float32), directions, _unit(terms @ directions), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, by similarity."""
        cosines = _unit(_unit(counts * self.rarity) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** 4
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_votes(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Votes | None:
    """Fits on ``docs`` (doc_id, text) and ``labels`` (doc_id, label); None when they share no row.

    Of more than ``most`` labels it takes those with the smallest hash of
    their id, so the sample is the same on every run and bounds what the
    driver receives and the tasks hold.
    """
    chosen = sample_exact(labels.select("doc_id", F.col("label").cast("int")).where("label is not null"), most, key_columns=["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(text.as_py()).astype(np.float16).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(counts, pa.binary())], ["doc_id", "label", "counts"])

    rows = texts.select("doc_id", "label", "text").mapInArrow(run, "doc_id long, label int, counts binary").toArrow().sort_by("doc_id")
    if not len(rows):
        return None
    counts = np.stack([np.frombuffer(x.as_py(), np.float16) for x in rows["counts"]]).astype(np.float32)
    return Votes.fit(counts, rows["label"].to_numpy())


def score_texts(docs: DataFrame, votes: Votes | None) -> DataFrame:
    """The rows of ``docs`` with ``score`` and ``predicted`` in place of text.

    Columns that already have these names are replaced.  Null texts count as
    empty.  Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(None if votes is None else vars(votes))
    made = ("text", "score", "predicted")
    kept = [c for c in docs.columns if c not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None if shared.value is None else Votes(**shared.value)
        for batch in batches:
            scores = [np.zeros(0)]
            for first in range(0, len(batch), 256):
                texts = batch["text"].slice(first, 256)
                scores.append(np.full(len(texts), 0.5) if model is None else
                              model.score(np.stack([term_counts(text.as_py()) for text in texts])))
            score = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(score), pa.array((score >= GOOD).astype(np.int32))],
                                             [*kept, "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in made)
    return docs.select(*kept, "text").mapInArrow(run, f"{fields}, score double, predicted int")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document.

    A quarter of the documents, by a hash of the id, is ``held_out`` from the
    labels that the vote learns from and measures accuracy.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = crc_of_id("doc_id") % 4 == 2
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), fit_votes(docs, labels.where(~held_out)))


ship_by_value(__name__)
