"""Language identification with hyperdimensional letter vectors.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first two are permuted by two steps and one step,
and all three multiplied.  A text is the bundle (sum) of its three-letter
vectors, a language the bundle of its texts, and a text gets the language with
the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import crc_of_id, documents
from termtrends.session import ship_by_value

DIMENSIONS = 1024
# Texts are bundled in pieces of at most this many characters.
PIECE = 500_000
UNKNOWN = "und"


def numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``values``, all below ``size``, in ascending order, and the place of each value among them.

    Looking values up in a table spares sorting them; only where the table
    would be larger than the sorted copies are they sorted.
    """
    if size > 2 * len(values):
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    places = np.zeros(size, np.int64)
    places[distinct] = np.arange(len(distinct))
    return distinct, places[values]


class LetterVectors:
    """Bundles texts; letter vectors follow from the code point alone, so all tasks agree."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool)
        self.letters: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8) * 2 - 1
        return self.letters[code]

    def bundle(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A vector per text, and whether it has a letter.

        Letters are lower-cased, and whatever stands between words counts as
        one blank.  Long texts are cut into pieces whose vectors add up.
        """
        pieces = [(i, text[at:at + PIECE + 2]) for i, text in enumerate(texts) for at in range(0, max(1, len(text) - 2), PIECE)]
        vectors, lettered = np.zeros((len(texts), self.dimensions), np.float32), np.zeros(len(texts), bool)
        start, size = 0, 0
        for end, (_, piece) in enumerate(pieces, 1):
            size += len(piece)
            if size >= PIECE or end == len(pieces):
                owners, some = zip(*pieces[start:end])
                self._add(vectors, lettered, np.array(owners), some)
                start, size = end, 0
        return vectors, lettered

    def _add(self, vectors: np.ndarray, lettered: np.ndarray, owners: np.ndarray, pieces: tuple[str, ...]) -> None:
        codes = np.frombuffer("".join(f" {piece} " for piece in pieces).lower().encode("utf-32-le"), "<u4")
        # Lower-casing can lengthen a text, so each piece is measured after it.
        owner = np.repeat(owners, [len(piece.lower()) + 2 for piece in pieces])
        codes = np.where(self.is_letter[codes], codes, 32)
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
        codes, owner = codes[keep], owner[keep]
        lettered[owner[codes != 32]] = True
        alphabet, found = numbered(codes, int(codes.max()) + 1)
        n = len(alphabet)
        whole = owner[2:] == owner[:-2]
        # Numbering pairs first keeps the table of three letters in a row small for large alphabets too.
        pairs, pair = numbered(found[:-1] * n + found[1:], n * n)
        used, gram = numbered((pair[:-1] * n + found[2:])[whole], len(pairs) * n)
        bound = [np.roll(letters, 2 - k, axis=1) for k, letters in enumerate([np.stack([self.letter(int(c)) for c in alphabet])] * 3)]
        rows, row = numbered(owner[2:][whole], len(lettered))
        counts = np.bincount(row * len(used) + gram, minlength=len(rows) * len(used)) if len(rows) * len(used) <= 20_000_000 else None
        for first in range(0, len(used), 4096):
            some = used[first:first + 4096]
            start = pairs[some // n]
            table = (bound[0][start // n] * bound[1][start % n] * bound[2][some % n]).astype(np.float32)
            if counts is not None:
                block = counts.reshape(len(rows), -1)[:, first:first + 4096]
            else:
                inside = (gram >= first) & (gram < first + 4096)
                block = np.bincount(row[inside] * len(some) + gram[inside] - first, minlength=len(rows) * len(some)).reshape(len(rows), -1)
            vectors[rows] += block.astype(np.float32) @ table


def language_prototypes(docs: DataFrame) -> DataFrame:
    """``lang`` and ``prototype``, the mean direction of its texts, from columns text and lang.

    Each task adds up its own texts first, so what is shuffled is one vector
    per task and language, however large a language is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = LetterVectors(), {}
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500).to_pydict()
                vectors, lettered = letters.bundle(some["text"])
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for lang in set(some["lang"]):
                    chosen = np.array([x == lang for x in some["lang"]]) & lettered
                    if chosen.any():
                        sums[lang] = sums.get(lang, 0) + vectors[chosen].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         ["lang", "part"])

    parts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(run, "lang string, part array<double>")
    added = parts.select("lang", F.posexplode("part").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    return added.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "x"))), lambda s: s["x"]).alias("prototype"))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score``, the cosine, at least 0, in place of text.

    Columns that already have these names are replaced.  Texts that are null
    or have no letter get ``und`` and score 0, as do all texts when nothing was
    learned.  Of equally near languages the first by name is taken.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    made = ("text", "lang_pred", "score")
    kept = [c for c in docs.columns if c not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = LetterVectors()
        for batch in batches:
            found, scores = [], []
            for first in range(0, len(batch), 500):
                vectors, lettered = letters.bundle([text or "" for text in batch["text"].slice(first, 500).to_pylist()])
                if names:
                    cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                    best = cosines.argmax(axis=1)
                    found += [names[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
                    scores.append(np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0))
                else:
                    found += [UNKNOWN] * len(vectors)
                    scores.append(np.zeros(len(vectors)))
            score = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(found, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in made)
    return docs.select(*kept, "text").mapInArrow(run, f"{fields}, lang_pred string, score double")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    Prototypes are learned from four fifths of the documents, by a hash of the
    id; the last fifth is marked ``held_out`` and measures accuracy.  The
    driver receives one vector per language.
    """
    docs = documents(spark, tables_dir)
    held_out = crc_of_id("doc_id") % 5 == 0
    learned = {row["lang"]: np.array(row["prototype"]) for row in language_prototypes(docs.where(~held_out)).collect()}
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), learned)


ship_by_value(__name__)
