"""Token-id files with Elias-Fano coded document boundaries.

A token file is a table of blocks.  Each block concatenates the ids of some
documents, in ascending order of their ids, as little-endian integers of the
fewest bytes that hold the vocabulary.  Where each document ends is kept as an
Elias-Fano sequence: the low bits of every end side by side, and the high bits
as gaps in a bit string, about two bits plus the low bits for each document.
A small select directory finds the n-th end without a table of offsets.
Blocks live in Parquet files, so any store that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrends.llm.tables import documents, kept_in_worker
from termtrends.session import fresh_dir, ship_by_value

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1_000_000
KNOWN_WORDS = 700_000
CLAUSE_END = re.compile(rb"(?<=[a-z])([.,])(?=\s|\Z)")
BLOCKS = ("part int, part_start long, doc_ids array<long>, n_ids long, width int, ids binary, "
          "low_bits int, low binary, high binary, directory binary")


class EliasFano:
    """A rising sequence of integers in near-minimal space, with random access."""

    STEP = 64

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, directory: bytes):
        self.n, self.low_bits, self.low, self.high, self.directory = n, low_bits, low, high, directory

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(np.log2(max(1, int(values[-1]) // n)))) if n else 0
        high = np.zeros((int(values[-1]) >> low_bits) + n + 1 if n else 1, np.uint8)
        ones = (values >> low_bits) + np.arange(n)
        high[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::cls.STEP].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th value, reading only its low bits and a short run of high bits."""
        start = int(np.frombuffer(self.directory, "<u4", 1, i // self.STEP * 4)[0])
        rest, at = i % self.STEP, start // 8
        byte = self.high[at] >> start % 8 << start % 8
        while byte.bit_count() <= rest:
            rest -= byte.bit_count()
            at += 1
            byte = self.high[at]
        for _ in range(rest):
            byte &= byte - 1
        one = at * 8 + (byte & -byte).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (one - i << self.low_bits) | (window >> first % 8 & (1 << self.low_bits) - 1)

    def decode(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.n]
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.n * self.low_bits]
        low = low.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.n) << self.low_bits) | low


class TextEncoder:
    """Ids of texts under a vocabulary of the tokenizers library, as packed integers.

    The vocabulary never joins characters across white space, ignores case and
    keeps letters apart from punctuation.  So each distinct word goes through
    the library once, in lower case and without the mark that ends a clause,
    and is then looked up.
    """

    def __init__(self, path: str):
        # Spark's tasks already keep all cores busy.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > KNOWN_WORDS:
            self.words = {}
        split = [CLAUSE_END.sub(rb" \1", text.encode().lower()).split() for text in texts]
        new = list(set().union(*split).difference(self.words)) if split else []
        for start in range(0, len(new), 50_000):
            some = new[start:start + 50_000]
            found = self.tokenizer.encode_batch_fast([word.decode() for word in some], add_special_tokens=False)
            self.words.update((word, np.array(x.ids, self.dtype).tobytes()) for word, x in zip(some, found))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encodes every whole text of ``docs`` (doc_id, text) and writes the token file ``path``.

    ``end_id`` follows each document.  A null text counts as empty and has
    only the end id.  Rows without an id come first; rows with the same id
    stay side by side.  An empty table gives a file without blocks, and a very
    long text is never cut: its block is as large as it needs to be.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"text encoder {name}", lambda: TextEncoder(SparkFiles.get(name)))
        end = np.array([end_id], encoder.dtype).tobytes()
        part, written = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(x) for x in ids]) // encoder.dtype.itemsize)
            row = [part, written, doc_ids, size, encoder.dtype.itemsize, b"".join(ids), ends.low_bits, ends.low, ends.high, ends.directory]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              [field.split()[0] for field in BLOCKS.split(", ")])

        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                for doc_id, found in zip(some["doc_id"].to_pylist(), encoder.encode([t or "" for t in some["text"].to_pylist()])):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    size += len(ids[-1]) // encoder.dtype.itemsize
                    if size >= BLOCK_IDS:
                        yield block()
                        written += size
                        doc_ids, ids, size = [], [], 0
        if ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file with ``start``, the number of ids before each.

    One row per written part is summed up in order; a file has as many parts
    as its writer had tasks.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start"))


def document_ids(block: dict, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Id, global start and token ids of every document of a block, or of the ``wanted`` ones.

    Where a document lies is selected from the boundaries, which stay as they are stored.
    """
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    ends = EliasFano(len(block["doc_ids"]), block["low_bits"], block["low"], block["high"], block["directory"])
    last, start = -1, 0
    for i, doc_id in enumerate(block["doc_ids"]):
        if wanted is None or doc_id in wanted:
            start = start if last == i - 1 else ends.select(i - 1)
            last, end = i, ends.select(i)
            yield doc_id, block["start"] + start, ids[start:end]
            start = end


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id, start and token ids of the documents of a token file that are named in ``doc_ids``.

    Only blocks that hold one of them are opened.  Unknown ids have no row,
    repeated ones in the file one each.
    """
    wanted = set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = [(doc_id, start, ids.tolist()) for doc_id, start, ids in document_ids(batch.slice(i, 1).to_pylist()[0], wanted)]
                columns = zip(*rows) if rows else [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, [pa.int64(), pa.int64(), pa.list_(pa.int64())])],
                                                 ["doc_id", "start", "ids"])

    holds_some = F.arrays_overlap("doc_ids", F.lit([*wanted]).cast("array<long>"))
    return read_token_file(spark, path).where(holds_some).mapInArrow(run, "doc_id long, start long, ids array<long>")


def summarise_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Start, length and checksum of every document, read from a token file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in document_ids(batch.slice(i, 1).to_pylist()[0])]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_file(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a new token file and reads it back.

    The vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    path = fresh_dir(spark, "token-file")
    write_token_file(documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return summarise_token_file(spark, path)


ship_by_value(__name__)
