"""Byte-level BPE encoding and decoding with DuckDB recursive queries.

Each partition encodes the distinct words of its texts in one recursive query:
the neighbouring tokens of every word join the merge table, and each word contracts
its leftmost pair of lowest rank until none of its pairs merges.  Documents are
then put together from their words.  Decoding joins the ids of a document with
the vocabulary and puts their bytes together by an ordered aggregation; it
needs nothing but the ids.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import documents, kept_in_worker
from termtrends.session import ship_by_value

# How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Beyond this many, a worker forgets the words that its next texts don't use, which bounds its memory.
KNOWN_WORDS = 600_000
# Words that one query encodes.
QUERY_WORDS = 50_000
# Words longer than this contract all places of their lowest pair in one step.
LONG_WORD = 256

# `best` packs the rank and place of the pair that a word contracts next.
# A word without such a pair is done.
ENCODE = """
with recursive step as (
  select w, t, false as done from start
  union all
  select w, case when best is null then t else t[:best % 1048576 - 1] || [(best // 1048576)::integer] || t[best % 1048576 + 2:] end, best is null
  from step left join (select w, min(merged::bigint * 1048576 + p) as best
                       from (select w, generate_subscripts(t, 1) as p, unnest(t) as a, unnest(t[2:]) as b from step where not done)
                       join merges using (a, b) group by w) using (w)
  where not done)
select w, t as ids from step where done
"""

# In a run of overlapping lowest pairs (aaaa) every other one is contracted.
ENCODE_LONG = """
with recursive step as (
  select w, p, t, merged, min(merged) over (partition by w) as best
  from (select w, p, t, merged from (select w, p, t, lead(t) over (partition by w order by p) as next
                                    from (select w, generate_subscripts(t, 1) as p, unnest(t) as t from start))
        left join merges on a = t and b = next)
  union all
  select w, p, t, merged, min(merged) over (partition by w) as best
  from (select w, p, t, merged
        from (select w, p, t, lead(t) over (partition by w order by p) as next
              from (select w, p, case when hit then merged else t end as t
                    from (select *, lag(hit, 1, false) over (partition by w order by p) as gone
                          from (select *, is_best and (place - max(case when is_best then 0 else place end)
                                                       over (partition by w order by p)) % 2 = 1 as hit
                                from (select *, coalesce(merged = best, false) as is_best,
                                             row_number() over (partition by w order by p) as place
                                      from step where best is not null)))
                    where not gone))
        left join merges on a = t and b = next))
select w, list(t order by p) as ids from step where best is null group by w
"""

DECODE = """
select doc, string_agg(hexed, '' order by place) as hexed from tokens join vocabulary using (id) group by doc
"""

# Where a text can be cut, and texts in which not every space is such a place.
CUT = regex.compile(r"(?= \S)(?V1)")
UNEVEN = re.compile(r" (?:\s|\Z)|\0")


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _connect(**tables: dict) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
    for name, columns in tables.items():
        _fill(db, name, **columns)
    return db


def _fill(db: duckdb.DuckDBPyConnection, name: str, **columns) -> None:
    db.register("rows", pa.table(columns))
    db.execute(f"create or replace table {name} as select * from rows")
    db.unregister("rows")


class WordEncoder:
    """Encodes words by SQL; keeps those that it has seen, up to ``known_words``.

    ``known`` maps a word to its ids as packed 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], known_words: int = KNOWN_WORDS):
        self.ranks, self.known_words = ranks, known_words
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        pairs = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                          for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks], np.int32)
        self.db = _connect(merges={"a": pairs[:, 0], "b": pairs[:, 1], "merged": pairs[:, 2]})
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)

    def learn(self, words: Iterable[str]) -> None:
        """Encodes the new words among ``words``; those that are one token need no merging."""
        short, long = [], []
        for word in set(words).difference(self.known):
            data = word.encode()
            if data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
            else:
                (short if len(data) <= LONG_WORD else long).append((word, data))
        for some, query in ((short, ENCODE), (long, ENCODE_LONG)):
            for start in range(0, len(some), QUERY_WORDS):
                self._encode(some[start:start + QUERY_WORDS], query)

    def _encode(self, some: list[tuple[str, bytes]], query: str) -> None:
        ends = np.cumsum([0, *(len(data) for _, data in some)], dtype=np.int32)
        letters = self.byte_ids[np.frombuffer(b"".join(data for _, data in some), np.uint8)]
        _fill(self.db, "start", w=np.arange(len(some), dtype=np.int32), t=pa.ListArray.from_arrays(ends, letters))
        found = self.db.sql(query).to_arrow_table().combine_chunks()
        ids = found["ids"].combine_chunks()
        packed, ends = ids.flatten().to_numpy().astype("<i4").tobytes(), (np.cumsum(ids.value_lengths().to_numpy()) * 4).tolist()
        self.known.update((some[w][0], packed[start:end]) for w, start, end in zip(found["w"].to_pylist(), [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text.

        A text is cut before each space that a word follows, where no token
        can cross, so that repeated pieces are split and encoded only once.
        A piece that is a known word or plain letters needs no splitting.
        """
        cut = [CUT.split(text) if UNEVEN.search(text) else text.replace(" ", "\0 ").split("\0") for text in texts]
        pieces = set().union(*cut)
        if len(self.known) > self.known_words:
            self.known = {word: self.known[word] for word in pieces.intersection(self.known)}
        new = {piece: [piece] if piece.isascii() and piece.removeprefix(" ").isalpha() else self.split.findall(piece)
               for piece in pieces.difference(self.known)}
        self.learn(itertools.chain.from_iterable(new.values()))
        ids = dict(zip(pieces, map(self.known.get, pieces)))
        ids.update((piece, b"".join(map(self.known.__getitem__, words))) for piece, words in new.items() if len(words) != 1)
        return [b"".join(map(ids.__getitem__, found)) for found in cut]


class Decoder:
    """Turns token ids back into bytes by SQL."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = _connect(vocabulary={"id": np.array(list(ranks.values()), np.int32), "hexed": [token.hex() for token in ranks]})

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of every list; an id outside the vocabulary is an error."""
        doc, flat = np.repeat(np.arange(len(ids), dtype=np.int32), ids.value_lengths()), ids.flatten()
        _fill(self.db, "tokens", doc=doc, place=np.arange(len(flat), dtype=np.int32), id=flat)
        if self.db.execute("select count(*) from tokens anti join vocabulary using (id)").fetchone()[0]:
            raise ValueError("a token id is not in the vocabulary")
        texts = [b""] * len(ids)
        for i, hexed in self.db.execute(DECODE).fetchall():
            texts[i] = bytes.fromhex(hexed)
        return texts


def _read_ranks_file(name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(name), "rb") as lines:
        return read_ranks(lines)


def _in_parts(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of rows whose sizes add up to about ``most``."""
    start, size = 0, 0
    for end, n in enumerate(sizes, 1):
        size += n
        if size >= most or end == len(sizes):
            yield start, end
            start, size = end, 0


def encode_texts(docs: DataFrame, rank_file: str, batch_chars: int = 2_000_000) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text of ``docs`` (doc_id, text).

    A null text counts as empty and has no token; repeated rows are encoded
    alike.  ``rank_file`` is shipped to the tasks.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"word encoder {name}", lambda: WordEncoder(_read_ranks_file(name)))
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for start, end in _in_parts([*map(len, texts)], batch_chars):
                ids = encoder.encode(texts[start:end])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, end - start), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, rank_file: str, batch_ids: int = 250_000) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for.

    Null ids count as none.  An id that the vocabulary lacks stops the job.
    """
    tokens.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = kept_in_worker(f"decoder {name}", lambda: Decoder(_read_ranks_file(name)))
        for batch in batches:
            for start, end in _in_parts(batch["ids"].value_lengths().to_pylist(), batch_ids):
                part = batch.slice(start, end - start)
                yield part.append_column("decoded", pa.array(decoder.decode(part["ids"]), pa.binary()))

    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return tokens.select("doc_id", ids).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def rank_file_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded, with the number of its tokens and digests of both results."""
    return decode_ids(encode_texts(documents(spark, tables_dir), rank_file_path()), rank_file_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


ship_by_value(__name__)
