"""Cuts texts into prefix, middle and suffix for fill-in-the-middle training.

A text may be cut after any of its tokens (a word with the white space before
it).  The places where tokens end are kept as a compressed set of integers in
the manner of Roaring bitmaps: one container for each 65,536 characters, as a
sorted array, a bitmap or a list of runs, whichever is smallest, with the
number of members before each.  The n-th end is found by a search among the
containers and a selection within one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import documents
from termtrends.session import ship_by_value

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentage of texts that are rearranged, and of those the percentage that start with the suffix.
FIM_PERCENT, SPM_PERCENT = 50, 80
SEED = 42


class ArrayContainer:
    """Sorted 16-bit members, two bytes each."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, i: int) -> int:
        return int(self.members[i])


class BitmapContainer:
    """One bit for each of 65,536 places, always 8 KB."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[members] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, i: int) -> int:
        counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        at = int(np.searchsorted(counts, i, side="right"))
        word = int(self.words[at])
        for _ in range(i - (int(counts[at - 1]) if at else 0)):
            word &= word - 1
        return at * 64 + (word & -word).bit_length() - 1


class RunContainer:
    """Runs of consecutive members as first member and length, four bytes each."""

    def __init__(self, members: np.ndarray):
        starts = _run_starts(members)
        self.first = members[starts].astype(np.uint16)
        self.before = starts.astype(np.uint16)

    def select(self, i: int) -> int:
        run = int(np.searchsorted(self.before, i, side="right")) - 1
        return int(self.first[run]) + i - int(self.before[run])


def _run_starts(members: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(members, prepend=-2) != 1)


def _smallest_container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    sizes = {ArrayContainer: 2 * len(members), BitmapContainer: 1 << 13, RunContainer: 4 * len(_run_starts(members))}
    return min(sizes, key=sizes.get)(members)


class RoaringSet:
    """A set of integers, built from its members in rising order."""

    def __init__(self, members: np.ndarray):
        high = members >> 16
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys, self.before, self.size = high[starts], starts, len(members)
        self.containers = [_smallest_container(part & 0xFFFF) for part in np.split(members, starts[1:])] if len(members) else []

    def __len__(self) -> int:
        return self.size

    def select(self, i: int) -> int:
        """The i-th smallest member, counted from 0."""
        at = int(np.searchsorted(self.before, i, side="right")) - 1
        return (int(self.keys[at]) << 16) + self.containers[at].select(i - int(self.before[at]))


def token_ends(text: str) -> RoaringSet:
    """Where the tokens of a text end, in characters.

    A token is a word with the white space before it, or white space at the
    end of the text.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    last = np.ones(len(codes), bool)
    last[:-1] = ~space[:-1] & space[1:]
    return RoaringSet(np.flatnonzero(last) + 1)


def rearrange(docs: DataFrame, seed: int = SEED, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with the middle moved to the end.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, where the output
    is the text itself and the two lengths are null.  ``seed`` and the id
    decide form and cuts, so repeated rows are cut alike.  A null text counts
    as empty; empty texts and those that hold a marker stay plain.  A null id
    counts as an empty one.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    stays = (F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (draw(2) % 100 >= fim_percent)
    drawn = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", draw(0).alias("h1"), draw(1).alias("h2"),
        F.when(stays, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm").alias("form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, h1, h2, form in zip(*(batch[c].to_pylist() for c in ("text", "h1", "h2", "form"))):
                ends = token_ends(text)
                n = len(ends)
                if form == "plain":
                    rows.append((n, None, None, text))
                    continue
                first, second = (ends.select(cut - 1) if cut else 0 for cut in sorted((h1 % (n + 1), h2 % (n + 1))))
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                start = [PREFIX, prefix, SUFFIX, suffix] if form == "psm" else [SUFFIX, suffix, PREFIX, prefix]
                rows.append((n, first, second - first, "".join([*start, MIDDLE, middle])))
            if rows:
                n, first, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), batch["form"], pa.array(first, pa.int64()),
                                                  pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return drawn.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` turned into ``output``."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the result and of the text restored from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rearrange(documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


ship_by_value(__name__)
