"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its runs of five words, weighted by how often
they occur.  Hashed darts fall on the plane of elements and ranks; those that
land inside an element's weight count, and every signature coordinate keeps
its earliest dart.  Two documents agree on a coordinate with a probability of
their weighted Jaccard similarity, and a document throws only as many darts as
the signature needs, however many elements it has.  A document that repeats
runs gets a second signature with all weights at one, so it also meets those
that hold the same runs in other numbers.

Documents that share a band of coordinates are compared exactly.  Equal texts
are one node from the start.  The members of a large bucket are first compared
with two leaders, which joins most groups of copies.  Members that are still
outside the bucket's largest class are then compared with all others, in
blocks that each return only the links that join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import documents, mix64
from termtrends.operators.components import connected_components
from termtrends.session import ship_by_value, written

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS
# Texts have to agree on this many coordinates to be compared: five standard deviations below ``SIMILARITY``.
ENOUGH = COORDINATES * (SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5)
# Buckets of up to this many different texts compare every pair.
SMALL_BUCKET = 24
# Members of a larger bucket are compared in blocks of about this many texts a side.
BLOCK = 500

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SEED = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64) * _SEED)
_PLACES = mix64(np.arange(1, WORDS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words of a text, rising, and their counts.

    Case and ASCII punctuation do not matter.  A text of one to four words is
    one run; a text without a word has none.
    """
    data = np.frombuffer(b" " + b" ".join((text or "").lower().encode().translate(None, PUNCTUATION).split()) + b" ", np.uint8)
    blanks = np.flatnonzero(data == 32)
    if len(data) <= 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # A word's hash sums a random number per byte times a power of an odd base for its place.
    place = np.arange(len(data)) - np.repeat(blanks, np.diff(np.append(blanks, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x5851F42D4C957F2D, np.uint64))
    words = mix64(np.add.reduceat((_BYTES[data] * powers[place])[:-1], blanks[:-1]))
    n = max(1, len(words) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        runs += words[k:k + n] * _PLACES[k]
    return np.unique(mix64(runs), return_counts=True)


class Darts:
    """Signatures of weighted sets.

    Ranks are split into cells that double in width.  How many darts hit an
    element's unit of weight within a cell is a Poisson number drawn from a
    hash of both, so every set that holds the unit sees the same darts.
    """

    def __init__(self, coordinates: int = COORDINATES):
        self.coordinates = coordinates
        self.edges = [0.0, *(2.0 ** k for k in range(-10, 12))]
        self.counts = []
        for low, high in zip(self.edges, self.edges[1:]):
            mean = coordinates * (high - low)
            logs = np.arange(int(mean + 12 * mean ** 0.5 + 20))
            chance = np.exp(logs * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(logs[1:]))]))
            self.counts.append(np.cumsum(chance))

    def signature(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The earliest dart of every coordinate; weights are whole numbers."""
        units = elements
        if (weights > 1).any():
            nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            units = np.repeat(elements, weights) + nth.astype(np.uint64) * _SEED
        found = np.zeros(self.coordinates, np.uint64)
        missing = np.ones(self.coordinates, bool)
        for cell, counts in enumerate(self.counts):
            seeds = mix64(units ^ mix64(np.full(1, cell + 1, np.uint64)))
            n = np.searchsorted(counts, (seeds >> np.uint64(11)) * 2.0 ** -53)
            hit = n > 0
            n, seeds = n[hit], seeds[hit]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            darts = mix64(np.repeat(seeds, n) + (nth + 1).astype(np.uint64) * _SEED)
            at = (darts % np.uint64(self.coordinates)).astype(np.int64)
            open_ = missing[at]
            darts, at = darts[open_], at[open_]
            # Within a cell, a dart's rank is a second hash of it; the earliest is written last.
            last = np.argsort(mix64(darts ^ _SEED))[::-1]
            found[at[last]] = darts[last]
            missing[at] = False
            if not missing.any():
                break
        return found


def signatures(texts: DataFrame) -> DataFrame:
    """``node``, ``bands`` (one hash for each) and ``sketch`` (a byte for each coordinate); no row for texts without a word.

    Both hold the signature of the distinct runs, then the weighted one, which
    is the same for a text without repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        darts = Darts()
        for batch in batches:
            nodes, bands, sketches = [], [], []
            for node, text in zip(batch["node"].to_pylist(), batch["text"]):
                elements, weights = shingles(text.as_py())
                if len(elements):
                    plain = darts.signature(elements, np.ones_like(weights))
                    both = np.stack([plain, darts.signature(elements, weights) if (weights > 1).any() else plain])
                    nodes.append(node)
                    sketches.append((both >> np.uint64(56)).astype(np.uint8).tobytes())
                    hashed = (both.reshape(2, BANDS, ROWS) * _BYTES[:ROWS]).sum(axis=2, dtype=np.uint64)
                    bands.append(mix64(hashed + np.arange(BANDS, dtype=np.uint64)).ravel())
            flat = pa.array(np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * 2 * BANDS, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), lists, pa.array(sketches, pa.binary())], ["node", "bands", "sketch"])

    return texts.select("node", "text").mapInArrow(run, "node binary, bands array<long>, sketch binary")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the Jaccard similarities of two shingle sets, plain and weighted by count."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return max(len(i) / max(1, len(a[0]) + len(b[0]) - len(i)), both / max(1, a[1].sum() + b[1].sum() - both))


def _agreed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """On how many coordinates sketches agree, by the signature that is more alike."""
    return (a == b).reshape(-1, 2, COORDINATES).sum(axis=2).max(axis=1)


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are at least ``SIMILARITY`` alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = None, None
        for batch in batches:
            sketches = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, 2 * COORDINATES) for c in ("sketch_a", "sketch_b")]
            keep = _agreed(*sketches) >= ENOUGH
            for i in np.flatnonzero(keep):
                if batch["a"][i].as_py() != known:
                    known, value = batch["a"][i].as_py(), shingles(batch["text_a"][i].as_py())
                keep[i] = similarity(value, shingles(batch["text_b"][i].as_py())) >= SIMILARITY
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", "text_a", "text_b", "sketch_a", "sketch_b").mapInArrow(run, "a binary, b binary"))


def band_members(signed: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` for every band that texts share, with the bucket's size ``n`` and the places of its leaders."""
    members = signed.select("node", F.explode(F.array_distinct("bands")).alias("bucket"))
    place = F.xxhash64("node")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last")).where("n > 1")
    return members.join(sizes, "bucket")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes to compare first, from ``band_members``.

    Small buckets pair all their members.  In a larger one every member is
    paired with two leaders, the same nodes in all buckets that hold them.
    """
    small, large = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
    pairs = small.alias("x").join(small.alias("y"), "bucket").where("x.node < y.node").select("x.node", "y.node")
    leaders = large.where(F.xxhash64("node").isin(F.col("first"), F.col("last"))).select("bucket", F.col("node").alias("leader"))
    return pairs.union(leaders.join(large, "bucket").where("leader != node").select("leader", "node")).toDF("a", "b").distinct()


def links_of_block(rows: pa.Table) -> pa.Table:
    """Links (a, b) that join classes, between the ``seeking`` rows of a block and its others.

    The most similar pairs come first, and pairs whose classes are joined by
    then are skipped.  A pair that meets in several buckets is compared in the
    first of them.
    """
    rows = rows.combine_chunks()
    nodes, texts, bucket = rows["node"].to_pylist(), rows["text"], rows["bucket"][0].as_py()
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(nodes), -1)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    names: dict[bytes, int] = {}
    classes = np.array([names.setdefault(name, len(names)) for name in rows["class"].to_pylist()])
    seeking, outside = (rows[c].to_numpy() for c in ("seeking", "outside"))
    others, order = np.flatnonzero(~seeking), np.argsort(np.argsort(np.array(nodes, object)))
    found = []
    for i in np.flatnonzero(seeking):
        # Two members outside the largest class both seek; the smaller node compares them.
        with_ = others[(classes[others] != classes[i]) & (~outside[others] | (order[others] > order[i]))]
        agreed = _agreed(sketches[with_], sketches[i])
        with_, agreed = with_[agreed >= ENOUGH], agreed[agreed >= ENOUGH]
        shared = bands[with_] == bands[i]
        here = bands[i][shared.argmax(axis=1)] == bucket
        found.append(np.stack([agreed[here], np.full(here.sum(), i), with_[here]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    links = []
    for _, i, j in pairs[:, np.argsort(-pairs[0], kind="stable")].T:
        if classes[i] != classes[j]:
            for k in (i, j):
                if k not in known:
                    known[k] = shingles(texts[int(k)].as_py())
            if similarity(known[i], known[j]) >= SIMILARITY:
                links.append((nodes[i], nodes[j]))
                classes[classes == classes[j]] = classes[i]
    return pa.table([pa.array([link[side] for link in links], pa.binary()) for side in (0, 1)], ["a", "b"])


def remaining_links(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between members of large buckets that ``classes`` (node, component) has not joined.

    In a bucket of several classes, everything outside the largest one is
    compared with all members.  Both sides are dealt into blocks, and every
    pair of blocks is a group of its own.
    """
    large = members.where(F.col("n") > SMALL_BUCKET).join(classes, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("class"))
    split = (large.groupBy("bucket", "class").agg(F.count("*").alias("size"))
             .groupBy("bucket").agg(F.sum("size").alias("n"), F.max(F.struct("size", "class")).alias("largest")).where("n > largest.size"))
    rows = large.join(split, "bucket").withColumn("outside", F.col("class") != F.col("largest.class"))
    blocks, seeking_blocks = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("largest.size")) / BLOCK)
    block = lambda of: F.pmod(F.xxhash64("node"), of)
    each = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), of - 1))
    seeking = rows.where("outside").select("bucket", "node", "class", "outside", F.lit(True).alias("seeking"),
                                           block(seeking_blocks).alias("i"), each(blocks).alias("j"))
    others = rows.select("bucket", "node", "class", "outside", F.lit(False).alias("seeking"),
                         each(seeking_blocks).alias("i"), block(blocks).alias("j"))
    return seeking.union(others).join(texts, "node").groupBy("bucket", "i", "j").applyInArrow(links_of_block, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a digest of the text), ``class_id`` and ``keep`` for every row of ``docs``.

    Documents belong to one class when a chain of texts, each at least
    ``SIMILARITY`` like the next, joins them.  ``class_id`` is the smallest
    doc_id of the class and ``keep`` marks that document.  Texts without a
    word, null ones too, form no class with others: each is kept, with its own
    id as class.
    """
    named = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("node"))
    ids = written(named.select("doc_id", "node"), "duplicate-ids")
    firsts = ids.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # One row for each distinct text; without an id, rows of one text are alike.
    signed = written(signatures(named.join(firsts, (named["node"] == firsts["node"]) & named["doc_id"].eqNullSafe(firsts["doc_id"]), "left_semi"))
                     .dropDuplicates(["node"]), "duplicate-signatures")
    members = written(band_members(signed), "duplicate-members")
    pairs = written(candidate_pairs(members), "duplicate-pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("node").join(firsts, "node").join(signed, "node") \
        .withColumnsRenamed({"node": "wanted", "doc_id": "wanted_id"})
    texts = written(named.join(wanted, (F.col("node") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")))
                    .select("node", "text", "sketch", "bands").dropDuplicates(["node"]), "duplicate-texts")
    links = written(similar_pairs(pairs, texts), "duplicate-links")
    classes = written(connected_components(links), "duplicate-classes")
    more = written(remaining_links(members, classes, texts), "duplicate-links")
    if not more.isEmpty():
        classes = written(connected_components(classes.union(more)), "duplicate-classes")
    classes = classes.withColumnRenamed("component", "joined")

    joined = ids.join(classes, "node", "left").withColumn("class", F.coalesce("joined", "node"))
    best = firsts.join(classes, "node", "left").groupBy(F.coalesce("joined", "node").alias("class")).agg(F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("best"))
    empty = F.col("node") == F.unhex(F.md5(F.lit("").cast("binary")))
    return joined.join(best, "class").select(
        "doc_id", "node", F.when(empty, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("class_id"),
        (empty | (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("node") == F.col("best.node")))).alias("keep"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document, and whether it is the one to keep."""
    return near_duplicate_classes(documents(spark, tables_dir)).select("doc_id", "class_id", "keep")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, in the columns of ``docs``."""
    kept = near_duplicate_classes(docs).where("keep").select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node")).distinct()
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("node"))
    return named.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("node") == F.col("kept_node")), "left_semi") \
        .dropDuplicates(["doc_id", "node"]).select("row.*")


ship_by_value(__name__)
