"""Near-duplicate groups by SimHash, found through the anchors of a covering code.

Two 64-bit fingerprints that differ in at most four bits differ in at most one bit of one of three
blocks (21, 21 and 22 bits). The anchors of a block are the 4096 words of the perfect binary Golay
code of length 23: every block value lies within three bits of exactly one anchor. So a fingerprint
is sent to each anchor within 3 + 1 bits of each of its blocks (about five), and two linked
fingerprints meet at the anchor nearest to either. Fingerprints are compared in full per anchor.

Equal fingerprints are merged first. An anchor with many fingerprints is split into tiles that
together still compare every pair, and each tile returns a spanning forest of its links rather
than the links, so groups of any size stay cheap to carry.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.words import lower_words_of

SEED = 42
BLOCKS = [(0, 21), (21, 21), (42, 22)]
MAX_BITS = 4
RADIUS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Fingerprints of one side of a tile: 8192 x 512 comparisons are held at a time.
TILE_ROWS = 8192


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A shingle is its words (A-Z lower-cased) joined by a space; a text with fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    words = lower_words_of(text)
    if not words:
        return 0
    joined, ends, end = b" ".join(words), [], -1
    for size in map(len, words):
        end += size + 1
        ends.append(end)
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1 :] or [end]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``documents`` (text) with the long column ``fingerprint``."""
    return tables.with_computed(documents, lambda texts: ((fingerprint(t, shingle_words),) for t in texts), ["text"], "fingerprint long", keep)


def syndrome(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the generator polynomial; zero for the anchors."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def differences() -> tuple[np.ndarray, np.ndarray]:
    return tables.lasting(("simhash differences", RADIUS), make_differences)


def make_differences() -> tuple[np.ndarray, np.ndarray]:
    """Every 23-bit pattern of at most ``RADIUS`` + 1 bits, grouped by syndrome, with the groups' bounds.

    A value's anchors within that distance are the value with each pattern of its own syndrome flipped.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(RADIUS + 2) for bits in combinations(range(23), n)], np.int64)
    found = syndrome(patterns)
    order = np.argsort(found, kind="stable")
    return patterns[order], np.searchsorted(found[order], np.arange((1 << 11) + 1))


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor near a value: the value's position, the anchor's number, and if it is the nearest one."""
    patterns, bounds = differences()
    group = syndrome(values)
    counts = bounds[group + 1] - bounds[group]
    row = np.repeat(np.arange(len(values)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    flipped = patterns[bounds[group][row] + step]
    return row, (values[row] ^ flipped) >> 11, np.bitwise_count(flipped) <= RADIUS


def at_anchors(distinct: DataFrame) -> DataFrame:
    """A row (anchor, fingerprint, nearest) for each anchor that each fingerprint is sent to."""
    session.ship_library()

    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for number, (start, width) in enumerate(BLOCKS):
                row, anchor, nearest = anchors((prints >> start) & ((1 << width) - 1))
                yield pa.RecordBatch.from_arrays([pa.array((anchor + (number << 12)).astype(np.int32)), pa.array(prints[row]), pa.array(nearest)], ["anchor", "fingerprint", "nearest"])

    return distinct.select("fingerprint").mapInArrow(run, "anchor int, fingerprint long, nearest boolean")


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the components of linked positions: ``label`` holds the smallest position of each component."""
    while len(a):
        one, two = label[a], label[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def forest(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links of ``left`` to ``right`` connect, one fewer than the members of a component."""
    every = np.unique(np.concatenate([left, right]))
    label, at_left, at_right = np.arange(len(every)), np.searchsorted(every, left), np.searchsorted(every, right)
    for start in range(0, len(left), 512):
        a, b = np.nonzero(np.bitwise_count(left[start : start + 512, None] ^ right) <= max_bits)
        join_labels(label, at_left[start + a], at_right[b])
    linked = np.nonzero(label != np.arange(len(every)))[0]
    return every[linked], every[label[linked]]


def links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints that connect exactly those within ``MAX_BITS`` bits, step by step."""
    sent = tables.written(at_anchors(distinct), "anchors")
    # At most 3 x 4096 rows.
    tiles = sent.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    dealt = sent.join(F.broadcast(tiles), "anchor").withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = dealt.where("nearest").select("anchor", "fingerprint", F.lit(True).alias("is_left"), F.col("part").alias("row"), others.alias("col"))
    right = dealt.select("anchor", "fingerprint", F.lit(False).alias("is_left"), others.alias("row"), F.col("part").alias("col"))

    def compare(table: pa.Table) -> pa.Table:
        values, is_left = table.column("fingerprint").to_numpy(), table.column("is_left").to_numpy()
        return pa.table(forest(values[is_left], values[~is_left]), names=["a", "b"])

    return left.union(right).groupBy("anchor", "row", "col").applyInArrow(compare, "a long, b long").distinct()


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Rounds of large and small stars: each node links its neighbours to the smallest one it sees,
    first the larger, then the smaller neighbours. The links end as one star for each component.
    Minima are aggregated in parts, so a hub with any number of links is no hot spot.
    """
    current = tables.written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    for _ in range(max_rounds):
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        after = tables.written(small.where("a <> b").distinct(), "links")
        if after.exceptAll(current).isEmpty() and current.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(after.select("b", "b").distinct())
        current = after
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")


def grouped(documents: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """``keep`` of ``documents`` with ``fingerprint``, ``component`` (its smallest fingerprint) and ``component_id``."""
    marked = tables.written(fingerprints(documents, shingle_words, keep), "fingerprints")
    distinct = tables.written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    found = components(links(distinct))
    within = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = within.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(within.join(named, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``documents`` (doc_id, text) with ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``MAX_BITS`` bits are linked; ``component_id`` is
    the smallest doc_id reachable over links, the document itself included (null when none of them
    has an id). Texts without words share fingerprint zero and are linked like any others. All columns
    are kept by default; one that has the name of a new column is replaced.
    """
    if keep is None:
        carried = F.struct(*(F.col(f"`{name}`") for name in tables.others(documents, "fingerprint", "component_id"))).alias("document")
        return grouped(documents.select(carried, "doc_id", "text"), shingle_words, ["document", "doc_id"]).select("document.*", "fingerprint", "component_id")
    return grouped(documents, shingle_words, keep).select(*keep, "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, and one row if that repeats."""
    rows = tables.written(documents.select(F.struct("*").alias("document"), "doc_id", "text", F.monotonically_increasing_id().alias("row")), "documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row")
    chosen = grouped(rows, shingle_words, ["doc_id", "row"]).groupBy("component").agg(first)
    return rows.join(chosen, "row", "left_semi").select("document.*")
