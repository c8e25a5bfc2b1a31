"""Near-duplicates by SimHash fingerprints, joined with a binary trie.

A fingerprint's bits are a path in a binary trie. Two subtrees are compared by going down both at once and
adding up the bits in which their paths differ; a pair of subtrees is dropped as soon as that exceeds the
allowed number of bits. Two fingerprints within 3 bits agree in at least one of their four 16-bit quarters,
so there are four tries, each with another quarter on top, and each allows no difference in its top.

Subtrees are joined where Spark has gathered them. Wherever one holds too many fingerprints for a task, it
is first taken apart into pairs of smaller subtrees, by the same rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitlane.llm.components import connected_components
from pitlane.llm.tables import documents, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one task joins at most.
SUBTREE_ROWS = 50_000
#: Pairs of subtrees that are compared at a time.
FRONTIER = 1 << 20
_BLOCK = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; 0 if there are no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = len(bits) // 255 * 255  # sums of 255 bits fit in a byte
        ones += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[full:].sum(axis=0, dtype=np.int64)
    return int(((ones * 2 > n).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum())


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed integer) of every row."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    narrow = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(mark, "doc_id bigint, bits bigint")


class _Groups:
    """Which fingerprints are linked so far; each points to the first of its group."""

    def __init__(self, n: int):
        self.first = np.arange(n)
        self.breaks = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.first[a], self.first[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.first, np.maximum(x, y), np.minimum(x, y))
            while (self.first != (up := self.first[self.first])).any():
                self.first = up
        self.breaks = np.concatenate([[0], np.cumsum(self.first[1:] != self.first[:-1])])

    def joined(self, a0, a1, b0, b1) -> np.ndarray:
        """Pairs of subtrees whose fingerprints are all in one group already."""
        whole = (self.breaks[a0] == self.breaks[a1 - 1]) & (self.breaks[b0] == self.breaks[b1 - 1])
        return whole & (self.first[a0] == self.first[b0])


def trie_links(values: np.ndarray, split: int, top: int, differing: int, max_bits: int) -> np.ndarray:
    """For sorted distinct fingerprints, the position of the first one each is linked to, directly or not.

    ``split`` = 0: all values are compared with one another, if their ``top`` leading bits are equal.
    Otherwise the values before ``split`` are compared with the rest; their ``top`` leading bits differ in
    ``differing`` places.
    """
    n, groups = len(values), _Groups(len(values))
    zeros: dict[int, np.ndarray] = {}

    def middle(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        """Where the second child of each subtree begins."""
        if bit not in zeros:
            zeros[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        return lo + zeros[bit][hi] - zeros[bit][lo]

    if split:
        one = np.array([0])
        work = [(63 - top, False, (one, one + split, one + split, one + n, one + differing))]
    else:
        heads = values >> np.uint64(64 - top) if top else np.zeros(n, np.uint64)
        lo = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
        work = [(63 - top, True, (lo, np.concatenate([lo[1:], [n]])))]
    while work:
        bit, same, nodes = work.pop()
        if len(nodes[0]) > FRONTIER:
            half = len(nodes[0]) // 2
            work += [(bit, same, tuple(x[half:] for x in nodes)), (bit, same, tuple(x[:half] for x in nodes))]
            continue
        if same:
            lo, hi = nodes
            keep = hi - lo > 1
            lo, hi = lo[keep], hi[keep]
            if bit < 0 or not len(lo):
                continue
            mid = middle(lo, hi, bit)
            both = (mid > lo) & (mid < hi)
            if max_bits and both.any():
                work.append((bit - 1, False, (lo[both], mid[both], mid[both], hi[both], np.ones(both.sum(), np.int64))))
            work.append((bit - 1, True, (np.concatenate([lo, mid]), np.concatenate([mid, hi]))))
            continue
        a0, a1, b0, b1, bits = nodes
        keep = (a1 > a0) & (b1 > b0) & (bits <= max_bits)
        a0, a1, b0, b1, bits = (x[keep] for x in (a0, a1, b0, b1, bits))
        keep = ~groups.joined(a0, a1, b0, b1)
        a0, a1, b0, b1, bits = (x[keep] for x in (a0, a1, b0, b1, bits))
        # where one path is left on either side, the rest of it is compared at once
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            near = np.bitwise_count(values[a0[single]] ^ values[b0[single]]) <= max_bits
            groups.link(a0[single][near], b0[single][near])
            a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if bit < 0 or not len(a0):
            continue
        am, bm = middle(a0, a1, bit), middle(b0, b1, bit)
        work.append((bit - 1, False, tuple(map(np.concatenate, (
            (a0, am, a0, am), (am, a1, am, a1), (bm, b0, b0, bm), (b1, bm, bm, b1), (bits + 1, bits + 1, bits, bits)
        )))))
    return groups.first


def _subtree_pairs(distinct: DataFrame, max_bits: int, subtree_rows: int) -> Iterator[tuple[int, DataFrame]]:
    """Fingerprints gathered by pairs of subtrees (``trie``, ``low``, ``high``) small enough for a task, by depth."""
    quarters = max_bits + 1
    exact = 64 // quarters
    turned = [
        F.col("bits") if not i else F.shiftleft("bits", exact * i).bitwiseOR(F.shiftrightunsigned("bits", 64 - exact * i))
        for i in range(quarters)
    ]
    tries = distinct.select(
        "doc_id", F.posexplode(F.array(*turned)).alias("trie", "turned")
    )
    depth = min(exact, max(0, math.ceil(math.log2(max(1, distinct.count()) * 4 / subtree_rows))))

    def head(depth: int):
        return F.shiftrightunsigned("turned", 64 - depth) if depth else F.lit(0).cast("bigint")

    rows = tries.withColumns({"low": head(depth), "high": head(depth)})
    pair = ["trie", "low", "high"]
    while True:
        large = staged(rows.groupBy(*pair).count().filter(F.col("count") > subtree_rows), "large-subtrees")
        if depth == 64 or large.isEmpty():
            yield depth, rows
            return
        yield depth, rows.join(large, pair, "left_anti")
        step = min(4, (exact if depth < exact else 64) - depth)
        allowed = 0 if depth + step <= exact else max_bits
        own = F.col("own")
        other = F.when(F.shiftrightunsigned(own, step) == F.col("low"), F.col("high")).otherwise(F.col("low"))
        flips = F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(1 << step) if i.bit_count() <= allowed]))
        rows = (
            rows.join(large.drop("count"), pair, "left_semi")
            .withColumn("own", head(depth + step))
            .withColumn("flip", flips)
            .withColumn("facing", F.shiftleft(other, step).bitwiseOR(own.bitwiseAND(F.lit((1 << step) - 1)).bitwiseXOR(F.col("flip"))))
            .filter(F.bit_count(own.bitwiseXOR(F.col("facing"))) <= allowed)
            .select("doc_id", "trie", "turned", F.least(own, "facing").alias("low"), F.greatest(own, "facing").alias("high"))
        )
        rows = staged(rows, "subtree-pairs")
        depth += step


def _join_subtrees(depth: int, max_bits: int):
    """A function that joins one gathered pair of subtrees, whose roots lie ``depth`` bits down."""
    exact = 64 // (max_bits + 1)

    def join(table: pa.Table) -> pa.Table:
        low, high = (table.column(c)[0].as_py() % 2**64 for c in ("low", "high"))
        values = table.column("turned").to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, ids = values[order], table.column("doc_id").to_numpy()[order]
        first = np.arange(len(values))
        if low == high:
            first = trie_links(values, 0, max(depth, exact), 0, max_bits)
        else:
            split = int((values >> np.uint64(64 - depth) == np.uint64(min(low, high))).sum())
            if 0 < split < len(values):
                first = trie_links(values, split, depth, (low ^ high).bit_count(), max_bits)
        linked = first != np.arange(len(values))
        return pa.table({"node": ids[linked], "low": ids[first[linked]]})

    return join


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (``node``, ``low``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has each fingerprint (``bits``) once, with the id (``doc_id``) that stands for it. Of a
    dense group, only as many links are returned as hold it together.
    """
    found = None
    for depth, rows in _subtree_pairs(distinct, max_bits, subtree_rows):
        links = rows.groupBy("trie", "low", "high").applyInArrow(_join_subtrees(depth, max_bits), "node bigint, low bigint")
        found = links if found is None else found.unionByName(links)
    return found


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    subtree_rows: int = SUBTREE_ROWS,
) -> DataFrame:
    """Fingerprint and group of every document whose fingerprints are linked at ``max_bits`` or fewer.

    Returns one row per input row: ``doc_id`` (bigint), ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in its group. Texts without words, null ones included, have fingerprint zero and link
    like any others. Rows without an id join the group of their fingerprint, but form no links of their
    own. An empty table gives an empty result; other columns are ignored.
    """
    marked = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    distinct = staged(distinct, "distinct-fingerprints")
    groups = connected_components(near_links(distinct.filter("doc_id is not null"), max_bits, subtree_rows))
    named = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(named, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint (three-word shingles) and its group within three bits."""
    return near_duplicates(documents(spark, data_dir))
