"""Remove passages that an earlier document holds already, with one compressed FM-index per shard.

A passage counts from 13 words. Every window of that length has an anchor, the four words in it with the
smallest hash, so equal windows share their anchor wherever they stand. Neighbouring windows with the same
anchor form a stretch, and stretches are gathered in shards by anchor. Anchors that only one document holds
are left out first, and of equal stretches one goes to the shard, in the name of the smallest document id.
An anchor with more stretches than a shard should hold has them cut into single windows, which are dealt by a
hash of all their words: equal windows still meet, and no phrase, however common, fills a shard.

In a shard, the stretches become the text of an FM-index, whose wavelet tree is kept as packed bits with
block counts. All windows are streamed backwards through it, word by word; the interval that remains holds
every occurrence, and so the smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitlane.llm.tables import documents, staged

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
#: Stretches that a shard holds, on average.
SHARD_STRETCHES = 20_000
#: Bits of an anchor that travel. Two anchors that agree in them by chance only cost a needless search.
ANCHOR_BITS = 48
#: Words whose hashes a worker keeps.
KEPT_WORDS = 500_000
#: Stretches that leave a worker together.
BATCH_STRETCHES = 10_000
#: Groups of anchors that are counted first; only anchors of large groups are counted one by one.
ANCHOR_GROUPS = 1 << 16
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


class WordHashes(dict):
    """Hashes of words, each computed when first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def stretches(words: list[bytes], window: int, known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and end of every stretch."""
    if len(words) < window:
        empty = np.array([], np.int64)
        return empty, empty, empty
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(ANCHOR_WORDS, window)
    grams = sum(hashes[i : len(hashes) - size + 1 + i] * _MIX[i] for i in range(size))
    grams ^= grams >> np.uint64(31)
    grams *= _MIX[0]
    grams ^= grams >> np.uint64(29)
    windows, width, reach = len(words) - window + 1, window - size + 1, 1
    while 2 * reach <= width:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    least = np.minimum(grams[:windows], grams[width - reach :])
    last = np.append(np.flatnonzero(least[1:] != least[:-1]), windows - 1)
    first = np.append(0, last[:-1] + 1)
    return (least[first] >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64), first, last + window


class FmIndex:
    """Counts and places of word sequences in a text of numbered words (from 1; 0 ends a stretch)."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        # every end of a stretch is unlike any other, so no suffix equals another
        order = np.where(text == 0, -np.cumsum(text == 0), text)
        rank = np.unique(order, return_inverse=True)[1]
        step = 1
        while rank.max() < n - 1:
            ahead = np.concatenate([rank[step:], np.full(min(step, n), -1)])[:n]
            rank = np.unique(rank.astype(np.int64) * (n + 1) + ahead + 1, return_inverse=True)[1]
            step *= 2
        self.places = np.argsort(rank)
        last = text[self.places - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            packed = np.packbits(np.concatenate([ones, np.zeros(64 + -n % 64, bool)]), bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, n - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def _rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each word among the first ``at`` of the transformed text."""
        low = np.zeros_like(at)
        for bit, packed, counts, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            moved = []
            for x in (low, at):
                mask = (np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1)
                ones = counts[x >> 6] + np.bitwise_count(packed[x >> 6] & mask)
                moved.append(np.where(one, zeros + ones, x - ones))
            low, at = moved
        return at - low

    def intervals(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the sequences of ``length`` words at ``starts``, by backward search."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.places))
        live = np.arange(len(starts))
        for i in range(length - 1, -1, -1):
            word = text[starts[live] + i]
            low[live] = self.before[word] + self._rank(word, low[live])
            high[live] = self.before[word] + self._rank(word, high[live])
            live = live[high[live] - low[live] > 1]  # what occurs once only occurs here
        return low, high


def _search(window: int):
    """A function that finds, in one shard, the windows that a smaller document holds as well."""

    def search(table: pa.Table) -> pa.Table:
        vocabulary: dict[bytes, int] = {}
        numbers, lengths = [], []
        for words in table.column("words"):
            numbers += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words.as_py().split()]
            lengths.append(len(numbers))
        lengths = np.diff(lengths, prepend=0)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(ends[-1] + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = numbers
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        docs = table.column("doc_id").to_numpy()
        index = FmIndex(text)
        starts = np.flatnonzero(np.arange(len(text)) + window <= ends[owner])
        low, high = index.intervals(text, starts, window)
        shared = np.flatnonzero(high - low > 1)
        first = np.zeros(len(starts), bool)
        if len(shared):
            spans, which = np.unique(low[shared], return_inverse=True)
            stops = np.zeros(len(spans), np.int64)
            stops[which] = high[shared]
            holders = np.append(docs[owner[index.places]], np.iinfo(np.int64).max)
            least = np.minimum.reduceat(holders, np.column_stack([spans, stops]).ravel())[::2]
            first[shared] = least[which] < docs[owner[starts[shared]]]
        # windows in a row, which never reach over the end of a stretch, make one passage
        at = starts[first]
        opens = at[np.diff(at, prepend=-2) > 1]
        closes = at[np.diff(at, append=len(text) + 1) > 1] + window
        origin = (ends - lengths)[owner[opens]]
        found: list[list[int]] = [[] for _ in lengths]
        for stretch, a, b in zip(owner[opens].tolist(), (opens - origin).tolist(), (closes - origin).tolist()):
            found[stretch] += (a, b)
        return table.select(["digest", "doc_id"]).append_column("passages", pa.array(found, pa.list_(pa.int32())))

    return search


def spread_large_anchors(parts: DataFrame, window: int, most: int) -> DataFrame:
    """The same stretches, but single windows with anchors of their own where an anchor has more than ``most``."""
    group = F.pmod("anchor", F.lit(ANCHOR_GROUPS)).alias("group")
    groups = parts.groupBy(group).count().filter(F.col("count") > most).select("group")
    counted = parts.select("anchor", group).join(F.broadcast(groups), "group").groupBy("anchor").count()
    large = staged(counted.filter(F.col("count") > most).select("anchor"), "large-anchors")
    if large.isEmpty():
        return parts

    types = {"doc_id": pa.int64(), "start": pa.int32(), "n": pa.int32(), "anchor": pa.int64(), "words": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def together() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))

        for batch in batches:
            for doc_id, start, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "words"))):
                words = text.split()
                for i in range(len(words) - window + 1):
                    part = b" ".join(words[i : i + window])
                    rows.append((doc_id, start + i, window, xxh64_intdigest(part) >> (64 - ANCHOR_BITS), part))
                    if len(rows) >= BATCH_STRETCHES:
                        yield together()
                        rows.clear()
        if rows:
            yield together()

    windows = parts.join(F.broadcast(large), "anchor", "left_semi").select("doc_id", "start", "words")
    windows = windows.mapInArrow(cut, "doc_id bigint, start int, n int, anchor bigint, words binary")
    windows = staged(windows.withColumn("digest", F.unhex(F.md5("words"))), "windows")
    return parts.join(F.broadcast(large), "anchor", "left_anti").unionByName(windows)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_stretches: int = SHARD_STRETCHES,
) -> DataFrame:
    """Take out every word that lies in a window which a document with a smaller id holds too.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay,
    joined by spaces). Windows are judged on the input, not on what is left of it. A null text has no words.
    Rows without an id come after all others, by a hash of their text. Repeated rows are treated alike, and an empty table gives an
    empty result.
    """
    doc_id, text = F.col(id_col).cast("bigint"), F.col(text_col)
    after_all = F.lit(2**62) + F.pmod(F.xxhash64(text), F.lit(2**61))
    texts = docs.select(doc_id.alias("id"), F.coalesce(doc_id, after_all).alias("doc_id"), text.alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for text in batch.column("text"):
                found.append(np.unique(stretches(_words(text.as_py()), window_words, known)[0]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f) for f in found])), pa.array(np.concatenate(found))], ["doc_id", "anchor"]
                )

    held = staged(texts.select("doc_id", "text").mapInArrow(anchors, "doc_id bigint, anchor bigint"), "anchors")
    several = held.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    flags = staged(held.join(several, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")

    schema = "doc_id bigint, start int, n int, anchor bigint, words binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows = WordHashes(), []
        names = [part.split()[0] for part in schema.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]

        def together() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "anchors"))):
                words, doc_id = _words(text.as_py()), doc_id.as_py()
                anchor, start, stop = stretches(words, window_words, known)
                keep = np.isin(anchor, wanted.values.to_numpy())
                for key, a, b in zip(anchor[keep].tolist(), start[keep].tolist(), stop[keep].tolist()):
                    rows.append((doc_id, a, b - a, key, b" ".join(words[a:b])))
                if len(rows) >= BATCH_STRETCHES:
                    yield together()
                    rows.clear()
        if rows:
            yield together()

    parts = texts.select("doc_id", "text").join(flags, "doc_id").mapInArrow(cut, schema)
    parts = staged(parts.withColumn("digest", F.unhex(F.md5("words"))), "stretches")
    parts = spread_large_anchors(parts, window_words, shard_stretches)
    single = parts.groupBy("anchor", "digest", "words").agg(F.min("doc_id").alias("doc_id"))
    distinct = parts.agg(F.approx_count_distinct("digest").alias("n")).first().n
    shards = max(1, distinct // shard_stretches)
    searched = (
        single.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_search(window_words), "digest binary, doc_id bigint, passages array<int>")
    )
    # a later copy of a stretch goes as a whole; the first goes where the index found an earlier document
    light = parts.select("digest", F.col("doc_id").alias("at_doc"), "start", "n")
    whole = F.array(F.lit(0), F.col("n"))
    passages = F.when(F.col("at_doc") > F.col("doc_id"), whole).otherwise(F.col("passages"))
    cuts = (
        light.join(searched, "digest")
        .select(F.col("at_doc").alias("doc_id"), F.transform(passages, lambda x: x + F.col("start")).alias("passages"))
        .filter(F.size("passages") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("passages")).alias("passages"))
    )
    cuts = staged(cuts, "repeated-passages")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, left = [], [], []
            for text, passages in zip(batch.column("text"), batch.column("passages")):
                words = _words(text.as_py())
                covered = np.zeros(len(words) + 1, np.int64)
                if passages.is_valid:
                    ends = passages.values.to_numpy().reshape(-1, 2)
                    ends = ends[ends[:, 1] <= len(words)]  # rows that share an id may differ in length
                    np.add.at(covered, ends[:, 0], 1)
                    np.add.at(covered, ends[:, 1], -1)
                stays = np.cumsum(covered)[:-1] == 0
                left.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s]).decode("utf-8", "surrogatepass"))
                sizes.append(len(words))
                gone.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(cuts, "doc_id", "left").select("id", "text", "passages").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, the words that repeat an earlier document, and a digest of what stays."""
    left = remove_repeated_passages(documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
