"""Align the tokens of two tokenizers over the same texts.

Each text, with a space before it, is encoded by a byte-level BPE (A) and by a sentencepiece model with
byte fallback (B, which puts the space there itself). Both libraries tell which characters a token covers.
These spans are the coarse cuts. Where one character is spread over several tokens the spans say no more,
and the length of the decoded bytes tells where each token ends. Places where tokens of both end cut the
text into groups; an A and a B token are linked if they share a byte.

Neither tokenizer merges across a single space between two words. So each distinct word is aligned once
per worker and texts are put together from their words.

A text has no tokens if it is null or empty, or if one tokenizer's bytes are not those of the text (it
normalised something, say). Rows are kept as they are, repeated ones and ones without an id too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents, staged

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Aligned words that a worker remembers; beyond it, it starts anew.
MAX_WORDS = 300_000
#: The pairs found in most documents are looked up in memory: this many at most. The others are joined.
COMMON_PAIRS = 1 << 18

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, pair_links array<int>"

_BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """Byte-level BPE writes each byte as a printable character: its own one, or the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def character_starts(text: str) -> np.ndarray:
    """The byte at which each character starts in UTF-8, and the length in bytes as the last item."""
    code = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.append(0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))


def token_ends(spans: np.ndarray, sizes: np.ndarray, to_byte: np.ndarray) -> np.ndarray:
    """The byte at which each token ends: from its span of characters or, inside a character, from its decoded bytes."""
    start, end = spans[:, 0], spans[:, 1]
    whole = (start < end) & (end <= np.append(start[1:], end[-1]))
    before = np.maximum.accumulate(np.where(whole, np.arange(len(end)), -1))
    decoded = np.cumsum(sizes)
    known = np.where(before < 0, 0, to_byte[end[before]] - decoded[before])
    return known + decoded


class Aligner:
    """Both tokenizers, and the words aligned so far."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        letters = byte_alphabet()
        self.a_bytes = [bytes(letters.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces
        ]
        self.width = len(pieces)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)]
        # an id as text, followed by another one of its side, by the other side, or by the next group
        ids = range(max(map(len, self.sizes)))
        self.written = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)
        with open(byte_file, encoding="utf-8") as fh:
            split = json.load(fh)["pre_tokenizer"]
        by_word = split["type"] == "ByteLevel" and split["use_regex"] and not any("▁" in p.lstrip("▁") for p in pieces)
        self.words = _BETWEEN_WORDS.split if by_word else lambda text: [text]
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align words not seen before; ones that a tokenizer changes are remembered as None."""
        text = " ".join(words)
        a = self.a.encode(" " + text, add_special_tokens=False)
        b = self.b.encode(text, return_type="offset_mapping")
        whole = (" " + text).encode()
        if b"".join(map(self.a_bytes.__getitem__, a.ids)) != whole or b"".join(map(self.b_bytes.__getitem__, b["ids"])) != whole:
            if len(words) == 1:
                self.known[text] = None
            else:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
            return
        to_byte = character_starts(" " + text)
        ids, ends = [], []
        for found, spans, sizes, shift in ((a.ids, a.offsets, self.sizes[0], 0), (b["ids"], b["offsets"], self.sizes[1], 1)):
            ids.append(np.array(found))
            flat = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(found)).reshape(-1, 2)
            ends.append(token_ends(flat + shift, sizes[ids[-1]], to_byte))
        self.remember(words, to_byte[np.cumsum([len(w) + 1 for w in words])], ids, ends)

    def remember(self, words: list[str], word_ends: np.ndarray, ids: list[np.ndarray], ends: list[np.ndarray]) -> None:
        """Keep each word's token counts, its groups as text, and its links as A id x number of B ids + B id."""
        cuts = np.intersect1d(*ends, assume_unique=True)
        # in each group the A tokens, then the B tokens; the last one of a side has another mark
        group = [np.searchsorted(cuts, e) for e in ends]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        last = [np.isin(e, cuts, assume_unique=True) for e in ends]
        marks = np.concatenate([last[0] * 1, last[1] * 2])
        written = self.written[marks, np.concatenate(ids)][order].tolist()
        # between two neighbouring ends, whosever they are, one A and one B token overlap
        pieces = np.union1d(*ends)
        pairs = [i[np.searchsorted(e, pieces)].astype(np.int64) for i, e in zip(ids, ends)]
        links = (pairs[0] * self.width + pairs[1]).tobytes()
        n_a, n_b, n_groups, n_links = (np.searchsorted(e, word_ends, "right").tolist() for e in (*ends, cuts, pieces))
        a, b, g, k = 0, 0, 0, 0
        for i, word in enumerate(words):
            text = "".join(written[a + b : n_a[i] + n_b[i]])[:-1]
            self.known[word] = n_a[i] - a, n_b[i] - b, n_groups[i] - g, text, links[8 * k : 8 * n_links[i]]
            a, b, g, k = n_a[i], n_b[i], n_groups[i], n_links[i]

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """The columns of ALIGNED for each text."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        split = [self.words(text) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        # white space at the ends of a text's first or last word would run into the next one
        edged = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        for words in (list(new - edged), *([w] for w in edged)):
            if words:
                self.learn(words)
        for words in split:
            found = [self.known[w] for w in words]
            if not found or None in found:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_a, n_b, n_groups, groups, links = zip(*found)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            yield sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), ";".join(groups), pairs, times


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(*files: str) -> Aligner:
    """One aligner per Python worker and pair of tokenizer files."""
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row the kept columns, its token counts, its groups as ``a1,a2|b1;a3|b2,b3``, and its distinct
    linked id pairs (A id x number of B ids + B id) with the number of links of each."""
    kept = docs.select(*keep)
    out = kept.schema
    for field in kept.sparkSession.createDataFrame([], ALIGNED).schema:
        out = out.add(field)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        tool = aligner(byte_file, piece_file)
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                columns = zip(*tool.texts(part.column(part.num_columns - 1).to_pylist()))
                arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=out.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(align, out)


def pair_documents(aligned: DataFrame, width: int) -> DataFrame:
    """Per linked pair the number of documents that hold it, and whether no pair of its A id is in more."""
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "pairs")
    a_id = F.expr(f"pair div {width}")
    # one row per id of the first vocabulary
    top = counts.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))
    best = F.col("n_docs") == F.col("most")
    return counts.withColumn("a_id", a_id).join(F.broadcast(top), "a_id").select("pair", "n_docs", best.cast("long").alias("best"))


def common_from(pairs: DataFrame, limit: int) -> int:
    """The least power of two such that at most ``limit`` pairs are in so many documents."""
    sizes = pairs.groupBy(F.floor(F.log2("n_docs")).alias("power")).count().collect()  # 64 rows at most
    total, power = 0, 62
    for row in sorted(sizes, key=lambda r: -r["power"]):
        total += row["count"]
        if total > limit:
            break
        power = row["power"]
    return 1 << power


def link_counts(aligned: DataFrame, width: int, common: int = COMMON_PAIRS) -> DataFrame:
    """Adds count_sum (of its links, the documents that hold the pair) and n_best (links to the best partner).

    ``aligned`` has a column ``row`` that tells its rows apart. The pairs of most documents, a bounded number,
    are added up where the rows are; only links of the rarer ones are shuffled to their counts.
    """
    pairs = staged(pair_documents(aligned, width), "pair-documents")
    least = common_from(pairs, common)
    frequent = pairs.filter(F.col("n_docs") >= least).orderBy("pair").toArrow()
    keys, n_docs, best = (np.append(frequent.column(i).to_numpy(), np.int64(0)) for i in range(3))
    known = aligned.sparkSession.sparkContext.broadcast((keys[:-1], n_docs, best))
    others = [c for c in aligned.columns if c not in ("pairs", "pair_links")]
    out = aligned.select(*others).schema
    for field in aligned.sparkSession.createDataFrame([], "count_sum long, n_best long, rest array<struct<pair:long,links:long>>").schema:
        out = out.add(field)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n_docs, best = known.value
        for batch in batches:
            lists = batch.column(batch.num_columns - 2)
            pair, links = lists.flatten().to_numpy(), batch.column(batch.num_columns - 1).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at = np.searchsorted(keys, pair)
            found = np.append(keys, -1)[at] == pair

            def per_row(values: np.ndarray) -> np.ndarray:
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
                return np.diff(np.append(0, np.cumsum(values))[ends])

            rest = pa.StructArray.from_arrays([pa.array(pair[~found]), pa.array(links[~found])], names=["pair", "links"])
            offsets = np.append(0, np.cumsum(per_row(~found))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-2],
                    pa.array(per_row(np.where(found, links * n_docs[at], 0))),
                    pa.array(per_row(np.where(found, links * best[at], 0))),
                    pa.ListArray.from_arrays(offsets, rest),
                ],
                names=out.names,
            )

    summed = staged(aligned.select(*others, "pairs", "pair_links").mapInArrow(add_up, out), "common-links")
    rest = summed.select("row", F.inline("rest")).join(pairs.filter(F.col("n_docs") < least), "pair")
    more = rest.groupBy("row").agg(F.sum(F.expr("links * n_docs")).alias("more"), F.sum(F.expr("links * best")).alias("more_best"))
    return summed.join(more, "row", "left").select(
        *others,
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
    )


def aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, common: int = COMMON_PAIRS
) -> DataFrame:
    """Every document's tokens in both vocabularies, their groups (as a digest) and links, and how common the links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = align_tokens(documents(spark, data_dir), *files).withColumn("groups_sha256", digest).drop("groups")
    aligned = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    return link_counts(aligned, aligner(*files).width, common).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
