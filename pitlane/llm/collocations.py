"""Find word sequences that occur together far more often than their parts alone: names, terms, set phrases.

Texts are cut at punctuation into pieces and these into words. The pieces form a graph per language: a node
is three words in a row, an edge leads to the node that drops the first of them and adds the next word, and
weighs as much as its four words occur. Only edges are counted over the texts, and, where a piece ends, its
last three, two and one words. A piece is also taken to end for a sequence between two words that are too rare
as a pair to be part of a phrase, so most of what occurs once is never passed on; a first pass over the texts
tells these pairs. Every shorter sequence follows from what is counted: it occurs as often as edges leave
the nodes that start with it, plus the sequences that end with it. A node left by one edge only lies on an
unbranched path and is kept together with that edge.

Null texts are empty, and documents without a language form the language ``und``. Repeated rows count again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import documents, staged

UNKNOWN = "und"
#: A phrase has two to four words and occurs this often.
MIN_COUNT = 30
#: A phrase is left out if a longer one around it occurs in this share of its places, in percent.
INSIDE_PERCENT = 80
#: Phrases reported per language.
TOP = 2000

#: Word sequences that a task counts before it passes them on.
HELD = 1_000_000
#: Sequences that start with a very common pair are dealt to several tasks. Such pairs are told from so many
#: documents; which ones they are changes no result.
SAMPLE_DOCUMENTS, COMMON_SHARE = 4_000, 0.0005

#: A first pass counts words and pairs under numbers of so many bits, dealt to the tasks in so many parts.
NUMBER_BITS, NUMBER_PARTS = 27, 128
#: Numbers that a task counts before it passes them on, and characters that it takes at a time.
HELD_NUMBERS, BLOCK = 8_000_000, 1 << 18

# A-Z in lower case, and a comma for all that ends a piece.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else 44 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.cumprod(np.full(64, _MIX))

#: Sequences of one language, part and number of occurrences, one per line.
PACKED = "lang string, part long, common boolean, n long, sequences string"


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray]]:
    """Words of (lang, text) rows, a blank after each and a comma as a word where a piece ends, and where they start."""
    held, sizes = defaultdict(list), Counter()

    def block(lang: str) -> Iterator[tuple[str, bytes, np.ndarray]]:
        del sizes[lang]
        words = "\n".join([*held.pop(lang), ""]).encode().translate(_FOLDED).replace(b",", b" , ").split()
        text = b" ".join([*words, b""])
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        yield lang, text, np.concatenate([[0], ends[:-1] + 1])

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            held[lang].append(text or "")
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] > BLOCK:
                yield from block(lang)
    for lang in list(held):
        yield from block(lang)


def numbers(lang: str, text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of a block's words and of the pairs they start, and which of both lie within a piece.

    The same word or pair always has the same number; different ones may share theirs.
    """

    def number(mixed: np.ndarray) -> np.ndarray:
        return ((mixed ^ (mixed >> np.uint64(32))) * _MIX >> np.uint64(64 - NUMBER_BITS)).astype(np.uint32)

    letters = np.frombuffer(text, np.uint8)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    words = np.add.reduceat(letters * _WEIGHTS[place & 63], starts) + np.uint64(crc32(lang.encode()))
    is_word = letters[starts] != 44
    return number(words), number(words[:-1] * _MIX + words[1:]), is_word, is_word[:-1] & is_word[1:]


def frequent_numbers(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each number: whether the words and pairs that share it occur ``min_count`` times together.

    So every word and pair that occurs as often by itself is among them. The size is the same for any number of texts.
    """
    least, width = min(min_count, 255), (1 << NUMBER_BITS) // NUMBER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(found, np.arange(1, NUMBER_PARTS) * width)
            at = [a.tobytes() for a in np.split(found % width, cuts)]
            n = [a.tobytes() for a in np.split(np.minimum(n, least).astype(np.uint8), cuts)]
            return pa.record_batch([pa.array(range(NUMBER_PARTS), pa.int64()), pa.array(at), pa.array(n)], ["part", "at", "n"])

        held = []
        for block in blocks(batches):
            words, pairs, is_word, is_pair = numbers(*block)
            held += [words[is_word], pairs[is_pair]]
            if sum(map(len, held)) > HELD_NUMBERS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part, at, n in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            total, at = sums.setdefault(part, np.zeros(width, np.uint8)), np.frombuffer(at, np.uint32)
            total[at] = np.minimum(total[at] + np.frombuffer(n, np.uint8).astype(np.uint16), least)
        for part, total in sums.items():
            yield pa.record_batch([pa.array([part]), pa.array([np.packbits(total >= least).tobytes()])], ["part", "bits"])

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.mapInArrow(count, "part long, at binary, n binary").repartition(min(tasks, NUMBER_PARTS), "part")
    bits = np.zeros((NUMBER_PARTS, width // 8), np.uint8)
    for row in counted.mapInArrow(add, "part long, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def edge_counter(parts: int, frequent: np.ndarray, common: frozenset[tuple[str, str]] = frozenset()) -> Callable:
    """Counts the edges and shorter ends of (lang, text) rows, as far as a task has seen them.

    Sequences with the same first two words (of common pairs: three) get the same one of ``parts`` numbers. Words too
    rare for any phrase are counted together, as an empty sequence.
    """

    def often(n: np.ndarray) -> np.ndarray:
        return (frequent[n >> 3] & (128 >> (n & 7))) > 0

    def packed(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in counts.items():
            rows = defaultdict(list)
            dealt_here = {head.encode() for of, head in common if of == lang}
            for sequence, n in counter.items():
                end = sequence.find(b" ", sequence.find(b" ") + 1)
                start = sequence if end < 0 else sequence[:end]
                dealt = start in dealt_here
                if dealt and end > 0:
                    start = b" ".join(sequence.split(b" ", 3)[:3])
                rows[crc32(start) % parts, dealt, n].append(sequence)
            columns = [*zip(*rows), [b"\n".join(sorted(sequences)).decode() for sequences in rows.values()]]
            table = pa.table([[lang] * len(rows), *map(list, columns)], names=["lang", "part", "common", "n", "sequences"])
            yield from table.to_batches(max_chunksize=1000)
        counts.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for lang, text, starts in blocks(batches):
            words, pairs, is_word, is_pair = numbers(lang, text, starts)
            # whether each word and the next may be part of a phrase
            goes_on = np.zeros(len(starts) + 2, bool)
            goes_on[: len(pairs)] = is_pair & often(pairs)
            two = goes_on[:-2]
            three = two & goes_on[1:-1]
            four = three & goes_on[2:]
            counter, ends = counts.setdefault(lang, Counter()), np.append(starts[1:], len(text)) - 1
            alone, known = is_word & ~two, often(words)
            for length, chosen in (1, alone & known), (2, two & ~three), (3, three & ~four), (4, four):
                at = np.flatnonzero(chosen)
                counter.update([text[i:j] for i, j in zip(starts[at].tolist(), ends[at + length - 1].tolist())])
            counter[b""] += int((alone & ~known).sum())
            if sum(map(len, counts.values())) > HELD:
                yield from packed(counts)
        yield from packed(counts)

    return count


def unpacked(edges: DataFrame) -> DataFrame:
    """One row per sequence: its first two words, and the third and fourth one, null where a piece ends."""
    each = edges.select("part", "lang", "common", "n", F.explode(F.split("sequences", "\n")).alias("words"))
    words = F.split("words", " ")
    return each.select(
        "part", "lang", "common", "n", F.substring_index("words", " ", 2).alias("head"),
        F.get(words, 2).alias("third"), F.get(words, 3).alias("fourth"),
    )


def common_pairs(texts: DataFrame, frequent: np.ndarray) -> frozenset[tuple[str, str]]:
    """(lang, head) of the pairs that start a large share of the sequences; at most 1 / COMMON_SHARE."""
    total = texts.count()
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / total), seed=7) if total else texts
    counted = unpacked(sample.mapInArrow(edge_counter(1, frequent), PACKED)).groupBy("lang", "head").agg(F.sum("n").alias("n"))
    counted = staged(counted, "sample-pairs")
    least = COMMON_SHARE * (counted.agg(F.sum("n")).first()[0] or 0)
    return frozenset((r["lang"], r["head"]) for r in counted.filter(F.col("n") >= least).collect())


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n_words, n): single words, and the sequences of two to four words found often enough.

    Words that are too rare for any phrase are counted together, as an empty phrase of one word.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = frequent_numbers(texts, min_count)
    counter = edge_counter(8 * tasks, frequent, common_pairs(texts, frequent))
    edges = texts.mapInArrow(counter, PACKED).repartition(tasks, "part")
    start = ["part", "head", "lang", "common"]
    edges = unpacked(edges).groupBy(*start, "third", "fourth").agg(F.sum("n").alias("n"))

    pairs = Window.partitionBy(*start)
    nodes = Window.partitionBy(*start, "third")
    # one sort serves all four: the first rows of pairs and nodes, then what flows through each
    edges = edges.withColumns({
        "is2": F.row_number().over(pairs.orderBy("third", "fourth")) == 1,
        "is3": F.row_number().over(nodes.orderBy("fourth")) == 1,
    })
    edges = edges.withColumn("n3", F.sum("n").over(nodes)).withColumn("n2", F.sum("n").over(pairs))

    def path(keep: Column, words: Column, n: str, shortest: Column) -> Column:
        return F.when(keep, F.struct(words.alias("phrase"), F.col(n).alias("n"), shortest.alias("shortest")))

    often = {c: F.col(c) >= min_count for c in ("n", "n2", "n3")}
    pair, node, edge = F.instr("head", " ") > 0, F.col("third").isNotNull(), F.col("fourth").isNotNull()
    unbranched = edge & (F.col("n") == F.col("n3"))
    paths = F.array(
        path(F.col("is2"), F.substring_index("head", " ", 1), "n2", F.lit(1)),
        # a pair dealt to several tasks has only a part of its flow here
        path(F.col("is2") & pair & (F.col("common") | often["n2"]), F.col("head"), "n2", F.lit(2)),
        path(F.col("is3") & node & often["n3"] & ~unbranched, F.concat_ws(" ", "head", "third"), "n3", F.lit(3)),
        path(edge & often["n"], F.concat_ws(" ", "head", "third", "fourth"), "n", F.when(unbranched, 3).otherwise(4)),
    )
    counted = (
        edges.select("lang", F.inline(F.filter(paths, lambda p: p.isNotNull())))
        .groupBy("lang", "phrase", "shortest")
        .agg(F.sum("n").alias("n"))
    )
    n_words = F.size(F.split("phrase", " "))
    each = counted.select("lang", "phrase", "n", F.explode(F.sequence("shortest", n_words)).alias("n_words"))
    return each.select("lang", F.expr("substring_index(phrase, ' ', n_words)").alias("phrase"), "n_words", "n").filter(
        (F.col("n_words") == 1) | (F.col("n") >= min_count)
    )


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT, top: int = TOP
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a (its count), l and r (its parts' counts), n, score.

    A phrase is cut in two where that scores lowest. The score is a million times the Dice coefficient
    2a / (l + r) of the two parts, rounded down.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counts = staged(phrase_counts(texts, min_count), "phrases")
    phrases = counts.filter("n_words > 1").withColumn("words", F.split("phrase", " "))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    k, size = F.col("k"), F.col("n_words")
    parts = counts.filter(F.col("n") >= min_count)
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right")
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter("n_words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    around = inner.groupBy("lang", part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.filter("n_words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    best = left.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most tightly bound phrases of each language of the documents."""
    return collocations(documents(spark, data_dir))
