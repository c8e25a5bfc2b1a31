"""Find secrets in text: by known patterns, and by the learned format of credentials.

Three patterns find assigned values, access keys and long hex strings. What they find also teaches a
probabilistic automaton how credentials are written: their prefix tree, by kinds of characters, is reduced
by merging states whose outgoing frequencies don't differ significantly. Every other token that is long enough
for a value is then scored by its likelihood in that format, and reported if it is as likely as nearly all of
the credentials learned from.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8
TOKEN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_VALUE},}}")
#: Credentials that the automaton is learned from, at most (about).
SAMPLE = 2_000
#: Part of them that may be less likely than what is reported.
UNLIKELY = 0.02
SIGNIFICANCE = 0.05
_KIND_OF_CHARACTER = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 6 + "g" * 20 + "A" * 26
)
_SIZE_OF_KIND = {"0": 10, "a": 6, "g": 20, "A": 26}


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find; each pattern leftmost and without overlaps."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class FormatAutomaton:
    """A probabilistic automaton over kinds of characters; ``arcs[state][kind]`` is [next state, times taken]."""

    def __init__(self, samples: Iterable[str]):
        self.arcs: list[dict[str, list[int]]] = [{}]
        self.ends = [0]
        samples = sorted(samples)
        for sample in samples:
            state = 0
            for kind in sample.translate(_KIND_OF_CHARACTER):
                if kind not in self.arcs[state]:
                    self.arcs[state][kind] = [len(self.arcs), 0]
                    self.arcs.append({})
                    self.ends.append(0)
                arc = self.arcs[state][kind]
                arc[1] += 1
                state = arc[0]
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(map(self.likelihood, samples))
        self.least = scores[int(len(scores) * UNLIKELY)] if scores else math.inf

    def _times(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.arcs[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Hoeffding's bound on every outgoing frequency, here and in the states that follow."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._times(a), self._times(b)
            if not n or not m:
                continue
            bound = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for kind in self.arcs[a].keys() | self.arcs[b].keys():
                x, y = self.arcs[a].get(kind), self.arcs[b].get(kind)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below b to a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for kind, (state, n) in self.arcs[b].items():
                if kind in self.arcs[a]:
                    self.arcs[a][kind][1] += n
                    pairs.append((self.arcs[a][kind][0], state))
                else:
                    self.arcs[a][kind] = [state, n]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            border = [(a, k) for a in settled for k in sorted(self.arcs[a]) if self.arcs[a][k][0] not in settled]
            if not border:
                return
            a, kind = max(border, key=lambda x: self.arcs[x[0]][x[1]][1])
            state = self.arcs[a][kind][0]
            same = next((s for s in settled if self._alike(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                self.arcs[a][kind][0] = same
                self._fold(same, state)

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood per character, against characters drawn evenly; minus infinity off the format."""
        state, total = 0, 0.0
        for kind in token.translate(_KIND_OF_CHARACTER):
            arc = self.arcs[state].get(kind)
            if arc is None:
                return -math.inf
            total += math.log(arc[1] / self._times(state) * 65 / _SIZE_OF_KIND.get(kind, 1))
            state = arc[0]
        return total / max(1, len(token))

    def spans(self, text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """Tokens in the learned format that no base span touches."""
        found, at = [], 0
        ends = sorted(base)
        for m in TOKEN.finditer(text):
            while at < len(ends) and ends[at][1] <= m.start():
                at += 1
            if any(s < m.end() and e > m.start() for s, e, _ in ends[at : at + len(KINDS)]):
                continue
            if self.likelihood(m[0]) >= self.least:
                found.append((m.start(), m.end(), "format"))
        return found


SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def _with_spans(docs: DataFrame, text_col: str, automaton: FormatAutomaton | None) -> DataFrame:
    docs = docs.drop("spans")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            rows = []
            for text in batch.column(text_col):
                text = text.as_py() or ""
                spans = base_spans(text)
                if automaton:
                    spans = sorted(spans + automaton.spans(text, spans), key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "spans"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"spans {SPANS}"])
    return docs.mapInArrow(scan, schema)


def learn_format(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> FormatAutomaton:
    """Learn from the credentials that the patterns find, the first ``sample`` distinct ones in order of their hash."""
    found = _with_spans(docs.select(F.col(text_col).alias("text")).filter("text is not null"), "text", None)
    spans = found.select("text", F.explode("spans").alias("span"))
    value = F.expr("substring(text, cast(span.start + 1 as int), cast(span.end - span.start as int))")
    value = F.regexp_extract(value, r"([A-Za-z0-9+/_.-]+=*)$", 1)
    values = spans.select(value.alias("value")).filter(F.length("value") >= MIN_VALUE).groupBy("value").count()
    return FormatAutomaton([r.value for r in values.orderBy(F.xxhash64("value"), "value").limit(sample).collect()])


def find_secrets(docs: DataFrame, automaton: FormatAutomaton, text_col: str = "text") -> DataFrame:
    """Add ``spans`` (start, end, kind; in characters, end exclusive) to every row, in order of their start.

    A null text has none. An earlier column of that name is replaced; all others are kept.
    """
    return _with_spans(docs, text_col, automaton)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, learn_format(docs)).drop("text")

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    base = listed("filter(spans, s -> s.kind <> 'format')")
    return found.select("doc_id", *counts[:3], F.sha2(base, 256).alias("base_sha256"), listed("spans").alias("spans"), counts[3])
