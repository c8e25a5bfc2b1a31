"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens. Its state is the token read last, and it has an arc for every token that may
follow in a correct encoding. The merge rules build it up one by one: the rule (a, b) -> ab forbids b
after a, and adds a token ab that may stand wherever a may and may be followed by whatever may follow b
at that point. Arcs are compiled this way when a text first needs them and kept in a transition table.

A word has exactly one path of tokens through the automaton. It is found from left to right by table
lookups, without running any merges. Decoding emits the labels of the path's arcs.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents

TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words whose encodings a worker keeps.
KEPT_WORDS = 250_000
#: Characters that Python's ``str.split`` takes for white space and Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Unicode's white space, as the splitting patterns of tokenizer files mean it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _ranges(major: str) -> str:
    """All characters of one major Unicode category, as the inside of a bracket expression."""
    out, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"{chr(start)}-{chr(code - 1)}")
            start = None
    return "".join(out)


class TokenAutomaton:
    """The automaton of one vocabulary, with its arcs compiled as texts need them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.labels = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels.update({i: t for t, i in self.special.items()})
        self.rule: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, ab = self.ids[left], self.ids[right], self.ids[left + right]
            self.rule[a, b], self.parts[ab], self.made[ab] = rank, (a, b), rank
        self.arcs: dict[tuple[int, int], bool] = {}
        # a token that its own rules would split differently is on no path
        self.usable: dict[str, int] = {}
        for token, i in self.ids.items():
            if i not in self.parts or self._follows(*self.parts[i], self.made[i]):
                self.usable[token] = i
        self.trie: dict = {}
        for token, i in self.usable.items():
            node = self.trie
            for symbol in self._symbols(token):
                node = node.setdefault(symbol, {})
            node[None] = i
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        for named, ranges in ((r"\p{L}", _ranges("L")), (r"\p{N}", _ranges("N")), (r"\s", WHITE_SPACE)):
            split = split.replace(named, ranges)
        self.words = re.compile(split)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()

    def _follows(self, x: int, y: int, before: int) -> bool:
        """Whether y may follow x once all rules ranked below ``before`` are built in."""
        while True:
            if self.rule.get((x, y), before) < before:
                return False
            made_x, made_y = self.made.get(x, -1), self.made.get(y, -1)
            if made_x == made_y == -1:
                return True
            if made_y > made_x:
                a, b = self.parts[y]
                if x == a == b:  # of three equal tokens, the first two merge
                    return False
                y, before = a, made_y
            else:
                x, before = self.parts[x][1], made_x
                if made_x == made_y:
                    y = self.parts[y][0]

    def _symbols(self, token: str) -> list[str]:
        """Letters of a token or word; the end-of-word mark belongs to the last of them."""
        if self.suffix and len(token) > len(self.suffix) and token.endswith(self.suffix):
            letters = list(token[: -len(self.suffix)])
            letters[-1] += self.suffix
            return letters
        return list(token)

    def _starting(self, symbols: list[str], at: int) -> list[tuple[int, int]]:
        """Tokens that match at a place, with their ends, the longest last."""
        found, node = [], self.trie
        for end in range(at, len(symbols)):
            node = node.get(symbols[end])
            if node is None:
                break
            if None in node:
                found.append((node[None], end + 1))
        return found

    def path(self, word: str) -> list[int]:
        """The tokens of one pre-split word.

        Any sequence of arcs that reaches a place is the only one to reach it, so a place from which
        no arc leads on is never entered again and the search takes time linear in the word.
        """
        letters = self.letters
        symbols = [letters[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.suffix
        arcs, tokens, ends, dead = self.arcs, [], [0], set()
        choices = [self._starting(symbols, 0)]
        while True:
            last = tokens[-1] if tokens else None
            options = choices[-1]
            while options:
                token, end = options.pop()
                if end in dead:
                    continue
                if last is None:
                    break
                open_arc = arcs.get((last, token))
                if open_arc is None:
                    open_arc = arcs[last, token] = self._follows(last, token, len(self.rule))
                if open_arc:
                    break
            else:
                dead.add(ends.pop())
                choices.pop()
                tokens.pop()
                continue
            tokens.append(token)
            if end == len(symbols):
                return tokens
            ends.append(end)
            choices.append(self._starting(symbols, end))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Special tokens spelled out in it count as such."""
        ids: list[int] = []
        for piece in self.specials.split(text) if self.specials else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                # white space only parts words, so it needs no normalising; letters are lower-cased one by one
                for word in self.words.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()):
                    ids += self.path(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels of a path, joined by spaces."""
        return " ".join([self.labels[i] for i in ids])


class _Encoded(dict):
    """Packed ids and decoded text of the stretches between white space, each encoded at first use.

    When it is full, it starts anew and takes over what is still in use from the full one.
    """

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton
        self.older: dict[str, tuple[bytes, str]] = {}

    def encode(self, text: str) -> tuple[bytes, str]:
        ids = self.automaton.encode(text)
        return b"".join([i.to_bytes(4, "little") for i in ids]), self.automaton.decode(ids)

    def __missing__(self, stretch: str) -> tuple[bytes, str]:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
            self.automaton.arcs.clear()
        entry = self.older.get(stretch) or self.encode(stretch)
        if len(stretch) < 64:
            self[stretch] = entry
        return entry

    def document(self, text: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of a whole document."""
        if any(s in text for s in self.automaton.special) or any(c in text for c in _SEPARATORS):
            return self.encode(text)
        pairs = [p for p in map(self.__getitem__, text.split()) if p[0]]
        return b"".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoded:
    return _Encoded(TokenAutomaton(definition))


def read_definition(path: str) -> str:
    """The tokenizer file's text; read once by the caller and sent to the tasks, which need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (unsigned 32-bit little-endian, packed), ``n_tokens`` and ``decoded`` to every row.

    A null text is encoded as an empty one: no tokens and an empty decoded text. All columns of the input
    are kept, except that earlier columns with those three names are replaced.
    """
    added = {"token_ids": "binary", "n_tokens": "bigint", "decoded": "string"}
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoder(shared.value)
        for batch in batches:
            ids, decoded = [], []
            for text in batch.column(text_col):
                packed, labels = encoded.document(text.as_py() or "")
                ids.append(packed)
                decoded.append(labels)
            arrays = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *added])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{k} {v}" for k, v in added.items()])
    return docs.mapInArrow(encode, schema)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = documents(spark, data_dir).select("doc_id", "text")
    encoded = encode_documents(docs, read_definition(os.path.join(folder, TOKENIZER_FILE)))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
