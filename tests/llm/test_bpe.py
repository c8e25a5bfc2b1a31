import os
import struct

import pytest
from corpus import DOC_SCHEMA, frame, rows_of
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitlane.llm.bpe import TOKENIZER_FILE, TokenAutomaton, _encoder, encode_documents, read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
DEFINITION = read_definition(PATH)
LIBRARY = Tokenizer.from_file(PATH)
LIBRARY.no_truncation()
LIBRARY.no_padding()
AUTOMATON = TokenAutomaton(DEFINITION)


ENCODED = _encoder(DEFINITION)


def encode(text):
    ids = AUTOMATON.encode(text)
    assert b"".join(i.to_bytes(4, "little") for i in ids) == ENCODED.document(text)[0]
    return ids


ASSIGNED = st.characters(exclude_categories=["Cn", "Cs"])


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(ASSIGNED, max_size=60), st.text("abehinorst' 12!\n", max_size=60), st.text("aAΣςİßǅ́e  \x1c\x85", max_size=20)))
def test_same_ids_as_the_library(text):
    assert encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" * 5000, "!" * 3000, "Thththth" * 300, "<|endoftext|>x <|startoftext|>", "it's we'll", "日本語のテキスト", "👩‍👩‍👧 ok"])
def test_runs_and_special_tokens(text):
    assert encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    rows = rows_of(["Hello  World!", None, "", "naïve café " * 2000, "Hello  World!"])
    docs = frame(spark, rows).withColumns({"n_tokens": F.lit("old"), "word": F.lit(1)})
    for row in encode_documents(docs, DEFINITION).collect():
        want = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row.n_tokens}I", row.token_ids)) == want
        assert row.decoded == LIBRARY.decode(want, skip_special_tokens=False)
        assert row.word == 1
    assert encode_documents(spark.createDataFrame([], DOC_SCHEMA), DEFINITION).count() == 0
