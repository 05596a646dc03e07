"""Tests that compare token counts with the ``tokenizers`` library."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hashmark.llm import queries
from hashmark.llm.pre_tokens import PreTokenizer
from hashmark.llm.token_counts import COMMON_VOCAB_BYTES, count_tokens
from tests.builders import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sort_rows, random_text

TEXT_FRAGMENTS = [
    *" \n\t'sdtmx1!<>é٣ 　\x1c\x85🏈",
    "  ",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


@pytest.fixture(scope="module")
def splitter(file) -> PreTokenizer:
    return PreTokenizer(Path(file).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encode(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400)
@given(
    st.lists(
        TEXTS | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_pre_tokenization_preserves_token_ids(splitter, encode, texts):
    pre_tokens, offsets = splitter.split(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert [
            token_id
            for pre_token in pre_tokens[start:stop].to_pylist()
            for token_id in encode(pre_token)
        ] == encode(text)


@pytest.mark.parametrize("common_bytes", [0, 200, COMMON_VOCAB_BYTES])
def test_counts_are_independent_of_broadcast_size(spark, file, encode, common_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  <|endoftext|>'s  over\n\n",
        random_text(30_000, "long"),
        "the " * 1000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (1, "same id"),
        (1, "same id"),
    ]
    assert values(
        count_tokens(documents(spark, rows), file, common_bytes)
    ) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, file):
    assert values(count_tokens(documents(spark, []), file)) == []


def test_rejects_non_byte_level_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer('{"pre_tokenizer": {"type": "Whitespace"}}')


def test_job_counts_tokens_for_every_document(spark, small_data, encode):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected_counts = [(doc["doc_id"], len(encode(doc["text"]))) for doc in docs]
    result_rows = values(
        queries.token_counts(spark, small_data), "doc_id", "n_tokens", "over_limit"
    )
    assert result_rows == sort_rows(
        (doc_id, count, count > 512) for doc_id, count in expected_counts
    )
