"""Tests for byte-level BPE, with tiktoken as the reference, and for the underlying perfect hash."""

import base64

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)
from tillwise.llm import byte_bpe
from tillwise.llm.perfect_hash import PerfectHash
from tillwise.llm.queries import BYTE_VOCABULARY
from tillwise.llm.token_ids import TokenIdCache, resolve_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteBpe.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, resolve_tokenizer_path(BYTE_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_tokenizer.encode_ordinary(text or ""), "<u4"
    ).tobytes()


@given(st.sets(st.binary(max_size=20), min_size=1), st.sets(st.binary(max_size=20)))
@settings(deadline=None, database=None)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, other_keys):
    table = PerfectHash(key_array := pa.array(sorted(keys), pa.binary()))
    assert (
        sorted(table.slots(key_array))
        == table.find(key_array).tolist()
        == list(range(len(keys)))
    )
    assert (table.find(pa.array(other_keys - keys, pa.binary())) == -1).all()


@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_categories=["Cn"]))
        | st.text(" \n\t\x1c\x85'sa1!é")
    )
)
@settings(max_examples=200, deadline=None, database=None)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_whole_documents_are_encoded_and_decoded(spark, vocabulary, expected_ids):
    corpus = assign_doc_ids(
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000, "bb"),
        generate_text(2, 300, "cc"),
        "ab" * 20_000,
        "a" * 999,
        "=" * 77,
    )
    docs = create_documents_df(spark, corpus)
    encoded = byte_bpe.encode(create_documents_df(spark, corpus), vocabulary)
    expected = {
        doc_id: (expected_ids(text), (text or "").encode())
        for doc_id, text in corpus.items()
    }
    assert (
        collect_by_id(byte_bpe.round_trip(docs, vocabulary), "ids", "decoded")
        == expected
    )
    assert (
        collect_by_id(
            encoded.join(byte_bpe.decode(encoded, vocabulary), "doc_id"),
            "ids",
            "decoded",
        )
        == expected
    )


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([np.array([10**6], "<u4").tobytes()]))


def test_cache_stays_bounded_and_returns_correct_ids():
    cache, miss_counts = TokenIdCache(capacity=10), []
    for size in (8, 8, 30, 30):
        words = [b"w%d" % i for i in range(size)]
        ids = cache.ids(
            words,
            lambda misses: miss_counts.append(len(misses))
            or [word.upper() for word in misses],
        )
        assert ids == [word.upper() for word in words]
    assert miss_counts == [8, 0, 22, 25]
