"""Tests that tokenized pieces match the ``tokenizers`` library and that packing respects sequence limits."""

from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillwise.llm import packing
from tillwise.llm.packing import SequenceLimits
from tillwise.llm.queries import PACKING_VOCABULARY
from tillwise.llm.token_ids import resolve_tokenizer_path

ALPHABETS = [
    st.characters(codec="utf-8"),
    packing.LATIN_LETTERS,
    " \n\x0b\xa0\x1c\N{COMBINING CARON}'sSΣJe1!.,",
]


@pytest.fixture(scope="module")
def tokenizers():
    return [
        packing.TextTokenizer(resolve_tokenizer_path(PACKING_VOCABULARY), by_words)
        for by_words in (True, False)
    ]


@given(st.lists(st.one_of(*map(st.text, ALPHABETS))))
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    per_word_ids, full_text_ids = (
        tokenizer.encode(pa.array(texts, pa.string())) for tokenizer in tokenizers
    )
    assert per_word_ids == full_text_ids


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(
    spark, monkeypatch, tokenizers
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 300)
    texts = [generate_text(seed, 1 + seed % 90) for seed in range(600)]
    corpus = assign_doc_ids(
        *EDGE_CASE_TEXTS,
        *texts,
        *texts[:50],
        "a " * 255,
        "a " * 256,
        generate_text(1, 20_000, "bb"),
    )
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(PACKING_VOCABULARY))
    )
    expected = []
    for doc_id, text in sorted(corpus.items()):
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        pieces = enumerate(np.split(ids, range(256, len(ids), 256)))
        expected += [
            (doc_id, index, 256 * index, len(piece), piece.tobytes())
            for index, piece in pieces
        ]

    packed = packing.pack(
        packing.tokenize_into_pieces(
            create_documents_df(spark, corpus), tokenizers[0], 1, 256
        ),
        SequenceLimits(256),
    )
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == expected
    placements = collect_sorted_rows(packed.select("sequence_id", "offset", "length"))
    sequences = [
        list(zip(*group, strict=True))
        for _, group in groupby(placements, lambda placement: placement[0])
    ]
    for _, offsets, lengths in sequences:
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 256
    assert len(sequences) <= 1.03 * sum(length for _, _, length in placements) / 256


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_token_piece_and_attention_limits(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 60, 500))[::-1]
    sequence_ids, _ = packing.pack_best_fit(
        lengths, SequenceLimits(100, 4, 4000, (1, 1, 1), rule)
    )
    assert np.bincount(sequence_ids, lengths).max() <= 100
    assert np.bincount(sequence_ids).max() == 4
    assert np.bincount(sequence_ids, lengths**2).max() <= 4000


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize(("weights", "chosen"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_determine_best_fit_sequence(rule, weights, chosen):
    sequence_ids, _ = packing.pack_best_fit(
        np.array([80, 45, 40, 10]), SequenceLimits(100, weights=weights, rule=rule)
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_rejects_piece_exceeding_sequence_limits():
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.pack_best_fit(np.array([50]), SequenceLimits(100, attention=2000))
