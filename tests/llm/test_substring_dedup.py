"""Tests comparing byte- and word-level substring deduplication, and their components, with brute force."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    assign_doc_ids,
    generate_text,
)
from tillwise.llm import repeats
from tillwise.llm.arrays import splitmix64
from tillwise.llm.difference_cover import build_suffix_array
from tillwise.llm.recompression import Recompression, remove_repeated_words
from tillwise.llm.suffix_dedup import SuffixSorting, remove_repeated_bytes

PASSAGE = generate_text(1, 60, "bb")
ARTICLE = generate_text(2, 400)
LONG = generate_text(3, 70_000)
JUST_ENOUGH = generate_text(4, 35)
ONE_SHORT = generate_text(5, 34)
CORPUS = assign_doc_ids(
    *EDGE_CASE_TEXTS,
    *[ARTICLE] * 3,
    ARTICLE.replace(" ", " \n"),
    replace_random_words(ARTICLE, 1, 6),
    *[
        f"{generate_text(10 + n, 30)} {PASSAGE} {generate_text(100 + n, n)}"
        for n in range(25)
    ],
    *[f"{n} {JUST_ENOUGH} {n} {ONE_SHORT} {n}" for n in "12"],
    *[
        f"{n}{generate_text(6, 50)[:100]}{n}{generate_text(7, 50)[:99]}{n}"
        for n in "12"
    ],
    "a" * 101,
    "b" * 100,
    "ab " * 5000,
    "one two three " * 30,
    f"{LONG} {LONG[5000:9000]}",
)
REPETITIVE_SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=3
).flatmap(
    lambda parts: st.lists(st.sampled_from(parts), max_size=40).map(
        lambda sampled_parts: sum(sampled_parts, [])
    )
)


def bytes_by_brute_force(corpus, length):
    seen, results = set(), {}
    for doc_id, text in sorted(corpus.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = True
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            remaining_bytes,
        )
    return results


def words_by_brute_force(corpus, length):
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in corpus.items()
    }
    windows = {
        doc_id: [
            b" ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    results = {}
    for doc_id, words in words_by_id.items():
        starts = [
            start for start, window in enumerate(windows[doc_id]) if counts[window] > 1
        ]
        duplicate_indices = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_bytes = b" ".join(
            word for index, word in enumerate(words) if index not in duplicate_indices
        )
        results[doc_id] = (len(words), len(duplicate_indices), remaining_bytes.decode())
    return results


@given(REPETITIVE_SEQUENCES, st.sampled_from([1, 2**22]))
@settings(max_examples=200, deadline=None, database=None)
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    "method",
    [SuffixSorting(8), SuffixSorting(21), Recompression(9), Recompression(35)],
    ids=str,
)
@given(REPETITIVE_SEQUENCES, st.integers(0, 1000))
@settings(max_examples=40, deadline=None, database=None)
def test_equal_windows_share_an_anchor_and_a_unique_equivalence_class(
    method, repetitive, seed
):
    filler_a, filler_b, shared = (
        np.random.default_rng(seed).integers(1, 7, (3, 60)).tolist()
    )
    symbols = np.array(
        [*shared, *filler_a, *repetitive, *shared, *filler_b, *repetitive, *shared],
        np.uint8,
    )
    starts = np.arange(len(symbols) - method.length + 1)
    windows = [symbols[start : start + method.length].tobytes() for start in starts]
    change_points, anchors = method.anchors(
        symbols if isinstance(method, SuffixSorting) else splitmix64(symbols)
    )
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    classes = method.classes(symbols, starts)
    assert (
        len(set(zip(windows, anchors, classes, strict=True)))
        == len(set(windows))
        == len(set(classes))
    )


def test_byte_dedup_removes_later_occurrences(spark):
    actual = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, CORPUS)),
        "n_bytes",
        "removed",
        "kept",
    )
    assert actual == bytes_by_brute_force(CORPUS, 100)


def test_word_dedup_removes_all_occurrences(spark):
    actual = collect_by_id(
        remove_repeated_words(create_documents_df(spark, CORPUS)),
        "n_words",
        "n_removed",
        "kept",
    )
    assert actual == words_by_brute_force(CORPUS, 35)


@pytest.mark.parametrize(
    ("remove", "length", "brute_force"),
    [
        (remove_repeated_bytes, 40, bytes_by_brute_force),
        (remove_repeated_words, 12, words_by_brute_force),
    ],
)
def test_frequent_passage_exceeding_shard_size_triggers_extra_rounds(
    spark, monkeypatch, remove, length, brute_force
):
    corpus = assign_doc_ids(
        *[
            f"{generate_text(n, 8)} {generate_text(1, 20)} {generate_text(n // 2, 8, 'cc')}"
            for n in range(200)
        ]
    )
    original_compare, rounds = repeats._compared, []
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    monkeypatch.setattr(repeats, "BYTES_PER_SALT", 1000)
    monkeypatch.setattr(
        repeats, "_compared", lambda *args: rounds.append(1) or original_compare(*args)
    )
    result = remove(create_documents_df(spark, corpus), length)
    assert collect_by_id(result, *result.columns[1:]) == brute_force(corpus, length)
    assert len(rounds) > 2
