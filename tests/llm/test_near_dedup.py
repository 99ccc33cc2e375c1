"""Tests comparing near deduplication with all-pairs connected components, and sketches with exact Jaccard similarity."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    assign_doc_ids,
    generate_text,
)
from tillwise.llm import hyperminhash, near_dedup


def make_word_sequence(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


ARTICLE = generate_text(1, 300)
PASSAGE = generate_text(2, 80, "bb")
LONG = generate_text(3, 60_000)
CORPUS = assign_doc_ids(
    *EDGE_CASE_TEXTS * 2,
    *[ARTICLE, ARTICLE.upper(), ARTICLE.replace(" ", "\n")],
    *[replace_random_words(ARTICLE, seed, 1 + seed % 14) for seed in range(60)],
    *[f"{PASSAGE} {generate_text(100 + n, n, 'cc')}" for n in range(1, 70)],
    *[make_word_sequence(10 * step, 10 * step + 100, "chain") for step in range(12)],
    *[
        make_word_sequence(0, 104),
        make_word_sequence(0, 79),
        make_word_sequence(0, 104, "v"),
        make_word_sequence(0, 78, "v"),
    ],
    *[
        "a b c d",
        "A  B c d",
        "a b c",
        "a b c d e",
        "É",
        "é",
        "go " * 9,
        "go " * 500,
        LONG,
        replace_random_words(LONG, 1, 500),
    ],
)


def brute_force_near_dedup(corpus):
    shingles = {}
    for doc_id, text in corpus.items():
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = (
            {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components = {doc_id: doc_id for doc_id in corpus}
    for left_id, right_id in combinations(corpus, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_id, max_id = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return {
        doc_id: (
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in corpus
    }


@pytest.mark.parametrize("buckets_are_large", [False, True])
def test_components_match_brute_force(spark, monkeypatch, buckets_are_large):
    if buckets_are_large:
        monkeypatch.setattr(near_dedup, "SIDE_WEIGHT", 30_000)
        monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 5)
    actual = collect_by_id(
        near_dedup.near_duplicates(create_documents_df(spark, CORPUS)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == brute_force_near_dedup(CORPUS)


@pytest.mark.parametrize("size", [7, 140, 2100])
def test_estimates_are_unbiased_and_lsh_bands_detect_pairs_at_threshold(size):
    shifts = [(shift, f"p{pair}w") for pair in range(150) for shift in (0, size // 7)]
    texts = pa.array(
        [
            make_word_sequence(shift, shift + size + 4, prefix)
            for shift, prefix in shifts
        ]
    )
    sketches = hyperminhash.build_sketches(*hyperminhash.build_shingle_sets(texts, 5))
    left = sketches[::2]
    right = sketches[1::2]
    sizes = np.full(150, size)
    estimates = hyperminhash.estimate_jaccard(left, size, right, sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.min() > hyperminhash.min_candidate_estimate(0.75)
    assert (
        (left == right)
        .reshape(150, -1, hyperminhash.choose_band_width(0.75))
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert hyperminhash.estimate_jaccard(
        left, size, right[::-1], sizes
    ).mean() == pytest.approx(0, abs=0.001)
