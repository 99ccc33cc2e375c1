"""Tests for the quality classifier and language identification, using held-out texts and hand-built cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, nullif

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tillwise.llm import factorisation_machine, language, quality
from tillwise.llm.factorisation_machine import SparseRows
from tillwise.sources.tables import literal_table


def generate_low_quality_text(seed):
    """Generate deliberately low-quality text: all uppercase, repetitive or symbol-heavy."""
    words = generate_text(seed, 20 + seed % 150).split()
    variants = (
        [word.upper() + "!!" for word in words],
        words[:3] * 40,
        [word + "$#%" for word in words],
    )
    return " ".join(random.Random(seed).choice(variants))


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = rng.normal(0, 0.3, (20, 5))
    features = rng.permutation(20)[:7]
    values = rng.normal(size=7)
    terms = model[features] * values[:, None]
    logit = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    probabilities = factorisation_machine.predict_probabilities(
        model, SparseRows(features, values, np.array([0, 0, 7]))
    )
    assert probabilities.tolist() == pytest.approx([0.5, 1 / (1 + np.exp(-logit))])


def test_pairwise_interactions_learn_xor(spark):
    examples = spark.range(9000).selectExpr(
        "id AS key",
        "int(id % 2 != id DIV 2 % 2) AS label",
        "array(int(id % 2), int(2 + id DIV 2 % 2)) AS features",
        "array(float(1), float(1)) AS values",
    )
    cases = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    probabilities = factorisation_machine.predict_probabilities(
        factorisation_machine.fit(examples, 4), cases
    )
    assert probabilities.tolist() == pytest.approx([0, 1, 1, 0], abs=0.05)


def test_quality_model_classifies_held_out_texts(spark):
    corpus = {
        seed: (
            generate_text(seed, 20 + seed % 150)
            if seed % 4
            else generate_low_quality_text(seed)
        )
        for seed in range(600)
    }
    corpus |= {
        1001: generate_text(1, 200_000),
        1004: generate_text(2, 30) + " spam" * 100_000,
    }
    docs = create_documents_df(
        spark, corpus | dict(enumerate(EDGE_CASE_TEXTS, -10))
    ).withColumn("views", nullif("doc_id", lit(7)))
    labels = [
        *[(seed, int(seed % 4 > 0)) for seed in range(300)],
        (1, 1),
        (None, 1),
        (301, None),
        (9999, 0),
        (-10, 0),
    ]
    model = quality.fit(
        docs,
        literal_table(spark, labels, "doc_id bigint, label int"),
        ["views"],
        max_labelled=200,
    )
    scores = collect_by_id(quality.score(docs, model), "score")
    assert len(scores) == len(corpus) + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[seed] >= 0.7) == (seed % 4 > 0) for seed in corpus if seed >= 300
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (lang, generate_text(seed, 60, lang))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        ("bb", "Whealywhealy"),
        (None, "qqq"),
        ("dd", None),
        ("ee", "12 34"),
        ("yy", "zzz"),
        ("xx", "zzz"),
    ]
    return language.fit(literal_table(spark, rows, "lang string, text string"))


def test_identifies_language_of_held_out_texts(spark, language_model):
    cases = [
        (generate_text(seed, 5 + seed % 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + ٣ 😀 — ²")]
    cases += [
        (generate_text(1, 500, "aa") + " " + generate_text(1, 200_000, "cc"), "cc"),
        ("«ЖИВО»—ПО", "cc"),
        ("zzz", "xx"),
    ]
    docs = create_documents_df(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    )
    predictions = collect_by_id(
        language.identify_language(docs, language_model), "lang_pred", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(len(cases))] == [
        lang for _, lang in cases
    ]
    assert all(
        0 < score <= 1 if lang != "und" else score == 0
        for lang, score in predictions.values()
    )


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(
    language_model,
):
    gains = language_model.word_gains(
        pa.array(["whealywhealy", "whealywhealywh", "qжq", "qqq"])
    )
    assert [language_model.languages[index] for index in gains[:3].argmax(axis=1)] == [
        "bb",
        "aa",
        "cc",
    ]
    assert not gains[3].any()


def test_language_model_respects_size_limit(spark):
    docs = literal_table(
        spark,
        [(lang, generate_text(1, 3000, lang)) for lang in SYLLABLES],
        "lang string, text string",
    )
    assert (
        100
        < sum(len(table.keys) for table in language.fit(docs, model_size=1500).tables)
        <= 1500
    )
