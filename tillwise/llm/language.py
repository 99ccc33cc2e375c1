"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word found in any language's vocabulary is scored by its log frequency in each language.
Out-of-vocabulary words back off to the longest character n-gram size with at least one match. A text's
score is the mean over all its words. Words are lowercased runs of letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillwise.llm.arrays import (
    segments_to_binary,
    flatten_bytes,
    splitmix64,
    lengths_to_segment_ids,
    pair_hashes,
    concat_ranges,
    reduce_sliding_windows,
    hash_spans,
)
from tillwise.llm.documents import (
    doc_id,
    map_sub_batches,
    broadcast_model,
    sanitised_text,
)
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize, scope

UNDETERMINED = "und"
WHOLE_WORDS = 0
# Larger sub-batches contain more repeated words, which only need to be processed once.
SUB_BATCH_BYTES = 4 << 20

_ASCII_LETTERS_ONLY = np.array(
    [
        byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Frequencies:
    """Lookup table from sorted hashes of words, or n-grams of one size, to a language and its gain.

    The gain is the log10 frequency relative to the baseline assumed for features unseen in a language.
    """

    keys: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages, with frequency tables for whole words, then 1-grams, 2-grams and so on."""

    languages: tuple[str, ...]
    tables: tuple[Frequencies, ...]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a gain matrix with one row per word and one column per language."""
        n_languages = len(self.languages)
        unresolved = np.arange(len(words))
        gains = np.zeros((len(words), n_languages))
        for ngram_size in (WHOLE_WORDS, *range(len(self.tables) - 1, 0, -1)):
            table, (word_indices, keys) = self.tables[ngram_size], _hash_features(
                words.take(unresolved), ngram_size
            )
            encoded = pa.array(keys).dictionary_encode()
            unique_keys, key_indices = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy(),
            )
            starts, stops = (
                np.searchsorted(table.keys, unique_keys, side)[key_indices]
                for side in ("left", "right")
            )
            entry_indices = concat_ranges(starts, stops - starts)
            flat_indices = (
                np.repeat(word_indices, stops - starts) * n_languages
                + table.language[entry_indices]
            )
            sums = np.bincount(
                flat_indices, table.gain[entry_indices], len(unresolved) * n_languages
            ).reshape(len(unresolved), n_languages)
            match_counts = np.bincount(word_indices, stops > starts, len(unresolved))
            gains[unresolved] = sums / np.maximum(match_counts, 1)[:, None]
            unresolved = unresolved[match_counts == 0]
        return gains


def fit(
    docs: DataFrame, longest_gram: int = 4, model_size: int = 4_000_000
) -> LanguageModel:
    """Fit word and n-gram frequencies on rows with a non-null ``lang``. Rows are not deduplicated.

    The model has at most ``model_size`` entries regardless of corpus size. Each language and feature
    type gets an equal quota and keeps features with a relative frequency of at least ``1 / quota``.
    Rarer words are treated as out-of-vocabulary and scored by their n-grams.
    """
    texts_df = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitised_text()
    )
    with scope(docs.sparkSession):
        batch_words_df = map_sub_batches(
            texts_df,
            _count_words,
            "lang string, word string, uses bigint",
            portion_bytes=SUB_BATCH_BYTES,
        )
        word_counts_df = batch_words_df.groupBy("lang", "word").agg(
            F.sum("uses").alias("uses")
        )
        schema_ddl = "lang string, size int, key bigint, uses bigint"
        batch_features_df = map_sub_batches(
            word_counts_df,
            partial(_count_features, longest_gram),
            schema_ddl,
            sized_by="word",
        )
        feature_counts_df = materialize(
            batch_features_df.groupBy("lang", "size", "key").agg(
                F.sum("uses").alias("uses")
            )
        )
        totals_df = materialize(
            feature_counts_df.groupBy("lang", "size").agg(F.sum("uses").alias("total"))
        )
        frequency = (col("uses") / col("total")).alias("share")
        frequencies_df = lookup(
            feature_counts_df, totals_df, ["lang", "size"], ["key"], "inner"
        ).select("lang", "size", "key", frequency)
        entries = frequencies_df.filter(
            col("share") >= totals_df.count() / model_size
        ).toArrow()
    languages = sorted(pc.unique(entries["lang"]).to_pylist())

    def build_table(ngram_size: int) -> Frequencies:
        table_entries = entries.filter(pc.field("size") == ngram_size).sort_by(
            [("key", "ascending"), ("lang", "ascending")]
        )
        language_indices = pc.index_in(
            table_entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        gain = np.log10(table_entries["share"].to_numpy()) + math.log10(2 * model_size)
        return Frequencies(
            table_entries["key"].to_numpy(), language_indices, gain.astype(np.float32)
        )

    return LanguageModel(
        tuple(languages), tuple(map(build_table, range(longest_gram + 1)))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` from 0 to 1, without a shuffle.

    The score is the predicted language's probability, based on the mean word gain over the full text.
    Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. There is one row per input row regardless of its ID, and
    extra columns are ignored.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def predict_batch(rows: pa.RecordBatch) -> dict:
        local_model = get_model()
        vocabulary, word_indices, row_indices = _tokenize_words(rows["text"])
        n_words = np.bincount(row_indices, minlength=len(rows))
        predictions = np.full(len(rows), len(local_model.languages))
        scores = np.zeros(len(rows))
        if local_model.languages:
            sums = np.stack(
                [
                    np.bincount(row_indices, gains[word_indices], len(rows))
                    for gains in local_model.word_gains(vocabulary).T
                ]
            )
            means = sums[:, n_words > 0] / n_words[n_words > 0]
            predictions[n_words > 0] = means.argmax(axis=0)
            scores[n_words > 0] = 1 / (10 ** (means - means.max(axis=0))).sum(axis=0)
        labels = pa.array([*local_model.languages, UNDETERMINED])
        return {
            "doc_id": rows["doc_id"],
            "lang_pred": labels.take(predictions),
            "score": scores,
        }

    texts_df = docs.select(doc_id(), sanitised_text())
    return map_sub_batches(
        texts_df,
        predict_batch,
        "doc_id bigint, lang_pred string, score double",
        portion_bytes=SUB_BATCH_BYTES,
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a vocabulary, plus the vocabulary index and row index of each word occurrence.

    ASCII is normalised with a byte lookup table, so the slower Unicode rules run only on distinct tokens.
    """
    data, offsets = flatten_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        segments_to_binary(_ASCII_LETTERS_ONLY.take(data), offsets).view(pa.string())
    )
    encoded = tokens.flatten().dictionary_encode()
    token_words = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"\P{L}+")
    vocabulary = token_words.flatten()
    token_indices = encoded.indices.to_numpy()
    counts = token_words.value_lengths().to_numpy()[token_indices]
    word_indices = concat_ranges(token_words.offsets.to_numpy()[token_indices], counts)
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[word_indices]
    return (
        vocabulary,
        word_indices[is_word],
        np.repeat(lengths_to_segment_ids(tokens.value_lengths().to_numpy()), counts)[
            is_word
        ],
    )


def _hash_features(words: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes: one per whole word, or one per n-gram of the space-padded word."""
    if ngram_size == WHOLE_WORDS:
        data, offsets = flatten_bytes(words)
        return np.arange(len(words)), hash_spans(data, offsets[:-1], offsets[1:]).view(
            np.int64
        )
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = lengths_to_segment_ids(pc.utf8_length(padded).to_numpy())
    hashes = reduce_sliding_windows(splitmix64(code_points), ngram_size, pair_hashes)
    # Every word is padded with spaces, so the space unigram carries no information.
    is_valid = (
        word_indices[: len(hashes)] == word_indices[ngram_size - 1 :]
        if ngram_size > 1
        else code_points != ord(" ")
    )
    return word_indices[: len(hashes)][is_valid], hashes[is_valid].view(np.int64)


def _group_by_language(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (lang, rows.filter(pc.equal(rows["lang"], lang)))
        for lang in rows["lang"].unique()
    )


def _count_words(rows: pa.RecordBatch) -> dict:
    batches = []
    for lang, lang_rows in _group_by_language(rows):
        vocabulary, word_indices, _ = _tokenize_words(lang_rows["text"])
        counts = np.bincount(word_indices, minlength=len(vocabulary))
        batches.append(
            pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "word": vocabulary,
                    "uses": counts,
                }
            )
        )
    return _counts_to_columns(batches)


def _count_features(longest_gram: int, words: pa.RecordBatch) -> dict:
    batches = []
    for lang, lang_rows in _group_by_language(words):
        for ngram_size in range(longest_gram + 1):
            word_indices, keys = _hash_features(lang_rows["word"], ngram_size)
            encoded = pa.array(keys).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), lang_rows["uses"].to_numpy()[word_indices]
            ).astype(np.int64)
            constant_columns = {
                "lang": pa.repeat(lang, len(counts)),
                "size": np.full(len(counts), ngram_size, np.int32),
            }
            batches.append(
                pa.record_batch(
                    {**constant_columns, "key": encoded.dictionary, "uses": counts}
                )
            )
    return _counts_to_columns(batches)


def _counts_to_columns(batches: list[pa.RecordBatch]) -> dict:
    combined = pa.concat_batches(batches)
    nonzero = combined.filter(pc.greater(combined["uses"], 0))
    return dict(zip(nonzero.column_names, nonzero.columns, strict=True))
