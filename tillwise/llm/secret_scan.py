"""Detect and redact credentials using known patterns and sliding-window Shannon entropy.

Implemented entirely with column expressions, so no Python runs on the executors and there is no shuffle.
Positions are zero-based code point offsets, and ends are exclusive.
"""

from __future__ import annotations

import codecs
import math
import re
import string
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    decode,
    encode,
    exists,
    flatten,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillwise.llm.documents import doc_id, sanitised_text
from tillwise.llm.expressions import indices, let, running_sums

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

# Patterns for an assignment to a credential-like name, an access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used in keys, and the minimum entropy in bits at which a window over it is flagged."""

    alphabet: str
    least_entropy: float


@dataclass(frozen=True)
class EntropyRules:
    """Rules for detecting high-entropy strings. Candidates containing an ``allowed`` pattern are never flagged."""

    window: int = 20
    classes: tuple[CharacterClass, ...] = (
        CharacterClass(string.hexdigits, 3.1),
        CharacterClass(string.ascii_uppercase + string.digits, 3.5),
        CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.8),
    )
    allowed: tuple[str, ...] = (
        # Words, identifiers, numbers and paths: no letter adjacent to a digit, and no three consecutive capitals.
        "^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[A-Z]{3}))",
        # Uppercase words, UUIDs, placeholders and sequential characters.
        "^[A-Z+/_-]+$",
        "^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
        "(?i)example|placeholder|changeme|xxxxxx",
        "(?i)01234567|abcdefgh",
    )


def scan(docs: DataFrame, rules: EntropyRules = EntropyRules()) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` that ``detect_secrets`` finds in each document's full text.

    There is one row per input row, including rows with null or duplicate ids. Null or empty text has no
    secrets. Extra columns are ignored.
    """
    return docs.select(
        doc_id(),
        let(sanitised_text(), lambda text: detect_secrets(text, rules)).alias(
            "secrets"
        ),
    )


def redact(
    docs: DataFrame, mask: str = "[SECRET]", rules: EntropyRules = EntropyRules()
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlaps. All rows, columns and nulls are preserved."""

    def redact_text(text: Column) -> Column:
        return let(
            detect_secrets(text, rules),
            lambda secrets: when(
                size(secrets) > 0, _mask_spans(text, secrets, mask)
            ).otherwise(col("text")),
        )

    return docs.withColumn("text", let(sanitised_text(), redact_text))


def detect_secrets(text: Column, rules: EntropyRules = EntropyRules()) -> Column:
    """Return an array of ``(kind, start, end)``, sorted by start and then by kind: assign, access, hex, entropy.

    Matches of the same kind are leftmost and non-overlapping, but different kinds may overlap. The
    allow-list only suppresses entropy findings.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    combined_alphabet = "".join(
        sorted({char for char_class in rules.classes for char in char_class.alphabet})
    )
    matches_by_kind = array(
        F.filter(_find_matches(text, ASSIGNMENT_PATTERN), has_long_value),
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, HEX_STRING_PATTERN),
        F.filter(
            _find_matches(text, _build_run_pattern(combined_alphabet, rules.window)),
            lambda match: _is_high_entropy(match["value"], rules),
        ),
    )

    def to_sortable_spans(matches: Column, kind_idx: Column) -> Column:
        return transform(
            matches,
            lambda match: struct(match["start"], kind_idx.alias("kind"), match["end"]),
        )

    def with_kind_name(span: Column) -> Column:
        kinds = lit([*PATTERN_KINDS, ENTROPY_KIND])
        return struct(kinds[span["kind"]].alias("kind"), span["start"], span["end"])

    return transform(
        sort_array(flatten(transform(matches_by_kind, to_sortable_spans))),
        with_kind_name,
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy in bits over all sliding windows of ``run``.

    ``run`` must have at least ``window`` characters, all from ``alphabet``. For character counts ``c``,
    the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step changes only two counts, so
    the sum is updated incrementally.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 2)]
    term_deltas = lit([terms[count + 1] - terms[count] for count in range(window + 1)])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(counts, total, min_total).cast(
            "struct<counts: array<int>, total: double, least: double>"
        )

    def compute_max_entropy(symbols: Column) -> Column:
        def update_state(state: Column, position: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[position]
            outgoing = when(position >= window, symbols[position - window]).otherwise(
                -1
            )
            decrement = when(
                outgoing >= 0, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            total = state["total"] + when(
                incoming != outgoing, term_deltas[counts[incoming]] - decrement
            ).otherwise(0.0)
            new_counts = transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            return build_state(
                new_counts,
                total,
                when(position >= window - 1, least(state["least"], total)),
            )

        initial_state = build_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None)
        )
        return (
            math.log2(window)
            - aggregate(indices(0, size(symbols)), initial_state, update_state)["least"]
            / window
        )

    return let(
        transform(split(run, ""), lambda char: instr(lit(alphabet), char) - 1),
        compute_max_entropy,
    )


def _is_high_entropy(candidate: Column, rules: EntropyRules) -> Column:
    """Check whether a run of any class's alphabet reaches its entropy threshold, unless the candidate is allowed."""

    def meets_threshold(char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            candidate, lit(_build_run_pattern(char_class.alphabet, rules.window)), 0
        )
        return exists(
            runs,
            lambda run: max_window_entropy(run, char_class.alphabet, rules.window)
            >= char_class.least_entropy,
        )

    is_allowed = reduce(or_, map(candidate.rlike, rules.allowed), lit(False))
    return ~is_allowed & reduce(or_, map(meets_threshold, rules.classes))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches with their positions, computed from cumulative match and gap lengths."""

    def with_positions(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values, ends, lambda value, end: struct(end - length(value), end, value)
        )
        return when(size(values) > 0, matches.cast(_MATCHES_SCHEMA)).otherwise(
            array().cast(_MATCHES_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_positions)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans with ``mask``.

    With starts and ends sorted independently, gaps lie exactly where the n-th end precedes the next start.
    The text is sliced as UTF-32, which allows indexing without scanning from the beginning. Each slice is
    prefixed with a byte-order mark so the decoder cannot mistake a character of the text for one.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], length(text))

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return when(start <= end, decode(gap_bytes, "UTF-32"))

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), mask)

    return let(encode(text, "UTF-32"), join_gaps)
