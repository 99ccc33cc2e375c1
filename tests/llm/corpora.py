"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql.functions import lit

from tillwise.sources.tables import literal_table

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ea", "ly", "st"],
    "bb": ["sch", "ung", "ö", "keit", "ß", "ein", "pf", "ü"],
    "cc": ["жи", "во", "ть", "ск", "ая", "по", "ры", "не"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Été İß 😀\u0301 中文\x00\ufeff\xa0\x1c",
    "<|endoftext|> it's 12",
]
# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = "start end key size label score group bucket chunk digest kept ids offset length count weight".split()


def generate_text(seed, n_words, lang="aa"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


def replace_random_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a DataFrame from a dict or list of (id, text) pairs, with up to three partitions and conflicting extra columns."""
    rows = texts.items() if isinstance(texts, dict) else texts
    docs = literal_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))


def assign_doc_ids(*texts):
    """Key the texts by unique, unordered ids that may be negative."""
    return dict(
        zip(
            random.Random(1).sample(range(-50, 10 * len(texts)), len(texts)),
            texts,
            strict=True,
        )
    )


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value (a tuple for multiple columns), asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
