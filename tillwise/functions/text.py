"""String helpers for trimming whitespace and serialising product lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, btrim, coalesce, col, lit, substring, when

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
LIST_SEPARATOR = "|"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this includes tabs and non-breaking spaces."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: searching WHITE_SPACE is slow, and most strings start and end with a visible ASCII character.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def join_codes(codes: Column | str) -> Column:
    """Join an array of codes as ``a|b|c``. A null array becomes an empty string."""
    return coalesce(array_join(codes, LIST_SEPARATOR), lit(""))
