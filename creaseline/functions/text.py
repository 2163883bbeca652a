"""Whitespace trimming and normalized comparison keys for labels and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points that have Unicode's White_Space property.
WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Returns null for null input."""
    # Fast path: most values start with a visible ASCII character, which two byte comparisons detect without a regex.
    return ~text.between("!", "~") & ~text.rlike(r"\P{IsWhite_Space}")


def name_key(name: Column) -> Column:
    """Normalize a player name across scorers by lowercasing it and removing whitespace and periods."""
    return F.regexp_replace(F.lower(name), r"[\p{IsWhite_Space}.]", "")


def venue_stem(label: Column) -> Column:
    """Normalize a venue label to the lowercased letters and digits before its first comma."""
    return F.regexp_replace(
        F.lower(F.substring_index(label, ",", 1)), r"[^\p{L}\p{Nd}]", ""
    )
