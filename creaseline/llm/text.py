"""Column expressions for text. Whitespace means the six ASCII characters below, and null text is treated as empty."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text on whitespace into an array of words."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text."""
    return F.size(words(text)).cast("bigint")


def remove_white_space(text: Column | str = "text") -> Column:
    """Remove all whitespace from the text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text_or_empty(text)
    )


def hex_digits(number: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits, treating it as unsigned."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))
