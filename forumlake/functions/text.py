"""Column expressions for tokenizing question text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only non-ASCII characters that produce ASCII letters when lowercased.
_CHARS_LOWERCASING_TO_ASCII = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"


def words(*texts: Column | str) -> Column:
    """Extract runs of ASCII letters as an array of lowercase tokens, keeping duplicates."""
    text = F.concat_ws(" ", *texts)
    for character in _CHARS_LOWERCASING_TO_ASCII:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def tokenize_for_search(*texts: Column | str) -> Column:
    """Extract runs of Unicode letters, marks and numbers as tokens, lowercasing only A-Z."""
    lowercased = F.translate(F.concat_ws(" ", *texts), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
