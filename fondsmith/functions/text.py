"""String expressions. Whitespace is significant and is never trimmed."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"
_NON_LATIN_1 = r"[^\x00-\xFF]"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(""))


def blank_to_null(value: Column | str) -> Column:
    text = as_column(value)
    return F.when(text != "", text)


def null_string() -> Column:
    return F.lit(None).cast("string")


def _is_ascii(value: Column | str) -> Column:
    return F.octet_length(value) == F.length(value)


def ascii_lower(value: Column | str) -> Column:
    """Lowercase A to Z only, so that the result does not depend on locale or Unicode version."""
    translated = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(_is_ascii(value), F.lower(value)).otherwise(translated)


def words(value: Column | str) -> Column:
    """Tokenize a string into lowercase sequences of Unicode letters."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(value)), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def join_or_null(values: Column | str, separator: str) -> Column:
    """Join an array of strings, returning null if the array is empty."""
    return F.when(F.array_size(values) > 0, F.array_join(values, separator))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def normalize_line_endings(value: Column | str) -> Column:
    return F.regexp_replace(value, r"\r\n?", "\n")


def replace_non_latin_1(value: Column | str) -> Column:
    """Replace each code point outside Latin-1 with a single question mark."""
    return F.regexp_replace(value, _NON_LATIN_1, "?")


def count_non_latin_1(value: Column | str) -> Column:
    return F.regexp_count(value, F.lit(_NON_LATIN_1))


def repair_mojibake(value: Column | str) -> Column:
    """Repair UTF-8 text incorrectly decoded as Latin-1, or return null if no repair applies."""
    is_latin_1 = ~F.rlike(value, F.lit(_NON_LATIN_1))
    reinterpreted = F.encode(value, LATIN_1).cast("string")
    return F.when(~_is_ascii(value) & is_latin_1, F.try_validate_utf8(reinterpreted))
