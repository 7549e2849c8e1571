"""Normalized match keys for manually entered text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters. Return null if the result is empty."""
    return nullif(translate(trim(column), ascii_uppercase, ascii_lowercase), lit(""))


def phone_digits(column: str) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders, which have no non-zero digit."""
    return when(col(column).rlike("[1-9]"), regexp_replace(column, "[^0-9]", ""))
