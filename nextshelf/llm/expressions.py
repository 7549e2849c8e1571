"""Helpers for operators built entirely from native Spark expressions."""

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once per row, however often `body` references it.

    Spark does not eliminate common subexpressions inside a lambda, and may inline a column from an earlier
    projection there. Without this binding, a loop over a text's words would re-split the text for every word.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the integers in [0, `count`), or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def map_windows(
    items: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `window_size` items, in order. Bind `items` with `let` first."""
    starts = indices(size(items) - window_size + 1)
    return transform(starts, lambda start: func(F.slice(items, start + 1, window_size)))


def window_hashes(items: Column, window_size: int) -> Column:
    """Hash each sliding window of `window_size` items, in order. Shorter arrays yield a single hash.

    Each pass combines the hashes with a shifted copy to double the span they cover, which is cheaper than slicing.
    Bind `items` with `let` first.
    """

    def hash_pairs(values: Column, shift: int) -> Column:
        return zip_with(
            values,
            F.slice(values, shift + 1, size(values)),
            lambda a, b: xxhash64(a, b),
        )

    span = min(2, window_size)
    hashes = hash_pairs(items, span - 1)
    while span < window_size:
        shift = min(span, window_size - span)
        hashes = let(hashes, partial(hash_pairs, shift=shift))
        span = span + shift
    count = greatest(size(items) - window_size + 1, lit(1))
    return when(size(items) > 0, F.slice(hashes, 1, count)).otherwise(
        array(xxhash64(items))
    )


def total(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
