"""Synthetic test texts and pure-Python reference implementations of the text metrics."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "a",
    "A",
    "ก้ 😀 é x",
    "one two  three\r\nfour",
    "x" * 3000,
]

_SYLLABLES = "ba co di fu ga he ki lo mu na pe ri so tu va we".split()


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: Random, count: int) -> str:
    """Generate synthetic text in which every fourth word is a stop word."""
    words = random_words(rng, count)
    return " ".join(
        word if i % 4 else rng.choice(["the", "of", "and"])
        for i, word in enumerate(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text) -> Counter:
    words = split_words((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def with_conflicting_columns(df, *names):
    """Add a literal column for each name, using the column name as its value."""
    return df.withColumns({name: lit(name) for name in names})
