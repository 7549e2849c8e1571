"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Most words carry no toxicity signal, and their combined noise would outweigh the few that do. A word therefore
gets its own counts only if its frequency differs significantly between the classes. Otherwise it falls back to
its stem, if that is discriminative, or to a single out-of-vocabulary (OOV) symbol. A discriminative bigram also
gets a symbol, which replaces that of its second word, so a phrase can carry signal even when its words do not.
Both models back off to shared continuation counts, so a term unseen in one class has nonzero probability there.

A text's margin is its per-word log-likelihood ratio, which logistic calibration converts to a score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    greatest,
    least,
    log,
    xxhash64,
    zeroifnull,
)

from nextshelf.llm.batches import (
    EncodedWords,
    batch_udf,
    combine,
    hash_strings,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    run_starts,
    iter_slices,
    split_words,
)
from nextshelf.llm.frames import broadcast_if_small
from nextshelf.session import SHUFFLE_CLEANUP_CONF, tuned
from nextshelf.sources.scratch import materialize

DISCOUNT = 0.75
STEM_LENGTH = 5

# A word, stem or bigram is selected only if its rate in one class is at least this multiple of its rate in the other.
MIN_RATE_RATIO = 3

_OOV_SYMBOL = 0
_PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„–—…"


class BigramModelPair:
    """Toxic and non-toxic bigram models. Symbol 0 is OOV, and symbol n is the n-th selected term hash in `terms`."""

    def __init__(self, terms: pd.Index, bigrams: pd.DataFrame):
        """Build both models from `bigrams`, the `count` of each (`previous`, `symbol`) per `toxic` label (0 or 1)."""
        self.terms, vocab_size = terms, len(terms) + 1
        toxic, previous, symbol, count = (
            bigrams[["toxic", "previous", "symbol", "count"]].to_numpy(np.int64).T
        )
        self._bigrams = pd.Index((toxic * vocab_size + previous) * vocab_size + symbol)

        def count_by_class(
            symbols: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(
                toxic * vocab_size + symbols, weights, 2 * vocab_size
            ).reshape(2, vocab_size)

        # The OOV symbol represents many words, so each occurrence after it counts as a distinct context.
        continuations = count_by_class(
            symbol, np.where(previous == _OOV_SYMBOL, count, 1)
        )
        contexts = count_by_class(previous, count)
        shared_probs = _discounted_probabilities(
            continuations.sum(axis=0), np.full(vocab_size, 1 / vocab_size)
        )
        self._lower = np.stack(
            [
                _discounted_probabilities(counts, shared_probs)
                for counts in continuations
            ]
        )
        self._backoff = np.where(
            contexts > 0,
            DISCOUNT * count_by_class(previous) / np.maximum(contexts, 1),
            1,
        )
        self._direct = np.append((count - DISCOUNT) / contexts[toxic, previous], 0)

    def probability(
        self, toxic: int, previous: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each symbol given the previous one, under the given class's model."""
        vocab_size = len(self.terms) + 1
        bigram_idx = self._bigrams.get_indexer(
            (toxic * vocab_size + previous) * vocab_size + symbols
        )
        return (
            self._direct[bigram_idx]
            + self._backoff[toxic, previous] * self._lower[toxic, symbols]
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to non-toxic."""
        previous, symbols, sizes = _bigrams(texts, self.terms)
        ratios = self.probability(1, previous, symbols) / self.probability(
            0, previous, symbols
        )
        return np.bincount(parent_indices(sizes), np.log(ratios)) / sizes


@dataclass(frozen=True)
class ToxicityModel:
    """A bigram model pair and the logistic calibration that maps its margin, divided by `unit`, to a score."""

    models: BigramModelPair
    unit: float
    slope: float
    intercept: float

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
    ) -> "ToxicityModel":
        """Train on the full `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

        At most `max_examples` ids are sampled by hash, which bounds the model size. Every discriminative word,
        stem and bigram in the sample is selected. An id with both labels is toxic; null ids and labels are
        ignored. If no term is discriminative, every text scores roughly the fraction of toxic examples. With no
        examples, every text scores below 0.5.
        """
        labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        labels = labels.groupBy("doc_id").agg(
            F.max("toxic").cast("long").alias("toxic")
        )
        labels = materialize(
            labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast_if_small(labels), "doc_id")
            .drop("doc_id")
        )

        terms = _select_discriminative_terms(examples, 1).append(
            _select_discriminative_terms(examples, 2)
        )
        models = BigramModelPair(terms, _count_bigrams(examples, terms))
        margin = batch_udf(lambda texts: pa.array(models.margins(texts)), "double")(
            col("text")
        )
        margin_counts = (
            examples.groupBy(margin.alias("margin"), "toxic").count().toArrow()
        )
        margins, toxic, counts = (column.to_numpy() for column in margin_counts.columns)
        scale = (
            float(np.median(np.abs(margins).repeat(counts))) if len(margins) else 0
        ) or 1
        return cls(
            models, scale, *_fit_calibration(np.arcsinh(margins / scale), toxic, counts)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or wordless text counts as one neutral word."""
        models = self.models
        scale = self.unit
        slope = self.slope
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(slope * np.arcsinh(models.margins(texts) / scale) + intercept)
            )

        return batch_udf(score_batch, "double")(text)


def _words(texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
    """Return the words with punctuation removed, and the hashes of the lowercased distinct words and their stems."""
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACES)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(cleaned, pa.binary()).view(pa.string()))
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _TYPOGRAPHIC_MARKS))
    stem_hashes = combine(
        hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)), 1
    )
    return words, hash_strings(normalized).view(np.int64), stem_hashes.view(np.int64)


def _bigrams(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous and current symbol for every word, and the word count of each text."""
    words, word_hashes, stem_hashes = _words(texts)
    word_idx = terms.get_indexer(word_hashes)
    stem_idx = terms.get_indexer(stem_hashes)
    unigram_idx = np.where(word_idx >= 0, word_idx, stem_idx)[words.codes]
    bigram_idx = terms.get_indexer(_bigram_hashes(words, word_hashes))
    symbols = np.where(bigram_idx >= 0, bigram_idx, unigram_idx) + 1
    symbols = np.insert(
        symbols, sizes_to_offsets(words.sizes)[:-1][words.sizes == 0], _OOV_SYMBOL
    )
    sizes = np.maximum(words.sizes, 1)
    return _lag_values(symbols, sizes), symbols, sizes


def _lag_values(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lag `values` by one within texts of the given `sizes`, filling each first position with the OOV symbol."""
    return np.where(local_indices(sizes) > 0, np.roll(values, 1), _OOV_SYMBOL)


def _bigram_hashes(words: EncodedWords, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of the bigram ending at each word."""
    hashes = word_hashes[words.codes].view(np.uint64)
    return combine(_lag_values(hashes, words.sizes), hashes).view(np.int64)


def _iter_texts_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for toxic in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["toxic"], toxic))
            ):
                yield toxic, texts


def _compute_term_stats(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and a 64-bit context sketch for each class and term of `order` words."""
    for toxic, texts in _iter_texts_by_class(batches):
        words, word_hashes, stem_hashes = _words(texts)
        preceding = sequence = word_hashes[words.codes].view(np.uint64)
        for _ in range(order):
            preceding = _lag_values(preceding, words.sizes)
        following = _lag_values(sequence[::-1], words.sizes[::-1])[::-1]
        valid = local_indices(words.sizes) >= order - 1
        text_idx = parent_indices(words.sizes)[valid]
        context_bits = 1 << (combine(preceding, following).view(np.int64)[valid] & 63)
        for hashes in (
            (word_hashes[words.codes], stem_hashes[words.codes])
            if order == 1
            else (_bigram_hashes(words, word_hashes),)
        ):
            term_idx, terms = pd.factorize(hashes[valid])
            sketches = np.zeros(len(terms), np.int64)
            term_text_keys = np.sort(term_idx * len(texts) + text_idx)
            np.bitwise_or.at(sketches, term_idx, context_bits)
            doc_freqs = np.bincount(
                term_text_keys[run_starts(term_text_keys)] // len(texts)
            )
            columns = {
                "term": terms,
                "toxic": np.full(len(terms), toxic),
                "texts": doc_freqs,
                "around": sketches,
            }
            yield pa.record_batch(columns)


def _select_discriminative_terms(examples: DataFrame, order: int) -> pd.Index:
    """Select terms of `order` words whose rates differ by class, using a G-test adjusted for multiple comparisons.

    Occurrences count as independent only if they are in different texts and between different words, so neither
    one long text nor many duplicates of a text can make a term significant.
    """
    schema = "term long, toxic long, texts long, around long"
    term_stats = examples.mapInArrow(
        lambda batches: _compute_term_stats(batches, order), schema
    )
    unset_bits = 64 - bit_count(bit_or("around"))
    counts = least(F.sum("texts"), F.round(-64 * log(unset_bits / 64)))
    counts = (
        term_stats.repartition("term")
        .groupBy("term", "toxic")
        .agg(counts.alias("uses"))
    )
    toxic = col("toxic")
    nontoxic = col("ordinary")
    counts = counts.groupBy("term").agg(
        F.sum(col("uses") * toxic).alias("toxic"),
        F.sum(col("uses") * (1 - toxic)).alias("ordinary"),
    )
    with tuned(examples.sparkSession, SHUFFLE_CLEANUP_CONF):
        counts = materialize(counts.where(toxic + nontoxic > 1))
    num_tests, total_toxic, total_nontoxic = counts.agg(
        F.count("*"), F.sum(toxic), F.sum(nontoxic)
    ).first()
    if not (total_toxic and total_nontoxic):
        return pd.Index([], np.int64)

    def deviance(observed: Column, class_total: float) -> Column:
        expected = (toxic + nontoxic) * class_total / (total_toxic + total_nontoxic)
        return zeroifnull(2 * observed * log(observed / expected))

    # Without Williams' correction, the test overstates the significance of low counts in the minority class.
    imbalance = (total_toxic + total_nontoxic) ** 2 / (total_toxic * total_nontoxic)
    correction = 1 + (imbalance - 1) / (6 * (toxic + nontoxic))
    g_statistic = (
        deviance(toxic, total_toxic) + deviance(nontoxic, total_nontoxic)
    ) / correction
    rates = toxic / total_toxic, nontoxic / total_nontoxic
    is_selected = (g_statistic >= 1.5 * math.log(num_tests)) & (
        greatest(*rates) >= MIN_RATE_RATIO * least(*rates)
    )
    return pd.Index(
        np.sort(counts.where(is_selected).select("term").toArrow()["term"].to_numpy()),
        np.int64,
    )


def _count_bigrams(examples: DataFrame, terms: pd.Index) -> pd.DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, texts in _iter_texts_by_class(batches):
            previous, symbols, _ = _bigrams(texts, terms)
            pairs, counts = np.unique(previous << 32 | symbols, return_counts=True)
            columns = [
                np.full(len(pairs), toxic),
                pairs >> 32,
                pairs & 0xFFFFFFFF,
                counts,
            ]
            yield pa.record_batch(columns, ["toxic", "previous", "symbol", "count"])

    partial_counts = examples.mapInArrow(
        count_partition, "toxic long, previous long, symbol long, count long"
    )
    return (
        partial_counts.groupBy("toxic", "previous", "symbol")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )


def _discounted_probabilities(
    counts: np.ndarray, backoff_probs: np.ndarray
) -> np.ndarray:
    """Convert counts to probabilities by absolute discounting, redistributing the freed mass by `backoff_probs`."""
    if not counts.any():
        return backoff_probs
    return (
        np.maximum(counts - DISCOUNT, 0)
        + DISCOUNT * np.count_nonzero(counts) * backoff_probs
    ) / counts.sum()


def _fit_calibration(
    margins: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept, weakly regularized towards zero slope and a non-toxic score."""
    features = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([0.0, -1.0])
    weights, l2_reg = prior, 0.1
    for _ in range(100):
        fitted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (toxic - fitted)) - l2_reg * (weights - prior)
        step = np.linalg.solve(
            features.T * (counts * fitted * (1 - fitted)) @ features
            + l2_reg * np.eye(2),
            gradient,
        )
        weights = weights + step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
