"""Language identification for documents that may mix languages.

Each document is modelled as a mixture: every word is drawn from one language, with a likelihood
given by its character n-grams. Expectation-maximisation estimates the proportions, and a language
is added only if the likelihood gain exceeds a penalty. Based on Lui, Lau and Baldwin,
*Automatic detection and language identification of multilingual documents* (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns
from quilltally.llm.characters import CAPITAL, MARK, character_kinds, code_points
from quilltally.llm.rows import make_arrow_udf, share, sanitize_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Log-likelihood penalties for adding a language, scaled by log word count and by word count.
PENALTY = 1.5
PENALTY_PER_WORD = 0.01
# Maximum model size (languages x buckets): more languages means fewer n-gram hash buckets.
MAX_CELLS = 1 << 22
MAX_LANGUAGES = 4096

_MAX_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Weight of the cross-language mean added to each language, so unseen n-grams can't rule one out.
_SMOOTHING = 0.02
_CELLS_AT_ONCE = 1 << 20
_TOLERANCE = 0.001
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of a text's lowercased words to ``2 ** bits`` buckets."""

    kinds: np.ndarray
    bits: int

    def letters(self, text: str) -> np.ndarray:
        """Return the words' code points with a 0 after each word. Empty if there are no letters."""
        points = code_points(text.lower() + " ")
        categories = self.kinds[points]
        if categories.min() > CAPITAL:
            return points[:0]
        in_word = categories <= MARK
        return (points * in_word)[in_word | np.concatenate([[False], in_word[:-1]])]

    def buckets(self, letters: np.ndarray) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash buckets of the n-grams ending at each position."""
        padded = np.concatenate([np.zeros(MAX_NGRAM_LENGTH, np.uint64), letters]) + 1
        hashes = np.uint64(0)
        for lag in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes + padded[MAX_NGRAM_LENGTH - lag : len(padded) - lag]
            ) * _HASH_MULTIPLIER
            yield (hashes >> 64 - self.bits).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities by bucket and language, plus each language's log prior."""

    languages: tuple[str, ...]
    grams: NgramHasher
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        letters = self.grams.letters(text)
        if not len(letters) or not self.languages:
            return UNDETERMINED, 0.0, []
        log_likelihoods, weights = self._word_fits(letters)
        selected, shares = select_mixture(log_likelihoods, weights, self.log_priors)
        order = np.argsort(-shares, kind="stable")
        primary = selected[order[0]]
        # Posterior probability of the primary language, given the words attributed to it
        responsibilities = (
            np.exp(log_likelihoods[:, primary])
            * shares[order[0]]
            / (np.exp(log_likelihoods[:, selected]) @ shares)
        )
        logits = responsibilities @ log_likelihoods + self.log_priors
        confidence = np.exp(logits[primary] - np.logaddexp.reduce(logits))
        mixture = [
            (self.languages[selected[index]], float(shares[index])) for index in order
        ]
        return (
            self.languages[primary],
            min(float(shares.max() * confidence), 1.0),
            mixture,
        )

    def _word_fits(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihoods relative to its best language, and its length weight."""
        ends = np.flatnonzero(letters == 0) + 1
        starts = np.concatenate([[0], ends[:-1]])
        log_likelihoods = np.zeros((len(ends), len(self.languages)))
        chunk_size = max(_CELLS_AT_ONCE // len(self.languages), 1)
        for offset in range(0, len(letters), chunk_size):
            context_size = min(offset, MAX_NGRAM_LENGTH)
            buckets = self.grams.buckets(
                letters[offset - context_size : offset + chunk_size]
            )
            scores = sum(
                self.log_probabilities.take(bucket_ids[context_size:], axis=0)
                for bucket_ids in buckets
            )
            word_slice = slice(
                ends.searchsorted(offset, "right"),
                starts.searchsorted(offset + chunk_size),
            )
            log_likelihoods[word_slice] += np.add.reduceat(
                scores, np.maximum(starts[word_slice] - offset, 0)
            )
        # Rescale to avoid overcounting, since every letter appears in n-grams of all lengths.
        log_likelihoods = (
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ) / MAX_NGRAM_LENGTH
        return np.maximum(log_likelihoods, -30), (ends - starts) * len(ends) / len(
            letters
        )


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit the model by counting ``text`` n-grams per ``lang`` in one pass over the full texts.

    Rows with a null language are skipped, null texts add no n-grams, and duplicates are counted.
    Tasks pre-aggregate their counts before the shuffle, so a dominant language causes no skew.
    """
    labelled_df = examples.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot name languages"
        )
    language_to_index = {language: index for index, language in enumerate(doc_counts)}
    bits = min(
        (MAX_CELLS // max(len(doc_counts), 1)).bit_length() - 1, _MAX_BUCKET_BITS
    )
    hasher = NgramHasher(character_kinds(), bits)
    shape = (len(doc_counts), 1 << bits)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"], strict=True
            ):
                for buckets in hasher.buckets(hasher.letters(text.as_py())):
                    np.add.at(counts[language_to_index[language]], buckets, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": counts.ravel()[nonzero_cells]}
        )

    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(*aliased_columns(n="sum(n)")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (
        frequencies
        + _SMOOTHING * frequencies.sum(axis=0) / max(len(doc_counts), 1)
        + 1 / (counts.sum() + 1)
    )
    log_probabilities = np.ascontiguousarray(np.log(smoothed).T, np.float32)
    return LanguageModel(
        tuple(doc_counts), hasher, log_probabilities, np.log(list(doc_counts.values()))
    )


def detect_language_mixture(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct column with the languages detected in the full text.

    ``mixture`` lists each selected ``lang`` with its ``share`` of the letters, largest first.
    ``lang`` is the primary language, and ``score`` is its share times its posterior probability.
    Ties are broken by training frequency, then by name. A null text, a text with no letters or an
    empty model returns ``und``, a score of 0 and an empty mixture. The result depends only on the
    text, not on other rows or columns, so duplicate rows get the same result.
    """
    broadcast_model = share(spark, model)
    identify_udf = make_arrow_udf(
        lambda doc_text: broadcast_model.value.identify(doc_text),
        "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>",
    )
    return identify_udf(sanitize_text(text))


def select_mixture(
    log_likelihoods: np.ndarray, weights: np.ndarray, log_priors: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select language indices and their shares from a word-by-language log-likelihood matrix.

    Starts with the best single language and greedily adds the one with the largest potential
    log-likelihood gain, stopping when the gain no longer exceeds the penalty.
    """
    likelihoods = np.exp(log_likelihoods)
    penalty = PENALTY * np.log(len(log_likelihoods) + 8) + PENALTY_PER_WORD * len(
        log_likelihoods
    )
    selected = [int(np.argmax(weights @ log_likelihoods + log_priors))]
    shares = np.ones(1)
    current_scores = log_likelihoods[:, selected[0]]
    while len(selected) < log_likelihoods.shape[1]:
        # A language's gain is bounded by its total improvement on the words it scores higher.
        gain_bounds = weights @ np.maximum(log_likelihoods - current_scores[:, None], 0)
        gain_bounds[selected] = 0
        if gain_bounds.max() <= penalty:
            break
        candidates = [*selected, int(gain_bounds.argmax())]
        candidate_shares = estimate_shares(likelihoods[:, candidates], weights)
        candidate_scores = np.log(likelihoods[:, candidates] @ candidate_shares)
        if weights @ (candidate_scores - current_scores) <= penalty:
            break
        selected = candidates
        shares = candidate_shares
        current_scores = candidate_scores
    return selected, shares


def estimate_shares(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate each column's maximum-likelihood mixture proportion by expectation-maximisation."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    weights = weights / weights.sum()
    for _ in range(_MAX_ITERATIONS):
        previous_shares = shares
        shares = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        if abs(shares - previous_shares).max() < _TOLERANCE:
            break
    return shares
