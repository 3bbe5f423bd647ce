"""Toxicity scoring with a chain of linear classifiers, one per category.

Each classifier is a logistic regression on a text's terms and the probabilities predicted by
earlier classifiers (Read et al., *Classifier chains for multi-label classification*, 2011). Each is
trained on its predecessors' out-of-fold predictions, to learn how reliable they are on unseen text.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, broadcast, col, expr, xxhash64

from quilltally.functions.expressions import aliased_columns
from quilltally.llm.rows import make_arrow_udf, share, sanitize_text
from quilltally.sources.scratch import materialise

# Limits on the training sample: the number of texts and the total size of their terms in bytes.
MAX_EXAMPLES = 40_000
MAX_SAMPLE_BYTES = 256 << 20
TOXICITY_THRESHOLD = 0.5

# Common English keywords used to derive three abuse categories from binary toxicity labels
SEED_WORDS = {
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
    "obscene": ("asshole", "bastard", "bitch", "crap", "fuck", "fucking", "shit"),
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
}

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LETTERS = 5
# Feature selection thresholds for a term and category. The odds ratio filters out common words,
# and the log-likelihood ratio filters out chance associations.
_MIN_ODDS_RATIO = 3.0
_MIN_EVIDENCE = 6.0
# Positive examples are rare, and a false negative costs more than a false positive.
_POSITIVE_WEIGHT = 2.0
_PENALTY = 3.0
_NUM_ITERATIONS = 200


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the terms, the intercept and each earlier category's probability."""

    categories: tuple[str, ...]
    vocabulary: Mapping[str, int]
    term_weights: np.ndarray
    link_weights: tuple[np.ndarray, ...]

    def probabilities(self, text: str) -> tuple[float, ...]:
        term_indices = sorted(
            self.vocabulary[term]
            for term in self.vocabulary.keys() & extract_terms(text)
        )
        inputs = [1.0]
        for term_score, weights in zip(
            self.term_weights[:, term_indices].sum(axis=1), self.link_weights
        ):
            inputs.append(float(_sigmoid(term_score + weights @ inputs)))
        return tuple(inputs[1:])


@dataclass(frozen=True)
class _SparseTermMatrix:
    """A sparse binary matrix of examples (``rows``) by terms (``columns``), in COO format."""

    rows: np.ndarray
    columns: np.ndarray
    width: int

    def margins(self, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(self.rows, weights[self.columns], len(dense))
        return term_scores + dense @ weights[self.width :]

    def totals(self, dense: np.ndarray, values: np.ndarray) -> np.ndarray:
        term_totals = np.bincount(self.columns, values[self.rows], self.width)
        return np.concatenate([term_totals, values @ dense])


def extract_terms(text: str) -> set[str]:
    """Return the distinct words of a text and their prefixes, which approximate stemming."""
    words = set(_WORD_PATTERN.findall(text.casefold()))
    return words | {
        word[:_STEM_LETTERS] + "*" for word in words if len(word) >= _STEM_LETTERS
    }


def build_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Build examples for :func:`fit_chain` from ``labels`` with only ``doc_id`` and ``toxic``.

    Returns ``text``, one column per category in ``seeds``, and ``toxic``. A toxic text belongs to a
    category if it contains one of its seed words. At most ``max_examples`` labels are sampled by
    id hash. Null labels are skipped, and conflicting labels resolve to toxic.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(int(toxic)) > 0"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    patterns = {name: "|".join(map(re.escape, words)) for name, words in seeds.items()}
    category_columns = (
        (col("toxic") & sanitize_text().rlike(rf"(?iU)\b({pattern})\b")).alias(name)
        for name, pattern in patterns.items()
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select("text", *category_columns, "toxic")


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str] = (*SEED_WORDS, "toxic"),
    num_folds: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ClassifierChain:
    """Fit one classifier per category, in order, on ``text`` and a 0/1 column for each category.

    Examples are sampled in hash order without truncation, up to ``max_examples`` rows and
    ``max_sample_bytes`` of terms, which also bounds the model size. Spark selects all terms that
    predict a category, and the classifiers are fitted on them on the driver. Duplicate texts count
    once and never span folds. A null label excludes an example from that classifier only, and a
    category without positive examples gets a probability near 0.
    """
    terms_udf = make_arrow_udf(lambda text: list(extract_terms(text)), "array<string>")
    targets = array(*(col(name).cast("int") for name in categories))
    # Bottom-k sketch: duplicates and most near-duplicates share their lowest term hashes.
    sketch_expr = (
        "xxhash64(slice(sort_array(transform(terms, term -> xxhash64(term))), 1, 12))"
    )
    size_expr = "octet_length(array_join(terms, ' '))"
    features = materialise(
        examples.select(
            terms_udf(sanitize_text()).alias("terms"), targets.alias("targets")
        ).select(
            "*",
            *aliased_columns(
                sketch=sketch_expr,
                bytes=size_expr,
                example="monotonically_increasing_id()",
            ),
        )
    )
    sampled_labels = materialise(
        features.groupBy("sketch", "targets")
        .agg(*aliased_columns(example="min(example)", bytes="min_by(bytes, example)"))
        .orderBy("sketch", "targets")
        .limit(max_examples)
        .withColumn("bytes", expr("sum(bytes) OVER (ORDER BY sketch, targets)"))
        .filter(f"bytes <= {max_sample_bytes}")
        .drop("bytes")
    )
    sample = features.join(broadcast(sampled_labels.select("example")), "example")
    vocabulary = _select_informative_terms(sample, sampled_labels, len(categories))

    term_indices_udf = make_arrow_udf(
        lambda terms: sorted(
            vocabulary[term] for term in vocabulary.keys() & terms.split()
        ),
        "array<int>",
    )
    training_data = sample.select(
        term_indices_udf(array_join("terms", " ")).alias("terms"),
        *sampled_labels.columns,
    )
    return _fit_links(
        training_data.toArrow().sort_by("example"),
        tuple(categories),
        vocabulary,
        num_folds,
    )


def predict_category_probabilities(
    spark: SparkSession, chain: ClassifierChain, text: Column | str
) -> Column:
    """Return a struct of per-category probabilities for the full text. Null is scored as empty."""
    broadcast_chain = share(spark, chain)
    fields = ", ".join(f"`{category}`: double" for category in chain.categories)
    score_udf = make_arrow_udf(
        lambda doc_text: broadcast_chain.value.probabilities(doc_text),
        f"struct<{fields}>",
    )
    return score_udf(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that the last classifier scores below ``threshold``.

    Scores depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    probabilities = predict_category_probabilities(docs.sparkSession, chain, "text")
    return docs.filter(probabilities[chain.categories[-1]] < threshold)


def _select_informative_terms(
    sample: DataFrame, sampled_labels: DataFrame, num_categories: int
) -> dict[str, int]:
    base_rates = sampled_labels.selectExpr(
        *(f"avg(targets[{i}])" for i in range(num_categories))
    ).first()
    llr_exprs = ["0D"]
    for i, base_rate in enumerate(base_rates):
        if base_rate is not None and 0 < base_rate < 1:
            term_rate = f"avg(targets[{i}])"
            divergence = f"""{term_rate} * ln({term_rate} / {base_rate}D)
                + coalesce((1 - {term_rate}) * ln((1 - {term_rate}) / {1 - base_rate}D), 0)"""
            min_rate = (
                _MIN_ODDS_RATIO
                * base_rate
                / (1 - base_rate + _MIN_ODDS_RATIO * base_rate)
            )
            llr_exprs.append(
                f"IF({term_rate} > {min_rate}D, count(targets[{i}]) * ({divergence}), 0)"
            )
    informative_terms = (
        sample.selectExpr("explode(terms) AS term", "targets")
        .groupBy("term")
        .agg(
            *aliased_columns(
                examples="count(*)",
                evidence=f"array_max(array({', '.join(llr_exprs)}))",
            )
        )
        .filter(f"examples > 1 AND evidence >= {_MIN_EVIDENCE}")
        .select("term")
    )
    return {
        row.term: index for index, row in enumerate(sorted(informative_terms.collect()))
    }


def _fit_links(
    table: pa.Table,
    categories: tuple[str, ...],
    vocabulary: Mapping[str, int],
    num_folds: int,
) -> ClassifierChain:
    rows = pc.list_parent_indices(table["terms"])
    columns = pc.list_flatten(table["terms"])
    term_matrix = _SparseTermMatrix(
        rows.to_numpy(), columns.to_numpy().astype(np.intp), len(vocabulary)
    )
    labels = (
        pc.list_flatten(table["targets"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(categories))
    )
    fold_ids = table["sketch"].to_numpy() % num_folds
    dense = np.ones((len(table), 1))
    fitted_weights = []
    for target in labels.T:
        fitted_weights.append(
            _fit_logistic_regression(term_matrix, dense, target > 0, target >= 0)
        )
        if len(fitted_weights) < len(categories):
            oof_predictions = np.zeros(len(table))
            for holdout_mask in (fold_ids == fold for fold in range(num_folds)):
                weights = _fit_logistic_regression(
                    term_matrix, dense, target > 0, (target >= 0) & ~holdout_mask
                )
                oof_predictions[holdout_mask] = _sigmoid(
                    term_matrix.margins(dense, weights)
                )[holdout_mask]
            dense = np.column_stack([dense, oof_predictions])
    term_weights = np.array(
        [weights[: term_matrix.width] for weights in fitted_weights]
    )
    link_weights = tuple(weights[term_matrix.width :] for weights in fitted_weights)
    return ClassifierChain(categories, vocabulary, term_weights, link_weights)


def _fit_logistic_regression(
    term_matrix: _SparseTermMatrix,
    dense: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Return term weights followed by ``dense`` weights, by accelerated projected gradient descent.

    Term weights are constrained to be non-negative, so padding a text cannot hide abuse. Terms with
    weaker evidence in the ``train_mask`` examples are regularised more strongly toward 0.
    """
    num_terms = term_matrix.width
    weights = np.zeros(num_terms + dense.shape[1])
    base_rate = ((is_positive & train_mask).sum() + 0.001) / (train_mask.sum() + 1)
    weights[num_terms] = np.log(base_rate / (1 - base_rate))
    if not (is_positive & train_mask).any():
        return weights

    feature_totals = term_matrix.totals(dense, train_mask * 1.0)
    excess_positives = term_matrix.totals(dense, train_mask * (is_positive - base_rate))
    evidence = np.maximum(excess_positives, 0) ** 2 / (
        base_rate * (1 - base_rate) * (feature_totals + 1)
    )
    penalty = _PENALTY / (evidence + 0.01)
    penalty[num_terms] = 0
    row_sums = term_matrix.margins(dense, np.ones_like(weights))
    sample_weights = train_mask * np.where(is_positive, _POSITIVE_WEIGHT, 1)
    step_size = 1 / (term_matrix.totals(dense, sample_weights * row_sums) / 4 + penalty)
    lookahead = weights
    for iteration in range(_NUM_ITERATIONS):
        errors = sample_weights * (
            _sigmoid(term_matrix.margins(dense, lookahead)) - is_positive
        )
        new_weights = lookahead - step_size * (
            term_matrix.totals(dense, errors) + penalty * lookahead
        )
        new_weights[:num_terms] = np.maximum(new_weights[:num_terms], 0)
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return weights


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
