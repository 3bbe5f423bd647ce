"""Document quality scoring from text statistics, using calibrated kernel ridge regression.

Random Fourier features (Rahimi and Recht, *Random features for large-scale kernel machines*, 2007)
approximate a Gaussian kernel with a linear model of fixed dimension. Its normal equations are sums
over rows, so each task computes a partial aggregate and all labelled rows are used. Isotonic
regression on leave-one-out scores then calibrates the ridge score to a probability.
"""

import math
import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quilltally.functions.expressions import aliased_columns
from quilltally.llm.characters import (
    CHAR_CLASSES,
    SENTENCE_PUNCTUATION,
    character_kinds,
    code_points,
)
from quilltally.llm.rows import make_arrow_udf, sanitize_text
from quilltally.sources.scratch import materialise

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "word_variety",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "finished_line_share",
    "compression",
)

# Round ridge scores to this many decimal places to bound the number of distinct calibration inputs.
_SCORE_DIGITS = 3


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier feature map for a Gaussian kernel, with a trailing intercept feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(means), n_features)) / length_scales[:, None]
        return cls(
            frequencies, rng.uniform(0, 2 * np.pi, n_features) - means @ frequencies
        )

    def features(self, statistics: pa.ListArray) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosine_features = np.cos(inputs @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve from ascending ``levels`` to ``probabilities``."""

    fourier: FourierMap
    weights: np.ndarray
    levels: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability (0 to 1) that a text with these statistics is labelled good."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            ridge_scores = np.round(self.fourier.features(batch) @ self.weights, 9)
            return pa.array(np.interp(ridge_scores, self.levels, self.probabilities))

        return predict_probability(statistics)


def text_statistics(text: Column | str) -> Column:
    """Compute statistics over the full text, as an array in ``STATISTIC_NAMES`` order.

    Null text is treated as empty and scored normally. The result depends only on the text, not on
    other rows or columns, so duplicate rows get identical statistics.
    """
    char_classes = character_kinds()
    statistics_udf = make_arrow_udf(
        lambda value: _compute_statistics(value, char_classes), "array<double>"
    )
    return statistics_udf(sanitize_text(text))


def fit_quality_model(
    examples_df: DataFrame,
    features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the ``statistics`` and ``label`` (1 for good, else 0) of all rows.

    Rows with a null label are skipped, and duplicate rows count once per occurrence. With no
    training examples, every text scores 0.5. The kernel width is ``bandwidth`` times the typical
    distance of the standardised statistics from their mean. Tied scores get the same probability.
    """
    labelled_df = examples_df.filter("label IS NOT NULL AND statistics IS NOT NULL")
    labelled_df = materialise(
        labelled_df.selectExpr("statistics", "double(int(label) > 0) AS label")
    )
    columns = [f"statistics[{index}]" for index in range(len(STATISTIC_NAMES))]
    n_rows, means, stddevs = labelled_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'coalesce(avg({column}), 0)' for column in columns)})",
        f"array({', '.join(f'greatest(stddev_pop({column}), 0.02)' for column in columns)})",
    ).first()
    length_scales = np.array(stddevs) * bandwidth * math.sqrt(len(STATISTIC_NAMES))
    fourier = FourierMap.draw(np.array(means), length_scales, features, seed)
    if not n_rows:
        return QualityModel(
            fourier, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
        )

    gram, moments = _compute_normal_equations(labelled_df, fourier)
    # Avoid `inv`: OpenBLAS can deadlock in its LU step once a process has forked, as PySpark's has.
    gram_inverse = np.linalg.pinv(gram + ridge * np.eye(features + 1), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        fourier, weights, *_fit_calibration(labelled_df, fourier, gram_inverse, weights)
    )


def _compute_statistics(text: str, char_classes: np.ndarray) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    class_counts = np.bincount(
        char_classes[code_points(text)], minlength=len(CHAR_CLASSES)
    )
    n_lower, n_upper, n_marks, n_digits, n_spaces, n_punctuation, n_symbols = (
        class_counts.tolist()
    )
    n_non_space = max(len(text) - n_spaces, 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    utf8 = text.encode()
    return [
        math.log(n_words),
        math.log(n_non_space / n_words),
        math.log(n_words / n_lines),
        (n_lower + n_upper + n_marks) / n_non_space,
        n_upper / n_non_space,
        n_digits / n_non_space,
        n_punctuation / n_non_space,
        n_symbols / n_non_space,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in SENTENCE_PUNCTUATION for line in lines) / n_lines,
        min(len(zlib.compress(utf8, 1)) / (len(utf8) + 1), 1),
    ]


def _compute_normal_equations(
    examples_df: DataFrame, fourier: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by adding each task's upper-triangular partial sums element-wise."""
    size = len(fourier.phases) + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [fourier.features(batch["statistics"]), batch["label"]]
            )
            sums += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"cell": flat_indices, "value": sums.ravel()[flat_indices]}
        )

    partial_sums_df = examples_df.mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    cell_totals = (
        partial_sums_df.groupBy("cell")
        .agg(*aliased_columns(value="sum(value)"))
        .toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    sums = upper + np.triu(upper, 1).T
    return sums[:-1, :-1], sums[:-1, -1]


def _fit_calibration(
    examples_df: DataFrame,
    fourier: FourierMap,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the labels on leave-one-out ridge scores."""

    @arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = fourier.features(statistics)
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        scores = (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(np.round(np.clip(scores, -1, 2), _SCORE_DIGITS))

    score_bins_df = examples_df.groupBy(
        score_leave_one_out("statistics", "label").alias("level")
    ).agg(*aliased_columns(label="avg(label)", examples="count(*)"))
    calibrator = IsotonicRegression(featuresCol="level", weightCol="examples").fit(
        materialise(score_bins_df)
    )
    return calibrator.boundaries.toArray(), np.clip(
        calibrator.predictions.toArray(), 0, 1
    )
