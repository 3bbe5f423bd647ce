"""User segmentation based on platform usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quilltally.functions.actions import IS_SAVE
from quilltally.functions.expressions import aliased_columns
from quilltally.functions.jobs import IS_HTR, IS_LAYOUT, IS_SEARCH, IS_UPLOAD
from quilltally.operators.frames import sum_by_key
from quilltally.parallel import run_concurrently
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_tables

_JOB_USAGE_FILTERS = {
    "uploads": IS_UPLOAD,
    "layout_jobs": IS_LAYOUT,
    "htr_jobs": IS_HTR,
    "searches": IS_SEARCH,
}
USAGE_FEATURES = ("saves", *_JOB_USAGE_FILTERS)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def count_feature_usage(actions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each of the ``USAGE_FEATURES`` per user name, omitting users with no usage."""
    saves = actions.filter(IS_SAVE).selectExpr("user_name", "1 AS saves")
    job_usage = jobs.filter(" OR ".join(_JOB_USAGE_FILTERS.values())).select(
        *aliased_columns(
            user_name="userid",
            **{
                name: f"int({condition})"
                for name, condition in _JOB_USAGE_FILTERS.items()
            },
        )
    )
    return sum_by_key(["user_name"], saves, job_usage).filter("user_name IS NOT NULL")


def _build_kmeans(segments: int, seed: int) -> KMeans:
    return KMeans(
        k=segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=60,
        tol=0.01,
    )


def segment_users(usage_counts: DataFrame, segments: int) -> DataFrame:
    """Assign each user a ``segment`` using k-means on log-transformed usage counts.

    Most users have the same counts as many others, so the model is fitted on the distinct points,
    weighted by user count.
    """
    users = materialise(usage_counts)
    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'log1p({feature})' for feature in USAGE_FEATURES)})")
    )
    weighted_points = materialise(users.groupBy(*USAGE_FEATURES).count()).withColumn(
        "features", feature_vector
    )
    num_clusters = min(segments, weighted_points.count())
    if num_clusters < 2:
        return users.selectExpr("*", "0 AS segment")
    fit_tasks = (
        partial(_build_kmeans(num_clusters, seed).fit, weighted_points)
        for seed in SEEDS
    )
    models = run_concurrently(usage_counts.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )


def user_segments(spark: SparkSession, source: Source, segments: int = 5) -> DataFrame:
    """Cluster users into segments by their saves, uploads, layout, recognition and search jobs."""
    return segment_users(
        count_feature_usage(*read_tables(spark, source, "actions", "jobs")), segments
    )
