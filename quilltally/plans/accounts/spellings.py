"""Spelling variants of user names. The leaderboards rank each variant as a separate user."""

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from quilltally.functions.actions import IS_SAVE
from quilltally.functions.expressions import aliased_columns
from quilltally.operators.frames import sum_by_key
from quilltally.operators.joins import lookup_join
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_tables


def _normalise_name() -> Column:
    """Return ``user_name`` trimmed, case-folded and Unicode-normalised."""

    # Spark has no built-in for this. The UDF runs once per distinct name, not per source row.
    @pandas_udf("string")
    def casefold_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: normalize("NFC", normalize("NFD", name.strip()).casefold())
        )

    return casefold_names("user_name")


def find_name_variants(
    actions: DataFrame, jobs: DataFrame, doc_md: DataFrame
) -> DataFrame:
    """Return each variant of names with multiple spellings, with usage counts and canonical name.

    The canonical name (``usual_name``) is the most used variant, with ties broken by sort order.
    """
    usage_counts = materialise(
        sum_by_key(
            ["user_name"],
            actions.where(IS_SAVE).selectExpr("user_name", "1 AS saves"),
            jobs.selectExpr("userid AS user_name", "1 AS jobs"),
            doc_md.selectExpr("uploader AS user_name", "1 AS documents"),
        )
        .where("user_name IS NOT NULL")
        .withColumn("plain_name", _normalise_name())
    )
    canonical_name = "min_by(user_name, struct(-(saves + jobs + documents), user_name))"
    names_with_variants = (
        usage_counts.groupBy("plain_name")
        .agg(*aliased_columns(usual_name=canonical_name, n_spellings="count(*)"))
        .where("n_spellings > 1")
    )
    return lookup_join(
        usage_counts, names_with_variants, "plain_name", spread_by="user_name"
    ).drop("plain_name")


def name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find names that differ only in case, padding or Unicode form, splitting a user's score."""
    return find_name_variants(*read_tables(spark, source, "actions", "jobs", "doc_md"))
