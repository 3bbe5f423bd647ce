"""Identity resolution and team detection using connected components."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_SAVE
from quilltally.operators.components import group_by_shared_tokens
from quilltally.sources.tables import Source, read_tables


def group_linked_accounts(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Group account ids linked, directly or transitively, by having used the same user name."""
    edge_columns = ("user_id AS member", "user_name AS token")
    edges = actions.selectExpr(
        *edge_columns, f"IF({IS_SAVE}, 1, 0) AS weight"
    ).unionByName(users.selectExpr(*edge_columns, "0 AS weight"))
    return group_by_shared_tokens(edges.filter("member IS NOT NULL")).selectExpr(
        "member AS user_id",
        "leader AS person_id",
        "members AS n_ids",
        "tokens AS n_names",
        "weight AS saves",
    )


def group_collaborators(doc_md: DataFrame, jobs: DataFrame) -> DataFrame:
    """Transitively group the user names that uploaded or ran jobs on the same document."""
    edges = doc_md.selectExpr(
        "uploader AS member", "docid AS token", "0 AS weight"
    ).unionByName(jobs.selectExpr("userid AS member", "docid AS token", "1 AS weight"))
    return group_by_shared_tokens(
        edges.filter("member IS NOT NULL AND token IS NOT NULL")
    ).selectExpr(
        "member AS user_name",
        "leader AS group_name",
        "members AS group_users",
        "tokens AS group_documents",
        "weight AS group_jobs",
    )


def account_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Link accounts that belong to the same person across renames and re-registrations.

    The report counts logins by id but ranks saves by name, so one person can appear several times.
    """
    return group_linked_accounts(*read_tables(spark, source, "actions", "users"))


def collaboration_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Identify teams of users connected by shared documents."""
    return group_collaborators(*read_tables(spark, source, "doc_md", "jobs"))
