"""Redact erased accounts from the stored table copies, preserving all rows and therefore totals.

A user ID is erased if it appears in actions but is no longer in the user directory. A user name is
erased if it was used by such an ID and never by an ID that is still in the directory.
"""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import (
    literal,
    aliased_columns,
    all_not_null,
    value_if,
)
from quilltally.operators.frames import union_all
from quilltally.operators.joins import lookup_join
from quilltally.plans.loading.snapshot import copy_table
from quilltally.sources.schemas import SCHEMAS
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, check_source_outside_target, open_tables

# Store subfolder for the redacted copies, which use the same table names as a source folder.
ERASED_FOLDER = "erased"
# Process actions last: until that table is rewritten, a restart finds the same IDs and names.
NAME_COLUMNS = {"jobs": "userid", "doc_md": "uploader", "actions": "user_name"}


def find_erased_names(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each ``user_name`` used only by IDs that are missing from ``users``."""
    id_name_pairs = actions.filter(all_not_null("user_id", "user_name")).select(
        "user_id", "user_name"
    )
    current_users = users.selectExpr("user_id", "user_name", "true AS listed")
    current_ids = current_users.drop("user_name")
    flagged_pairs = lookup_join(
        id_name_pairs.distinct(), current_ids, "user_id", "left", spread_by="user_name"
    )
    name_counts = (
        union_all(flagged_pairs, current_users)
        .groupBy("user_name")
        .agg(*aliased_columns(listed="count(listed)"))
    )
    return name_counts.filter("listed = 0").select("user_name")


def _read_stored_table(store: ParquetStore, table: str) -> DataFrame:
    return store.read(f"{table}.parquet", SCHEMAS[table])


def _without_accounts(table: str, store: ParquetStore, users: DataFrame) -> DataFrame:
    name_col = NAME_COLUMNS[table]
    spread_by = ", ".join(SCHEMAS[table].names)
    # Recompute the erased names for each table so that the list is never persisted.
    erased_names = find_erased_names(
        _read_stored_table(store, "actions"), users
    ).select(*aliased_columns(**{name_col: "user_name"}, name_erased="true"))
    df = lookup_join(
        _read_stored_table(store, table),
        erased_names,
        name_col,
        "left",
        spread_by=spread_by,
    )
    keep_conditions = {name_col: "name_erased IS NULL"}
    if table == "actions":
        current_ids = users.selectExpr("user_id", "true AS listed")
        df = lookup_join(df, current_ids, "user_id", "left", spread_by=spread_by)
        keep_conditions = {
            "user_id": "listed",
            name_col: "name_erased IS NULL AND (listed OR user_id IS NULL)",
        }
    column_exprs = {
        column: value_if(keep_conditions.get(column, "true"), column)
        for column in SCHEMAS[table].names
    }
    return df.select(*aliased_columns(**column_exprs))


def account_erasure(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Write copies of actions, jobs and documents with erased accounts' IDs and names set to null.

    Returns row counts per table, ID and name after redaction. Each run copies the tables again and
    rewrites them in place, so no older version remains and an interrupted run is safe to rerun.
    """
    target = ParquetStore(spark, ParquetStore(spark, store).path(ERASED_FOLDER))
    check_source_outside_target(spark, source, target.folder)
    tables = open_tables(spark, source, "users", *NAME_COLUMNS)
    for table in NAME_COLUMNS:
        copy_table(table, tables.read(table), target)
    user_refs = []
    for table, name_col in NAME_COLUMNS.items():
        redacted = copy_table(
            table, _without_accounts(table, target, tables.read("users")), target
        )
        user_id_expr = "user_id" if table == "actions" else "bigint(NULL)"
        audit_cols = aliased_columns(
            table_name=literal(table), user_id=user_id_expr, user_name=name_col
        )
        user_refs.append(redacted.select(*audit_cols))
    all_user_refs = union_all(*user_refs)
    return all_user_refs.groupBy(*all_user_refs.columns).agg(
        *aliased_columns(n_rows="count(*)")
    )
