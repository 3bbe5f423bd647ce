"""Data quality checks for source rows that distort the report or are silently dropped from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes
from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.jobs import IS_FINISHED
from quilltally.operators.frames import union_all
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, open_tables, read_table

QUARANTINE_TABLE = "jobs_quarantine"
CLEAN_TABLE = "jobs_clean"

JOB_QUALITY_RULES = {
    "no_owner": "userid IS NULL",
    "no_start": f"{IS_FINISHED} AND started IS NULL",
    "no_duration": f"{IS_FINISHED} AND (starttime IS NULL OR endtime IS NULL)",
    "negative_duration": "endtime < starttime",
    "negative_work": "total_work < 0",
    # (?i) case-folds ASCII letters only, whereas upper() would also turn a dotless i into an I.
    "misspelt_state": rf"NOT {IS_FINISHED} AND state RLIKE r'(?i)\A *{codes.FINISHED} *\z'",
}

# Maps each join key to the (source, target) table pairs to check
FOREIGN_KEYS = {
    "image_id": [("doc_pages", "images"), ("images", "doc_pages")],
    "docid": [("doc_pages", "doc_md"), ("jobs", "doc_md")],
    "session_history_id": [("jobs", "session_history")],
    "user_id": [("actions", "users")],
}


def flag_quality_problems(jobs: DataFrame) -> DataFrame:
    """Add a ``problems`` array of violated quality rules, which is empty for a valid job."""
    rule_exprs = ", ".join(
        value_if(condition, literal(name))
        for name, condition in JOB_QUALITY_RULES.items()
    )
    return jobs.selectExpr("*", f"array_compact(array({rule_exprs})) AS problems")


def jobs_quarantine(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Split jobs into clean and quarantine tables, and return one row per rule violation."""
    flagged_jobs = flag_quality_problems(read_table(spark, source, "jobs"))
    target = ParquetStore(spark, store)
    target.replace(
        CLEAN_TABLE, flagged_jobs.filter("size(problems) = 0").drop("problems")
    )
    quarantined = target.replace(
        QUARANTINE_TABLE, flagged_jobs.filter("size(problems) > 0")
    )
    return quarantined.selectExpr(
        "jobid", "explode(problems) AS problem", "userid", "state", "started"
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame], key: str, table_pairs: list[tuple[str, str]]
) -> DataFrame:
    """Count source rows with a null or orphaned ``key`` for each (source, target) table pair.

    Key values are counted across all tables in a single aggregation, which avoids joins.
    """
    rows_per_key = (
        union_all(*(df.selectExpr(key, f"1 AS {name}") for name, df in tables.items()))
        .groupBy(key)
        .agg(*aliased_columns(**{name: f"count({name})" for name in tables}))
    )
    check_exprs = []
    for source, target in table_pairs:
        is_orphan = f"{key} IS NOT NULL AND {source} > 0 AND {target} = 0"
        check_exprs.append(f"""struct(
            {literal(f"{source}.{key}")} AS source,
            {literal(target)} AS target,
            {total(source)} AS n_rows,
            {total(value_if(f"{key} IS NULL", source))} AS null_rows,
            {total(value_if(is_orphan, source))} AS orphan_rows,
            count_if({is_orphan}) AS orphan_keys)""")
    summary = rows_per_key.selectExpr(f"array({', '.join(check_exprs)}) AS findings")
    return summary.selectExpr("inline(findings)")


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that the report's joins drop because of a null or orphaned join key."""
    table_names = {
        name
        for table_pairs in FOREIGN_KEYS.values()
        for pair in table_pairs
        for name in pair
    }
    tables = open_tables(spark, source, *sorted(table_names))
    results = []
    for key, table_pairs in FOREIGN_KEYS.items():
        related_tables = {
            name: tables.read(name) for pair in table_pairs for name in pair
        }
        results.append(check_referential_integrity(related_tables, key, table_pairs))
    return union_all(*results)
