"""Incrementally load new actions into a table partitioned by event date."""

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quilltally.functions.expressions import literal, aliased_columns, is_in
from quilltally.functions.times import midnight_literal, to_midnight
from quilltally.operators.frames import union_all
from quilltally.sources.schemas import INT, SCHEMAS
from quilltally.sources.scratch import materialise
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, SourceTables, open_tables
from quilltally.sources.versioned import VersionedTable


def actions_by_day(store: ParquetStore) -> VersionedTable:
    """Return the table of loaded actions, where ``run`` is the run number that loaded each row."""
    schema = StructType([*SCHEMAS["actions"].fields, StructField("run", INT)])
    return VersionedTable(store, "actions_by_day", schema, ("day", "date(time)"))


def _read_partial_delivery_rows(
    tables: SourceTables, table: VersionedTable, count_deltas: Counter[str]
) -> DataFrame:
    """Read the missing rows of deliveries that were still incomplete when they were loaded."""
    watermark = datetime.fromisoformat(table.marks["loaded_through"])
    affected_days = sorted(map(date.fromisoformat, count_deltas))
    is_affected = f"{is_in('date(loaded_at)', affected_days)} AND loaded_at <= {literal(watermark)}"
    exclusive_start = (
        datetime.combine(affected_days[0], time.min) - timedelta.resolution
    )
    source_rows = tables.read_after("actions", "loaded_at", exclusive_start).filter(
        is_affected
    )
    missing_rows = materialise(
        source_rows.exceptAll(table.read().filter(is_affected).drop("run"))
    )
    if missing_rows.count() > count_deltas.total():
        raise RuntimeError(
            f"deliveries from {affected_days[0]} on grew after rows of theirs were retired"
        )
    return missing_rows


def load_new_actions(
    tables: SourceTables, store: ParquetStore, up_to: date | None = None
) -> bool:
    """Load new actions delivered up to 00:00 on ``up_to``, and return whether there were any.

    The rows and the watermark are committed atomically, so an interrupted or repeated run neither
    loses nor duplicates rows. The commit metadata also stores row counts per delivery day to detect
    deliveries that grew after loading; only those days are compared row by row.
    """
    table = actions_by_day(store)
    pending = tables.read("actions")
    watermark = datetime.min
    batches = []
    daily_counts = Counter()
    if "loaded_through" in table.marks:
        watermark = datetime.fromisoformat(table.marks["loaded_through"])
        pending = tables.read_after("actions", "loaded_at", watermark)
        for day, row_count in tables.count_by_day(
            "actions", "loaded_at", watermark
        ).items():
            daily_counts[day.isoformat()] = row_count
        if count_deltas := daily_counts - Counter(table.marks.get("delivered_rows")):
            batches.append(_read_partial_delivery_rows(tables, table, count_deltas))
    if up_to is not None:
        pending = pending.filter(f"loaded_at <= {midnight_literal(up_to)}")

    by_load_day = pending.filter("loaded_at IS NOT NULL").groupBy(
        *aliased_columns(day="date(loaded_at)")
    )
    pending_stats = (
        by_load_day.agg(*aliased_columns(rows="count(*)", newest="max(loaded_at)"))
        .toArrow()
        .to_pylist()
    )
    for day_stats in pending_stats:
        daily_counts[day_stats["day"].isoformat()] += day_stats["rows"]
        watermark = max(watermark, day_stats["newest"])
    if pending_stats:
        batches.append(pending.filter(f"loaded_at <= {literal(watermark)}"))
    if not batches:
        return False
    run_number = table.marks.get("runs", 0) + 1
    metadata = {
        "loaded_through": watermark.isoformat(),
        "delivered_rows": daily_counts,
        "runs": run_number,
    }
    table.append(union_all(*batches).selectExpr("*", f"{run_number} AS run"), metadata)
    return True


def summarise_daily_arrivals(loaded_actions: DataFrame) -> DataFrame:
    """Count rows, late-arriving rows and load runs per event date, with the latest load time."""
    report_cutoff = to_midnight("date(time) + 1")
    return loaded_actions.groupBy(*aliased_columns(day="date(time)")).agg(
        *aliased_columns(
            n_rows="count(*)",
            late_rows=f"count_if(loaded_at > {report_cutoff})",
            n_runs="int(count(DISTINCT run))",
            last_loaded_at="max(loaded_at)",
        )
    )


def actions_incremental_load(
    spark: SparkSession,
    source: Source,
    store: StoreFolder = None,
    commit_after: Sequence[date] = (),
) -> DataFrame:
    """Load actions delivered since the last run, writing late rows to their event date partition.

    Returns a summary of the stored days. A backlog can be split into runs that end at 00:00 on the
    dates in ``commit_after``; a final run loads the remainder.
    """
    tables = open_tables(spark, source, "actions")
    target = ParquetStore(spark, store)
    for up_to in [*commit_after, None]:
        load_new_actions(tables, target, up_to)
    return summarise_daily_arrivals(actions_by_day(target).read())
