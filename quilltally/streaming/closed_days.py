"""Daily report counts, published once per closed day like the nightly report.

Only open days are kept as state, and published days are immutable. A row that arrives after its day
was published is routed to a late-rows table, so every dated row is accounted for exactly once.
Spark's built-in watermark would silently drop such rows, so each stream stores its own watermark,
the first open day, under the ``frontier`` key of its tables' commit metadata.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_LOGIN, IS_SAVE
from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.jobs import JOB_FLAGS
from quilltally.functions.times import trunc_to_month
from quilltally.operators.frames import sum_by_key
from quilltally.parallel import run_concurrently
from quilltally.sources.schemas import SCHEMAS, TIME_COLUMNS
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.versioned import VersionedTable
from quilltally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    SourceFolder,
    run_stream,
    stream_table,
)


@dataclass(frozen=True)
class _CounterSpec:
    """SQL expressions for a table's additive metrics, watermark time and active user ID."""

    amounts: Mapping[str, str]
    clock: str
    login: str | None = None

    @property
    def figures(self) -> dict[str, str]:
        active_users_agg = (
            {"active_users": "count(DISTINCT login)"} if self.login else {}
        )
        return {**active_users_agg, **{name: total(name) for name in self.amounts}}


_COUNTER_SPECS = {
    # A future-dated action must not close earlier days prematurely.
    "actions": _CounterSpec(
        {"save_actions": f"int({IS_SAVE})"},
        "least(time, loaded_at)",
        value_if(IS_LOGIN, "user_id"),
    ),
    # Jobs have no ingestion timestamp, so their start time is checked against the current time.
    "jobs": _CounterSpec(JOB_FLAGS, value_if("started <= localtimestamp()", "started")),
}


def published_days_table(store: ParquetStore, table: str) -> VersionedTable:
    """Return the table with one row per closed day of ``actions`` or ``jobs``."""
    schema = ", ".join(
        ["day DATE", *(f"{name} BIGINT" for name in _COUNTER_SPECS[table].figures)]
    )
    return VersionedTable(store, f"finished_days_of_{table}", schema)


def late_rows_table(store: ParquetStore, table: str) -> VersionedTable:
    """Return the table of raw ``actions`` or ``jobs`` rows that arrived after their day closed."""
    month_partition = ("month", trunc_to_month(TIME_COLUMNS[table]))
    return VersionedTable(store, f"late_{table}", SCHEMAS[table], month_partition)


def _get_watermark(table: VersionedTable) -> date:
    return date.fromordinal(table.marks.get("frontier", 1))


def _run_closed_days_stream(
    source: SourceFolder,
    table: str,
    store: ParquetStore,
    pace: TriggerConfig,
    wait_hours: int,
) -> None:
    spec = _COUNTER_SPECS[table]
    day_expr = f"date({TIME_COLUMNS[table]})"
    published_table = published_days_table(store, table)
    late_table = late_rows_table(store, table)
    state_schema = ", ".join(
        ["day DATE", *(f"{name} BIGINT" for name in ("login", *spec.amounts))]
    )
    state_table = VersionedTable(store, f"open_days_of_{table}", state_schema)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = f"{day_expr} < {literal(_get_watermark(state_table))}"
        watermark_expr = f"date(max({spec.clock}) - INTERVAL '{wait_hours:d}' HOUR)"
        watermark, has_late_rows = batch_df.selectExpr(
            f"greatest({watermark_expr}, {literal(_get_watermark(state_table))})",
            f"any({is_late})",
        ).first()
        if has_late_rows and late_table.marks.get("batch") != batch_id:
            late_table.append(batch_df.filter(is_late), marks={"batch": batch_id})
        state_columns = aliased_columns(
            day=day_expr, login=spec.login or "bigint(NULL)", **spec.amounts
        )
        unpublished_df = state_table.read().filter(
            f"day >= {literal(_get_watermark(published_table))}"
        )
        state_df = sum_by_key(
            ["day", "login"],
            unpublished_df,
            batch_df.filter(f"NOT {is_late}").select(*state_columns),
        )
        state_table.replace(
            state_df, marks={"batch": batch_id, "frontier": watermark.toordinal()}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.marks.get("batch") != batch_id:
            ingest_batch(batch_df, batch_id)
        start = _get_watermark(published_table)
        end = _get_watermark(state_table)
        if start < end:
            closed_df = state_table.read().filter(
                f"day >= {literal(start)} AND day < {literal(end)}"
            )
            metrics_df = closed_df.groupBy("day").agg(*aliased_columns(**spec.figures))
            published_table.append(metrics_df, marks={"frontier": end.toordinal()})

    dated_df = stream_table(store.spark, source, table, pace).filter(
        f"{day_expr} IS NOT NULL"
    )
    run_stream(dated_df, process_batch, store, f"finished_days_of_{table}", pace)


def daily_counters_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    wait_hours: int = 24,
    tables: Sequence[str] = tuple(_COUNTER_SPECS),
) -> DataFrame:
    """Append each day's login, save and job counts to a table once the day closes.

    Each stream in ``tables`` closes a day when its event time is ``wait_hours`` past the day's end.
    The streams advance independently: a stream's counts are null for days it has not yet closed.
    """
    if not tables or set(tables) - set(_COUNTER_SPECS):
        raise ValueError(
            f"choose the tables from {', '.join(_COUNTER_SPECS)}, not {tables}"
        )
    target = ParquetStore(spark, store)
    selected_tables = [table for table in _COUNTER_SPECS if table in tables]
    run_concurrently(
        spark,
        *(
            partial(_run_closed_days_stream, source, t, target, pace, wait_hours)
            for t in selected_tables
        ),
    )
    published_tables = {
        table: published_days_table(target, table) for table in selected_tables
    }
    metric_exprs = {
        name: value_if(f"day < {literal(_get_watermark(published_table))}", name)
        for table, published_table in published_tables.items()
        for name in _COUNTER_SPECS[table].figures
    }
    merged_df = sum_by_key(
        ["day"],
        *(published_table.read() for published_table in published_tables.values()),
    )
    return merged_df.select("day", *aliased_columns(**metric_exprs))
