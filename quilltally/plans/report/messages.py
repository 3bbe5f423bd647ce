"""Render reports as plain-text messages for administrators and queue them in the outbox."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quilltally import defaults
from quilltally.functions.expressions import (
    aliased_columns,
    is_in,
    value_if,
    map_values,
)
from quilltally.functions.times import format_duration, period_label
from quilltally.operators.windows import explode_periods
from quilltally.periods import PERIOD_KEY, Period, due_periods
from quilltally.plans.report.assembly import (
    missing_reports,
    publish_reports,
    stored_reports,
)
from quilltally.plans.report.layout import ITEMS
from quilltally.plans.report.schedule import backfill_reports
from quilltally.sources.schemas import REPORT_TABLES
from quilltally.sources.store import PERIOD_PARTITION_COLUMNS, ParquetStore, StoreFolder
from quilltally.sources.tables import Source, open_tables

MESSAGES_TABLE = "report_messages"
OUTBOX_TABLE = "outbox"
OUTBOX_SCHEMA = """as_of DATE, days INT, recipient_id BIGINT, address STRING, status STRING,
    subject STRING, body STRING"""

_ITEMS_BY_POSITION = dict(enumerate(ITEMS, start=1))
_POSITIONS = {
    **{item.name: position for position, item in _ITEMS_BY_POSITION.items()},
    **{
        item.board_item: position
        for position, item in _ITEMS_BY_POSITION.items()
        if item.board
    },
}
_CAPTIONS = {position: item.caption for position, item in _ITEMS_BY_POSITION.items()}
_EXTRA_LABELS = {
    position: item.extra_label
    for position, item in _ITEMS_BY_POSITION.items()
    if item.extra_label
}
_DURATION_POSITIONS = [
    position for position, item in _ITEMS_BY_POSITION.items() if item.is_duration
]
_LEADERBOARD_POSITIONS = [
    position for position, item in _ITEMS_BY_POSITION.items() if item.board
]


def format_report_rows(reports: DataFrame) -> DataFrame:
    """Add ``position``, the formatted ``figure`` and, for leaderboard entries, ``line``.

    Leaderboard entries use the same format as the metric they follow.
    """
    value_expr = f"IF({is_in('position', _DURATION_POSITIONS)}, {format_duration('value')}, string(value))"
    extra_expr = f"' | ' || {map_values('position', _EXTRA_LABELS)} || ' : ' || extra"
    line_expr = "coalesce(user_name, 'null') || ' : ' || figure"
    return (
        reports.selectExpr("*", f"{map_values('item', _POSITIONS)} AS position")
        .selectExpr("*", f"{value_expr} || coalesce({extra_expr}, '') AS figure")
        .selectExpr("*", f"{value_if('rank > 0', line_expr)} AS line")
    )


def build_report_sections(reports: DataFrame) -> DataFrame:
    """Return one row per report and metric: ``position, item, subject, caption, figure, board``."""
    leaderboard_expr = r"coalesce(listagg(line, '\n') WITHIN GROUP (ORDER BY rank), '')"
    return (
        format_report_rows(reports)
        .groupBy(*PERIOD_KEY, "position")
        .agg(
            *aliased_columns(
                item="min_by(item, rank)",
                subject=f"ltrim({period_label('days')} || ' report from ' || as_of)",
                caption=map_values("position", _CAPTIONS),
                figure="min_by(figure, rank)",
                board=value_if(
                    is_in("position", _LEADERBOARD_POSITIONS), leaderboard_expr
                ),
            )
        )
    )


def render_messages(report_sections: DataFrame) -> DataFrame:
    """Return one row per report with its ``subject`` and ``body``."""
    heading_expr = r"""'Usage report of ' || as_of || ', covering ' || days
        || IF(days = 1, ' day', ' days') || '\n\n'"""
    # Add a blank line before each leaderboard section and before the all-time totals.
    starts_paragraph = is_in(
        "position", [*_LEADERBOARD_POSITIONS, _LEADERBOARD_POSITIONS[-1] + 1]
    )
    section_expr = rf"""IF({starts_paragraph}, '\n', '')
        || concat_ws('\n', caption || ': ' || figure, nullif(board, '')) || '\n'"""
    return report_sections.groupBy(*PERIOD_KEY, "subject").agg(
        *aliased_columns(
            body=f"{heading_expr} || listagg({section_expr}) WITHIN GROUP (ORDER BY position)"
        )
    )


def assign_recipients(
    report_messages: DataFrame, recipients: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return one message per period and recipient, marked ``skipped`` if there is no address."""
    period_recipients = explode_periods(recipients, periods).selectExpr(
        *PERIOD_KEY,
        "recipient_id",
        "trim(address) AS address",
        "IF(trim(address) != '', 'queued', 'skipped') AS status",
    )
    # Safe to broadcast: there is only one message per period.
    return period_recipients.join(broadcast(report_messages), list(PERIOD_KEY))


def report_text(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
    store: StoreFolder = None,
) -> DataFrame:
    """Render one report as text, store its subject and body, and return its sections.

    The text is rendered from the stored report, which is computed only if it is missing.
    """
    period = Period(as_of, days)
    tables = open_tables(spark, source, *REPORT_TABLES)
    target = ParquetStore(spark, store)
    if missing_reports(target, [period]):
        publish_reports(tables, [period], target)
    report_sections = build_report_sections(stored_reports(target, [period]))
    target.replace_periods(MESSAGES_TABLE, render_messages(report_sections), [period])
    return report_sections.drop(*PERIOD_KEY).orderBy("position")


def report_outbox(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.NIGHTLY_REPORT_DATE,
    store: StoreFolder = None,
) -> DataFrame:
    """Render every report due on a date and queue it once per mailing list recipient.

    Missing reports are computed and stored first. Nothing is sent here: a separate mailer consumes
    the outbox table. A rerun appends only missing messages, such as those for a new recipient,
    and reuses the text of the ones already queued.
    """
    periods = due_periods(as_of, as_of)
    target = ParquetStore(spark, store)
    tables = open_tables(spark, source, *REPORT_TABLES, "report_recipients")
    queued_messages = target.read_periods(OUTBOX_TABLE, OUTBOX_SCHEMA, periods)
    messages = queued_messages.select(*PERIOD_KEY, "subject", "body").distinct()
    rendered_periods = {Period(*key) for key in messages.select(*PERIOD_KEY).collect()}
    if unrendered_periods := [
        period for period in periods if period not in rendered_periods
    ]:
        backfill_reports(tables, as_of, as_of, target)
        messages = messages.unionByName(
            render_messages(
                build_report_sections(stored_reports(target, unrendered_periods))
            )
        )
    recipient_messages = assign_recipients(
        messages, tables.read("report_recipients"), periods
    )
    new_messages = recipient_messages.join(
        queued_messages, [*PERIOD_KEY, "recipient_id"], "left_anti"
    )
    target.append(OUTBOX_TABLE, new_messages, PERIOD_PARTITION_COLUMNS)
    return target.read_periods(OUTBOX_TABLE, OUTBOX_SCHEMA, periods).drop("as_of")
