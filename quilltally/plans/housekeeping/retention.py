"""Roll up old actions into daily summaries from which all report metrics can still be derived.

Summaries are committed first, with watermarks identifying the raw rows they cover. Readers then
skip those rows, so each is counted exactly once whether or not it has been deleted yet.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.expressions import aliased_columns
from quilltally.functions.times import midnight_literal, to_midnight
from quilltally.operators.frames import sum_by_key
from quilltally.plans.loading.incremental import actions_by_day, load_new_actions
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, open_tables
from quilltally.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_SUMMARY_KEY = ("day", "user_id", "user_name", "type_id")


def action_summaries_table(store: ParquetStore) -> VersionedTable:
    """Return the table of action counts per day, user and type.

    ``midnight_rows`` counts actions at exactly midnight, which belong to two adjacent periods.
    """
    schema = """day DATE, user_id BIGINT, user_name STRING, type_id INT,
        n_rows BIGINT, midnight_rows BIGINT"""
    return VersionedTable(store, "action_summaries", schema, ("of_day", "day"))


def _select_action_counts(actions: DataFrame) -> DataFrame:
    at_midnight = f"int(time = {to_midnight('date(time)')})"
    count_cols = aliased_columns(n_rows="1", midnight_rows=at_midnight)
    return actions.select(
        *aliased_columns(day="date(time)"), *_SUMMARY_KEY[1:], *count_cols
    )


def _get_retention_cutoff(summaries: VersionedTable) -> date:
    return date.fromordinal(summaries.marks.get("before", 1))


def _unsummarised_predicate(summaries: VersionedTable) -> str:
    cutoff = midnight_literal(_get_retention_cutoff(summaries))
    run_watermark = summaries.marks.get("runs", 0)
    return f"time IS NULL OR time >= {cutoff} OR run > {run_watermark}"


def roll_up_old_actions(store: ParquetStore, cutoff: date) -> list[str]:
    """Summarise and delete loaded actions dated before ``cutoff``, including late-arriving rows.

    Obsolete folders written by this run are deleted. Those written by earlier runs are returned
    instead, for the storage administrator to clean up.
    """
    raw = actions_by_day(store)
    summaries = action_summaries_table(store)
    cutoff = max(cutoff, _get_retention_cutoff(summaries))
    if expired_partitions := [
        day for day in raw.partitions if day < cutoff.isoformat()
    ]:
        expired_counts = _select_action_counts(
            raw.read(expired_partitions).filter(_unsummarised_predicate(summaries))
        )
        watermarks = {"before": cutoff.toordinal(), "runs": raw.marks["runs"]}
        summaries.append(sum_by_key(_SUMMARY_KEY, expired_counts), watermarks)
        raw.replace(raw.read([]), expired_partitions)
    return raw.reclaim() + summaries.reclaim()


def read_stored_activity(store: ParquetStore) -> DataFrame:
    """Return counts of all loaded actions per day, user and type, with each day's storage ``tier``."""
    # Open the raw table first: any rows already deleted from it will be in the summaries opened next.
    raw = actions_by_day(store)
    summaries = action_summaries_table(store)
    tier_expr = f"IF({to_midnight('day')} < {midnight_literal(_get_retention_cutoff(summaries))}, 'summary', 'raw')"
    combined = sum_by_key(
        _SUMMARY_KEY,
        summaries.read(),
        _select_action_counts(raw.read().filter(_unsummarised_predicate(summaries))),
    )
    return combined.select(
        *_SUMMARY_KEY, *aliased_columns(tier=tier_expr), "n_rows", "midnight_rows"
    )


def actions_retention(
    spark: SparkSession,
    source: Source,
    retire_before: date = defaults.RETENTION_CUTOFF,
    store: StoreFolder = None,
    commit_after: Sequence[date] = (),
) -> DataFrame:
    """Load new actions, then replace those dated before ``retire_before`` with daily summaries.

    A long history can be rolled up in batches, using the dates in ``commit_after`` as cutoffs.
    """
    target = ParquetStore(spark, store)
    load_new_actions(open_tables(spark, source, "actions"), target)
    for cutoff in (*commit_after, retire_before):
        obsolete_folders = roll_up_old_actions(target, min(cutoff, retire_before))
    for folder in obsolete_folders:
        logger.warning("No longer needed, but written by an earlier run: %s", folder)
    return read_stored_activity(target)
