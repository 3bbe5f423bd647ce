"""Streaming deduplication of actions, removing redelivered rows that inflate save counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quilltally.functions.actions import ACTION_KEY
from quilltally.functions.times import trunc_to_month
from quilltally.operators.frames import sum_by_key
from quilltally.operators.joins import apply_bloom_filter
from quilltally.sources.schemas import SCHEMAS
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.versioned import VersionedTable
from quilltally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    SourceFolder,
    run_stream,
    stream_table,
)


def clean_actions_table(store: ParquetStore) -> VersionedTable:
    schema = StructType([SCHEMAS["actions"][name] for name in ACTION_KEY])
    return VersionedTable(store, "clean_actions", schema, ("day", "date(time)"))


def undated_actions_table(store: ParquetStore) -> VersionedTable:
    """Return the side-output table of raw actions with a null ``time``."""
    return VersionedTable(
        store,
        "undated_actions",
        SCHEMAS["actions"],
        ("month", trunc_to_month("loaded_at")),
    )


def deduplicate_new_actions(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the distinct actions in ``incoming_df`` that are not in ``existing_df``.

    A Bloom filter limits the shuffle of existing rows to likely duplicates, whatever the daily volume.
    """
    candidates_df = apply_bloom_filter(
        existing_df, incoming_df, ACTION_KEY, section="unix_date(date(time))"
    )
    match_counts_df = sum_by_key(
        ACTION_KEY, candidates_df.selectExpr("*", "1 AS known"), incoming_df
    )
    return match_counts_df.filter("known = 0").drop("known")


def deduplicated_actions_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each distinct action to the clean table once, however late its duplicates arrive.

    Without a watermark, streaming deduplication would keep a second copy of every action in Spark's
    state store. Instead, each batch is deduplicated against the clean table's affected day partitions.
    """
    target = ParquetStore(spark, store)
    clean_table = clean_actions_table(target)
    undated_table = undated_actions_table(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if undated_table.marks.get("batch") != batch_id:
            undated_table.append(
                batch_df.filter("time IS NULL"), marks={"batch": batch_id}
            )
        dated_df = batch_df.filter("time IS NOT NULL").select(*ACTION_KEY)
        clean_table.append(
            deduplicate_new_actions(
                dated_df, clean_table.read(clean_table.partitions_of(dated_df))
            )
        )

    actions_df = stream_table(spark, source, "actions", pace)
    run_stream(actions_df, process_batch, target, "clean_actions", pace)
    return clean_table.read()
