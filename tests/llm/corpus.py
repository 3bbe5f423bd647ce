"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_sorted_rows

# Names that collide with the operators' intermediate and output columns
CONFLICTING_COLUMNS = (
    """_key_0 _overlap_0 _slot_0 _salt key fingerprint overlap part found length slot
    partition sequence_id host terms targets statistics label score at row""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    letters = (
        rng.choices("aeioulmnrst", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, very long and duplicate text, and null and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Word"),
        (5, generate_text(5, 70_000)),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 40)),
        (7, generate_text(8, 40)),
        (None, generate_text(9, 40)),
        (None, None),
        (-(2**63), "İß 😀\u0301 日本語\x00\u00a0x"),
        (2**63 - 1, "x" * 20_000),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_sample_rows(test_data: Path, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(test_data / "sf0.01" / f"{table}.parquet"), *columns
    )
