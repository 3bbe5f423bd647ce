"""End-to-end pipeline tests. The corpus is synthetic, including its toxic content and PII."""

import pytest

import corpus_pipeline
from quilltally.llm.__main__ import main
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import validate_and_count_sequences, reference_chunks
from tests.support import collect_sorted_rows

CLEAN = [(n, generate_text(n, 60)) for n in range(100, 160)]
TOXIC = [(n, f"{generate_text(n, 60)} idiot") for n in range(200, 215)]
DUPLICATES = [
    (300, CLEAN[0][1]),
    (301, CLEAN[1][1].upper()),
    (302, generate_text(5, 70_000) + " more"),
]
CONTAMINATED = [(400, f"{generate_text(400, 50)} {generate_text(0, 20)}")]
WITH_PII = [(500, f"{generate_text(500, 50)} ann@mail.example")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, 0) for n, _ in CLEAN[:50]] + [(n, 1) for n, _ in TOXIC[:10]]
    tables = {
        "documents": make_documents_df(
            spark,
            CLEAN
            + TOXIC
            + DUPLICATES
            + CONTAMINATED
            + WITH_PII
            + make_edge_case_rows(),
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(0, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_packs_retained_documents(
    cluster_like_spark, folder
):
    distinct_edge_cases = [
        make_edge_case_rows()[index] for index in (0, 3, 4, 5, 7, 8, 9, 11, 12)
    ]
    expected_rows = [
        *CLEAN,
        *distinct_edge_cases,
        (500, f"{generate_text(500, 50)} [EMAIL]"),
    ]
    packed = corpus_pipeline.run(cluster_like_spark, folder).toArrow()
    actual = collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids")
    assert actual == sort_rows(reference_chunks(expected_rows, 2048))
    validate_and_count_sequences(packed, 2048)


def test_stages_preserve_schema_on_empty_input(spark, folder):
    empty_df = make_documents_df(spark, [])
    *cleaned_dfs, packed_df = (
        stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES
    )
    assert [df.dtypes for df in cleaned_dfs] == [empty_df.dtypes] * 4
    assert all(collect_sorted_rows(df) == [] for df in (*cleaned_dfs, packed_df))


def test_cli_writes_job_output(spark, folder, new_folder):
    output_path = str(new_folder())
    main(["personal_data_spans", "--source", folder, "--output", output_path])
    assert collect_sorted_rows(
        spark.read.parquet(output_path).filter("spans != ''"), "doc_id"
    ) == [(500,)]
