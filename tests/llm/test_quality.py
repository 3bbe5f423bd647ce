import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quilltally.llm import jobs, quality
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import collect_sorted_rows

NUM_STATISTICS = len(quality.STATISTIC_NAMES)


@pytest.fixture(scope="module")
def scores(spark, test_data):
    return collect_sorted_rows(jobs.quality_scores(spark, test_data / "sf0.01"))


def test_predicts_held_out_labels(scores, test_data):
    labels = dict(read_sample_rows(test_data, "labels", "doc_id", "quality"))
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert len(scores) == 1000 and len(is_correct) > 50 and np.mean(is_correct) > 0.96
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scores
    )


def test_held_out_labels_do_not_affect_scores(scores, spark, test_data, tmp_path):
    held_out_ids = {doc_id for doc_id, held_out, *_ in scores if held_out}
    labels = read_sample_rows(test_data, "labels", "doc_id", "quality")
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_ids)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        test_data / "sf0.01" / "documents.parquet"
    )
    assert np.allclose(
        collect_sorted_rows(jobs.quality_scores(spark, tmp_path)), scores, atol=1e-4
    )


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    fourier = quality.FourierMap.draw(np.ones(3), np.full(3, 2.0), 20_000, seed=1)
    features = fourier.features(pa.array(points.tolist()))[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 8), atol=0.04)


def test_distributed_fit_produces_ridge_solution_and_calibrated_scores(spark):
    rng = np.random.default_rng(0)
    points = np.pad(rng.normal(size=(4000, 2)), [(0, 0), (0, NUM_STATISTICS - 2)])
    in_unit_circle = np.hypot(points[:, 0], points[:, 1]) < 1
    labels = rng.random(4000) < np.where(in_unit_circle, 0.9, 0.2)
    train_df = spark.createDataFrame(
        pa.table({"statistics": points.tolist(), "label": labels})
    )
    model = quality.fit_quality_model(
        train_df.repartition(5), features=64, bandwidth=0.25, ridge=0.5
    )
    features = model.fourier.features(pa.array(points.tolist()))
    gradient = features.T @ (features @ model.weights - labels) + 0.5 * model.weights
    assert np.allclose(gradient, 0, atol=1e-6)
    assert (np.diff(model.probabilities) >= 0).all()
    predicted_scores = (
        train_df.select(model.score("statistics")).toArrow()[0].to_numpy()
    )
    assert np.median(predicted_scores[in_unit_circle]) == pytest.approx(0.9, abs=0.05)
    assert np.median(predicted_scores[~in_unit_circle]) == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize(
    ("label", "lowest", "highest"),
    [("doc_id % 2", 0, 1), ("1", 1, 1), ("int(NULL)", 0.5, 0.5)],
)
def test_scores_edge_case_rows_for_any_label_distribution(
    spark, label, lowest, highest
):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "statistics", quality.text_statistics("text")
    )
    model = quality.fit_quality_model(
        docs_df.selectExpr("statistics", f"{label} AS label"), 32
    )
    scored_rows = collect_sorted_rows(docs_df.select("text", model.score("statistics")))
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(lowest <= score <= highest for _, score in scored_rows)
    assert dict(scored_rows)[None] == dict(scored_rows)[""]
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(
                model.score(quality.text_statistics("text"))
            )
        )
        == []
    )
