"""The toxic texts here are synthetic test data, built mostly from nonsense words."""

import random

import numpy as np
import pytest

from quilltally.llm import jobs, toxicity
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)
    )


@pytest.fixture(scope="module")
def chain(spark):
    suffixes = ["idiot", "grumpf", "", "", ""]
    rows = [(n, f"{generate_text(n, 20)} {suffixes[n % 5]}") for n in range(100, 400)]
    labels = [(n, int(n % 5 < 2)) for n, _ in rows] + [
        (100, 0),
        (None, 1),
        (1, 0),
        (5, None),
    ]
    examples = toxicity.build_labelled_examples(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, labels),
    )
    return toxicity.fit_chain(add_conflicting_columns(examples))


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, test_data
):
    folder = test_data / "sf0.1"
    docs, labels = (
        jobs.read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    examples = toxicity.build_labelled_examples(
        docs, labels.filter(f"NOT {jobs.IS_HELD_OUT}")
    )
    model = toxicity.fit_chain(examples)
    is_flagged = (
        toxicity.predict_category_probabilities(spark, model, "text")["toxic"]
        >= toxicity.TOXICITY_THRESHOLD
    )
    predictions = (
        docs.join(labels, "doc_id")
        .filter(jobs.IS_HELD_OUT)
        .withColumn("f", is_flagged.cast("int"))
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        predictions.groupBy("toxic").avg("f")
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_scores_every_sample_document(spark, test_data):
    scores = jobs.toxicity_scores(spark, test_data / "sf0.01")
    predictions = collect_sorted_rows(scores, "doc_id", "toxic", "score")
    assert [row[:1] for row in predictions] == read_sample_rows(
        test_data, "documents", "doc_id"
    )
    assert all(
        toxic == (score >= 0.5) and 0 <= score <= 1 for _, toxic, score in predictions
    )


def test_chain_distinguishes_categories_and_feeds_them_to_final_classifier(chain):
    assert chain.categories == ("threat", "obscene", "insult", "toxic")
    assert np.round(chain.probabilities("You IDIOT!")).tolist() == [0, 0, 1, 1]
    assert np.round(chain.probabilities("grumpf")).tolist() == [0, 0, 0, 1]
    assert np.round(chain.probabilities("")).tolist() == [0, 0, 0, 0]
    assert chain.link_weights[-1][-1] > 0.5


def test_overfitted_classifier_gets_low_downstream_weight(spark):
    # Each marker appears in three versions of one text, all in one fold, so it cannot generalise.
    rng, rows = random.Random(0), []
    for n in range(300):
        positive = int(rng.random() < 0.08)
        rows += [(f"m{n}", positive, positive, version) for version in (0, 1, None)]
    examples = spark.createDataFrame(
        rows, "text string, first int, second int, third int"
    )
    model = toxicity.fit_chain(examples.coalesce(1), ["first", "second", "third"])
    marker = next(text for text, positive, *_ in rows if positive)
    assert model.probabilities(marker)[0] > 0.5
    assert model.link_weights[1][1] < 0.1


def test_drops_only_toxic_rows_even_when_toxic_term_ends_long_text(spark, chain):
    docs = make_documents_df(
        spark,
        [*make_edge_case_rows(), *[(20, generate_text(1, 70_000) + " grumpf")] * 2],
    )
    non_toxic_docs = toxicity.drop_toxic(docs, chain)
    assert non_toxic_docs.columns == docs.columns
    assert collect_sorted_rows(non_toxic_docs, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )
    assert (
        collect_sorted_rows(toxicity.drop_toxic(make_documents_df(spark, []), chain))
        == []
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs = make_documents_df(spark, [(1, "idiot")])
    untrained_model = toxicity.fit_chain(
        toxicity.build_labelled_examples(docs, make_labels_df(spark, []))
    )
    assert max(untrained_model.probabilities("idiot")) < 0.01


def test_labelled_examples_are_capped_at_max_examples(spark):
    docs = make_documents_df(spark, [(n, "text") for n in range(50)])
    labels = make_labels_df(spark, [(n, 0) for n in range(50)])
    assert toxicity.build_labelled_examples(docs, labels, max_examples=7).count() == 7


def test_vocabulary_includes_every_predictive_term_in_bounded_sample(spark):
    insults = [f"{n:03x}q" for n in range(4000)]
    rng = random.Random(0)
    rows = [(" ".join(rng.sample(insults, 3000)), 1) for _ in range(40)]
    rows += [(generate_text(n, 20), 0) for n in range(400)]
    examples = spark.createDataFrame(rows, "text string, toxic int").coalesce(1)
    assert toxicity.fit_chain(examples, ["toxic"]).vocabulary.keys() == set(insults)
    # Every toxic text exceeds this sample size limit.
    assert not toxicity.fit_chain(
        examples, ["toxic"], max_sample_bytes=10_000
    ).vocabulary
