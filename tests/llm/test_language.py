import numpy as np
import pytest

from quilltally.llm import jobs, language
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Three synthetic languages with the same word structure but different alphabets
ALPHABETS = {"la": "aeioulmnrst", "zu": "aeybudgkpzw", "ru": "аеиоулмнрст"}


def generate_language_text(lang, seed, num_words):
    return generate_text(seed, num_words).translate(
        str.maketrans(ALPHABETS["la"], ALPHABETS[lang])
    )


def make_examples_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").coalesce(3)
    )


def predict_languages(spark, model, docs_df):
    prediction_col = language.detect_language_mixture(spark, model, "text").alias(
        "found"
    )
    return collect_sorted_rows(
        docs_df.select("text", prediction_col).select(
            "text", "found.lang", "found.score"
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, seed, 300))
        for lang in ALPHABETS
        for seed in range(20)
    ]
    return language.fit_language_model(
        make_examples_df(spark, [*rows, (None, "qqq"), ("la", None)])
    )


def test_predicts_languages_of_held_out_documents(spark, test_data):
    labels = dict(read_sample_rows(test_data, "documents", "doc_id", "lang"))
    predictions = collect_sorted_rows(
        jobs.document_languages(spark, test_data / "sf0.01")
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, *_ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 20)) for n in range(40)])
    labeled_df = docs_df.selectExpr(
        "*", f"IF({jobs.IS_HELD_OUT}, 'secret', 'open') AS lang"
    )
    labeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_sorted_rows(
        jobs.document_languages(spark, tmp_path), "held_out", "lang_pred"
    )
    assert set(predictions) == {(False, "open"), (True, "open")}


@pytest.mark.parametrize(
    "shares", [{"zu": 1}, {"la": 0.7, "zu": 0.3}, {"ru": 0.5, "zu": 0.4, "la": 0.1}]
)
def test_detects_languages_and_shares_in_mixed_text(model, shares):
    text = " ".join(
        generate_language_text(lang, 99, int(1000 * share))
        for lang, share in shares.items()
    )
    primary_lang, score, mixture = model.identify(text)
    assert dict(mixture) == pytest.approx(shares, abs=0.03)
    assert (primary_lang, score) == (next(iter(shares)), pytest.approx(mixture[0][1]))


def test_single_foreign_word_does_not_add_a_language(model):
    assert model.identify(
        f"{generate_language_text('la', 99, 500)} {generate_language_text('zu', 99, 1)}"
    )[2] == [("la", 1)]


def test_prediction_is_independent_of_block_size(model, monkeypatch):
    text = f"{generate_language_text('la', 99, 300)} {'a' * 200} {generate_language_text('ru', 99, 700)}"
    baseline = model.identify(text)
    monkeypatch.setattr(language, "_CELLS_AT_ONCE", 100)
    assert model.identify(text)[:2] == ("ru", pytest.approx(baseline[1]))


def test_estimated_shares_maximise_the_likelihood():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** [3, 6]
    grid = np.linspace(0, 1, 1001)
    best_share = grid[np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0).argmax()]
    assert language.estimate_shares(likelihoods, np.ones(200))[0] == pytest.approx(
        best_share, abs=0.005
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (20, "12 + 3 😀 \u0301"), (21, "語")]
    predictions = predict_languages(spark, model, make_documents_df(spark, rows))
    assert len(predictions) == len(rows)
    for text, lang, score in predictions:
        assert lang in (ALPHABETS if any(map(str.isalpha, text or "")) else ["und"])
        assert 0 <= score <= 1
    assert predict_languages(spark, model, make_documents_df(spark, [])) == []


def test_untrained_model_returns_undetermined(spark):
    untrained_model = language.fit_language_model(make_examples_df(spark, []))
    assert untrained_model.identify("words") == ("und", 0, [])
