"""Test language identification accuracy on unseen texts."""

import random

import numpy as np
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import SYLLABLES, documents, prose, read_rows


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(lang, prose(rng, 60, lang)) for lang in SYLLABLES for _ in range(50)]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123"), *[rows[0]] * 100]
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_short_and_very_long_texts(model):
    rng = random.Random(1)
    cases = [
        (lang, prose(rng, size, lang))
        for lang in SYLLABLES
        for size in (3, 8, 30, 50_000)
    ]
    languages, scores = model.predict([text.title() for _, text in cases])
    assert languages.tolist() == [lang for lang, _ in cases]
    assert (
        model.languages == tuple(SYLLABLES)
        and (scores > 0.5).all()
        and (scores <= 1).all()
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(2)
    assert model.predict([prose(rng, 2000, "aa") + " " + prose(rng, 9000, "bb")])[
        0
    ] == ["bb"]


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²½ !?"),
        (4, "совсем другой язык и другие буквы " * 5),
    ]
    df = documents(spark, [*rows, (None, "schein ungkeit"), (None, "schein ungkeit")])
    predictions = {row.doc_id: row for row in identify_languages(df, model).collect()}
    assert [(predictions[n].lang_pred, predictions[n].score) for n in (1, 2, 3)] == [
        ("und", 0.0)
    ] * 3
    assert predictions[4].lang_pred in SYLLABLES and predictions[4].rejected
    assert (
        drop_unidentified(df, model).collect() == df.where("doc_id IS NULL").collect()
    )


def test_training_does_not_depend_on_partitioning(labelled):
    model_a, model_b = (
        train_language_model(labelled.repartition(n), max_documents=30) for n in (1, 5)
    )
    assert (
        np.array_equal(model_a.embeddings, model_b.embeddings)
        and model_a.calibration == model_b.calibration
    )


def test_duplicate_texts_do_not_reduce_language_sample_size(spark):
    rng = random.Random(3)
    rows = [(lang, prose(rng, 30, lang)) for lang in SYLLABLES for _ in range(40)]
    baseline_model, model_with_duplicates = (
        train_language_model(
            create_literal_df(spark, train_rows, "lang string, text string"), 60
        )
        for train_rows in (rows, rows + rows[:1] * 400)
    )
    assert np.array_equal(baseline_model.embeddings, model_with_duplicates.embeddings)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.language_predictions(spark, sample_dir).where("held_out").collect()
    )
    assert 0.25 < len(held_out) / len(labels) < 0.42
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02
