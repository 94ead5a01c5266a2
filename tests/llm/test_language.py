"""Tests for the byte-level CNN on synthetic languages that differ only in letter order."""

import random

import numpy as np
import pytest

from candlemill.llm.batches import Texts
from candlemill.llm.language import (
    UNDETERMINED,
    ByteCNN,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.corpora import collect_column_by_doc_id, make_documents_df

SYLLABLES = {
    "xa": ["ka", "lo", "mi", "té"],
    "xb": ["akk", "oll", "im", "ét"],
    "xc": ["kla", "mto", "iéa"],
}


def generate_sentence(language: str, count: int, rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(count)
    )


@pytest.fixture(scope="module")
def network(spark) -> ByteCNN:
    rng = random.Random(1)
    languages = ["xa"] * 300 + ["xb", "xc"] * 20
    texts = [generate_sentence(language, 20, rng) for language in languages] + [
        None,
        "123",
        "kalo",
    ]
    labelled_df = make_documents_df(
        spark, texts, lang=[*languages, "xa", "digits", None]
    )
    return fit_language_classifier(labelled_df, rows_per_language=20, steps=150)


def test_predicts_language_of_held_out_texts(spark, network):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 100
    predictions_df = identify_languages(
        make_documents_df(
            spark, [generate_sentence(language, 3, rng) for language in languages]
        ),
        network,
    )
    assert network.languages == list(SYLLABLES)
    assert (
        np.mean(
            np.array(collect_column_by_doc_id(predictions_df, "lang_pred")) == languages
        )
        > 0.98
    )
    assert all(
        1 / 3 < score <= 1
        for score in collect_column_by_doc_id(predictions_df, "score")
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, network):
    rng = random.Random(3)
    texts = [
        generate_sentence("xa", 100_000, rng) + generate_sentence("xb", 150_000, rng),
        None,
        "",
        "12 😀 …",
        "漢",
    ]
    predictions_df = identify_languages(make_documents_df(spark, texts), network)
    assert collect_column_by_doc_id(predictions_df, "lang_pred")[:4] == [
        "xb",
        *[UNDETERMINED] * 3,
    ]
    assert [
        score > 0 for score in collect_column_by_doc_id(predictions_df, "score")
    ] == [True, False, False, False, True]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, (UNDETERMINED, 0)), ("xa", ("xa", 1))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = make_documents_df(spark, ["kalo"] * 2, doc_id=[None] * 2, lang=[lang] * 2)
    predictions_df = identify_languages(docs_df, fit_language_classifier(docs_df))
    assert predictions_df.select("lang_pred", "score").collect() == [expected] * 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(size=shape) for shape in ((2, 257, 4), (5, 257, 4), (8, 3), 3)
    ]
    model = ByteCNN(list("abc"), weights[:2], *weights[2:])
    windows = rng.integers(257, size=(68, 5))
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(
            model.classify(model.responses(windows))[1][range(5), labels]
        ).mean()

    for weight, gradient in zip(weights, model.gradients(windows, labels)):
        step = rng.normal(size=weight.shape) * 1e-8
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_duplicates_and_texts_without_letters_do_not_shrink_training_sample(
    spark, monkeypatch
):
    samples = []

    def texts_spy(column) -> Texts:
        samples.append(column.to_pylist())
        return Texts(column)

    monkeypatch.setattr("candlemill.llm.language.Texts", texts_spy)
    rng = random.Random(4)
    languages = ["xa", "xb"] * 30
    texts = [generate_sentence(language, 100, rng) for language in languages]
    texts += [texts[0]] * 3_000 + [str(number) for number in range(3_000)]
    docs_df = make_documents_df(
        spark, texts, lang=languages + ["xa"] * 3_000 + ["xb"] * 3_000
    )
    model = fit_language_classifier(docs_df, rows_per_language=20, steps=1)
    assert len(samples[0]) == 40
    assert model.languages == ["xa", "xb"]
    fit_language_classifier(docs_df, rows_per_language=1, steps=1, excerpt_chars=300)
    assert [len(text) for text in samples[1]] == [300, 300]
