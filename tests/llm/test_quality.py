"""Tests for the quality rule cascade and the quadratic discriminant analysis (QDA) model."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32, repeat, sha2

from candlemill.llm.batches import Texts
from candlemill.llm.quality_model import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from candlemill.llm.quality_rules import METRIC_COLUMNS, apply_rules, order_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(doc_words: list[str], variant: int) -> str:
    """Build synthetic low-quality text: all caps, a menu, symbol noise, or repeated words."""
    repeated_words = [word for word in doc_words[::8] for _ in range(8)]
    return [
        "!! ".join(doc_words).upper(),
        " | ".join(doc_words),
        "$$# ".join(doc_words),
        " ".join(repeated_words),
    ][variant]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = [*"abé😀#<", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(100_000, 1),
        *("".join(rng.choices(parts, k=200)) for _ in range(200)),
    ]
    metrics_df = (
        apply_rules(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS, "base_failed")
    )
    expected = map(brute_force.measures, texts)
    assert metrics_df.collect() == [
        (*metrics, metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        for metrics in expected
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_words = words(100, 1)
    expected_rejections = {
        generate_text(50, 1): None,
        generate_text(49, 1): "few_words",
        " ".join(clean_words[:75] + clean_words[:25]): None,
        " ".join(clean_words[:74] + clean_words[:26]): "repeated_words",
        " ".join(word * 4 for word in clean_words): "word_length",
        "# ".join(clean_words): "symbols",
        "\nmenu\n".join(clean_words): "repeated_lines",
        "... ".join(clean_words): "ellipses",
        "!! ".join(clean_words): "exclamations",
        generate_text(100, 1).upper(): "capitals",
        " 2024 ".join(clean_words): "letterless_words",
    }
    result_df = apply_rules(make_documents_df(spark, list(expected_rejections)))
    assert collect_column_by_doc_id(result_df, "rejected_by") == list(
        expected_rejections.values()
    )
    assert collect_column_by_doc_id(result_df.filter("kept"), "doc_id") == [0, 2]


def test_orders_cheap_and_selective_rules_first(spark):
    def is_short(_, metrics):
        return metrics.n_words < 15

    def is_short_expensive(text, metrics):
        return (crc32(sha2(repeat(text, 50_000), 512)) >= 0) & is_short(text, metrics)

    rules = {
        "never": lambda _, metrics: metrics.n_words < 0,
        "slow": is_short_expensive,
        "fast": is_short,
    }
    ordered_rules = order_rules(
        make_documents_df(
            spark, [generate_text(10 + n % 2 * 10, n) for n in range(100)]
        ),
        rules,
        100,
    )
    assert [(rule.name, rule.rejects) for rule in ordered_rules] == [
        ("fast", 0.5),
        ("never", 0),
        ("slow", 0),
    ]


def test_model_separates_held_out_low_quality_text_from_prose(spark):
    true_labels = [int(n % 5 > 0) for n in range(600)]
    texts = [
        (
            generate_text(20 + n, n)
            if is_good
            else make_low_quality_text(words(20 + n, n), n % 4)
        )
        for n, is_good in enumerate(true_labels)
    ]
    edge_case_labels = [(None, 1), (1, None), (1, 7), (5, 1), (5, 0), (10**6, 0)]
    labels_df = spark.createDataFrame(
        [*list(enumerate(true_labels))[::3], *edge_case_labels], LABEL_SCHEMA
    )
    docs_df = make_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(300_000, 1)]
    )
    scores = np.array(
        collect_column_by_doc_id(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "score"
        )
    )
    assert np.mean((scores[:600] >= 0.3) == true_labels) > 0.99
    assert ((0 <= scores) & (scores <= 1)).all()
    assert scores[600] == scores[601]


def test_scores_match_regularized_qda_formula(spark):
    texts = [generate_text(10 + n % 30, n) + "." * (n % 3) for n in range(90)]
    docs_df = make_documents_df(spark, texts)
    is_good = np.arange(90) % 4 > 0
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(enumerate(map(int, is_good)), LABEL_SCHEMA),
        0.3,
        0.1,
    )
    features = extract_text_features(Texts(pa.array(texts)))
    densities = []
    pooled_covariance = sum(
        np.cov(features[mask].T, ddof=0) * mask.mean() for mask in (~is_good, is_good)
    )
    for class_features in (features[~is_good], features[is_good]):
        covariance = (
            0.7 * np.cov(class_features.T, ddof=0)
            + 0.3 * pooled_covariance
            + np.diag(0.1 * features.var(axis=0) + 1e-6)
        )
        centered = features - class_features.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(class_features) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert collect_column_by_doc_id(
        score_quality(docs_df, model), "score"
    ) == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (3, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert collect_column_by_doc_id(scored_df, "score") == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )
