"""Test text statistics against plain Python and robust covariance estimation against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.quality.covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
)
from ledgerflow.llm.quality.outliers import evaluate_quality
from ledgerflow.llm.quality.statistics import compute_text_statistics
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import (
    generate_edge_case_documents,
    documents,
    sort_rows,
    prose,
    read_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_statistics_match_reference_on_full_texts(spark):
    rows = generate_edge_case_documents() + [
        (1, "a #1\n\n \na #1\na #1\r\n<é>\xa0|\na #1"),
        (2, "a b c d e " * 2),
    ]
    actual = (
        compute_text_statistics(documents(spark, rows), ["doc_id"])
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        reference_quality_counts(*row) for row in rows
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(6, 0.999) == pytest.approx(22.458, abs=1e-3)


def test_covariance_estimate_is_robust_to_one_third_outliers(large_spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -2], true_cov, 3000)
    contaminated = np.vstack([clean, rng.normal([9, -9], 1, (1500, 2))])
    rows = [
        (stratum, x.tolist())
        for stratum, points in enumerate((clean, contaminated))
        for x in points
    ]
    points = create_literal_df(large_spark, rows, "stratum long, x array<double>")
    estimates = sorted(
        estimate_robust_covariance(points, [0.01, 0.01], support=0.6).collect()
    )
    assert np.allclose([row.center for row in estimates], [3, -2], atol=0.12)
    clean_cov, contaminated_cov = (
        np.linalg.inv(np.reshape(row.precision, (2, 2))) for row in estimates
    )
    assert np.allclose(clean_cov, true_cov, atol=0.15)
    assert np.allclose(contaminated_cov / contaminated_cov[0, 0], true_cov, atol=0.15)


def test_detects_outliers_per_source(spark):
    rng = random.Random(0)
    prose_rows = [(n, prose(rng, 150)) for n in range(40)]
    table_rows = [(100 + n, prose(rng, 150).replace(" ", " | ")) for n in range(40)]
    outliers = [
        (50, table_rows[0][1]),
        (51, prose_rows[0][1].upper()),
        (52, None),
        (53, "a b c d e " * 9),
    ]
    outliers += [(54, " ".join(f"{word} {word}" for word in prose(rng, 20).split()))]
    rows = [
        *prose_rows,
        *table_rows,
        *outliers,
        (150, prose_rows[1][1]),
        (200, table_rows[1][1]),
        prose_rows[2],
    ]
    source = F.expr("CASE doc_id DIV 100 WHEN 1 THEN 'tables' WHEN 2 THEN 'rare' END")
    actual = evaluate_quality(
        documents(spark, rows).withColumn("source", source)
    ).collect()
    assert len(actual) == len(rows)
    assert sorted(row.doc_id for row in actual if not row.kept) == [
        50,
        51,
        52,
        53,
        54,
        150,
    ]
    assert sorted(row.doc_id for row in actual if row.distance is None) == [52, 53]


def test_rare_source_falls_back_to_language_then_corpus(spark):
    rng = random.Random(0)
    strata = [("aa", "large")] * 120 + [("bb", None)] * 35
    strata += [(lang, "rare") for lang in ("aa", "bb", "cc")] * 2
    # Synthetic data: one language is uppercase, and the last three texts have their case swapped.
    texts = [prose(rng, 150) for _ in strata]
    texts = [
        text.upper() if lang == "bb" else text for text, (lang, _) in zip(texts, strata)
    ]
    texts[-3:] = map(str.swapcase, texts[-3:])
    rows = [(n, text, *stratum) for n, (text, stratum) in enumerate(zip(texts, strata))]
    df = create_literal_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    actual = evaluate_quality(df).collect()
    assert len(actual) == len(rows) and all(row.distance is not None for row in actual)
    assert sorted(row.doc_id for row in actual if not row.kept) == [158, 159, 160]


def test_quality_verdicts_report_agrees_with_unseen_labels(spark, sample_dir):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert [actual[row[0]][: len(COUNT_COLUMNS)] for row in rows] == [
        reference_quality_counts(*row) for row in rows
    ]
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    matches = [
        actual[doc_id].kept == label
        for doc_id, label in labels
        if not actual[doc_id].base_failed
    ]
    assert np.mean(matches) > 0.97
