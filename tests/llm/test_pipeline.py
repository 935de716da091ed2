"""Test the pipeline stages end to end and run every report on empty tables."""

import random

import pytest

import corpus_pipeline
from ledgerflow.llm import queries
from ledgerflow.llm.corpus import read_table
from ledgerflow.llm.storage import store
from ledgerflow.operators.actions import run_concurrently
from tests.llm.corpora import SYLLABLES, replace_random_words, prose, write_table

REPORT_QUERIES = (
    queries.personal_data_spans,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.page_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.repeated_words,
    queries.packed_pieces,
    queries.repeated_bytes,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
)


def write_corpus(data_dir, rows, benchmark_rows):
    rows = [
        (doc_id, text, lang, None, text and len(text)) for doc_id, text, lang in rows
    ]
    column_types = {
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    write_table(data_dir, "documents", rows, doc_id="int64", **column_types)
    write_table(data_dir, "pages", [], page_id="int64", url="string", html="string")
    return write_table(
        data_dir, "benchmark", benchmark_rows, item_id="int64", text="string"
    )


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (n, prose(rng, 200, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 15)
    ]
    benchmark_text = prose(rng, 25)
    # The email address is fictitious.
    rows = [*clean_rows, (45, f"{prose(rng, 80)} kim@example.org", None), clean_rows[3]]
    rows += [(100, None, "aa"), (101, "404 --- 500", "aa")]
    rows += [
        (200, clean_rows[0][1], "aa"),
        (201, replace_random_words(rng, clean_rows[1][1], 2), "bb"),
    ]
    rows += [(300, f"{prose(rng, 90)} {benchmark_text}", "aa")]
    data_dir = write_corpus(tmp_path, rows, [(1, benchmark_text)])

    docs_df = read_table(spark, data_dir, "documents")
    retained_ids = list(range(46))
    expected = [
        [*retained_ids, 3, 200, 201, 300],
        [*retained_ids, 300],
        retained_ids,
        retained_ids,
        retained_ids,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected, strict=True
    ):
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir))
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            expected_ids
        ), name
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    redacted = input_df.where("doc_id = 45").first()
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_reports_handle_empty_and_all_null_tables(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, rows, [])
    actions = [
        lambda report=report: report(spark.newSession(), data_dir).collect()
        for report in REPORT_QUERIES
    ]
    empty_reports = (queries.page_texts, queries.url_verdicts, corpus_pipeline.run)
    assert list(map(len, run_concurrently(spark, actions))) == [
        0 if report in empty_reports else len(rows) for report in REPORT_QUERIES
    ]


def test_repartitions_single_file_table_without_losing_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, rng.randbytes(10_000).hex(), None) for n in range(100)]
    df = read_table(spark, write_corpus(tmp_path, rows, []), "documents")
    actual = df.selectExpr("doc_id", "spark_partition_id() AS task").collect()
    assert sorted(row.doc_id for row in actual) == list(range(100))
    assert len({row.task for row in actual}) > 1


def test_main_writes_complete_sequences(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    data_dir = write_corpus(
        tmp_path, [(n, prose(rng, 300), "aa") for n in range(10)], []
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, f"{data_dir}/sequences"]
    )
    corpus_pipeline.main()
    sequences = spark.read.parquet(f"{data_dir}/sequences").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(10)
    )
    assert all(
        len(row.ids) == 4 * row.length <= 4 * queries.SEQUENCE_LENGTH
        for row in sequences
    )
