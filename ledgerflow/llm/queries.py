"""Compact reports that run the corpus operators on full tables with production parameters.

Where an operator returns texts or spans, the report includes their hash so runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import read_table
from ledgerflow.llm.debruijn import remove_repeated_words
from ledgerflow.llm.decontamination import find_contamination
from ledgerflow.llm.html.extraction import extract_main_text
from ledgerflow.llm.jaccard.join import find_near_duplicates
from ledgerflow.llm.language import identify_languages, train_language_model
from ledgerflow.llm.packing import pack_pieces
from ledgerflow.llm.pii.detector import find_personal_data
from ledgerflow.llm.pii.rules import RULE_KINDS
from ledgerflow.llm.quality.outliers import evaluate_quality
from ledgerflow.llm.suffixes.dedup import remove_repeated_bytes
from ledgerflow.llm.tokens import tokenize_into_chunks
from ledgerflow.llm.urls import ALLOW, BLOCK, apply_url_rules
from ledgerflow.operators.frames import create_literal_df

SEQUENCE_LENGTH = 2048
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts of rule-based matches by kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that occurs in a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, without site boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and flag outliers by language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 20-word sequences."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"), window=20)
    normalized_text = F.array_join(
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""), " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in packed 2,048-token training sequences."""
    chunks = tokenize_into_chunks(
        read_table(spark, data_dir, "documents"), SEQUENCE_LENGTH
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    components = find_near_duplicates(documents, shingle_words=4, similarity=0.85)
    return components.select("doc_id", "n_shingles", "component_id")
