"""Preprocess raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the full output of the
previous stage. Every stage except the last preserves the document schema.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUTS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import read_table
from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.jaccard.join import drop_near_duplicates
from ledgerflow.llm.language import drop_unidentified, train_language_model
from ledgerflow.llm.packing import assemble_sequences, pack_pieces
from ledgerflow.llm.pii.detector import redact_personal_data
from ledgerflow.llm.queries import SEQUENCE_LENGTH
from ledgerflow.llm.storage import store
from ledgerflow.llm.tokens import tokenize_into_chunks
from ledgerflow.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the corpus's labels and drop documents it cannot identify."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    chunks = tokenize_into_chunks(docs, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "inputs", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--local", type=int, help="run on this many local cores, not on a cluster"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(args.local), args.inputs)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
