"""Build packed training sequences from raw documents: filter, deduplicate three ways, and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve their input columns, regardless of column names. IDs may be null or duplicated,
text may be null, empty or very long, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rigbooks.cluster import folders
from rigbooks.cluster.session import create_session_builder
from rigbooks.llm import exact_dedup, jobs, packing, quality, simhash, suffix_dedup
from rigbooks.llm.documents import read_corpus_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source.

    Null and empty texts count as short. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates.

    Documents are linked if the SimHash fingerprints of their three-word shingles are within Hamming
    distance 3. Texts with no words are near duplicates of one another.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long duplicated passages and recompute ``n_chars``.

    A passage is long if it has at least 400 bytes, or more than 50 words regardless of spacing.
    Documents left empty are dropped, including duplicate rows that long. Shorter texts are kept.
    """
    deduped_df = suffix_dedup.drop_repeated_passages(
        docs, min_words=suffix_dedup.MIN_WORDS
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces, each with its token ``ids`` and its position in a sequence.

    Null or empty text still yields an end token. ``packing.assemble_sequences`` joins the pieces.
    """
    return packing.pack_pieces(jobs.tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage's output is written as Parquet to ``<out_dir>/<stage name>`` and read back by the
    next stage. ``out_dir`` must be new, and defaults to a path under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or folders.new_staging_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = folders.materialize_parquet(
            stage(spark, docs, sf_dir), folders.join_path(out_dir, name)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    session = create_session_builder("corpus pipeline").getOrCreate()
    run(session, arguments.data_dir, arguments.out_dir)
