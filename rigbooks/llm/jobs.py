"""Jobs that each apply one operator to the ``documents`` table and report per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from rigbooks.cluster.folders import new_staging_path
from rigbooks.llm import (
    byte_bpe,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from rigbooks.llm.documents import read_corpus_table, text_bytes
from rigbooks.llm.exact_dedup import TextIndex
from rigbooks.llm.word_tokens import WordTokenizer, resolve_tokenizer_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID = 1
SHARDS = 64
FOLDS = 5


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.find_near_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and a digest of each result."""
    vocabulary = byte_bpe.Vocabulary.load(
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return byte_bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _total_span_bytes(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated passages and a digest of the remaining text.

    Passages of at least 400 bytes count as removed. ``n_word_passage_bytes`` measures passages of
    more than 50 words, regardless of their byte length.
    """
    docs = read_corpus_table(spark, data_dir)
    deduped = suffix_dedup.find_repeated_passages(
        docs, min_words=suffix_dedup.MIN_WORDS, cut_words=False
    )
    removed_bytes = _total_span_bytes("spans")
    return deduped.select(
        "row.doc_id",
        (removed_bytes + length("kept")).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_bytes("word_spans").alias("n_word_passage_bytes"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained with the labels of one fifth of ids held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.score(
        docs, toxicity.train(docs, labels.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "matched_clauses",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards and return a listing of each shard's contents."""
    docs = read_corpus_table(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "shards")
    return sharding.write_shards(
        docs, output_path, sharding.generate_shard_names(SHARDS)
    ).select(
        "doc_id", "slot", "shard", length(text_bytes()).cast("long").alias("n_bytes")
    )


def exact_copy_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the texts and report, for each document, which of its exact duplicates is kept."""
    docs = read_corpus_table(spark, data_dir)
    hashed_docs = docs.select(
        "doc_id", "text", sha2(text_bytes(), 256).alias("text_sha256")
    )
    groups = TextIndex.build(hashed_docs, out_dir).groups()
    return groups.select("doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against others of the same language and source."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces for packing, each with its token ids and their checksum."""
    tokenizer = WordTokenizer(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    pieces = packing.tokenize_and_chunk(docs, tokenizer, PACKED_END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the placement of each piece."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"))
