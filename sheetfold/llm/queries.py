"""Queries that run each operator with production settings on a dataset's ``documents`` table.

Every query returns one row per input row, including duplicates. Large outputs are reduced to
digests so that runs or implementations can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from sheetfold.llm import bpe
from sheetfold.llm.byte_cnn import ByteCnn
from sheetfold.llm.decontamination import build_contamination_report
from sheetfold.llm.documents import (
    in_fold,
    read_corpus_table,
    sanitised_text,
    explode_duplicates,
)
from sheetfold.llm.licences import find_licences
from sheetfold.llm.positional_index import PositionalIndex
from sheetfold.llm.ppm import PpmModel
from sheetfold.llm.quality import score_quality, train_classifier
from sheetfold.llm.sharding import assign_shards
from sheetfold.llm.simhash import find_near_duplicate_groups
from sheetfold.llm.token_counts import count_tokens
from sheetfold.llm.unigram import UnigramModel

N_SHARDS = 16
CONTEXT_TOKENS = 512
# (held-out fold, number of folds) for each model.
QUALITY_TEST_FOLD = (2, 4)
LANGUAGE_MODEL_TEST_FOLD = (1, 5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and declared licences."""
    licences = find_licences(read_corpus_table(spark, data_dir))
    return licences.withColumns(
        {
            "n_licences": size("licences").cast("long"),
            "licences": array_join("licences", ","),
        }
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    ``grown_shard`` is null because changing the shard count requires a full reassignment under
    this strategy.
    """
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(sanitised_text())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir))
    report = build_contamination_report(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), packed=True)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), quality_network(spark, data_dir)
    )
    held_out = in_fold(*QUALITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def quality_network(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the dataset's labels, excluding the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_TEST_FOLD)
    )
    return train_classifier(read_corpus_table(spark, data_dir), labels)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_corpus_table(spark, data_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and under a word-unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_TEST_FOLD)
    unigram_model = UnigramModel.train(docs.filter(~held_out))
    ppm_model = PpmModel.train(docs.filter(~held_out))
    baseline = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    scores = explode_duplicates(
        baseline.drop("n_rows").join(ppm_model.score(docs), "document")
    )
    return scores.withColumn("doc_id", col("document.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )
