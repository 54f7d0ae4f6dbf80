"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns. Every stage treats null text as empty, passes through extra columns and
nulls in other columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from sheetfold import filesystem
from sheetfold.errors import StoreError
from sheetfold.llm import bpe
from sheetfold.llm.decontamination import drop_contaminated
from sheetfold.llm.documents import read_corpus_table, unique_column_name
from sheetfold.llm.quality import drop_low_quality
from sheetfold.llm.queries import quality_network
from sheetfold.llm.secret_scan import redact_secrets
from sheetfold.llm.simhash import drop_near_duplicates
from sheetfold.scratch import new_location, working_area
from sheetfold.session import build_session
from sheetfold.sources.batch_store import BatchStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled texts in ``sf_dir``."""
    return drop_low_quality(docs, quality_network(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or the entire item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` to match. No rows are dropped."""
    old_length_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(old_length_col, length("text")))
    n_chars = when(length("text") != col(old_length_col), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(n_chars, "n_chars")).drop(
        old_length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns."""
    return bpe.encode(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the output, kept in shared storage until the application ends."""
    *_, final_path = run_stages(spark, sf_dir, new_location(spark, "pipeline")).values()
    return spark.read.parquet(filesystem.literal(final_path))


def run_stages(spark: SparkSession, folder: str, output: str) -> dict[str, str]:
    """Run the stages on the documents in ``folder`` and return each stage's path under ``output``.

    Each result is checkpointed to Parquet and committed only once fully written. An interrupted
    run resumes from the first incomplete stage, so the input tables must not change between
    attempts. A stage's intermediate tables, such as its index, are deleted when it finishes.

    Raises:
        StoreError: ``output`` already contains a run for a different input folder.
    """
    _register_output_source(spark, output, folder)
    docs = read_corpus_table(spark, folder)
    stage_paths = {}
    for name, stage_fn in STAGES:
        store = BatchStore(spark, f"{output}/{name}")
        if not store.history():
            with working_area(spark), store.new_batch() as batch:
                batch.write("documents", stage_fn(spark, docs, folder))
        stage_paths[name] = store.last_batch().folder("documents")
        docs = spark.read.parquet(filesystem.literal(stage_paths[name]))
    return stage_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and location as JSON."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, location in run_stages(spark, args.data, args.output).items():
        n_rows = spark.read.parquet(filesystem.literal(location)).count()
        print(json.dumps({"stage": name, "n_rows": n_rows, "location": location}))


def _register_output_source(spark: SparkSession, output: str, folder: str) -> None:
    marker_path = f"{output}/source.txt"
    source_path = filesystem.qualify_path(spark, folder)
    if not filesystem.exists(spark, marker_path):
        filesystem.create_file(spark, marker_path, source_path)
    elif (
        recorded_source := filesystem.read_bytes(spark, marker_path).decode()
    ) != source_path:
        raise StoreError(f"{output} holds a run over {recorded_source}")


if __name__ == "__main__":
    main()
