"""Benchmark decontamination: detect and drop documents that contain benchmark text.

A benchmark is a table with ``item_id`` and ``text`` columns. Each item is split into sliding
windows of words (n-grams), which are looked up in a positional index of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from sheetfold.llm.documents import document_key, unique_column_name, sanitised_text
from sheetfold.llm.positional_index import PositionalIndex, extract_terms
from sheetfold.operators.joins import join_lookup
from sheetfold.scratch import stage

WINDOW_WORDS = 10
SLOP_WORDS = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the ``item_id`` and ``terms`` of each sliding window over the benchmark items.

    An item shorter than ``window_words`` yields one window. A null or wordless item yields none.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", extract_terms(sanitised_text()).alias("terms"))
    last_start = greatest(size("terms") - window_words + 1, lit(1))
    return (
        items.filter(size("terms") > 0)
        .withColumn("first", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("terms", col("first"), window_words).alias("terms"))
    )


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and contamination metrics for each indexed row.

    ``n_hit`` counts the words covered by an exact window match, ``item_ids`` is the sorted list of
    exactly matched items, and ``contaminated`` flags any exact match. ``n_near`` also includes
    matches with up to ``slop`` inserted words, to detect lightly edited quotations.

    Null or empty text has zero words. Duplicate rows and null ids are all reported. Items that
    share an id count as one, and an item with a null id contributes to the counts but is not
    listed. An empty benchmark matches nothing, and an empty corpus returns no rows. Other columns
    of either table are ignored.
    """
    matches = index.search(
        build_benchmark_windows(benchmark, window_words), slop
    ).distinct()
    document_window = Window.partitionBy("document").orderBy("start")
    preceding_rows = document_window.rowsBetween(Window.unboundedPreceding, -1)

    match_ends = {"n_hit": when(col("exact"), col("end")), "n_near": col("end")}
    new_word_counts = {
        name: greatest(end - greatest("start", F.max(end).over(preceding_rows)), lit(0))
        for name, end in match_ends.items()
    }
    item_ids = sort_array(collect_set(when(col("exact"), col("item_id"))))
    hits = (
        matches.withColumns(new_word_counts)
        .groupBy("document")
        .agg(
            *(F.sum(name).alias(name) for name in match_ends),
            item_ids.alias("item_ids"),
        )
    )
    return join_lookup(index.documents(), stage(hits), ["document"], "left").select(
        "document.doc_id",
        "n_words",
        *(zeroifnull(name).alias(name) for name in match_ends),
        coalesce("item_ids", array()).alias("item_ids"),
        (zeroifnull("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that :func:`build_contamination_report` would flag, leaving columns unchanged.

    Rows with null or empty text are kept. Duplicate rows and rows that share an id are each
    evaluated on their own text.
    """
    matches = PositionalIndex.build(docs).search(
        build_benchmark_windows(benchmark, window_words)
    )
    join_key = unique_column_name(docs, "document")
    contaminated = stage(matches.select(col("document").alias(join_key)).distinct())
    keyed_docs = docs.withColumn(join_key, document_key())
    return keyed_docs.join(contaminated, join_key, "left_anti").drop(join_key)
