"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a document-partitioned Parquet table: each task splits its documents into size-bounded
segments and writes one row of positions per term and segment. Posting lists therefore do not grow
with the corpus, even for frequent terms, and phrase matching is local to a segment.

Word positions are numbered consecutively across all documents in a segment. Each segment has one
directory row, identified by a null term, that holds the document keys and their start positions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from sheetfold import filesystem
from sheetfold.llm.blocks import (
    build_list_array,
    map_blocks,
    lengths_to_offsets,
    split_words,
)
from sheetfold.llm.documents import DOCUMENT_KEY_TYPE, document_key, sanitised_text
from sheetfold.llm.phrase_search import PhraseBlock
from sheetfold.scratch import stage, staging_location
from sheetfold.shipping import ship_package

SEGMENT_BYTES = 8 << 20
PHRASE_BLOCK_BYTES = 32 << 20
# Every non-alphanumeric ASCII character is a term separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCHEMA = f"segment long, term string, positions array<int>, documents array<{DOCUMENT_KEY_TYPE}>"
# Per-term overhead used to estimate the size of a phrase.
_TERM_OVERHEAD_BYTES = 8


def extract_terms(text: Column) -> Column:
    """Split text into terms the same way the index does, lowercasing ASCII letters only."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that can be built once and searched with any number of phrase sets."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index all rows without a shuffle, writing to the shared staging directory by default."""
        location = location or staging_location(docs.sparkSession)
        texts = docs.select(
            document_key().alias("document"), sanitised_text().alias("text")
        )
        postings = map_blocks(texts, _build_index_segments, _SCHEMA, segment_bytes)
        # Parquet v2 pages store the ascending positions with bit-packed delta encoding.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        postings.write.options(**write_options).parquet(location)
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> PositionalIndex:
        """Load an existing index from ``location``."""
        return cls(spark.read.schema(_SCHEMA).parquet(filesystem.literal(location)))

    def documents(self) -> DataFrame:
        """Return the ``document`` key and ``n_words`` of each indexed row."""
        directory_rows = self.postings.filter(col("term").isNull())
        starts = col("positions")

        def build_entry(document: Column, i: Column) -> Column:
            n_words = (starts[i + 1] - starts[i]).cast("long")
            return struct(document.alias("document"), n_words.alias("n_words"))

        return directory_rows.select(inline(transform("documents", build_entry)))

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find occurrences of phrases, each with an ``item_id`` and a non-empty ``terms`` array.

        A match contains the phrase's terms in order with at most ``slop`` intervening words in
        total, and is ``exact`` if there are none. Each result row has the ``document``, ``item_id``
        and the word offsets ``start`` and ``end`` (exclusive). Overlapping matches with the same
        ``item_id`` and ``exact`` value may be merged.

        Phrases are processed in blocks of about ``block_bytes`` to bound the broadcast size.
        """
        phrases = stage(phrases.select("item_id", "terms").distinct())
        phrase_bytes = octet_length(
            array_join("terms", "")
        ) + _TERM_OVERHEAD_BYTES * size("terms")
        n_blocks = math.ceil(
            (phrases.agg(F.sum(phrase_bytes)).first()[0] or 1) / block_bytes
        )
        block_id = pmod(xxhash64("item_id", "terms"), lit(n_blocks))
        matches = (
            self._search_block(phrases.filter(block_id == n), slop)
            for n in range(n_blocks)
        )
        return reduce(DataFrame.union, matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        block, terms = PhraseBlock.of(phrases.toArrow())
        term_dictionary = pa.table(
            {"term": terms, "term_no": np.arange(len(terms), dtype=np.int32)}
        )
        query_terms = broadcast(spark.createDataFrame(term_dictionary))
        posting_lists = (
            self.postings.join(query_terms, "term", "left")
            .filter(col("term").isNull() | col("term_no").isNotNull())
            .drop("term")
        )
        item_type = phrases.schema["item_id"].dataType.simpleString()
        schema = (
            f"document {DOCUMENT_KEY_TYPE}, item_id {item_type}, "
            "start long, end long, exact boolean"
        )
        ship_package(spark)
        broadcast_block = spark.sparkContext.broadcast(block)

        def search_segment(segment: pa.Table) -> pa.Table:
            return broadcast_block.value.search(segment, slop)

        matches = stage(
            posting_lists.groupBy("segment").applyInArrow(search_segment, schema)
        )
        broadcast_block.destroy()
        return matches


def _build_index_segments(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one segment per document block, yielding its directory row, then its posting lists."""
    for segment_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        words = split_words(block["text"], _SEPARATORS)
        documents = build_list_array(block["document"], np.array([0, len(block)]))
        starts = build_list_array(words.offsets, np.array([0, len(block) + 1]))
        yield _to_record_batch(segment_id, pa.nulls(1, pa.string()), starts, documents)

        encoded = words.values.dictionary_encode()
        terms = encoded.dictionary
        codes = encoded.indices.to_numpy()
        sorted_keys = np.sort((codes.astype(np.int64) << 32) | np.arange(len(codes)))
        positions = build_list_array(
            sorted_keys.astype(np.int32), lengths_to_offsets(np.bincount(codes))
        )
        yield _to_record_batch(
            segment_id, terms, positions, pa.nulls(len(terms), documents.type)
        )


def _to_record_batch(
    segment_id: int, terms: pa.Array, positions: pa.Array, documents: pa.Array
) -> pa.RecordBatch:
    columns = [np.full(len(terms), segment_id), terms, positions, documents]
    return pa.record_batch(columns, ["segment", "term", "positions", "documents"])
