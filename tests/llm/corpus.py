"""Small synthetic corpora for the tests."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne ru sa te vo zi an el or é ü".split()

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = """
    document key KEY_ range row original fingerprint count token term value digest licence score
    predicted size shard slot sketch secrets token_ids n_tokens quality item_id
""".split()


def prose(seed, n_words):
    """Generate a text of ``n_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, prose(1, 60)),
    (1, prose(1, 60)),
    (2, prose(1, 60)),
    (3, None),
    (4, ""),
    (5, " \t\r\n\v\f"),
    (None, prose(2, 40)),
    (None, prose(3, 40)),
    (None, None),
    (6, prose(4, 30)),
    (6, prose(5, 30)),
    (7, "One"),
    (-8, "İSTANBUL Straße 中文 😀 a\0b <|endoftext|> it's"),
    (2**62 + 1, prose(6, 40_000)),
    (9, "x" * 40_000),
]


def make_corpus(spark, rows, id_col="doc_id"):
    """Create a multi-partition DataFrame from (id, text) rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def make_edge_case_corpus(spark):
    """Create a DataFrame of edge-case rows with null metadata and every conflicting column name."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    return (
        make_corpus(spark, EDGE_CASE_ROWS)
        .withColumns(
            {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
        )
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
    )


def row_multiset(df, *columns):
    """Collect the rows into a Counter, converting arrays to tuples."""
    rows = df.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_passes_through(result_df, input_df, added_cols=()):
    """Assert that the edge-case corpus's columns are preserved and no temporary columns leak."""
    assert set(result_df.columns) == {*input_df.columns, *added_cols}
    preserved_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in added_cols
    ]
    assert set(row_multiset(result_df, *preserved_cols)) == {
        ("mine",) * len(preserved_cols)
    }


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
