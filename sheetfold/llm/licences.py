"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

Two texts match if they differ only in case, whitespace, punctuation, list markers, copyright lines
and equivalent spellings, broadly following the SPDX matching guidelines. Any other difference, even
one added word, changes the digest and prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    url_decode,
    when,
)

from sheetfold import filesystem
from sheetfold.llm.documents import document_key, sanitised_text
from sheetfold.llm.expressions import evaluate_once, large_literal
from sheetfold.llm.licence_texts import PUBLISHED_DIGESTS, iter_licence_variants
from sheetfold.operators.joins import join_lookup, join_salted
from sheetfold.scratch import stage

# Maps spelling variants, matched as word prefixes, to their canonical form in licence text.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "sublicence": "sublicense",
    "utilis": "utiliz",
    "whilst": "while",
}

_MARKUP_PATTERN = r"[^\p{L}\p{N}\n©]*+"
# Require a symbol, year or placeholder to avoid matching wrapped prose that starts with "copyright".
_COPYRIGHT_PATTERN = r"(?:copyright:? *+(?:\(c\)|©|\d{4}|[<\[{])|c\) *+\d{4}|©)[^\n]*+"
_RIGHTS_RESERVED_PATTERN = (
    rf"(?:\n{_MARKUP_PATTERN}all rights reserved{_MARKUP_PATTERN}$)?"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"
_IGNORED_PREFIX_PATTERN = rf"(?md)^{_MARKUP_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_MARKER_PATTERN})"


def find_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id`` with the licences detected in its text.

    ``digest`` is the SHA-256 of the full canonical text, and ``licence`` is the catalogue entry with
    that digest, or null. On a full-text match, ``licences`` holds only that licence, ignoring any
    sample notices in the text. Otherwise it is the sorted list of licences matched by a whole
    paragraph or line, which is how longer documents declare their terms.

    See :func:`build_licence_digests` for the catalogue schema; the default is
    :func:`load_builtin_catalogue`. Null or empty text has the digest of the empty string and no
    licence. Duplicate rows and null ids are all reported. Other columns are ignored, and empty
    input returns no rows.
    """
    catalogue = (
        load_builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    candidates = docs.select(
        document_key().alias("document"),
        evaluate_once(
            canonicalise_lines(sanitised_text()), _split_match_candidates
        ).alias("units"),
    ).select("document", posexplode_outer("units").alias("unit_no", "unit"))
    digests = candidates.select(
        "document",
        (col("unit_no") == 0).alias("entire"),
        sha2("unit", 256).alias("digest"),
    )
    is_full_text = col("entire")
    is_known = col("licence").isNotNull()
    matched = join_lookup(digests, build_licence_digests(catalogue), ["digest"], "left")
    matched = stage(matched.filter(is_full_text | is_known))

    sorted_licences = sort_array(collect_set("licence")).alias("stated")
    declared_licences = (
        matched.filter(~is_full_text).groupBy("document").agg(sorted_licences)
    )
    licences = when(is_known, array("licence")).otherwise(coalesce("stated", array()))
    return join_salted(
        matched.filter(is_full_text), declared_licences, ["document"], "left"
    ).select("document.doc_id", "digest", "licence", licences.alias("licences"))


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue. Append rows to detect more licences or text variants."""
    rows = [
        *(
            {"licence": licence, "text": text}
            for licence, text in iter_licence_variants()
        ),
        *(
            {"licence": licence, "digest": digest}
            for digest, licence in PUBLISHED_DIGESTS.items()
        ),
    ]
    entries = large_literal(
        rows, "array<struct<licence: string, text: string, digest: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(entries))


def read_licence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of text files named ``<licence>`` or ``<licence>.txt``."""
    files = spark.read.text(filesystem.literal(folder), wholetext=True)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        regexp_replace(file_name, r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
        lit(None).cast("string").alias("digest"),
    )


def build_licence_digests(catalogue: DataFrame) -> DataFrame:
    """Build the ``digest`` to ``licence`` lookup table, materialised so Spark knows its true size.

    The catalogue needs ``licence`` and ``text`` columns. An optional ``digest`` column takes
    precedence over the text where it is not null. If several licences share a digest, the
    lexicographically smallest name is kept. Rows with a null name or no words are ignored.
    """
    digest = sha2(_remove_newlines(canonicalise_lines(sanitised_text())), 256)
    if "digest" in catalogue.columns:
        digest = coalesce(lower("digest"), digest)
    return stage(
        catalogue.filter(col("licence").isNotNull() & (digest != sha2(lit(""), 256)))
        .groupBy(digest.alias("digest"))
        .agg(F.min("licence").alias("licence"))
        .hint("rebalance")
    )


def canonicalise_lines(text: Column) -> Column:
    """Normalise text to lowercase letters and digits in canonical spelling, keeping line breaks."""

    def normalise_spelling(lines: Column) -> Column:
        def replace_variant(acc: Column, variant: str) -> Column:
            return regexp_replace(
                acc, f"(?<![a-z]){variant}", EQUIVALENT_SPELLINGS[variant]
            )

        has_variant = lines.rlike(f"(?<![a-z])(?:{'|'.join(EQUIVALENT_SPELLINGS)})")
        return when(
            has_variant, reduce(replace_variant, EQUIVALENT_SPELLINGS, lines)
        ).otherwise(lines)

    lines = regexp_replace(lower(text), r"\r\n?", "\n")
    normalised = evaluate_once(
        regexp_replace(lines, _IGNORED_PREFIX_PATTERN, ""), normalise_spelling
    )
    return regexp_replace(
        replace(normalised, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _split_match_candidates(lines: Column) -> Column:
    """Return the full text followed by its non-empty paragraphs and lines, deduplicated."""
    paragraphs = transform(split(lines, "\n\n+"), _remove_newlines)
    parts = array_remove(concat(paragraphs, split(lines, "\n")), "")
    return array_union(array(_remove_newlines(lines)), parts)
