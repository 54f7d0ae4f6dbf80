"""Batched phrase matching by posting list intersection within one index segment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sheetfold.llm.blocks import batch_by_size, lengths_to_offsets

# Candidate start positions checked per batch. A single phrase is never split across batches.
_CANDIDATE_BATCH_SIZE = 1 << 19
# Greater than any valid word position.
_SENTINEL_POSITION = 1 << 31


@dataclass(frozen=True)
class PhraseBlock:
    """A size-bounded set of phrases with dictionary-encoded terms and item ids."""

    item_ids: pa.Array
    n_terms: int
    by_length: list[tuple[np.ndarray, np.ndarray]]
    """One pair per phrase length: item codes, and a term code matrix with one row per phrase."""

    @classmethod
    def of(cls, phrases: pa.Table) -> tuple[PhraseBlock, pa.Array]:
        """Encode the phrases and return the block along with its term dictionary."""
        items = (
            phrases["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        term_lists = phrases["terms"].combine_chunks()
        terms = term_lists.flatten().dictionary_encode()
        lengths = term_lists.value_lengths().to_numpy()
        item_codes = items.indices.to_numpy()
        term_codes = terms.indices.to_numpy()
        starts = lengths_to_offsets(lengths)[:-1, None]
        by_length = [
            (item_codes[lengths == n], term_codes[starts[lengths == n] + np.arange(n)])
            for n in np.unique(lengths)
        ]
        return cls(items.dictionary, len(terms.dictionary), by_length), terms.dictionary

    def search(self, segment: pa.Table, slop: int) -> pa.Table:
        """Find matches in a segment, given its directory row and posting lists by ``term_no``."""
        directory = segment.filter(segment["term_no"].is_null())
        documents = directory["documents"][0].values
        document_starts = directory["positions"][0].values.to_numpy()
        postings = _Postings(
            segment.filter(segment["term_no"].is_valid()), self.n_terms
        )

        spans = np.empty((3, 0), np.int64)
        for item_codes, phrases in self.by_length:
            for phrase_idx, start, end in postings.matches(phrases, slop):
                in_document = (
                    end
                    <= document_starts[np.searchsorted(document_starts, start, "right")]
                )
                label = 2 * item_codes[phrase_idx] + (end - start == phrases.shape[1])
                spans = _merge_overlapping_spans(
                    np.hstack([spans, np.stack([label, start, end])[:, in_document]])
                )

        label, start, end = spans
        doc_idx = np.searchsorted(document_starts, start, "right") - 1
        return pa.table(
            {
                "document": documents.take(doc_idx),
                "item_id": self.item_ids.take(label // 2),
                "start": start - document_starts[doc_idx],
                "end": end - document_starts[doc_idx],
                "exact": label % 2 == 1,
            }
        )


class _Postings:
    """Posting lists flattened into one sorted array of packed (term code, position) keys."""

    def __init__(self, posting_lists: pa.Table, n_terms: int) -> None:
        posting_lists = posting_lists.select(["term_no", "positions"]).sort_by(
            "term_no"
        )
        positions = posting_lists["positions"].combine_chunks()
        self.counts = np.zeros(n_terms, np.int64)
        self.counts[posting_lists["term_no"].to_numpy()] = (
            positions.value_lengths().to_numpy()
        )
        self.firsts = lengths_to_offsets(self.counts)
        keys = (
            np.repeat(np.arange(n_terms) << 32, self.counts)
            + positions.flatten().to_numpy()
        )
        self.keys = np.append(keys, n_terms << 32)

    def seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``_SENTINEL_POSITION``."""
        base = terms.astype(np.int64) << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + positions)] - base,
            _SENTINEL_POSITION,
        )

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (phrase index, start, earliest end) for phrases of equal length.

        Candidate starts are the rarest term's positions minus its offset in the phrase. The other
        terms, from rarest to most common, then filter out candidates where they do not occur
        within ``slop`` of their expected position.
        """
        frequencies = self.counts[phrases]
        matchable_idx = np.flatnonzero(frequencies.all(axis=1))
        phrases = phrases[matchable_idx]
        frequencies = frequencies[matchable_idx]
        offsets_by_rarity = frequencies.argsort(axis=1)
        n_anchors = frequencies.min(axis=1)
        for batch in batch_by_size(n_anchors * (slop + 1), _CANDIDATE_BATCH_SIZE):
            counts = n_anchors[batch]
            phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
            posting_idx = np.arange(len(phrase_idx)) - np.repeat(
                lengths_to_offsets(counts)[:-1], counts
            )
            offset = offsets_by_rarity[phrase_idx, 0]
            anchor = (
                self.keys[self.firsts[phrases[phrase_idx, offset]] + posting_idx]
                % _SENTINEL_POSITION
            )
            start = ((anchor - offset)[:, None] - np.arange(slop + 1)).ravel().clip(0)
            phrase_idx = np.repeat(phrase_idx, slop + 1)

            for offsets in offsets_by_rarity.T[1:]:
                expected = start + offsets[phrase_idx]
                within_slop = (
                    self.seek(phrases[phrase_idx, offsets[phrase_idx]], expected)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]

            end = start
            for terms in phrases.T:
                end = self.seek(terms[phrase_idx], end) + 1
            first_term_matches = self.seek(phrases[phrase_idx, 0], start) == start
            is_match = first_term_matches & (end - start <= phrases.shape[1] + slop)
            yield matchable_idx[phrase_idx[is_match]], start[is_match], end[is_match]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that share a label. Each array column is a (label, start, end)."""
    label, start, end = spans[:, np.lexsort(spans[::-1])]
    running_max_end = np.maximum.accumulate((label << 32) + end)
    group_starts = np.flatnonzero(
        (label << 32) + start >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            label[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
