"""Count terms using length-bucketed packing, which avoids allocating a string per occurrence.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lower-cased. Within a task, terms of up
to 8 bytes are packed into one 64-bit word and those of up to 16 into two. These are radix-sorted and their runs
counted. Longer terms are padded to the next power of two and sorted as bytes, in one bucket per width. Counts
are exact, since no term is hashed or truncated. Only a task's partial aggregates are shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from quadrangle.llm.words import from_text_bytes, to_text_bytes, text_slices

MAX_BUFFER_BYTES = 48 << 20
"""A task merges its buffered counts when they exceed this size, and flushes them if they still exceed half of it."""

_WORD_BYTES = 8
_PACKED_BYTES = 2 * _WORD_BYTES
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_WORD_BYTES + 1)], "<u8")

# Maps each byte to itself, to its lower case, or to zero if it is a term separator.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalpha() for byte in range(128)]
    + [*range(128, 256)],
    np.uint8,
)


class _TermCounts(NamedTuple):
    """Terms of one width as rows of zero-padded words, each with a group and its term and document counts in it."""

    terms: np.ndarray
    groups: np.ndarray
    counts: np.ndarray
    n_docs: np.ndarray


def partial_term_counts(
    docs: DataFrame, max_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Return partial aggregates ``group, term, count, n_docs`` for rows with an integer ``group`` and a ``text``.

    A (group, term) pair may appear in several rows, so the caller must sum its counts.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[_TermCounts] = []
        for batch in batches:
            batch = batch.sort_by("group")
            for row_slice in text_slices(batch["text"]):
                buffer += _count_slice(
                    batch["text"][row_slice], batch["group"][row_slice].to_numpy()
                )
                if (
                    _total_bytes(buffer) > max_bytes
                    and _total_bytes(buffer := _merge_counts(buffer)) > max_bytes // 2
                ):
                    yield from map(_to_record_batch, buffer)
                    buffer = []
        yield from map(_to_record_batch, _merge_counts(buffer))

    return docs.select("group", "text").mapInArrow(
        count_terms, "group bigint, term string, count bigint, n_docs bigint"
    )


def _count_slice(texts: pa.Array, groups: np.ndarray) -> Iterator[_TermCounts]:
    """Yield the term counts for each width bucket. ``groups`` must be sorted in ascending order."""
    data, offsets = to_text_bytes(texts)
    case_folded = np.insert(_CASE_FOLD_TABLE[data], offsets[1:], 0)
    starts, ends = (
        np.flatnonzero(np.diff(case_folded != 0, prepend=False)).reshape(-1, 2).T
    )
    lengths = ends - starts
    term_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    rows = np.repeat(np.arange(len(texts)), np.diff(term_offsets))

    prev_width, width = 0, _WORD_BYTES
    while prev_width < lengths.max(initial=0):
        if len(bucket := np.flatnonzero((lengths > prev_width) & (lengths <= width))):
            terms = _pack_terms(case_folded, starts[bucket], lengths[bucket], width)
            # The sort is stable, so a term's occurrences stay ordered by group and document.
            order = _sort_order(terms)
            terms = terms[order]
            term_rows = rows[bucket[order]]
            is_run_start = _run_start_mask(terms, groups[term_rows])
            is_new_doc = is_run_start | (np.diff(term_rows, prepend=-1) != 0)
            yield _sum_runs(
                _TermCounts(
                    terms, groups[term_rows], np.ones(len(terms), bool), is_new_doc
                ),
                is_run_start,
            )
        prev_width, width = width, 2 * width


def _pack_terms(
    case_folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    windows = sliding_window_view(
        np.append(case_folded, np.zeros(width, np.uint8)), width
    )[starts].view("<u8")
    return (
        windows
        & _LOW_BYTE_MASKS[
            np.clip(lengths[:, None] - np.arange(0, width, _WORD_BYTES), 0, _WORD_BYTES)
        ]
    )


def _sort_order(terms: np.ndarray) -> np.ndarray:
    """Return stable sort indices that make equal terms adjacent."""
    width = terms.shape[1] * _WORD_BYTES
    if width > _PACKED_BYTES:
        return np.argsort(terms.view(f"S{width}").ravel(), kind="stable")
    # Radix sort with one pass per 16-bit digit, since NumPy uses counting sort for keys this small.
    return np.lexsort(np.ascontiguousarray(terms.view(np.uint16).T))


def _run_start_mask(terms: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.append(
        True, (terms[1:] != terms[:-1]).any(axis=1) | (groups[1:] != groups[:-1])
    )


def _sum_runs(tally: _TermCounts, is_run_start: np.ndarray) -> _TermCounts:
    run_starts = np.flatnonzero(is_run_start)
    sums = (
        np.add.reduceat(column, run_starts, dtype=np.int64)
        for column in (tally.counts, tally.n_docs)
    )
    return _TermCounts(tally.terms[run_starts], tally.groups[run_starts], *sums)


def _merge_counts(partials: list[_TermCounts]) -> list[_TermCounts]:
    merged = []
    for n_words in {part.terms.shape[1] for part in partials}:
        stacked = _TermCounts(
            *map(
                np.concatenate,
                zip(*(part for part in partials if part.terms.shape[1] == n_words)),
            )
        )
        group_order = np.argsort(stacked.groups, kind="stable")
        order = group_order[_sort_order(stacked.terms[group_order])]
        stacked = _TermCounts(*(column[order] for column in stacked))
        merged.append(
            _sum_runs(stacked, _run_start_mask(stacked.terms, stacked.groups))
        )
    return merged


def _total_bytes(partials: Iterable[_TermCounts]) -> int:
    return sum(column.nbytes for part in partials for column in part)


def _to_record_batch(tally: _TermCounts) -> pa.RecordBatch:
    padded = tally.terms.view(np.uint8)
    terms = from_text_bytes(
        padded[padded != 0], np.append(0, np.count_nonzero(padded, axis=1).cumsum())
    )
    return pa.record_batch(
        {
            "group": tally.groups,
            "term": terms,
            "count": tally.counts,
            "n_docs": tally.n_docs,
        }
    )
