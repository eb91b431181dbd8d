"""Splitting Arrow batches of texts into words inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words of several texts in reading order: word ``i`` is ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pc.list_flatten(pieces)
    is_word = pc.not_equal(flat, "")
    encoded = flat.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``SLICE_BYTES``, which bounds a task's working memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist()
    return map(slice, [0, *cuts], [*cuts, len(texts)])


def to_list_array(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> pa.ListArray:
    """One list of ``values`` for each group number below ``n_groups``. ``groups`` must be ascending."""
    offsets = np.searchsorted(groups, np.arange(n_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which they start and end. Null counts as empty."""
    _, offsets, data = (whole := texts.fill_null("").cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        whole.offset : whole.offset + len(whole) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_text_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
