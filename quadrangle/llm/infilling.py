"""Encode and decode fill-in-the-middle (FIM) examples with vectorised byte operations on each batch.

A text is split into prefix, middle and suffix, and the middle is moved to the end so that a left-to-right
model learns to infill (Bavarian et al., "Efficient training of language models to
fill in the middle", 2022). The three forms are::

    plain   the text
    psm     <P>prefix<S>suffix<M>middle
    spm     <S>suffix<P>prefix<M>middle

Texts are never sliced individually. One scan of a batch converts the split points from code points to byte
offsets. All bytes in a segment shift by the same amount, so the cumulative sum of a difference array with one
entry per segment gives every byte's destination, and a single scatter builds the outputs. Decoding derives the
segment sizes from the sentinels, computes the same destinations and gathers from them. No shuffle is needed.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.corpus import or_empty
from quadrangle.llm.words import from_text_bytes, to_text_bytes, text_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each segment of an example."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def check(self) -> None:
        """Raise ``ValueError`` if a sentinel is empty, occurs within another, or could match across a segment boundary."""
        for (i, left), (j, right) in product(enumerate(self), repeat=2):
            overlaps = any(
                left.endswith(right[:n]) for n in range(1, min(len(left), len(right)))
            )
            if not left or overlaps or (i != j and left in right):
                raise ValueError(
                    f"the sentinels {left!r} and {right!r} cannot be told apart in every text"
                )


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    *,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Add ``form, prefix_chars, middle_chars, output`` to every ``doc_id, text`` row.

    About ``percent`` percent of the texts are transformed, and ``spm_percent`` percent of those use the SPM form.
    The form and split points are derived from the SHA-256 of ``<seed>:<doc_id>``, so task retries are deterministic
    and a new seed gives examples for another epoch. Splits fall on any code point boundary in the full text. Equal
    split points give an empty middle. Both length columns are null for the plain form.

    Null text is treated as empty. Texts that are empty or already contain a sentinel stay plain. A null id hashes
    just ``<seed>:``. Duplicate rows give duplicate examples, and empty input gives empty output. Existing columns
    with the four output names are overwritten and all others are preserved.
    """
    sentinels.check()
    text = or_empty("text")
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), or_empty(F.col("doc_id").cast("string"))), 256
    )
    *split_hashes, form_hash, order_hash = (
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    )
    splits = [split_hash % (F.length(text) + 1) for split_hash in split_hashes]

    is_plain = (text == "") | (form_hash % 100 >= percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, PLAIN).when(order_hash % 100 < spm_percent, SPM).otherwise(PSM)
    )
    is_fim = F.col("form") != PLAIN
    split_docs = docs.withColumn("form", form).withColumns(
        {
            "prefix_chars": F.when(is_fim, F.least(*splits)),
            "middle_chars": F.when(is_fim, F.abs(splits[0] - splits[1])),
        }
    )

    @F.arrow_udf("string")
    def encode_batch(
        texts: pa.Array, forms: pa.Array, prefix_chars: pa.Array, middle_chars: pa.Array
    ) -> pa.Array:
        columns = (texts, forms, prefix_chars, middle_chars)
        return pa.concat_arrays(
            [
                _encode_examples(*(column[chunk] for column in columns), sentinels)
                for chunk in text_slices(texts)
            ]
        )

    return split_docs.withColumn(
        "output", encode_batch(text, "form", "prefix_chars", "middle_chars")
    )


def restore_text(
    output: Column | str = "output",
    form: Column | str = "form",
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> Column:
    """Reconstruct an example's exact original text from only its ``output`` and ``form``.

    The result is null if either is null, if the form is unknown, or if the sentinels are not in that form's order.
    """
    sentinels.check()

    @F.arrow_udf("string")
    def decode_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_examples(outputs[chunk], forms[chunk], sentinels)
                for chunk in text_slices(outputs)
            ]
        )

    return decode_batch(output, form)


def _encode_examples(
    texts: pa.Array,
    forms: pa.Array,
    prefix_chars: pa.Array,
    middle_chars: pa.Array,
    sentinels: Sentinels,
) -> pa.Array:
    data, offsets = to_text_bytes(texts)
    is_fim = ~_has_form(forms, PLAIN)
    is_spm = _has_form(forms, SPM)

    # Treat a plain text as a prefix with an empty middle and suffix.
    char_splits = np.cumsum(
        [chars.fill_null(0).to_numpy() for chars in (prefix_chars, middle_chars)],
        axis=0,
    )
    byte_splits = np.where(
        is_fim, _char_to_byte_offsets(data, offsets, char_splits), offsets[1:]
    )
    sizes = np.diff([offsets[:-1], *byte_splits, offsets[1:]], axis=0)

    sentinel_sizes = _sentinel_sizes(sentinels, is_fim)
    prefix_sizes, middle_sizes, suffix_sizes = sizes + sentinel_sizes
    output_offsets = _sizes_to_offsets(prefix_sizes + middle_sizes + suffix_sizes)
    sentinel_offsets = output_offsets[:-1] + np.array(
        [suffix_sizes * is_spm, prefix_sizes + suffix_sizes, prefix_sizes * ~is_spm]
    )

    output = np.empty(output_offsets[-1], np.uint8)
    output[_output_byte_positions(sizes, sentinel_offsets + sentinel_sizes)] = data
    for sentinel, starts in zip(sentinels, sentinel_offsets):
        sentinel_bytes = np.frombuffer(sentinel.encode(), np.uint8)
        output[starts[is_fim, None] + np.arange(len(sentinel_bytes))] = sentinel_bytes
    return from_text_bytes(output, output_offsets)


def _decode_examples(
    outputs: pa.Array, forms: pa.Array, sentinels: Sentinels
) -> pa.Array:
    data, offsets = to_text_bytes(outputs)
    sentinel_positions = np.array(
        [
            pc.find_substring(outputs, sentinel).fill_null(-1).to_numpy()
            for sentinel in sentinels
        ]
    )
    prefix_pos, middle_pos, suffix_pos = sentinel_positions
    is_psm = (
        _has_form(forms, PSM)
        & (prefix_pos == 0)
        & (suffix_pos > 0)
        & (middle_pos > suffix_pos)
    )
    is_spm = (
        _has_form(forms, SPM)
        & (suffix_pos == 0)
        & (prefix_pos > 0)
        & (middle_pos > prefix_pos)
    )
    is_fim = is_psm | is_spm

    # Any other output is copied whole as the middle segment, then set to null unless its form is plain.
    starts = sentinel_positions * is_fim + _sentinel_sizes(sentinels, is_fim)
    ends = np.array(
        [
            suffix_pos * is_psm + middle_pos * is_spm,
            np.diff(offsets),
            middle_pos * is_psm + prefix_pos * is_spm,
        ]
    )
    sizes = ends - starts
    texts = from_text_bytes(
        data[_output_byte_positions(sizes, offsets[:-1] + starts)],
        _sizes_to_offsets(sizes.sum(axis=0)),
    )
    return pc.if_else(
        pc.and_(pa.array(is_fim | _has_form(forms, PLAIN)), outputs.is_valid()),
        texts,
        None,
    )


def _char_to_byte_offsets(
    data: np.ndarray, offsets: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    """Convert per-text code point offsets to batch byte offsets by counting UTF-8 continuation bytes."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    char_offsets = offsets[:-1] - np.searchsorted(continuations, offsets[:-1]) + n_chars
    continuations -= np.arange(len(continuations))
    return np.clip(
        char_offsets + np.searchsorted(continuations, char_offsets, side="right"),
        offsets[:-1],
        offsets[1:],
    )


def _output_byte_positions(sizes: np.ndarray, output_starts: np.ndarray) -> np.ndarray:
    """Return each text byte's position in the output buffer. Arguments are indexed by segment, then by text."""
    text_offsets = _sizes_to_offsets(sizes.T.ravel())
    shifts = output_starts.T.ravel() - text_offsets[:-1]
    # Positions increase by one per byte, except at the start of a segment with a different shift.
    deltas = np.ones(text_offsets[-1] + 1, np.int32)
    np.add.at(deltas, text_offsets[:-1], np.diff(shifts, prepend=1).astype(np.int32))
    return np.cumsum(deltas, dtype=np.int32, out=deltas)[:-1]


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _sentinel_sizes(sentinels: Sentinels, is_fim: np.ndarray) -> np.ndarray:
    return np.outer([len(sentinel.encode()) for sentinel in sentinels], is_fim)


def _has_form(forms: pa.Array, form: str) -> np.ndarray:
    return pc.equal(forms, form).fill_null(False).to_numpy(zero_copy_only=False)
