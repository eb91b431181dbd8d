"""Incremental token counts for edited documents, without re-encoding the full text.

``count_tokens`` encodes each text once and returns it with its segment tree. Persist that result;
``update_counts`` then applies each later revision by re-encoding only the affected regions.

A revision is a table of edits ``doc_id, start, end, replacement``. Positions are zero-based code point
offsets into the text before the revision, and ``end`` is exclusive.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrangle.llm.corpus import or_empty
from quadrangle.llm.frames import BROADCAST_BYTES
from quadrangle.llm.segment_tree import TokenCounter, SegmentTree
from quadrangle.llm.words import text_slices
from quadrangle.operators.bloom import split_by_bloom_filter
from quadrangle.operators.joins import lookup_join, filter_not_null, union_all
from quadrangle.sources.scratch import materialize_with_metrics

# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_LONG_LEAF_CHARS = 100_000
_EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_TOKEN_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_tokens_before": pa.int64(),
        "n_edits": pa.int64(),
        "n_skipped_edits": pa.int64(),
        "reencoded_chars": pa.int64(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
    }
)


def count_tokens(
    docs: DataFrame, edits: DataFrame | None = None, vocabulary: str | None = None
) -> DataFrame:
    """Build a segment tree for each ``doc_id, text`` row and optionally apply an initial revision.

    ``vocabulary`` is a tiktoken rank file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    Returns one row per input row: ``doc_id``, the revised ``text``, its ``n_tokens``, ``n_tokens_before``
    the revision, ``n_edits`` applied, ``n_skipped_edits``, ``reencoded_chars`` and the tree as
    ``char_sums, token_sums``. Other input columns are ignored, and empty input produces empty output.

    Null text is treated as empty and stays null unless it is edited. Texts are never truncated.
    Edits apply to every row with a matching id; null ids never match.

    A null replacement is a deletion, and edits with any other null field are ignored. Edits are
    deduplicated by document and start, keeping the maximum ``end, replacement``. An edit is skipped
    if it is out of bounds, ends before it starts or overlaps an earlier edit.
    """
    null_array = F.lit(None).cast("array<int>")
    return update_counts(
        docs.withColumns({"char_sums": null_array, "token_sums": null_array}),
        edits,
        vocabulary,
    )


def update_counts(
    previous_counts: DataFrame, edits: DataFrame | None, vocabulary: str | None = None
) -> DataFrame:
    """Apply a revision to a previous result built with the same vocabulary; see ``count_tokens``."""
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a vocabulary, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}"
        )
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    rank_file = previous_counts.sparkSession.sparkContext.broadcast(path.read_bytes())

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counter = _load_token_counter(rank_file.value)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                yield pa.RecordBatch.from_pylist(
                    [
                        _apply_edits(row, token_counter)
                        for row in batch[chunk].to_pylist()
                    ],
                    _TOKEN_COUNTS_SCHEMA,
                )

    docs = previous_counts.select("doc_id", "text", "char_sums", "token_sums")
    if edits is None:
        docs = docs.withColumn("edits", F.lit(None).cast(_EDITS_TYPE))
    else:
        docs = _with_edits(docs, edits)
    return docs.mapInArrow(update_batches, from_arrow_schema(_TOKEN_COUNTS_SCHEMA))


def _with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add each document's sorted ``edits``, deduplicated by start so the array grows only with text length.

    If the edits are too large to broadcast, a Bloom filter on their ids lets unedited documents bypass the shuffle.
    """
    change = F.struct("end", or_empty("replacement").alias("replacement"))
    deduped_edits = (
        filter_not_null(edits, "doc_id", "start", "end")
        .groupBy("doc_id", "start")
        .agg(F.max(change).alias("change"))
    )
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("start", "change.end", "change.replacement"))
    )
    revisions, metrics = materialize_with_metrics(
        deduped_edits.groupBy("doc_id").agg(
            sorted_edits.cast(_EDITS_TYPE).alias("edits")
        ),
        size=F.sum(
            64 * F.size("edits") + F.octet_length(F.array_join("edits.replacement", ""))
        ),
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return lookup_join(docs, F.broadcast(revisions), ["doc_id"], "left")
    candidate_docs, unedited_docs = split_by_bloom_filter(docs, revisions, ["doc_id"])
    return union_all(
        [lookup_join(candidate_docs, revisions, ["doc_id"], "left"), unedited_docs]
    )


def _load_token_counter(rank_file: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encodings = {}

    def encode(text: str, pattern: str) -> list[int]:
        if pattern not in encodings:
            encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return encodings[pattern].encode_ordinary(text)

    def count(text: str) -> int:
        if len(text) < _LONG_LEAF_CHARS:
            return len(encode(text, PRETOKEN_PATTERN))
        # tiktoken's pre-tokenizer overflows its stack on very long runs of a single character class.
        return sum(
            len(encode(pretoken, "(?s).+"))
            for pretoken in regex.findall(PRETOKEN_PATTERN, text)
        )

    return count


def _apply_edits(row: dict, token_counter: TokenCounter) -> dict:
    text = row["text"] or ""
    requested_edits = row["edits"] or []
    if row["char_sums"] and row["token_sums"]:
        tree = SegmentTree(text, row["char_sums"], row["token_sums"])
    else:
        tree = SegmentTree.encode(text, token_counter)
    n_tokens_before = tree.n_tokens

    valid_edits = []
    for edit in requested_edits:
        if (
            (valid_edits[-1]["end"] if valid_edits else 0)
            <= edit["start"]
            <= edit["end"]
            <= len(text)
        ):
            valid_edits.append(edit)
    # Apply edits in reverse order so the remaining offsets stay valid.
    reencoded_chars = sum(
        tree.replace(**edit, count=token_counter) for edit in reversed(valid_edits)
    )
    return {
        "doc_id": row["doc_id"],
        "text": tree.text if valid_edits else row["text"],
        "n_tokens": tree.n_tokens,
        "n_tokens_before": n_tokens_before,
        "n_edits": len(valid_edits),
        "n_skipped_edits": len(requested_edits) - len(valid_edits),
        "reencoded_chars": reencoded_chars,
        "char_sums": tree.char_sums,
        "token_sums": tree.token_sums,
    }
