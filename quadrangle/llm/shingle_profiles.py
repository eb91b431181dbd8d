"""Build a corpus's shingle sets and their prefixes under several global orderings, for prefix filtering.

Every ordering starts with the shingles unique to one text. The first ordering continues by ascending
frequency, which keeps boilerplate out of prefixes, and the others by unrelated hashes. Unique shingles
cannot be in any intersection, so only their count is kept, and a text whose prefixes contain
nothing else can be pruned. This applies to most of a corpus.

Frequencies are counted over all distinct texts: each chunk of texts shuffles its partial counts to buckets
as packed arrays, and each bucket returns the totals greater than one. Chunks and buckets have a fixed
size, and a shingle takes one entry per chunk regardless of its frequency. An entry uses about four bytes.
From about a terabyte the arrays become short, and in the worst case each entry takes a full row.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrangle.llm.corpus import or_empty
from quadrangle.llm.words import hash_strings, to_list_array, split_words

CHUNK_BYTES = 4 << 20

_CHUNKS_PER_BUCKET = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "chunk int, bucket int, counters array<int>, counts array<int>"
_PROFILES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "fingerprint": pa.binary(),
        "size": pa.int64(),
        "centrality": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


def build_shingle_profiles(
    docs: DataFrame,
    text_bytes: int,
    width: int,
    threshold: Fraction,
    n_orders: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one profile per distinct ``text``. ``text_bytes`` is the approximate total text size of ``docs``.

    Each row has a unique ``node`` id, the text's ``fingerprint`` and the ``size`` of its shingle set. Texts whose
    similarity to another could reach ``threshold`` also have their ``shared`` shingles, the ``prefix`` of those under
    the first ordering, their ``other_prefixes``, and a ``centrality`` score (mean log shingle frequency).
    """
    n_chunks = max(
        math.ceil(text_bytes / chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_buckets = math.ceil(n_chunks / _CHUNKS_PER_BUCKET)

    def count_chunk(chunk: pa.Table) -> pa.Table:
        shingles = np.concatenate(_shingle_sets(chunk["text"].combine_chunks(), width))
        counter_ids, counts = np.unique(
            _counter_ids(shingles, n_buckets), return_counts=True
        )
        return _pack_counts(
            np.full(len(counter_ids), chunk["chunk"][0].as_py()), counter_ids, counts
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        chunk_ids, counter_ids, counts = _unpack_counts(bucket)
        _, inverse = np.unique(counter_ids, return_inverse=True)
        totals = np.bincount(inverse, counts)[inverse]
        return _pack_counts(
            *(column[totals > 1] for column in (chunk_ids, counter_ids, totals))
        )

    def profile_chunk(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _build_chunk_profiles(
            chunk, global_counts, n_buckets, width, threshold, n_orders
        )

    # Duplicates are also removed map-side, so a chunk receives each text at most once per task.
    text = or_empty("text")
    grouped = docs.groupBy(
        F.pmod(F.xxhash64(text), F.lit(n_chunks)).cast("int").alias("chunk")
    )
    chunks = grouped.agg(F.collect_set(text).alias("texts")).select(
        "chunk", F.explode("texts").alias("text")
    )
    partial_counts = chunks.groupBy("chunk").applyInArrow(count_chunk, _COUNTS_SCHEMA)
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, _COUNTS_SCHEMA
    )
    cogrouped = chunks.groupBy("chunk").cogroup(global_counts.groupBy("chunk"))
    return cogrouped.applyInArrow(profile_chunk, from_arrow_schema(_PROFILES_SCHEMA))


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes. A short text is padded to one shingle of all its words."""
    words = split_words(pc.ascii_lower(texts))
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]

    sets, start = [], 0
    for n_words in words.per_text.tolist():
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
        start += n_words + width
    return sets


def _counter_ids(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingles to a bucket plus 32 bits. Collisions only inflate frequencies, so the ordering stays global."""
    return (shingles % np.uint64(n_buckets << 32)).astype(np.int64)


def _pack_counts(
    chunk_ids: np.ndarray, counter_ids: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same chunk and bucket into one row."""
    bucket_ids = counter_ids >> 32
    is_run_start = (np.diff(chunk_ids, prepend=-1) != 0) | (
        np.diff(bucket_ids, prepend=-1) != 0
    )
    run_ids = np.cumsum(is_run_start) - 1
    n_runs = int(is_run_start.sum())
    return pa.table(
        {
            "chunk": chunk_ids[is_run_start].astype(np.int32),
            "bucket": bucket_ids[is_run_start].astype(np.int32),
            "counters": to_list_array(counter_ids.astype(np.int32), run_ids, n_runs),
            "counts": to_list_array(
                np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32),
                run_ids,
                n_runs,
            ),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(packed["counters"]).to_numpy()
    chunk_ids, bucket_ids = (
        np.repeat(packed[name].to_numpy(), lengths) for name in ("chunk", "bucket")
    )
    low_bits, counts = (
        pc.list_flatten(packed[name]).to_numpy() for name in ("counters", "counts")
    )
    return (
        chunk_ids,
        bucket_ids.astype(np.int64) << 32 | low_bits.view(np.uint32),
        counts,
    )


def _build_chunk_profiles(
    chunk: pa.Table,
    global_counts: pa.Table,
    n_buckets: int,
    width: int,
    threshold: Fraction,
    n_orders: int,
) -> pa.Table:
    # Sort so that node ids do not depend on the input row order.
    texts = chunk["text"].combine_chunks().sort()
    sets = _shingle_sets(texts, width)
    _, counter_ids, totals = _unpack_counts(global_counts)
    indices = pc.index_in(
        _counter_ids(np.concatenate(sets), n_buckets), value_set=pa.array(counter_ids)
    )
    frequencies = np.split(
        pa.array(totals).take(indices).fill_null(1).to_numpy(),
        np.cumsum([len(s) for s in sets]),
    )

    profiles = []
    for text, shingles, frequency in zip(texts, sets, frequencies):
        profile = {
            "node": chunk["chunk"][0].as_py() << 32 | len(profiles),
            "fingerprint": hashlib.sha256(text.as_buffer()).digest(),
            "size": len(shingles),
        }
        shared, frequency = shingles[frequency > 1], frequency[frequency > 1]
        prefix_length = len(shared) - math.ceil(threshold * len(shingles)) + 1
        if prefix_length > 0 and len(shingles):
            orders, sort_keys = [np.argsort(frequency, kind="stable")], shared
            for _ in range(1, n_orders):
                sort_keys = sort_keys * _HASH_MULTIPLIER
                orders.append(np.argsort(sort_keys))
            prefix, *other_prefixes = (
                shared[order[:prefix_length]].view(np.int64) for order in orders
            )
            profile |= {
                "shared": shared.view(np.int64),
                "prefix": prefix,
                "other_prefixes": other_prefixes,
            }
            profile["centrality"] = np.log(frequency).sum() / len(shingles)
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, _PROFILES_SCHEMA)
