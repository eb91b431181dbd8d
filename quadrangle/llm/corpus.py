"""Helpers for reading corpus tables and building document keys."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

DOCUMENT_KEY = ["doc_id", "fingerprint"]
"""Composite key of id and text hash, so a null or duplicate id does not affect other rows."""


def read_table(
    spark: SparkSession, corpus_dir: str | os.PathLike, name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{os.fspath(corpus_dir).rstrip('/')}/{name}.parquet")


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def fingerprint(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 hash of the text, treating null as an empty string."""
    return F.unhex(F.sha2(or_empty(text), 256)).alias("fingerprint")


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` and the full row, nested in a ``document`` struct to avoid name collisions."""
    return docs.select("doc_id", fingerprint(), F.struct("*").alias("document"))
