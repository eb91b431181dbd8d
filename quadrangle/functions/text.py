"""Text normalization, tokenization and hashing helpers. "Space" always means U+0020."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string_literals(*values: str) -> str:
    """Format the values as comma-separated, escaped SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def normalize_label_sql(text: str) -> str:
    """Build SQL that lowercases a status or category name and trims trailing spaces for comparison."""
    return f"lower(rtrim({text}))"


def normalize_label(text: str) -> Column:
    return F.expr(normalize_label_sql(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase free text and trim surrounding spaces for comparison."""
    return F.lower(F.trim(text))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_email(text: Column | str) -> Column:
    """Normalize an email address; values without an ``@``, such as the placeholder ``n/a``, become null."""
    return F.when(F.contains(text, F.lit("@")), normalize_text(text))


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (maximal runs of Unicode letters), preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def row_digest(columns: Iterable[str]) -> Column:
    """Return a null-safe, 32-byte SHA-256 hash of the exact values in the given columns."""
    values = F.array(*(F.col(name).cast("string") for name in columns))
    return F.unhex(F.sha2(F.to_json(values), 256))
