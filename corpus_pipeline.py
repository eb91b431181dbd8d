"""Five-stage pipeline that turns raw documents into a training dataset.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the output of the previous stage.
``sf_dir`` is the corpus directory, which also contains the labels and benchmark tables. All stages ignore extra
columns, process texts without truncation, accept nulls in any column and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.corpus import DOCUMENT_COLUMNS, read_table
from quadrangle.llm.decontamination import drop_contaminated
from quadrangle.llm.jaccard import drop_near_duplicates
from quadrangle.llm.mixing import mix_sources
from quadrangle.llm.queries import severity_model
from quadrangle.llm.secret_scan import MASK, mask_secrets
from quadrangle.llm.toxicity import score_severity
from quadrangle.sources.scratch import Generations, materialize, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the corpus labels scores as more likely toxic than not.

    Each document is scored by its most toxic passage, and ties are kept. Duplicate rows get the same result,
    and null or empty text is scored as text with no words.
    """
    scored = score_severity(
        docs.select(DOCUMENT_COLUMNS), severity_model(spark, sf_dir)
    )
    return scored.filter(~F.col("toxic")).select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over 5-word shingles).

    Duplicate rows are reduced to one. Texts that are null or have no words never match and are all kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item's 5-word shingles, or a shorter item in full.

    The threshold is inclusive. Duplicate rows get the same result, and null and empty texts are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials except widely copied examples, and recompute ``n_chars`` for masked texts.

    No rows are dropped, and null and empty texts are unchanged. Duplicate rows are masked identically, and
    findings that overlap or share a position are merged into one mask.
    """
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return mask_secrets(docs.select(DOCUMENT_COLUMNS)).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance the sources, using the input's total word count as the budget.

    ``position`` gives the training order. A document appears once for each ``epoch`` in which it is sampled.
    Texts that are null or have no words are never sampled. Duplicate rows are each sampled, and rows from
    different sources may share a position.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(
        "document.*", "n_tokens", "weight", "epoch", "position"
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and released once the next stage completes. A stage's
    intermediate tables are released as soon as its own output is written.
    """
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with Generations() as scratch:
        for stage in cleaning_stages:
            with scratch_scope(spark):
                docs = scratch.advance("docs", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
