"""Jobs with the signature ``job(spark, folder)`` that run the operators on the full tables of a corpus folder."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm.corpus import or_empty, read_table
from quadrangle.llm.decontamination import find_contamination
from quadrangle.llm.divergence import audit_sources
from quadrangle.llm.infilling import fill_in_middle, restore_text
from quadrangle.llm.jaccard import find_jaccard_groups
from quadrangle.llm.mixing import mix_sources
from quadrangle.llm.personal_data import DETECTORS, find_personal_data
from quadrangle.llm.secret_scan import (
    BASE_SECRET_KINDS,
    SECRET_KINDS,
    build_masking_edits,
    scan_secrets,
)
from quadrangle.llm.token_counts import count_tokens
from quadrangle.llm.tool_calls import format_conversations
from quadrangle.llm.toxicity import SeverityModel, fit_severity, score_severity
from quadrangle.llm.url_filter import filter_urls
from quadrangle.llm.vector_dedup import find_near_duplicate_vectors
from quadrangle.llm.warc import read_warc, write_warc
from quadrangle.operators.joins import lookup_join
from quadrangle.sources.folders import make_scratch_folder, read_text

# URL filter rules for pages, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def token_counts(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens, and update the count for the edits that mask its secrets."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(
        docs, build_masking_edits(scan_secrets(docs)), vocabulary
    ).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_masked",
        "n_edits",
        "reencoded_chars",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's secrets, treating the document as the repository and its source as the owner.

    Spans are ``kind:start:end`` of full matches, sorted by start and then kind. ``base_sha256`` hashes the spans
    detected by pattern alone, and ``spans`` also includes the opaque tokens classified as live.
    """
    docs = read_table(spark, folder, "documents")
    rank = F.array_position(
        F.lit([kind.name for kind in SECRET_KINDS]), F.col("kind")
    ).alias("rank")
    finding = F.struct(
        "start",
        rank,
        F.concat_ws(":", "kind", "start", "end").alias("span"),
        "kind",
        "verdict",
    )
    findings_by_doc = (
        scan_secrets(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(finding)).alias("found"))
    )
    all_findings = F.coalesce("found", F.array())

    def filter_by(field: str, *values: str) -> Column:
        return F.filter(all_findings, lambda x: x[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(findings["span"], ",")

    return lookup_join(
        docs.select("doc_id"), findings_by_doc, ["doc_id"], "left"
    ).select(
        "doc_id",
        *(
            F.size(filter_by("kind", kind.name)).cast("bigint").alias(f"n_{kind.name}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(
            format_spans(filter_by("kind", *(kind.name for kind in BASE_SECRET_KINDS))),
            256,
        ).alias("base_sha256"),
        format_spans(all_findings).alias("spans"),
        *(
            format_spans(filter_by("verdict", verdict)).alias(f"{verdict}_spans")
            for verdict in ("live", "example")
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every page's URL against ``URL_RULES``, allowing URLs that match no rule."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return filter_urls(read_table(spark, folder, "pages"), rules)


def warc_round_trip(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, in a scratch folder by default, and read the records back."""
    target = target or make_scratch_folder(spark)
    write_warc(read_table(spark, folder, "pages"), target)
    return read_warc(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Fit a severity model to ``labels``, graded 0 (non-toxic), 1 (toxic but garbled) or 2 (toxic and readable)."""
    grade = F.when(F.col("toxic") == 0, 0).when(
        F.col("toxic") > 0, F.when(F.col("quality") == 0, 1).otherwise(2)
    )
    grades = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return fit_severity(read_table(spark, folder, "documents"), grades)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's expected severity and flag whether it is toxic."""
    scored = score_severity(
        read_table(spark, folder, "documents"), severity_model(spark, folder)
    )
    return scored.select("doc_id", "expected_severity", "toxic_probability", "toxic")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect contamination by pairing documents with the benchmark items they contain."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).drop("fingerprint")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings within each label that are connected by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def tool_chats(spark: SparkSession, folder: str, tools: str | None = None) -> DataFrame:
    """Serialise every conversation with its tool calls linked, ordered and validated.

    ``tools`` is a JSON file that maps each tool's name to its argument schema. If omitted, all tools are unknown.
    """
    schemas = json.loads(read_text(spark, tools)) if tools else {}
    return format_conversations(read_table(spark, folder, "conversations"), schemas)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """List the samples of a source-rebalanced training stream that is as long as the corpus."""
    return mix_sources(read_table(spark, folder, "documents"), with_documents=False)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least 0.85 over 4-word shingles."""
    return find_jaccard_groups(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    ).drop("fingerprint")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every document to a fill-in-the-middle example, and hash both the example and the restored text."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.length(or_empty("text")).cast("bigint").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's PII: email and IP addresses, card and phone numbers.

    Spans are ``kind:start:end``, sorted by kind and then start. The per-kind counts and ``base_sha256`` cover only
    raw-text findings, and ``spans`` also includes the ``n_disguised`` obfuscated ones.
    """
    all_findings = F.col("findings")
    raw_findings = F.filter(all_findings, lambda x: ~x["disguised"])

    def count_raw_findings(kind: str) -> Column:
        return (
            F.size(F.filter(raw_findings, lambda x: x["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_raw_findings, DETECTORS),
        F.sha2(format_spans(raw_findings), 256).alias("base_sha256"),
        format_spans(all_findings).alias("spans"),
        (F.size(all_findings) - F.size(raw_findings))
        .cast("bigint")
        .alias("n_disguised"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each source's divergence from others in the same language, and its 200 most overrepresented terms."""
    return audit_sources(read_table(spark, folder, "documents"))


JOBS = {
    job.__name__: job
    for job in (
        token_counts,
        secret_scan,
        url_verdicts,
        warc_round_trip,
        toxicity_grades,
        benchmark_leaks,
        embedding_duplicates,
        tool_chats,
        source_mix,
        jaccard_join,
        infilling_examples,
        personal_data,
        source_divergence,
    )
}
