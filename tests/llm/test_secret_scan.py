"""Test secret spans against a reference regex scan, and ownership-based verdicts. All credentials are fake."""

import hashlib
import re

from quadrangle.llm import queries
from quadrangle.llm.secret_scan import MASK, mask_secrets, scan_secrets
from tests.llm.support import read_rows, table
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Fake credentials.
AWS_ACCESS_KEY = "AKIA" + "Q7ZX2M4N8B1V5C3L"
HEX_TOKEN = "0123456789abcdef" * 2
OPAQUE_TOKEN = "Zx9Qw2Er7Ty4Ui1Op8Hs5Dk3Gj6Kl0Mn"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def build_expected_summary(doc_id: int, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = (
        sum(finding[2] == kind for finding in findings) for kind in REFERENCE_PATTERNS
    )
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_spans_match_reference_scan_on_edge_cases(spark, rng, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "apikey",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += [
        "🎈",
        "é",
        "abc",
        "AKIA",
        *(
            f" {value} "
            for value in (
                AWS_ACCESS_KEY,
                AWS_ACCESS_KEY[:-1],
                HEX_TOKEN[:24],
                HEX_TOKEN[:23],
            )
        ),
    ]
    texts = [
        " ".join("".join(rng.choices(fragments, k=4)) for _ in range(20))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        f"🎈secret='{HEX_TOKEN}'",
        HEX_TOKEN,
        f"🎈 passwd={HEX_TOKEN[:9]}\n" * 20_000,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, AWS_ACCESS_KEY, "a"),
        *[(-1, HEX_TOKEN, "a")] * 2,
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert_rows(
        result_df.select(result_df.columns[:6]),
        [build_expected_summary(doc_id, text) for doc_id, text, _ in rows],
    )


def test_prefilters_keep_isolated_minimum_length_secrets(spark):
    shortest_secrets = [
        ("access", AWS_ACCESS_KEY),
        ("hex", HEX_TOKEN[:24]),
        ("opaque", f"+{OPAQUE_TOKEN[:14]}_{OPAQUE_TOKEN[15:30]}-"),
    ]
    shortest_secrets += [
        ("assign", f"Token{separator}+/_.=-")
        for separator in (":", "=", "'  =  '", '": "')
    ]
    cases = [
        (kind, prefix + value + suffix)
        for kind, value in shortest_secrets
        for prefix in ("", "\n", "/", "🎈")
        for suffix in ("", "é")
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None) for doc_id, (_, text) in enumerate(cases)],
    )
    assert_rows(
        scan_secrets(docs_df).select("doc_id", "kind"),
        [(doc_id, kind) for doc_id, (kind, _) in enumerate(cases)],
    )


def test_query_matches_reference_scan_on_corpus(spark, corpus):
    result_df = queries.secret_scan(spark, corpus)
    expected = [
        build_expected_summary(*row)
        for row in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert [sql_type for _, sql_type in result_df.dtypes[:6]] == ["bigint"] * 4 + [
        "string"
    ] * 2
    assert_rows(result_df.select(result_df.columns[:6]), expected)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [
        (doc_id, f"see {AWS_ACCESS_KEY} and {OPAQUE_TOKEN}", f"owner {doc_id % 3}")
        for doc_id in range(5)
    ]
    rows += [(doc_id, f"key {HEX_TOKEN}", "careless") for doc_id in range(10, 20)] * 2
    rows += [
        (20, "password=changeme", None),
        (21, OPAQUE_TOKEN[::-1], None),
        (22, "_".join(["plain"] * 9), None),
    ]
    rows += [
        (doc_id, f"token={HEX_TOKEN[:12]}", f"owner {doc_id}") for doc_id in (30, 31)
    ]
    result_df = (
        scan_secrets(table(spark, DOCUMENTS_SCHEMA, rows))
        .groupBy("kind", "n_repositories", "n_owners", "verdict")
        .count()
    )
    assert_rows(
        result_df,
        [
            ("access", 5, 3, "example", 5),
            ("hex", 10, 1, "live", 10),
            ("assign", 1, 1, "unclear", 1),
            ("opaque", 1, 1, "live", 1),
            ("assign", 2, 2, "unclear", 2),
        ],
    )


def test_masking_replaces_each_value_once_and_skips_examples(spark):
    unchanged_rows = [
        (doc_id, f"see {AWS_ACCESS_KEY}", str(doc_id)) for doc_id in range(5)
    ] + [(5, None, None), (6, "", "a")]
    text_with_secrets = f'🎈 token = "x-{HEX_TOKEN}.y", {HEX_TOKEN[::-1]}'
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            *unchanged_rows,
            (7, text_with_secrets, "a"),
            (7, text_with_secrets, "a"),
            (7, "same id", "a"),
            (None, HEX_TOKEN, "a"),
        ],
    )
    masked_df = mask_secrets(docs_df)
    masked_row = (7, f'🎈 token = "{MASK}", {MASK}', "a")
    assert masked_df.columns == docs_df.columns
    assert_rows(
        masked_df.select(docs_df.columns[:3]),
        [
            *unchanged_rows,
            masked_row,
            masked_row,
            (7, "same id", "a"),
            (None, MASK, "a"),
        ],
    )
    assert mask_secrets(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_masking_preserves_surrounding_text_in_long_documents(spark):
    templates = ["🎈 sum {0}\r\n" * 10_000, "é" * 5_000 + " {0} " + "🎈\n" * 5_000]
    templates += [
        "é" * offset + "{0}" + suffix
        for offset in (991, 992, 993, 1_023, 1_024)
        for suffix in ("", " é")
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, template.format(HEX_TOKEN), "a")
            for doc_id, template in enumerate(templates)
        ],
    )
    expected = [
        (doc_id, template.format(MASK)) for doc_id, template in enumerate(templates)
    ]
    assert_rows(mask_secrets(docs_df).select("doc_id", "text"), expected)
