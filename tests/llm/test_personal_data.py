"""Test plain PII findings against reference regexes, and obfuscated findings against their known offsets.

All addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from quadrangle.llm import queries
from quadrangle.llm.deobfuscation import (
    OBFUSCATION_PATTERN,
    DIGIT_NAMES,
    NormalisedText,
)
from quadrangle.llm.personal_data import (
    find_personal_data,
    scan_text,
    mask_personal_data,
)
from tests.llm.support import documents, read_rows
from tests.support.compare import assert_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIERS = {
    "email": "kim.ash@post.example",
    "ip": "192.0.2.17",
    "card": "4111111111111111",
    "phone": "+15550100123",
}
OBFUSCATED_IDENTIFIERS = [
    ("email", "kim [at] post [dot] example", "kim@post.example"),
    ("email", "kim(AT)post{.}example", "kim@post.example"),
    ("email", "kim dot ash at mail.post DOT example", "kim.ash@mail.post.example"),
    ("email", "kim @ post.example", "kim@post.example"),
    ("email", "kim arroba post punto example", "kim@post.example"),
    ("email", "ｋｉｍ＠ｐｏｓｔ．ｅｘａｍｐｌｅ", "kim@post.example"),
    ("email", "𝐤im@роst.ex\u200bample", "kim@post.example"),
    ("email", "&#107;im&#64;post&period;exampl&#x65;", "kim@post.example"),
    ("email", "k&shy;im&commat;p&#1086;st.example", "kim@post.example"),
    ("email", "kim%40post%2Eexample", "kim@post.example"),
    ("email", r"kim\u0040post\x2eexample", "kim@post.example"),
    ("email", "kim (REMOVE THIS) @post.example", "kim@post.example"),
    ("email", "kim[nospam] at post dot example", "kim@post.example"),
    ("email", "kim<!-- no bots -->@po<!---->st.example", "kim@post.example"),
    ("email", "k i m @ p o s t . e x a m p l e", "kim@post.example"),
    ("email", "kim_at_post_dot_example", "kim@post.example"),
    ("ip", "192[.]0[.]2[.]17", "192.0.2.17"),
    ("ip", "one nine two dot zero dot two dot One-Seven", "192.0.2.17"),
    ("card", "four one one one 1111 1111 1111", "4111 1111 1111 1111"),
    ("card", "4111 1111 1 eins 11 1111", "4111 1111 1 1 11 1111"),
    ("card", "٤١١١ ١١١١–١١١١\u00ad١١١١", "4111 1111-11111111"),
    (
        "phone",
        "plus one (five five five) zero, one, zero, zero 123",
        "+1 (555) 0100 123",
    ),
    ("card", "double five double 5 5555 5555 4 triple-four", "55 55 5555 5555 4 444"),
    ("card", "4\ufe0f\u20e3111 1\u0336111 1111 1111", "4111 1111 1111 1111"),
    ("phone", "%2B1&nbsp;555\u200e 0100123", "+1 555 0100123"),
    ("phone", "+33 six zéro un deux trois quatre cinq", "+33 6012345"),
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "card":
        luhn_sum = sum(
            int("0246813579"[digit]) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def find_expected_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def generate_fuzz_texts(rng: random.Random, n_texts: int) -> list[str]:
    fragments = [*IDENTIFIERS.values(), *"@@..  -+_(é🎈a0", "b.c", "255", "256", "007"]
    fragments += [" at ", " dot ", "[at]", "six ", "о"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(n_texts)
    ]


def test_plain_findings_match_reference_regexes(spark, rng):
    texts = generate_fuzz_texts(rng, 8_000)
    actual = (
        find_personal_data(documents(spark, enumerate(texts)))
        .select("doc_id", F.inline("findings"))
        .collect()
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_expected_spans(text)
    ]
    assert [row[:4] for row in actual if not row.disguised] == expected
    assert list(map(tuple, actual)) == [
        (n, *finding) for n, text in enumerate(texts) for finding in scan_text(text)
    ]
    assert {row.kind for row in actual} == set(PATTERNS)


def test_line_prefilter_matches_full_text_scan(spark, rng):
    fragments = [
        *IDENTIFIERS.values(),
        *(obfuscated for _, obfuscated, _ in OBFUSCATED_IDENTIFIERS),
        "🎈é",
        " ",
        "; ",
        "\r\n",
        "\n\n",
    ]

    def insert_random_newlines(text: str) -> str:
        return "".join(character + "\n" * (rng.random() < 0.02) for character in text)

    texts = [
        insert_random_newlines("".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for _ in range(3_000)
    ]
    actual = (
        find_personal_data(documents(spark, enumerate(texts)))
        .select("doc_id", F.inline("findings"))
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (n, *finding) for n, text in enumerate(texts) for finding in scan_text(text)
    ]


def test_detects_and_masks_obfuscated_identifiers_at_exact_offsets(spark):
    prefix = "🎈\u200b Zwei drei [dot] ﬁn: "
    suffix = "; and so on"
    docs_df = documents(
        spark,
        [
            (n, prefix + obfuscated + suffix)
            for n, (_, obfuscated, _) in enumerate(OBFUSCATED_IDENTIFIERS)
        ],
    )
    assert_rows(
        find_personal_data(docs_df).select("doc_id", F.inline("findings")),
        [
            (n, kind, len(prefix), len(prefix + obfuscated), value, True)
            for n, (kind, obfuscated, value) in enumerate(OBFUSCATED_IDENTIFIERS)
        ],
    )
    expected_masked = [
        (n, f"{prefix}[{kind.upper()}]{suffix}")
        for n, (kind, *_) in enumerate(OBFUSCATED_IDENTIFIERS)
    ]
    assert_rows(mask_personal_data(docs_df).select("doc_id", "text"), expected_masked)


def test_random_obfuscations_map_to_original_offsets(rng):
    def obfuscate(character: str) -> str:
        variants = {
            "@": [" [at] ", "(at)"],
            ".": [" dot ", "[.]"],
            "o": ["о", "ο"],
        }.get(character, [])
        return rng.choice([character, chr(ord(character) + 0xFEE0), *variants])

    for _ in range(500):
        text, expected = "", set()
        for kind, value in rng.choices(list(IDENTIFIERS.items()), k=4):
            if kind == "card" and rng.random() < 0.5:
                obfuscated = rng.choice([" ", "-", ", "]).join(
                    rng.choice(DIGIT_NAMES).split()[int(n)] for n in value
                )
            else:
                obfuscated = rng.choice(["", "\u200d"]).join(map(obfuscate, value))
            expected.add((kind, len(text), len(text + obfuscated), value))
            text += obfuscated + rng.choice(["; ", "\n\u2060", " und 語: "])
        assert expected <= {finding[:4] for finding in scan_text(text)}


@pytest.mark.parametrize(
    "text",
    [
        "Have a look at post.example or meet us at noon.",
        "One, two, three: the dot product of six or seven vectors.",
        "Call +1 555 010 0123 one evening, or un +1 555 010 0123 deux.",
        "Call look_at_np.array or a_dot_b, 50%25 off at AT&amp;T &bogus; &#0; &#9999999; &#xD800;",
        "Plan a b c . d e needs a double six, a triple 7 and 1 . 2 . 3 . 4.",
        "Write to kim@post.example (no spam) today, or <!-- old --> ash@post.example",
        "Сор и шум, σαν καπνός, version 1.2.3 and ½ of x².",
    ],
)
def test_deobfuscation_adds_no_false_positives_to_prose(text):
    assert [finding[:3] for finding in scan_text(text)] == find_expected_spans(text)


def test_reports_overlapping_plain_and_obfuscated_findings():
    assert scan_text("jоhn@post.example") == [
        ("email", 0, 17, "john@post.example", True),
        ("email", 2, 17, "hn@post.example", False),
    ]


def test_normalisation_is_noop_without_obfuscation_match(rng):
    fragments = [
        *"a .,-[](){}é7@",
        "at",
        "dot",
        "AT",
        "un",
        "Six",
        "FÜNF",
        "plus",
        "point",
        " ",
        " ",
    ]
    fragments += ["_", "%40", "&#46;", "double ", "nospam", "<!--", "-->", "a @", " a"]
    texts = ("".join(rng.choices(fragments, k=7)) for _ in range(30_000))
    assert all(
        NormalisedText(text).text == text
        for text in texts
        if not re.search(OBFUSCATION_PATTERN, text)
    )


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "a@", "1.", "1 ", "+1", " at a", "one ", "[ ", "@a.b", "0" * 5_000 + "."]
    + ["&#49;", "&a", "%31", "<!--", "<!-- a -- ", "a @ ", "_at_a", "double one "],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.perf_counter()
    text = unit * (300_000 // len(unit)) + "\nkim [at] post.example"
    assert ("email", len(text) - 21, len(text), "kim@post.example", True) in scan_text(
        text
    )
    assert time.perf_counter() - start_time < 20


def test_handles_edge_case_rows(spark):
    long_text = "word " * 600_000 + "10.0.0.1"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "+4111111111111111.0"),
        (4, long_text),
        (5, "1.2.3.4@b.c"),
    ] * 2
    docs_df = documents(spark, rows).withColumn("findings", F.lit("old"))
    findings_df = find_personal_data(docs_df)
    masked_df = mask_personal_data(docs_df)
    assert findings_df.columns == masked_df.columns == docs_df.columns
    expected_kinds = [[], [], ["email"], ["card"], ["ip"], ["email", "ip"]] * 2
    assert_rows(
        findings_df.select("doc_id", "findings.kind"),
        [(row[0], kinds) for row, kinds in zip(rows, expected_kinds)],
    )
    expected_texts = [
        None,
        "",
        "[EMAIL]",
        "+[CARD].0",
        long_text.replace("10.0.0.1", "[IP]"),
        "[EMAIL]",
    ] * 2
    assert_rows(
        masked_df.select("doc_id", "text"),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )
    assert find_personal_data(mask_personal_data(documents(spark, []))).collect() == []


def test_query_counts_and_hashes_plain_spans_per_document(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_rows(queries.personal_data(spark, corpus), expected)
