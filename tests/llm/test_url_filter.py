"""Test the URL filter against brute-force matching of every rule to every URL. All URLs are synthetic."""

import re

from quadrangle.llm.url_filter import filter_urls
from tests.llm.support import table
from tests.support.compare import assert_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def compute_expected_verdict(
    page_id: int | None, url: str | None, rules: list[tuple]
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_nested_rules_match_brute_force_across_partitions(spark, rng, many_partitions):
    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars: int) -> str:
        return "/" + "".join(rng.choices("ab/\U0010ffff", k=rng.randrange(max_chars)))

    rules = [
        (
            generate_host(3),
            rng.choice(["", generate_path(4), generate_path(4)]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(80)
    ]
    rules += [
        ("deep.b", "/" + "a" * length, ["allow", "block"][length % 2])
        for length in range(80)
    ]
    urls = [
        f"http://{generate_host(4).title()}{generate_path(7)}{rng.choice(['', '?/a', '#/b'])}"
        for _ in range(600)
    ]
    urls += [f"https://www.deep.b/{'a' * length}" for length in (*range(90), 200_000)]
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "x://b",
        "x://b?y://a/",
        "x://.b/",
        "x://b./",
        "x://É/",
        "x://a\n.b/\n",
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    result_df = filter_urls(table(spark, PAGES, pages), table(spark, RULES, rules))
    assert_rows(result_df, [compute_expected_verdict(*page, rules) for page in pages])


def test_handles_uppercase_conflicting_and_incomplete_rules(spark):
    rules = [
        ("A.B", None, "allow"),
        ("a.b", "/x", "allow"),
        ("a.b", "/x", "block"),
        (None, "/", "allow"),
        ("c", "", None),
    ]
    pages_df = table(spark, PAGES, enumerate(["h://a.b", "h://a.b/xy", "h://c/"]))
    result_df = filter_urls(pages_df, table(spark, RULES, rules), default="block")
    assert_rows(
        result_df.drop("host", "path"),
        [(0, "a.b", "allow"), (1, "a.b/x", "block"), (2, None, "block")],
    )


def test_handles_empty_pages_or_rules(spark):
    assert_rows(
        filter_urls(table(spark, PAGES, [(1, "h://a/")]), table(spark, RULES, [])),
        [(1, "a", "/", None, "allow")],
    )
    assert filter_urls(
        table(spark, PAGES, []), table(spark, RULES, [("a", "/", "block")])
    ).isEmpty()
