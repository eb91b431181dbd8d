"""Test exact WARC round trips, partition-independent output and corruption detection. All pages are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from quadrangle.llm import queries
from quadrangle.llm.warc import read_warc, write_warc
from tests.llm.support import generate_words, read_rows, table
from tests.support.compare import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def read_archives(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def build_expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return records


def test_query_round_trips_every_page(spark, corpus):
    assert_rows(
        queries.warc_round_trip(spark, corpus),
        build_expected_records(read_rows(corpus, "pages", "page_id", "html")),
    )


def test_files_are_sorted_rolled_and_independent_of_partitioning(
    spark, rng, tmp_path, configure
):
    bodies = [" ".join(generate_words(rng, 150)) for _ in range(90)]
    pages = [
        (page_id, f"http://site.example/{page_id}", rng.choice(bodies))
        for page_id in rng.sample(range(2**60), 150)
    ]
    size_options = {"shard_bytes": 40_000, "file_bytes": 8_000}
    manifest = write_warc(
        table(spark, PAGES_SCHEMA, pages), str(tmp_path / "first one"), **size_options
    ).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    write_warc(
        table(spark, PAGES_SCHEMA, reversed(pages)),
        str(tmp_path / "second"),
        **size_options,
    )

    files = read_archives(tmp_path / "first one")
    assert files == read_archives(tmp_path / "second") and not list(
        tmp_path.glob("*/.*.open")
    )
    assert {row.file: (row.n_bytes, row.sha256) for row in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert (
        3 < len({row.shard for row in manifest}) < len(files)
        and max(map(len, files.values())) <= 8_000
    )

    records = read_warc(spark, str(tmp_path / "first one")).orderBy("page_id").collect()
    assert [record.file for record in records] == sorted(
        record.file for record in records
    )
    summary = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert summary == build_expected_records(
        [(page_id, html) for page_id, _, html in pages]
    )
    text = gzip.decompress(b"".join(files.values())).decode()
    record_ids = {r.page_id: r.record_id for r in records}
    assert all(
        f"WARC-Refers-To: {record_ids[r.refers_to]}\r\n" in text
        for r in records
        if r.refers_to
    )


def test_edge_case_pages_round_trip(spark, target):
    warc_like_html = "é🎈\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    large_html = "<p>long</p>" * 500_000
    pages = [
        (None, "a://x", warc_like_html),
        (1, None, None),
        (2, "a://x y\r\nPage-ID: 9", ""),
        (3, "", large_html),
    ]
    write_warc(
        table(spark, PAGES_SCHEMA, [*pages, pages[-1], (4, "a://z", warc_like_html)]),
        target,
        revisit_bytes=1,
        file_bytes=100,
    )
    assert_rows(
        read_warc(spark, target).select(
            "page_id", "url", "record_type", "payload_bytes", "payload"
        ),
        [
            (
                None,
                "a://x",
                "response",
                len(warc_like_html.encode()),
                warc_like_html.encode(),
            ),
            (1, None, "response", 0, b""),
            (2, "a://x%20y%0D%0APage-ID:%209", "response", 0, b""),
            (3, "", "response", len(large_html), large_html.encode()),
            (4, "a://z", "revisit", len(warc_like_html.encode()), None),
        ],
    )


def test_reader_detects_corruption_and_uses_only_latest_manifest(spark, target):
    write_warc(table(spark, PAGES_SCHEMA, [(1, "a://x", "original")]), target)
    # Deliberately corrupt the file.
    (path,) = Path(target).glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
        )
    )
    with pytest.raises(PythonException, match="length and digest"):
        read_warc(spark, target).collect()

    assert write_warc(table(spark, PAGES_SCHEMA, []), target).isEmpty()
    assert read_warc(spark, target).isEmpty() and path.exists()
