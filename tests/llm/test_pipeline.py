"""Test each pipeline stage on documents built to trigger it. Toxic terms and credentials are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quadrangle.llm.corpus import DOCUMENT_COLUMNS, read_table
from quadrangle.llm.secret_scan import MASK
from quadrangle.sources.folders import is_file
from quadrangle.sources.scratch import materialize
from tests.llm.support import generate_words, table
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def make_document(doc_id: int | None, text: str, source: str = "web") -> tuple:
    return doc_id, text, "en", source, len(text)


def make_documents_by_stage() -> dict[str, list[tuple]]:
    """Build test documents, keyed by the stage expected to drop or modify them."""
    rng = random.Random(6)

    def generate_text(*extra_words: str, n_words: int = 60) -> str:
        return " ".join([*generate_words(rng, n_words), *extra_words])

    clean_docs = [
        make_document(n, generate_text(), "web" if n % 10 else "books")
        for n in range(100)
    ]
    clean_docs += [
        (100, None, None, None, None),
        make_document(101, ""),
        make_document(None, generate_text()),
        make_document(102, generate_text(n_words=30_000)),
    ]
    return {
        "clean": clean_docs,
        "toxicity": [
            make_document(200 + n, generate_text("zquib", "vorx")) for n in range(30)
        ],
        "jaccard_join": [
            clean_docs[0],
            make_document(300, clean_docs[1][1]),
            make_document(301, f"{clean_docs[2][1]} footer"),
        ],
        "decontamination": [
            make_document(400, generate_text("what is the made up answer to this"))
        ],
        "secret_scan": [make_document(500, generate_text("password=q7Zx2M4n8B1v"))],
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_by_stage = make_documents_by_stage()
    labels = (
        [(n, 1, 0) for n in range(60)]
        + [(200 + n, n % 5, 1) for n in range(20)]
        + [(61, None, None)]
    )
    for table_name, schema, rows in [
        ("documents", DOCUMENTS_SCHEMA, sum(docs_by_stage.values(), [])),
        ("labels", "doc_id long, quality int, toxic int", labels),
        (
            "benchmark",
            "item_id long, text string",
            [(1, "What is the made-up answer to this?")],
        ),
    ]:
        table(spark, schema, rows).write.parquet(f"{corpus_dir}/{table_name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["toxicity", "jaccard_join", "decontamination", "secret_scan"]
)
def test_stage_affects_only_targeted_documents(spark, folder, name):
    docs_by_stage = make_documents_by_stage()
    result_df = STAGES[name](
        spark,
        table(
            spark, DOCUMENTS_SCHEMA, docs_by_stage["clean"] + docs_by_stage[name] * 2
        ),
        folder,
    )
    masked_docs = [
        make_document(
            500, docs_by_stage["secret_scan"][0][1].replace("q7Zx2M4n8B1v", MASK)
        )
    ] * 2
    assert (
        result_df.schema.simpleString()
        == spark.createDataFrame([], DOCUMENTS_SCHEMA).schema.simpleString()
    )
    assert_rows(
        result_df,
        docs_by_stage["clean"] + (masked_docs if name == "secret_scan" else []),
    )


def test_source_mix_samples_duplicate_rows_and_equal_sized_sources_evenly(
    spark, folder
):
    nonempty_docs = [
        make_document(1, "a b"),
        make_document(1, "a b"),
        make_document(None, "c d", None),
        make_document(2, "e f", None),
    ]
    empty_docs = [(3, None, None, None, None), make_document(4, "")]
    stream_df = STAGES["source_mix"](
        spark, table(spark, DOCUMENTS_SCHEMA, nonempty_docs + empty_docs), folder
    )
    assert_rows(stream_df.select(DOCUMENT_COLUMNS), nonempty_docs)
    assert_rows(stream_df.select("weight", "position"), [(0.5, 0.25), (0.5, 0.75)] * 2)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, folder, name):
    assert STAGES[name](spark, table(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()


def test_pipeline_cleans_corpus_and_upsamples_small_source(spark, folder):
    stream_df = corpus_pipeline.run(spark, folder)
    assert stream_df.columns[:5] == DOCUMENT_COLUMNS
    rows = stream_df.collect()
    assert {row.doc_id for row in rows} <= {*range(100), None, 102, 500}
    assert not any("q7Zx2M4n8B1v" in row.text for row in rows)
    assert Counter(
        row.doc_id for row in rows if row.source == "books"
    ) == dict.fromkeys(range(0, 100, 10), 4)


def test_pipeline_deletes_intermediate_files_of_completed_stages(
    spark, folder, monkeypatch
):
    input_paths = []
    copy_counts = []
    scratch_paths = []

    def copy_documents(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        copy_counts.append(sum(is_file(spark, path) for path in input_paths[1:]))
        materialized_df = materialize(docs_df)
        scratch_paths.append(materialized_df.inputFiles()[0])
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_documents)] * 4)
    result_df = corpus_pipeline.run(spark, folder)
    assert copy_counts == [0, 1, 1, 1]
    assert [is_file(spark, path) for path in input_paths] == [True, False, False, False]
    assert [is_file(spark, path) for path in scratch_paths] == [
        False,
        False,
        False,
        True,
    ]
    assert result_df.count() == read_table(spark, folder, "documents").count()
