"""Test the corpus pipeline stages, from raw documents to packed sequences."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.helpers import create_df, collect_rows, read_table_rows
from tests.llm import plain
from tests.llm.helpers import (
    assert_valid_packing,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)
from weatherframe.llm.frames import stored
from weatherframe.llm.tables import SCHEMAS, read_corpus_table
from weatherframe.sources.tables import table_path


def texts_of(docs):
    return dict(docs.select("doc_id", "text").collect())


def test_each_stage_correctly_transforms_previous_stage_output(
    spark, sample_dir, monkeypatch
):
    stage_outputs = []

    def store_and_capture(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    packed_rows = collect_rows(corpus_pipeline.run(spark, sample_dir))
    for docs in stage_outputs[:-1]:
        assert docs.dtypes == read_corpus_table(spark, sample_dir, "documents").dtypes
    filtered, line_deduped, doc_deduped, decontaminated = map(
        texts_of, stage_outputs[:-1]
    )

    assert filtered.items() <= read_document_texts(sample_dir).items()
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["quality"] is not None
    ]
    assert sum(
        (row["doc_id"] in filtered) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)
    expected_lines = plain.dedup_lines(filtered, 10, keep_first=True)
    expected = {
        doc_id: text and "\n".join(expected_lines[doc_id])
        for doc_id, text in filtered.items()
    }
    assert filtered != line_deduped == expected
    assert stage_outputs[1].filter(col("n_chars") != length("text")).isEmpty()
    representative_ids = {
        cluster_id
        for cluster_id, _ in plain.compute_similarity_clusters(line_deduped).values()
    }
    assert (
        line_deduped
        != doc_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in representative_ids}
    )
    benchmark_items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, (matched_words, _) in plain.find_benchmark_matches(
            doc_deduped, benchmark_items
        ).items()
        if matched_words
        and 20 * len(matched_words)
        >= len(plain.alphanumeric_words(doc_deduped[doc_id]))
    }
    assert contaminated_ids and decontaminated == {
        doc_id: doc_deduped[doc_id] for doc_id in doc_deduped.keys() - contaminated_ids
    }
    assert_valid_packing(packed_rows, decontaminated, 4096)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("side_tables"))
    for name, rows in (("labels", []), ("benchmark", [(1, "leak")])):
        create_df(spark, SCHEMAS[name], rows).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_classifier", [None, 1, 2, 3, 3, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 4, 5]),
        ("ngram_jaccard_join", [None, 1, 3, 3, 4, 5]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, side_tables, name, kept_ids
):
    rows = [(None, "x"), (1, None), (2, ""), (3, "a"), (3, "a")]
    rows += [(4, generate_text(1, 200_000)), (5, "leak")]
    docs = with_conflicting_columns(create_df(spark, SCHEMAS["documents"], rows))
    actual_df = dict(corpus_pipeline.STAGES)[name](spark, docs, side_tables)
    assert actual_df.dtypes == docs.dtypes
    expected = {row.doc_id: row for row in docs.drop("n_chars").collect()}
    assert actual_df.drop("n_chars").orderBy("doc_id").collect() == [
        expected[n] for n in kept_ids
    ]


def test_every_stage_handles_empty_input(spark, side_tables):
    docs = create_df(spark, SCHEMAS["documents"], [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, side_tables))
        assert docs.isEmpty()
