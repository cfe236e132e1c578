"""Tests for the CLI commands that export cleaned data."""

import numpy as np

from tests.helpers import read_table_rows
from tests.llm import plain
from tests.llm.helpers import read_document_texts
from weatherframe.cli import main
from weatherframe.llm import exports


def run_export(spark, export_name, data_dir, tmp_path, capsys):
    main(
        [export_name, "--data-dir", data_dir, "--output-dir", str(tmp_path)],
        modules=[exports],
    )
    _, output_path = capsys.readouterr().out.split()
    return spark.read.parquet(output_path).collect()


def test_redacted_documents_contain_no_secrets(spark, sample_dir, tmp_path, capsys):
    rows = run_export(spark, "export_redacted_documents", sample_dir, tmp_path, capsys)
    assert len(rows) == len(read_document_texts(sample_dir)) and any(
        "[secret]" in row.text for row in rows
    )
    assert all(
        row.n_chars == len(row.text) and not plain.find_base_secrets(row.text)
        for row in rows
    )


def test_substring_dedup_export_matches_reference(spark, small_dir, tmp_path, capsys):
    rows = run_export(
        spark, "export_documents_without_repeats", small_dir, tmp_path, capsys
    )
    expected = plain.dedup_substrings(read_document_texts(small_dir), 50)
    assert {row.doc_id: plain.words_of(row.text) for row in rows} == expected


def test_every_conversation_is_formatted(spark, small_dir, tmp_path, capsys):
    rows = run_export(spark, "export_formatted_chats", small_dir, tmp_path, capsys)
    n_turns = sum(row.formatted.count("</turn>") for row in rows)
    assert n_turns == len(read_table_rows(small_dir, "conversations"))


def test_training_sequences_contain_one_end_token_per_document(spark, small_dir):
    texts = read_document_texts(small_dir)
    unused_token_id = 60_000
    options = {"end_id": unused_token_id, "sequence_tokens": 512}
    sequences = exports.export_training_sequences(spark, small_dir, **options).collect()
    token_ids = [np.frombuffer(row.ids, "<u4") for row in sequences]
    assert [row.n_tokens for row in sequences] == list(map(len, token_ids))
    assert set(sorted(map(len, token_ids))[1:]) == {512}
    assert np.count_nonzero(np.concatenate(token_ids) == unused_token_id) == len(texts)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == texts.keys()
