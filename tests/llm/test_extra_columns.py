"""Extra input columns do not affect a transform, even if they collide with its internal names."""

import pytest
from pyspark.sql.functions import array, col, lit

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_text,
    create_url_rules_df,
    with_conflicting_columns,
)
from weatherframe.llm.chat import format_chats
from weatherframe.llm.decontamination import find_benchmark_passages
from weatherframe.llm.jaccard_join import similarity_classes
from weatherframe.llm.line_dedup import remove_repeated_lines
from weatherframe.llm.packing import pack_documents
from weatherframe.llm.pivot_search import build_pivot_index, search_top_k
from weatherframe.llm.quality import score_quality, train_quality_model
from weatherframe.llm.secret_scan import find_secrets
from weatherframe.llm.substring_dedup import remove_repeated_passages
from weatherframe.llm.tables import END_ID, default_tokenizer_file
from weatherframe.llm.url_filter import filter_urls


def block_everything(rows, **options):
    rules = create_url_rules_df(rows.sparkSession, [("a", "", "block")])
    return filter_urls(rows, with_conflicting_columns(rules), **options)


COLUMN_PRESERVING_TRANSFORMS = {
    "quality": lambda rows: score_quality(rows, train_quality_model(rows, rows)),
    "secrets": find_secrets,
    "urls": block_everything,
    "urls by join": lambda rows: block_everything(rows, max_index_bytes=0),
    "passages": remove_repeated_passages,
    "lines": remove_repeated_lines,
}
REPORT_TRANSFORMS = {
    "packing": lambda rows: pack_documents(rows, default_tokenizer_file(), END_ID),
    "contamination": lambda rows: find_benchmark_passages(rows, rows),
    "search": lambda rows: search_top_k(build_pivot_index(rows), rows),
    "links": similarity_classes,
    "chats": format_chats,
}


@pytest.mark.parametrize("name", COLUMN_PRESERVING_TRANSFORMS | REPORT_TRANSFORMS)
def test_extra_columns_do_not_affect_results(spark, name):
    transform = (COLUMN_PRESERVING_TRANSFORMS | REPORT_TRANSFORMS)[name]
    doc_id = col("doc_id")
    id_columns = dict.fromkeys(
        ["item_id", "vec_id", "query_id", "conv_id", "turn"], doc_id
    )
    value_columns = {
        "quality": doc_id % 2,
        "vector": array(doc_id),
        "url": lit("x://a/"),
    }
    rows = create_documents_df(
        spark,
        {1: generate_text(1, 60), 2: generate_text(1, 61), 3: generate_text(1, 60)},
    )
    rows = rows.withColumns(id_columns | value_columns | {"role": lit("user")})
    expected_df = transform(rows)
    actual_df = transform(with_conflicting_columns(rows))
    assert_same_rows(
        collect_rows(actual_df.select(*expected_df.columns)), collect_rows(expected_df)
    )
    if name in COLUMN_PRESERVING_TRANSFORMS:
        passthrough_df = actual_df.drop(*expected_df.columns)
        assert set(passthrough_df.columns) == set(CONFLICTING_COLUMN_NAMES) - set(
            expected_df.columns
        )
        assert {value for row in passthrough_df.collect() for value in row} == {"extra"}
