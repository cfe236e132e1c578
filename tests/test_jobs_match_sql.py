"""Tests that every job expressible in SQL exactly matches its DuckDB reference query."""

import pytest

from tests.helpers import assert_same_rows, collect_rows, run_reference_sql
from weatherframe.catalog import CALL_SPEC_COLUMNS
from weatherframe.cli import discover_jobs
from weatherframe.plans import sql
from weatherframe.plans.request_cleaning import build_fetch_specs

JOBS_WITH_SQL = sorted(discover_jobs().keys() & sql.names())
JOBS_WITH_DATA_DIR = sorted(
    name for name, job in discover_jobs().items() if "data_dir" in job.__annotations__
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fetch_specs_match_sql_and_map_one_to_one_to_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    specs = collect_rows(build_fetch_specs(spark, data_dir))
    key_spec_pairs = {
        (row.pop("spec_key"), tuple(row[name] for name in CALL_SPEC_COLUMNS))
        for row in specs
    }
    assert (
        len(key_spec_pairs)
        == len({key for key, _ in key_spec_pairs})
        == len({spec for _, spec in key_spec_pairs})
    )
    expected = [
        {name: row[name] for name in specs[0]}
        for row in run_reference_sql(data_dir, "fetch_specs")
    ]
    assert_same_rows(specs, expected)
