"""Check every query that has an exact result against its reference SQL."""

import pytest

from cellmeter.plans import sql
from cellmeter.plans.catalog import QUERIES
from tests.builders import write_table
from tests.compare import INPUT_TABLES, assert_same, run_sql
from tests.plans.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for layout in INPUT_TABLES:
        write_table(tables_dir, layout, [])
    return str(tables_dir)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_same(
        QUERIES[name](spark, data_dir), run_sql(sql.load_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_matches_sql_on_edge_cases_in_non_utc_time_zone_without_auto_broadcast(
    spark, configure, odd_dir, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    expected = run_sql(sql.load_statement(name), odd_dir)
    assert expected.num_rows, "the tables should give the query something to find"
    assert_same(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in sql.list_sql_queries():
        assert_same(result_df, run_sql(sql.load_statement(name), empty_dir))
    else:
        assert result_df.isEmpty()
