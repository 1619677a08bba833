"""Check that each report with a reference SQL statement matches that statement's DuckDB result."""

import pytest

from hoplake.reports import all_reports
from hoplake.session import overridden
from hoplake.statements import statement_names
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

REPORTS = all_reports()
REPORTS_WITH_SQL = sorted(REPORTS.keys() & statement_names())

# Report results must not depend on any of these session settings.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_sql(REPORTS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_cases_with_non_default_conf(
    spark, awkward_dir, name
):
    with overridden(spark, NON_DEFAULT_SESSION_CONF):
        assert_matches_sql(REPORTS[name](spark, awkward_dir), name, awkward_dir)
