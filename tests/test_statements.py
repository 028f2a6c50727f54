"""Check that each job with a reference SQL query returns the same result as that query in DuckDB."""

import pytest

from callgauge.cli import discover_jobs
from tests.support import SQL_STATEMENTS, assert_rows_equal


@pytest.fixture
def generated_code(spark):
    """Enable whole-stage code generation, which is Spark's default but is disabled for the other tests."""
    spark.conf.set("spark.sql.codegen.wholeStage", True)
    yield
    spark.conf.set("spark.sql.codegen.wholeStage", False)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, data, generated_code, name):
    result_df = discover_jobs()[name](spark, data.path)
    expected = data.stated(name)
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
