"""Tests that the SQL functions match their DataFrame equivalents and run without Python UDFs."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from callgauge.plans import checks
from callgauge.plans.ad_hoc import reply_agreement, run_sql
from callgauge.plans.testset import (
    CONVERSATIONAL_PATTERN,
    parse_category_from_id,
    list_entries,
)
from tests.odd_rows import model
from tests.support import assert_rows_equal, collect_dicts, has_python_step


def test_reply_agreement_matches_dataframe_implementation(spark, data):
    results_df = spark.read.parquet(f"{data.path}/model_results.parquet")
    normalized_reply = F.substr(
        checks._match_key(F.col("result").cast("variant"), F.lit(True)), F.lit(2)
    )
    expected_df = (
        results_df.groupBy("entry_id", "model")
        .agg(
            F.max(F.struct("written_at", "write_id", "result"))["result"].alias(
                "result"
            )
        )
        .filter(
            F.col("result").isNotNull()
            & ~parse_category_from_id("entry_id").rlike(CONVERSATIONAL_PATTERN)
        )
        .groupBy("entry_id", normalized_reply.alias("reply"))
        .count()
        .groupBy("entry_id", parse_category_from_id("entry_id"))
        .agg(
            F.sum("count"),
            F.count("*"),
            F.max("count"),
            F.min_by("reply", F.struct(-F.col("count"), "reply")),
        )
    )
    actual_df = reply_agreement(spark, data.path)
    assert not has_python_step(actual_df)
    assert_rows_equal(actual_df.drop("case_id", "config"), collect_dicts(expected_df))


def test_sql_functions_parse_entry_id_components(spark, data):
    entries_df = list_entries(
        spark.read.parquet(f"{data.path}/eval_cases.parquet").filter(
            "startswith(case_id, dataset)"
        )
    )
    entries_df.createOrReplaceTempView("entries")
    select_exprs = "entry_category(entry_id), entry_case_id(entry_id), entry_config(entry_id), entry_backend(entry_id)"
    backend = F.when(
        F.col("category").startswith("memory"),
        F.regexp_replace("category", "^memory_|_prereq$", ""),
    )
    assert_rows_equal(
        run_sql(spark, data.path, f"SELECT entry_id, {select_exprs} FROM entries"),
        collect_dicts(
            entries_df.select("entry_id", "category", "case_id", "config", backend)
        ),
    )


def test_run_sql_only_exposes_tables_from_given_data_dir(spark, data, make_data):
    assert run_sql(spark, data.path, "SELECT count(*) FROM battles").first()[0] == len(
        data["battles"]
    )
    other_data_dir = make_data(model_registry=[model("May 5, (it's)_A")]).path
    query = "SELECT standard_argument(model), standard_message(model), standard_message(NULL) FROM model_registry"
    assert run_sql(spark, other_data_dir, query).collect() == [
        ('may5(it"s)a', 'may 5 it"sa', None)
    ]
    with pytest.raises(AnalysisException, match="battles"):
        run_sql(spark, other_data_dir, "SELECT * FROM battles")
