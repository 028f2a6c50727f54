"""Tests that a hot key holding a third of all rows is distributed across tasks. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from callgauge.plans import api_scoring, decoding, testset
from callgauge.sources.schemas import EVAL_CASES, MODEL_REGISTRY
from tests.odd_rows import make_eval_case, model

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield an (`id`, `key`) DataFrame with hot key 0, lowering AQE thresholds so small partitions count as skewed."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(0, ROWS, 1, 12).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    counts = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(counts.to_pylist()) / sum(counts.to_pylist())


def test_salting_distributes_responses_to_hot_question(skewed):
    responses_df = skewed.toDF("response_id", "question_id")
    salted_df, questions_df = api_scoring._salt_skewed_questions(
        responses_df, responses_df.select("question_id").distinct()
    )
    joined_df = salted_df.join(questions_df, api_scoring.LANE_KEY)
    assert joined_df.count() == ROWS and max_partition_share(joined_df) < 0.1


def test_hot_memory_scenario_is_distributed_across_partitions(skewed):
    cases_df = skewed.select(
        F.format_string("memory_%d", "id").alias("case_id"),
        F.when(F.col("id") < 4, "memory_prereq").otherwise("memory").alias("dataset"),
        F.col("id").alias("line_no"),
        F.col("key").cast("string").alias("scenario"),
        F.lit(None).cast("bigint").alias("format_pos"),
    )
    entries_df = testset.list_entries(cases_df).filter(F.col("category").contains("kv"))
    assert max_partition_share(testset.with_dependencies(entries_df)) < 0.1


def test_writes_are_shuffled_once_unless_an_entry_is_hot(
    spark, skewed, make_data, limit_task_rows
):
    data = make_data(
        eval_cases=[make_eval_case("multiple", 0)], model_registry=[model("m")]
    )
    entries_df = testset.list_entries(
        spark.read.schema(EVAL_CASES).parquet(f"{data.path}/eval_cases.parquet")
    )
    registry_df = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data.path}/model_registry.parquet"
    )
    writes_df = skewed.select(
        F.col("id").alias("write_id"),
        F.timestamp_seconds("id").alias("written_at"),
        F.when(F.col("key") == 1, "other").otherwise("m").alias("model"),
        F.format_string("multiple_%d", "key").alias("entry_id"),
    )
    for task_rows, is_hot in ((ROWS, False), (ROWS // 10, True)):
        limit_task_rows(task_rows)
        matched_df = decoding.join_results_to_entries(
            writes_df, entries_df, F.broadcast(registry_df)
        )
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
        assert [row.write_id for row in matched_df.collect()] == [ROWS - 3]
        assert (
            "row_number(), 1, Partial" in plan,
            plan.count("Exchange hashpartitioning"),
        ) == (is_hot, 2 + is_hot)
