"""Tests for storing inference results and planning pending runs. All model replies are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from callgauge.plans import inference
from tests.odd_rows import make_eval_case, model, write
from tests.plain import scoring
from tests.plain import testset as plain
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    read_jsonl,
    collect_dicts,
    write_jsonl,
)

INFERENCE_ERROR_PREFIX = "Error during inference: "


@pytest.fixture
def small(make_data):
    cases = [
        make_eval_case("irrelevance", 1),
        make_eval_case("live_simple", 2),
        make_eval_case("memory", 3, scenario="s"),
        make_eval_case("memory_prereq", 4, scenario="s"),
    ]
    writes = [
        write("org/a", "irrelevance_1", "new", 9),
        write("org/a", "irrelevance_1", "old", 1),
        write("org/a", "memory_kv_3", INFERENCE_ERROR_PREFIX + "timeout"),
        write("org_a", "irrelevance_1", "é\n"),
        write("org_a", "live_simple_2", "", result=None),
        write("", "", "nameless"),
    ]
    return make_data(
        eval_cases=cases,
        model_registry=[model("org/a"), model("org_a")],
        model_results=writes,
    )


def test_store_results_is_idempotent_and_recovers_from_interrupted_write(
    spark, small, make_data, tmp_path, out, monkeypatch
):
    writes = small["model_results"]
    inference.store_results(spark, make_data(model_results=writes[:1]).path, out)
    initial_files = {path: path.read_bytes() for path in Path(out).rglob("part-*")}

    def fail_before_success_marker(
        writer, *args, original_json=DataFrameWriter.json, **kwargs
    ):
        original_json(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            *args,
            **kwargs,
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "json", fail_before_success_marker)
        inference.store_results(spark, small.path, out)
    assert inference.read_result_writes(spark, out).count() == 1

    expected = small.stated("store_results")
    write_jsonl(tmp_path / "model_results.json", writes + writes)
    assert_rows_equal(
        inference.store_results(spark, str(tmp_path), out, input_format="json"),
        expected,
    )
    assert_rows_equal(
        inference.store_results(spark, small.path, out, compact=True), expected
    )
    assert_rows_equal(inference.store_results(spark, small.path, out), expected)
    assert all(path.read_bytes() == content for path, content in initial_files.items())


@pytest.mark.parametrize("task_rows", [100, 100_000])
def test_generation_plan_matches_reference(
    spark, data, out, limit_task_rows, task_rows
):
    limit_task_rows(task_rows)
    assert_rows_equal(
        inference.plan_generation(spark, data.path, out), plain.build_run_plan(data)
    )
    work_numbers = [
        row["work_no"]
        for row in read_jsonl(
            get_latest_version_dir(out) / "plan.jsonl" / "model=odd%2Ftext-0"
        )
    ]
    assert work_numbers == list(range(1, max(work_numbers) + 1))


def test_filtered_plan_is_empty_once_results_exist(spark, small):
    filters = {
        "models": ["org/a"],
        "categories": ["memory_kv", "memory_vector", "live"],
    }
    planned_rows = (
        inference.plan_generation(spark, small.path, **filters)
        .orderBy("work_no")
        .collect()
    )
    assert [row.entry_id for row in planned_rows] == [
        "memory_vector_prereq_4",
        "live_simple_2",
        "memory_vector_3",
    ]
    small.add_file(
        "model_results",
        [write(row.model, row.entry_id, "done") for row in planned_rows],
    )
    assert inference.plan_generation(spark, small.path, **filters).isEmpty()
    with pytest.raises(ValueError, match="unknown models: nobody"):
        inference.plan_generation(spark, small.path, models=["org/a", "nobody"])


@pytest.mark.parametrize("few_models", [1000, 1])
def test_finds_missing_results_without_shuffling_model_entry_pairs(
    spark, make_data, monkeypatch, few_models
):
    result_keys = [
        ("a", "multiple_1"),
        ("a", "multiple_1"),
        (None, "multiple_2"),
        ("b", None),
        ("gone", "multiple_2"),
    ]
    data = make_data(
        eval_cases=[make_eval_case("multiple", number) for number in (1, 2, 2, 3)],
        model_registry=[model("a"), model("b")],
        model_results=[write(*key, "x") for key in result_keys],
    )
    physical_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    monkeypatch.setattr(inference, "_FEW_MODELS", few_models)
    pending_df = inference.plan_generation(spark, data.path).select("model", "entry_id")
    assert_rows_equal(
        pending_df,
        [
            (name, f"multiple_{number}")
            for name, numbers in (("a", "223"), ("b", "1223"))
            for number in numbers
        ],
    )
    assert not re.search(
        r"hashpartitioning\(model#\d+, entry_id#", "".join(physical_plans)
    )


def test_audit_result_coverage(spark, data, out):
    categories = {
        entry["entry_id"]: entry["category"]
        for entry in plain.entries(data["eval_cases"])
    }
    category_sizes = Counter(categories.values())
    registered_models = {row["model"] for row in data["model_registry"]}
    results = group_by_key(
        data.stated("store_results"),
        lambda row: (row["model"], categories.get(row["entry_id"], row["category"])),
    )
    expected = []
    for name, category in {
        *results,
        *(
            (name, category)
            for name in registered_models
            for category in category_sizes
        ),
    }:
        rows = results[name, category]
        answered_count = sum(row["entry_id"] in categories for row in rows)
        counts = (
            category_sizes[category],
            answered_count,
            category_sizes[category] - answered_count,
            len(rows) - answered_count,
        )
        last_written_at = max((row["written_at"] for row in rows), default=None)
        expected.append(
            (
                name,
                category,
                name in registered_models,
                *counts,
                not any(counts[2:]),
                last_written_at,
            )
        )
    assert_rows_equal(inference.audit_result_coverage(spark, data.path, out), expected)
    assert len(read_jsonl(get_latest_version_dir(out) / "missing.jsonl")) == sum(
        row[5] for row in expected if row[2]
    )
    assert len(read_jsonl(get_latest_version_dir(out) / "stray.jsonl")) == sum(
        row[6] for row in expected
    )


def test_lists_entries_whose_latest_inference_failed(spark, data):
    def parse_reply(row):
        return plain.get_path(plain.try_parse_json(row["result"]), of=str) or ""

    entries = {entry["entry_id"]: entry for entry in plain.entries(data["eval_cases"])}
    failures_by_key = group_by_key(
        (
            row
            for row in data["model_results"]
            if parse_reply(row).startswith(INFERENCE_ERROR_PREFIX)
        ),
        lambda r: (r["model"], r["entry_id"]),
    )
    expected = [
        (
            *key,
            entries[key[1]]["category"],
            entries[key[1]]["case_id"],
            parse_reply(row)[len(INFERENCE_ERROR_PREFIX) :],
            len({r["write_id"] for r in failures_by_key[key]}),
        )
        for key, row in scoring.get_latest_results(data["model_results"]).items()
        if row in failures_by_key[key] and key[1] in entries
    ]
    assert_rows_equal(inference.rerun_failed_inference(spark, data.path), expected)


def test_failed_entries_can_be_planned_for_retry(spark, small, out):
    inference.rerun_failed_inference(spark, small.path, out)
    plan_df = inference.plan_generation(
        spark,
        small.path,
        selection=f"{get_latest_version_dir(out)}/selection.jsonl",
        overwrite=True,
    )
    assert [(row["model"], row["entry_id"]) for row in collect_dicts(plan_df)] == [
        ("org/a", "memory_kv_3")
    ]
