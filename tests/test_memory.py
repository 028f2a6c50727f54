"""Tests for replaying and searching memory stores."""

import json

import pytest

from callgauge.plans import memory
from tests.odd_rows import model
from tests.plain.memory import ReferenceMemoryStores
from tests.plain.testset import entries
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    read_jsonl,
    collect_dicts,
)


@pytest.fixture(scope="module")
def stores(data):
    return ReferenceMemoryStores(data["memory_ops"])


def read_saved_contents(output_dir, backend):
    return [
        (
            store["model"],
            store["scenario"],
            backend,
            tier["tier"],
            entry["entry"],
            entry["text"],
            entry["op_id"],
        )
        for store in read_jsonl(
            get_latest_version_dir(f"{output_dir}/{backend}") / "snapshot.jsonl"
        )
        for tier in store["tiers"]
        for entry in tier["entries"]
    ]


def test_key_value_replay(spark, data, stores, out):
    assert_rows_equal(
        memory.replay_kv_memory(spark, data.path, out),
        [(*row[:2], row[3]) for row in stores.outcomes["kv"]],
    )
    assert_rows_equal(
        read_saved_contents(out, "kv"),
        [row for row in stores.contents if row[2] == "kv"],
    )


@pytest.mark.parametrize(
    "task_rows", [100_000, 12], ids=["small stores", "huge stores"]
)
def test_vector_replay_resumes_from_snapshot(
    spark, data, make_data, stores, out, limit_task_rows, task_rows
):
    limit_task_rows(task_rows)
    ops = sorted(data["memory_ops"], key=lambda op: (op["ts"], op["op_id"]))
    first_run_rows = collect_dicts(
        memory.replay_vector_memory(
            spark, make_data(memory_ops=ops[: len(ops) // 2]).path, out
        )
    )
    assert_rows_equal(
        first_run_rows
        + collect_dicts(memory.replay_vector_memory(spark, data.path, out)),
        stores.outcomes["vector"],
    )
    assert_rows_equal(
        read_saved_contents(out, "vector"),
        [row for row in stores.contents if row[2] == "vector"],
    )


def test_key_search(spark, data, stores):
    assert_rows_equal(memory.memory_key_search(spark, data.path), stores.hits["kv"])


def test_vector_search(spark, data, stores):
    assert_rows_equal(
        memory.memory_vector_search(spark, data.path), stores.hits["vector"]
    )


def test_builds_prompt_for_every_model_and_memory_entry(spark, data, make_data, stores):
    contents_by_tier = group_by_key(stores.contents, lambda row: row[:4])
    registry = [*data["model_registry"], model("never stores")]
    expected = {
        (name, entry["entry_id"]): [
            row[4:6]
            for row in contents_by_tier[
                name, entry["scenario"], entry["category"][7:], "core"
            ]
        ]
        for name in (row["model"] for row in registry)
        for entry in entries(data["eval_cases"])
        if entry["dataset"] == "memory" and not entry["config"]
    }
    input_data = make_data(
        model_registry=registry,
        eval_cases=data["eval_cases"],
        memory_ops=data["memory_ops"],
    )
    actual = memory.memory_prompts(spark, input_data.path).collect()
    assert len(actual) == len(expected) and any(expected.values())
    for name, entry_id, core_memory, prompt in actual:
        assert list(json.loads(core_memory or "{}").items()) == expected[name, entry_id]
        assert prompt.endswith(core_memory or memory.EMPTY_MEMORY)
