"""Tests for report jobs on small synthetic datasets with hand-computed expected results."""

import pytest

from callgauge.plans import arena, finetune, inference, ratings, tasks
from tests.odd_rows import agent, make_battle, write
from tests.support import assert_rows_equal, timestamp_at


@pytest.fixture
def votes(make_data):
    rows = [
        make_battle(
            "a",
            "b",
            "A is better",
            0,
            user_id=1,
            user_name="Old",
            saved=True,
            prompt="My Budget",
            likes=2,
        ),
        make_battle(
            "b",
            "a",
            "Tie",
            1,
            user_id=1,
            user_name="New",
            user_role="Researcher",
            prompt="budget",
            likes=9,
        ),
        make_battle(
            "a",
            "c",
            "B is better",
            2,
            user_id=2,
            user_name="Two",
            saved=True,
            prompt="Hi",
            likes=5,
            dislikes=1,
        ),
        make_battle(
            "a",
            agent("c", ["Elsewhere"]),
            None,
            3,
            saved=True,
            prompt="budgets",
            dislikes=4,
        ),
    ]
    return make_data(
        battles=[row | {"battle_id": battle_id} for battle_id, row in enumerate(rows)]
        * 2
    ).path


def test_battle_counts(spark, votes):
    outcomes = [("outcome", vote, 1) for vote in ("A is better", "B is better", "Tie")]
    assert_rows_equal(
        arena.battle_counts(spark, votes),
        [*outcomes, ("agent", "a", 4), ("agent", "b", 2), ("agent", "c", 2)],
    )


def test_pair_win_table(spark, votes):
    expected = [
        ("a", "b", 1, 1, 3),
        ("b", "a", 0, 1, 1),
        ("a", "c", 0, 0, 0),
        ("c", "a", 1, 0, 2),
    ]
    assert_rows_equal(
        ratings.pair_win_table(spark, votes), [("Odd", *row) for row in expected]
    )


def test_search_prompts(spark, votes):
    expected = [
        ("text", 0, "My Budget", 2, 0, 1, 2),
        ("text", 3, "budgets", 0, 4, 2, 1),
        ("agent", 0, "My Budget", 2, 0, 2, 3),
        ("agent", 2, "Hi", 5, 1, 1, 2),
        ("agent", 3, "budgets", 0, 4, 3, 1),
    ]
    assert_rows_equal(arena.search_prompts(spark, votes), expected)


def test_rank_users(spark, votes):
    assert_rows_equal(
        arena.rank_users(spark, votes),
        [(1, "New", 1, 2, 2, 2, True), (2, "Two", 1, 5, 1, 1, False)],
    )


def test_run_health(spark, make_data):
    runs = [
        (0, "a", False),
        (30, "a", None),
        (31, "a", True),
        (45, None, False),
        (50, None, True),
        (60, "a", True),
    ]
    rows = [
        {
            "run_id": minute,
            "ts": timestamp_at(minute),
            "agent": name,
            "is_success": success,
        }
        for minute, name, success in runs
    ]
    result_df = arena.run_health(spark, make_data(agent_runs=rows + rows[:1]).path)
    assert_rows_equal(
        result_df, [("a", 4, 2, 1, 2, 0, 75.0), ("Unknown Agent", 2, 1, 2, 2, 1, 75.0)]
    )


def test_list_results(spark, make_data):
    entry_ids = ["parallel_1", "parallel_1", "parallel_2", "live_simple_3-0-0"]
    rows = [
        write("m", entry_id, "", minutes) for minutes, entry_id in enumerate(entry_ids)
    ] + [write("n", "x_1", "", 9)]
    result_df = inference.list_results(spark, make_data(model_results=rows).path)
    assert_rows_equal(
        result_df,
        [
            ("m", 3, 2, timestamp_at(0), timestamp_at(3)),
            ("n", 1, 1, timestamp_at(9), timestamp_at(9)),
        ],
    )


def test_token_usage(spark, make_data):
    finished = {
        "calls": 2,
        "prompt_tokens": 100,
        "completion_tokens": 20,
        "started_at": timestamp_at(0),
        "ended_at": timestamp_at(1),
    }
    unfinished = {"prompt_tokens": 60, "started_at": timestamp_at(5)}
    docs = [
        {"doctype": "txt", "replies": [finished, None, finished]},
        {"doctype": "api", "replies": [unfinished]},
    ]
    expected = [
        (
            "doctype",
            "txt",
            2,
            4,
            200,
            40,
            240,
            timestamp_at(0),
            timestamp_at(1),
            120.0,
            2.0,
        ),
        ("doctype", "api", 1, 0, 60, 0, 60, timestamp_at(5), None, 0.0, 0.0),
        ("all", "", 3, 4, 260, 40, 300, timestamp_at(0), timestamp_at(1), 120.0, 2.5),
    ]
    assert_rows_equal(
        finetune.token_usage(
            spark, make_data(source_docs=[*docs, {"doctype": "json"}]).path
        ),
        expected,
    )


def test_task_crosstabs(spark, make_data):
    common_fields = {
        "task_complexity": "low",
        "query_aspects": "a|b",
        "tool_aspects": "none",
        "is_live_benchmark": 1,
    }
    rows = [
        common_fields
        | {
            "task_uid": str(i),
            "task_domain": domain,
            "aspect_coverage_ratio": ratio,
            "can_answer": label,
        }
        for i, (domain, ratio, label) in enumerate(
            [("x", 0.0, 0), ("y", 0.5, 1), ("y", 0.5, 0), ("y", 7.0, 1)]
        )
    ]
    expected = [
        *(
            (dimension, str(value), 4, 2, 2, 0.5, 1)
            for dimension, value in common_fields.items()
        ),
        ("task_domain", "y", 3, 1, 2, 2 / 3, 1),
        ("task_domain", "x", 1, 1, 0, 0.0, 2),
        ("coverage_bin", "(0, 0.5]", 2, 1, 1, 0.5, 1),
        ("coverage_bin", "0", 1, 1, 0, 0.0, 2),
    ]
    assert_rows_equal(
        tasks.task_crosstabs(spark, make_data(agent_tasks=rows).path), expected
    )
