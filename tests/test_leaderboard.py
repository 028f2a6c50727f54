"""Tests for aggregating evaluation results into scores and leaderboards."""

import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from callgauge.plans import inference, leaderboard
from callgauge.plans.leaderboard import SECTION_BOARDS
from callgauge.sources.folders import new_version_path
from tests.odd_rows import make_eval_case, model, write
from tests.plain import scoring
from tests.plain.testset import entries
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    group_by_key,
    get_latest_version_dir,
    read_csv,
    read_jsonl,
    collect_dicts,
    create_small_df,
)

ALWAYS_SHOWN = ("non_live", "live", "multi_turn", "agentic", "overall")


def group_by_model_and_category(replies):
    return group_by_key(replies, lambda reply: (reply.key[0], reply.category))


def places(values):
    return {
        name: rank
        for rank, name in enumerate(
            sorted(values, key=lambda name: (-round(values[name], 9), name)), 1
        )
    }


def get_displayed_accuracy(tree, node):
    return tree[node][0] if tree[node][2] or node in ALWAYS_SHOWN else None


@pytest.fixture(scope="module")
def replies(data):
    return scoring.matched(data)


@pytest.fixture(scope="module")
def by_model(replies):
    return group_by_key(replies, lambda reply: reply.key[0])


@pytest.fixture(scope="module")
def trees(data, by_model):
    category_sizes = Counter(entry["category"] for entry in entries(data["eval_cases"]))
    return {
        name: scoring.build_score_tree(
            {
                key[1]: scoring.score(group)
                for key, group in group_by_model_and_category(model_replies).items()
            },
            category_sizes,
        )
        for name, model_replies in by_model.items()
    }


@pytest.fixture(scope="module")
def usage(by_model):
    usage_by_model = {}
    for name, model_replies in by_model.items():
        fields = ("latency", "input_token_count", "output_token_count")
        latencies, *token_counts = (
            [value for reply in model_replies for value in reply.measured(field)]
            for field in fields
        )
        token_totals = [sum(values) if values else None for values in token_counts]
        prices = (
            model_replies[0].model["input_price"],
            model_replies[0].model["output_price"],
        )
        if None in prices:
            cost = sum(latencies) / 3600 * 23.92 / 100 if latencies else None
        else:
            cost = None if None in token_totals else np.dot(token_totals, prices) / 1e6
        latency_std = statistics.stdev(latencies) if len(latencies) > 1 else None
        usage_by_model[name] = (
            *token_totals,
            cost,
            *(
                (np.mean(latencies), latency_std, np.quantile(latencies, 0.95))
                if latencies
                else [None] * 3
            ),
        )
    return usage_by_model


@pytest.fixture(scope="module")
def format_scores(by_model):
    replies_by_model_and_config = {
        name: group_by_key(
            (r for r in model_replies if r.entry["config"]), lambda r: r.entry["config"]
        )
        for name, model_replies in by_model.items()
    }
    return {
        name: {config: scoring.score(group) for config, group in configs.items()}
        for name, configs in replies_by_model_and_config.items()
        if configs
    }


def test_scores_and_failing_entries(spark, data, replies, out):
    expected = [
        (*key, *scoring.score(group))
        for key, group in group_by_model_and_category(replies).items()
    ]
    assert_rows_equal(leaderboard.evaluate_results(spark, data.path, out), expected)
    failures = [
        (
            r.key[0],
            r.category,
            1,
            r.key[1],
            r.outcome[0],
            r.write["result"],
            r.entry["accepted"],
        )
        for r in replies
        if r.outcome[0]
    ]
    assert_rows_equal(leaderboard.show_failures(spark, out), failures)
    quarantined_rows = read_jsonl(get_latest_version_dir(out) / "set_aside.jsonl")
    assert {row["reason"] for row in quarantined_rows} == {
        "unknown_model",
        "retired_category",
        "unknown_entry",
    }


def test_rerun_from_result_store_overwrites_only_selected_scores(
    spark, make_data, tmp_path
):
    # Synthetic replies: both models make an irrelevant function call in the first run and abstain in the second.
    results_path = str(tmp_path / "results")
    scores_path = str(tmp_path / "scores")
    data = make_data(
        eval_cases=[
            make_eval_case("irrelevance", 1),
            make_eval_case("live_irrelevance", 1),
            make_eval_case("live_irrelevance", 2),
        ],
        model_registry=[model("a"), model("b")],
    )
    for minutes, reply, eval_options in (
        (0, "[f()]", {}),
        (
            1,
            "No tool fits.",
            {"models": ["a"], "categories": ["non_live"], "strict": True},
        ),
    ):
        data.add_file(
            "model_results",
            [
                write(m, e, reply, minutes)
                for m in "ab"
                for e in ("irrelevance_1", "live_irrelevance_1")
            ],
        )
        inference.store_results(spark, data.path, results_path)
        scores_df = leaderboard.evaluate_results(
            spark, data.path, scores_path, results_path, **eval_options
        )
    unchanged_keys = [
        ("a", "live_irrelevance"),
        ("b", "irrelevance"),
        ("b", "live_irrelevance"),
    ]
    assert_rows_equal(
        scores_df,
        [
            ("a", "irrelevance", 1, 1, 1.0),
            *((*key, 0, 1, 0.0) for key in unchanged_keys),
        ],
    )
    assert_rows_equal(
        leaderboard.show_failures(spark, scores_path).select("model", "category"),
        unchanged_keys,
    )
    with pytest.raises(ValueError, match="a has 1 of 2 in live_irrelevance"):
        leaderboard.evaluate_results(
            spark, data.path, scores_path, results_path, strict=True
        )


def test_merge_stored_scores(spark, data, replies, out):
    early_replies = scoring.matched(
        data,
        [
            row
            for row in data["model_results"]
            if row["written_at"] < timestamp_at(7 * 24 * 60)
        ],
    )
    runs = (
        (1, early_replies),
        (2, [reply for reply in replies if reply.category.startswith("live")]),
    )
    merged_scores = {
        key: (*key, run, *scoring.score(group))
        for run, run_replies in runs
        for key, group in group_by_model_and_category(run_replies).items()
    }
    assert_rows_equal(
        leaderboard.merge_stored_scores(spark, data.path, out), merged_scores.values()
    )
    format_rows = [
        row
        for row in read_jsonl(get_latest_version_dir(out) / "scores.jsonl")
        if row["category"] == "format_sensitivity"
    ]
    assert format_rows and all(
        row["max_delta"] is not None and row["configs"] for row in format_rows
    )


def test_error_breakdown(spark, data, replies):
    expected = [
        (
            *key,
            error,
            len(failed),
            len(failed) / len(group),
            min(reply.key[1] for reply in failed),
        )
        for key, group in group_by_model_and_category(replies).items()
        for error, failed in group_by_key(group, lambda reply: reply.outcome[0]).items()
        if error
    ]
    assert_rows_equal(leaderboard.error_breakdown(spark, data.path), expected)


def test_score_tree(spark, data, trees):
    expected = [
        (name, node, *tree[node][:2], get_displayed_accuracy(tree, node))
        for name, tree in trees.items()
        for node in tree
    ]
    assert_rows_equal(leaderboard.score_tree(spark, data.path), expected)


@pytest.mark.parametrize("task_rows", [20, 100_000])
def test_cost_and_latency(spark, data, usage, limit_task_rows, task_rows):
    limit_task_rows(task_rows)
    assert_rows_equal(
        leaderboard.model_cost_latency(spark, data.path),
        [(name, *values) for name, values in usage.items()],
    )


def test_approx_latency_quantiles_are_within_rank_error(spark, data, replies):
    latencies = {
        key: np.array([v for reply in group for v in reply.measured("latency")])
        for key, group in group_by_model_and_category(replies).items()
    }
    actual = collect_dicts(leaderboard.latency_quantiles_approx(spark, data.path))
    assert_rows_equal(
        [list(row.values())[:4] for row in actual],
        [(*key, len(v), v.mean()) for key, v in latencies.items() if len(v)],
    )
    for row in actual:
        values = latencies[row["model"], row["category"]]
        for quantile, estimate in ((0.5, row["p50"]), (0.95, row["p95"])):
            assert estimate in values
            assert (values <= estimate).mean() >= quantile - 0.005 and (
                values < estimate
            ).mean() <= quantile + 0.005


def test_overall_leaderboard(spark, data, trees, usage, format_scores, out):
    registry = {row["model"]: row for row in data["model_registry"]}
    ranks = places({n: t["overall"][0] for n, t in trees.items()})
    max_deltas = {
        name: 100 * np.ptp([score[2] for score in configs.values()])
        for name, configs in format_scores.items()
    }
    expected = [
        (
            name,
            ranks[name],
            registry[name]["display_name"],
            tree["overall"][0],
            *(tree[node][0] for node in ALWAYS_SHOWN[:4]),
            get_displayed_accuracy(tree, "all_irrelevance"),
            *usage[name][2:],
            max_deltas.get(name),
            registry[name]["org"],
            registry[name]["license"],
        )
        for name, tree in trees.items()
    ]
    assert_rows_equal(leaderboard.publish_leaderboard(spark, data.path, out), expected)

    csv_rows = read_csv(get_latest_version_dir(out) / "overall.csv")
    assert [row["Model"] for row in csv_rows] == [
        registry[name]["display_name"] for name in ranks
    ]
    assert (
        csv_rows[0]["Overall Acc"]
        == f"{100 * trees[next(iter(ranks))]['overall'][0]:.2f}%"
    )
    assert [row["Total Cost ($)"] == "N/A" for row in csv_rows] == [
        usage[name][2] is None for name in ranks
    ]
    loaded_rows = collect_dicts(
        leaderboard.show_board(spark, out, columns=["Model", "Total Cost ($)"])
    )
    assert loaded_rows == [
        {column: row[column] for column in loaded_rows[0]} for row in csv_rows
    ]

    def format_percent(value):
        return "N/A" if value is None else f"{Decimal(f'{100 * value:.7f}'):.2f}%"

    def get_summary_accuracies(tree):
        non_live_accuracy = tree["non_live"][0] if tree["non_live"][2] else None
        return (
            tree["overall"][0],
            non_live_accuracy,
            *(get_displayed_accuracy(tree, node) for node in nodes),
        )

    nodes = "live", "multi_turn", "live_relevance", "all_irrelevance"
    assert leaderboard.show_leaderboard(spark, out).collect() == [
        (
            ranks[name],
            registry[name]["display_name"],
            *map(format_percent, get_summary_accuracies(trees[name])),
        )
        for name in ranks
    ]


def test_csv_round_trip_preserves_names_and_rounds_half_to_even(spark, out):
    names = [
        'a, "b"',
        " outer ",
        "",
        "é\nü",
        "one\r\ntwo",
        "cr\ronly",
        "N/A",
        "N/A",
        "back\\slash\\",
        "#hash",
    ]
    values = [
        0.03125,
        0.03135,
        0.1 + 0.2,
        0.031250000001,
        0.0,
        1.0,
        None,
        0.5,
        0.5,
        0.5,
    ]
    input_df = create_small_df(
        spark,
        zip(values, names, range(10, 0, -1)),
        "value double, Model string, Rank int",
    )
    board_df = input_df.select(
        leaderboard._format_cell(input_df.value, "Acc", percent=True), "Model", "Rank"
    )
    with pytest.raises(FileNotFoundError):
        leaderboard.show_leaderboard(spark, out)
    board_df.write.csv(
        f"{new_version_path(spark, out)}/overall.csv", **leaderboard.CSV_OPTIONS
    )

    expected_cells = [
        "3.12%",
        "3.14%",
        "30.00%",
        "3.12%",
        "0.00%",
        "100.00%",
        "N/A",
        *["50.00%"] * 3,
    ]
    assert (
        leaderboard.show_board(spark, out, columns=["Model", "Acc"]).collect()
        == list(zip(names, expected_cells))[::-1]
    )
    with pytest.raises(ValueError, match="no column Overall Acc"):
        leaderboard.show_leaderboard(spark, out)


def test_section_leaderboards(spark, data, trees, out):
    display_names = {
        row["model"]: row["display_name"] for row in data["model_registry"]
    }
    ranks_by_board = {
        board: places({name: tree[board][0] for name, tree in trees.items()})
        for board in SECTION_BOARDS
    }
    expected = [
        (
            board,
            name,
            item,
            ranks_by_board[board][name],
            display_names[name],
            get_displayed_accuracy(tree | {"summary": tree[board]}, item),
        )
        for board, board_items in SECTION_BOARDS.items()
        for name, tree in trees.items()
        for item in board_items
    ]
    assert_rows_equal(leaderboard.section_boards(spark, data.path, out), expected)
    for board, ranks in ranks_by_board.items():
        assert [
            row["Model"]
            for row in read_csv(get_latest_version_dir(out) / f"{board}.csv")
        ] == [display_names[name] for name in ranks]


def test_format_sensitivity_leaderboard(spark, data, format_scores, trees, out):
    accuracy_pcts = {
        name: [100 * score[2] for score in configs.values()]
        for name, configs in format_scores.items()
    }
    variances = {
        name: statistics.variance(values) if len(values) > 1 else 0.0
        for name, values in accuracy_pcts.items()
    }
    ranks = places({name: np.ptp(values) for name, values in accuracy_pcts.items()})
    expected = [
        (
            name,
            config,
            *score,
            variances[name],
            variances[name] ** 0.5,
            np.ptp(accuracy_pcts[name]),
            ranks[name],
        )
        for name, configs in format_scores.items()
        for config, score in configs.items()
    ]
    assert_rows_equal(
        leaderboard.format_sensitivity_board(spark, data.path, out), expected
    )
    csv_rows = read_csv(get_latest_version_dir(out) / "format_sensitivity.csv")
    is_untested = [row["Format Sensitivity Max Delta"] == "N/A" for row in csv_rows]
    assert is_untested == [False] * len(ranks) + [True] * (len(trees) - len(ranks))
    assert len(csv_rows[0]) == 4 + 26


def test_leaderboards_from_stored_scores_match_those_from_raw_replies(
    spark, data, make_data, tmp_path
):
    scores_path, stored_path, raw_path = (
        str(tmp_path / name) for name in ("scores", "stored", "raw")
    )
    leaderboard.evaluate_results(spark, data.path, scores_path)
    leaderboard.evaluate_results(spark, data.path, scores_path, categories=["parallel"])
    data_without_replies = make_data(
        eval_cases=data["eval_cases"], model_registry=data["model_registry"]
    )
    actual = collect_dicts(
        leaderboard.publish_stored_boards(
            spark, data_without_replies.path, scores_path, stored_path
        )
    )

    display_names = {
        row["model"]: row["display_name"] for row in data["model_registry"]
    }
    expected = {
        tuple(row.values())
        for row in collect_dicts(leaderboard.section_boards(spark, data.path, raw_path))
    }
    for row in collect_dicts(
        leaderboard.publish_leaderboard(spark, data.path, raw_path)
    ):
        items = [*ALWAYS_SHOWN, "overall", "irrelevance", "format_max_delta"]
        expected |= {
            ("overall", row["model"], item, row["rank"], row["display_name"], row[item])
            for item in items
        }
    for row in collect_dicts(
        leaderboard.format_sensitivity_board(spark, data.path, raw_path)
    ):
        for item, name in (
            ("max_delta", "max_delta"),
            ("std", "std"),
            (row["config"], "accuracy"),
        ):
            expected.add(
                (
                    "format_sensitivity",
                    row["model"],
                    item,
                    row["rank"],
                    display_names[row["model"]],
                    row[name],
                )
            )
    assert_rows_equal(actual, expected)
    boards = [
        {path.name: read_csv(path) for path in (tmp_path / name).glob("v*/*.csv")}
        for name in ("stored", "raw")
    ]
    assert len(boards[0]) == 6 and boards[0] == boards[1]
