"""Tests for ratings from pairwise votes, covering both the single-task and distributed code paths."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import mean

import pytest

from callgauge.operators import minimise
from callgauge.plans import ratings
from tests.odd_rows import make_battle
from tests.plain import ratings as plain
from tests.plain.testset import get_path
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    deduplicate_rows,
    read_csv,
    read_jsonl,
    read_lines,
    collect_dicts,
    create_small_df,
)

FIELD_BY_KIND = {"model": "models", "tool": "tools", "framework": "frameworks"}
OUTCOMES_SCHEMA = (
    "pool string, winners array<string>, losers array<string>, weight bigint"
)


@pytest.fixture(params=[100_000, 100], ids=["small pools", "huge pools"])
def any_size(request, limit_task_rows):
    limit_task_rows(request.param)


def get_component(agent, kind):
    return (agent[FIELD_BY_KIND[kind]] or [None])[0]


def test_online_elo(spark, data, out, any_size):
    games = [
        (a["name"], b["name"], score)
        for a, b, score, _ in plain.get_valid_battles(data["battles"])
    ]
    forward_elo = plain.compute_elo(games)
    backward_elo = plain.compute_elo(games[::-1])
    ranked_agents = sorted(
        forward_elo, key=lambda agent: (-round(forward_elo[agent], 6), agent)
    )
    expected = [
        (agent, forward_elo[agent], backward_elo[agent], rank)
        for rank, agent in enumerate(ranked_agents, 1)
    ]
    assert_rows_equal(
        ratings.online_elo(spark, data.path, out), expected, tolerance=1e-11
    )
    assert len(read_jsonl(get_latest_version_dir(out) / "quarantine.jsonl")) == len(
        deduplicate_rows(data["battles"], "battle_id")
    ) - len(games)


def test_long_elo_histories_converge_in_far_fewer_passes_than_segments(
    spark, limit_task_rows, monkeypatch
):
    rng, passes = random.Random(1), []
    games = [
        (
            *rng.choices("abcdefghijkl", [40, *[10] * 10, 1], k=2),
            rng.choice([0, 0.5, 1, 1]),
        )
        for _ in range(80_000)
    ]
    games_df = create_small_df(
        spark,
        (("all", n // 3, n, *game) for n, game in enumerate(games)),
        "pool string, time bigint, battle_id bigint, a string, b string, score double",
    )
    original_play_segments = ratings._play_segments
    monkeypatch.setattr(
        ratings,
        "_play_segments",
        lambda *args: passes.append(1) or original_play_segments(*args),
    )
    limit_task_rows(2_000)
    assert_rows_equal(
        ratings.sequential_elo(games_df).select("player", "rating"),
        plain.compute_elo(games).items(),
        tolerance=1e-11,
    )
    assert len(passes) <= 10


def test_daily_elo(spark, data, any_size):
    current_ratings = defaultdict(lambda: 1000.0)
    expected = []
    for day, games in group_by_key(
        plain.get_valid_battles(data["battles"]), lambda game: game[3]
    ).items():
        residuals = defaultdict(list)
        for a, b, score in (
            (a["name"], b["name"], score)
            for a, b, score, _ in games
            if a["name"] != b["name"]
        ):
            residuals[a].append(
                plain.score_residual(score, current_ratings[a] - current_ratings[b])
            )
            residuals[b].append(-residuals[a][-1])
        for agent, agent_residuals in residuals.items():
            current_ratings[agent] += (
                4 * min(len(agent_residuals), 100) * mean(agent_residuals)
            )
            expected.append((day, agent, len(agent_residuals), current_ratings[agent]))
    assert_rows_equal(ratings.batched_elo(spark, data.path), expected)


def test_daily_elo_uses_utc_dates_regardless_of_session_time_zone(spark, make_data):
    data = make_data(battles=[make_battle("a", "b", minutes=23 * 60 + 59)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert {
            str(row.day) for row in ratings.batched_elo(spark, data.path).collect()
        } == {"2025-03-01"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_published_ratings_minimise_regularised_loss(spark, data, out, any_size):
    rows_by_category = group_by_key(
        collect_dicts(ratings.publish_agent_ratings(spark, data.path, out)),
        lambda row: row["category"],
    )
    games = plain.group_games_by_category(data["battles"])
    lines = read_lines(get_latest_version_dir(out) / "ratings.txt")
    assert rows_by_category.keys() == games.keys()
    for category, rows in rows_by_category.items():
        rows.sort(key=lambda row: (-row["rating"], row["agent"]))
        rating_by_agent = {row["agent"]: row["rating"] for row in rows}
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert mean(rating_by_agent.values()) == pytest.approx(1000)
        assert (
            plain.max_gradient(
                rating_by_agent,
                [([a], [b], score) for a, b, score in games[category]],
                2.8,
                1,
            )
            < 1e-4
        )
        start = lines.index(f"ELO Ratings for {category} category:")
        assert [
            float(line.rpartition(": ")[2])
            for line in lines[start + 1 : lines.index("", start)]
        ] == list(rating_by_agent.values())


def test_ratings_are_independent_of_task_row_limit(spark, limit_task_rows):
    rng = random.Random(5)
    rows = [
        (pool, [a], [b], rng.randint(1, 50))
        for pool in "xy"
        for a, b in permutations("abcde", 2)
    ]
    outcomes_df = create_small_df(spark, rows, OUTCOMES_SCHEMA)
    single_task_ratings = collect_dicts(ratings._fit_ratings(outcomes_df, penalty=0.0))
    limit_task_rows(3)
    assert_rows_equal(
        ratings._fit_ratings(outcomes_df, penalty=0.0),
        single_task_ratings,
        tolerance=2e-10,
    )


def test_large_pool_fit_does_not_collect_players_to_driver(
    spark, limit_task_rows, monkeypatch
):
    rng = random.Random(6)
    pairs = {(a, b) for a in range(600) for b in rng.sample(range(600), 12) if a != b}
    outcomes_df = create_small_df(
        spark,
        [("x", [str(a)], [str(b)], rng.randint(1, 3)) for a, b in sorted(pairs)],
        OUTCOMES_SCHEMA,
    )
    single_task_ratings = collect_dicts(ratings._fit_ratings(outcomes_df, penalty=20.0))

    # A gradient history this short also forces the optimiser to restart during the fit.
    monkeypatch.setattr(minimise, "_MOST_GRADIENTS", 9)
    limit_task_rows(100)
    collected_results = []

    def spy_on(action):
        return lambda df: collected_results.append(action(df)) or collected_results[-1]

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas"):
            patch.setattr(
                type(outcomes_df), name, spy_on(getattr(type(outcomes_df), name))
            )
        distributed_ratings_df = ratings._fit_ratings(outcomes_df, penalty=20.0)
    assert max(map(len, collected_results)) == 9
    assert_rows_equal(distributed_ratings_df, single_task_ratings, tolerance=2e-10)


def test_fit_raises_on_non_convergence(spark, any_size, monkeypatch):
    monkeypatch.setattr(ratings, "_MAX_NEWTON_STEPS", 4)
    monkeypatch.setattr(ratings, "_MAX_PASSES", 4)
    undefeated_df = create_small_df(
        spark, [("x", ["a"], [str(loser)], 1) for loser in range(101)], OUTCOMES_SCHEMA
    )
    with pytest.raises(Exception, match="do not converge"):
        ratings._fit_ratings(undefeated_df, penalty=0.0).collect()


def test_connectivity_of_large_pools(spark, data, limit_task_rows):
    limit_task_rows(1)
    assert_rows_equal(
        ratings.rating_connectivity(spark, data.path),
        data.stated("rating_connectivity"),
    )


def test_component_ratings_minimise_loss_within_each_group(spark, data, out, any_size):
    actual = collect_dicts(
        ratings.component_ratings(spark, data.path, out, shown_tools=["t1"])
    )
    for kind in FIELD_BY_KIND:
        games = [
            (get_component(a, kind), get_component(b, kind), score)
            for a, b, score, _ in plain.get_valid_battles(data["battles"])
        ]
        games = [game for game in games if None not in game and game[0] != game[1]]
        group_ids, battle_counts = plain.strongly_connected_components(games), Counter(
            player for game in games for player in game[:2]
        )
        rows, group_sizes = [row for row in actual if row["kind"] == kind], Counter(
            group_ids.values()
        )
        assert_rows_equal(
            [
                (
                    row["component"],
                    row["group_id"],
                    row["battles"],
                    row["rating"] is None,
                )
                for row in rows
            ],
            [
                (
                    name,
                    group_ids[name],
                    battle_counts[name],
                    group_sizes[group_ids[name]] == 1,
                )
                for name in group_ids
            ],
        )
        rating_by_component = {
            row["component"]: row["rating"] for row in rows if row["rating"] is not None
        }
        assert mean(rating_by_component.values()) == pytest.approx(1000)
        assert (
            plain.max_gradient(
                rating_by_component,
                [
                    ([a], [b], score)
                    for a, b, score in games
                    if group_ids[a] == group_ids[b]
                ],
                2,
                0,
            )
            < 1e-3
        )
    version_dir = get_latest_version_dir(out)
    assert {"m:1", "m:2"} <= {
        row["component"] for row in read_jsonl(version_dir / "diverging.jsonl")
    }
    assert [
        row["rank"] for row in read_csv(version_dir / "ratings.csv" / "kind=model")
    ][:3] == ["1", "2", "3"]
    assert not read_csv(version_dir / "ratings.csv" / "kind=tool")


def test_joint_ratings_minimise_regularised_loss(spark, data, any_size):
    rating_by_component = {
        (row["kind"], row["component"]): row["rating"]
        for row in collect_dicts(ratings.joint_component_ratings(spark, data.path))
    }
    games, seen_components = [], set()
    for a, b, score, _ in plain.get_valid_battles(data["battles"]):
        shared_categories = set(a["tool_categories"] or []) & set(
            b["tool_categories"] or []
        ) - {None}
        kinds = [
            kind
            for kind in FIELD_BY_KIND
            if None not in (get_component(a, kind), get_component(b, kind))
            and (kind != "tool" or shared_categories)
        ]
        games.append(
            (
                *(
                    [(kind, get_component(agent, kind)) for kind in kinds]
                    for agent in (a, b)
                ),
                int(score),
            )
        )
        seen_components |= {
            (kind, get_component(agent, kind))
            for kind in FIELD_BY_KIND
            for agent in (a, b)
            if get_component(agent, kind) is not None
        }
    assert rating_by_component.keys() == seen_components
    assert rating_by_component["tool", "t1"] == 1000
    assert plain.max_gradient(rating_by_component, games, 2, 1) < 1e-3


def test_agent_board_uses_published_rating_with_skill_fallback(spark, data, out):
    published_ratings = {
        (row["category"], row["agent"]): row["rating"]
        for row in collect_dicts(ratings.publish_agent_ratings(spark, data.path, out))
    }
    battles = sorted(data["battles"], key=lambda row: (row["ts"], row["battle_id"]))
    latest_by_agent = {
        get_path(row, side, "name"): row[side]
        for row in battles
        for side in ("agent_b", "agent_a")
    }
    board_rows = [
        (
            category,
            agent,
            published_ratings.get((category, agent), latest_by_agent[agent]["skill"]),
            (category, agent) in published_ratings,
            not latest_by_agent[agent]["modification_needed"],
        )
        for agent in {agent for _, agent in published_ratings}
        for category in set(latest_by_agent[agent]["categories"] or []) - {None}
    ]
    expected = []
    for rows in group_by_key(sorted(board_rows), lambda row: row[0]).values():
        sorted_by_score = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0)))
        expected += [
            (*row, rows.index(row) + 1, sorted_by_score.index(row) + 1) for row in rows
        ]
    assert_rows_equal(ratings.agent_board(spark, data.path, out), expected)
