"""Tests for computing ratings from exported vote files, using synthetic votes."""

import json
import random

import pytest

from callgauge.plans.ratings import online_elo
from callgauge.sources.votes import import_votes
from tests.plain import ratings as plain
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    read_csv,
    read_jsonl,
    read_lines,
    collect_dicts,
)


def positions_by_name(votes):
    name_positions = [
        (name, position) for position, (a, b, _) in votes for name in {a, b}
    ]
    return {
        name: (len(rows), rows[0][1], rows[-1][1])
        for name, rows in group_by_key(name_positions, lambda row: row[0]).items()
    }


def test_import_votes_builds_all_leaderboards_from_vote_files_only(
    spark, tmp_path, out
):
    rng = random.Random(8)
    names = ["a: one", "b", "é", "d"]
    rating_labels = [*plain.POINTS_BY_RATING] * 5 + ["Skip"]
    votes = [
        (rng.choice(names), rng.choice([*names * 4, None]), rng.choice(rating_labels))
        for _ in range(300)
    ]
    votes.append(("unbeaten", "b", "A is better"))

    def make_agent(name):
        return name and {
            "Agent name": name,
            "Category": ["Search", *["Code"] * (name != "d")],
            "Models": None,
        }

    agent_votes = [
        {
            "Agent_A": make_agent(a),
            "Agent_B": make_agent(b),
            "Rating": rating,
            "Prompt": '"}, {',
        }
        for a, b, rating in votes
    ]
    tool_votes = [
        {"leftSubcomponent": a, "rightSubcomponent": b, "rating": rating}
        for a, b, rating in votes
    ]
    (tmp_path / "agents.json").write_text(json.dumps(agent_votes, indent=1))
    (tmp_path / "tools.json").write_text(json.dumps(tool_votes))
    actual = collect_dicts(
        import_votes(
            spark,
            f"{tmp_path}/agents.json",
            tool_votes=f"{tmp_path}/tools.json",
            out_dir=out,
        )
    )

    valid_games = [
        (i, (a, b, plain.POINTS_BY_RATING[rating]))
        for i, (a, b, rating) in enumerate(votes)
        if b and rating != "Skip"
    ]
    non_self_games = [(i, game) for i, game in valid_games if game[0] != game[1]]
    expected_votes_by_pool = {
        ("elo", "all"): valid_games,
        ("category", "Search"): non_self_games,
        ("category", "Code"): [
            (i, game) for i, game in non_self_games if "d" not in game
        ],
        ("tool", "a: one"): list(enumerate(votes)),
        ("tool", "unbeaten"): list(enumerate(votes)),
    }
    rows_by_pool = group_by_key(actual, lambda row: (row["board"], row["pool"]))
    assert {key: len(rows) for key, rows in rows_by_pool.items()} == dict(
        zip(expected_votes_by_pool, [5, 5, 4, 4, 1])
    )
    for row in actual:
        positions = positions_by_name(expected_votes_by_pool[row["board"], row["pool"]])
        assert (row["votes"], row["first_vote"], row["last_vote"]) == positions[
            row["name"]
        ]

    ratings_by_pool = {
        key: {row["name"]: row["rating"] for row in rows}
        for key, rows in rows_by_pool.items()
    }
    matchups = [([a], [b], points) for _, (a, b, points) in non_self_games]
    assert ratings_by_pool["elo", "all"] == pytest.approx(
        plain.compute_elo([game for _, game in valid_games]), rel=1e-12
    )
    assert (
        plain.max_gradient(ratings_by_pool["category", "Search"], matchups, 2.8, 1)
        < 1e-4
    )
    assert (
        plain.max_gradient(ratings_by_pool["tool", "a: one"], matchups[:-1], 2, 0)
        < 1e-4
    )
    assert ratings_by_pool["tool", "unbeaten"] == {"unbeaten": None}

    version_dir = get_latest_version_dir(out)
    rejected_positions = sorted({*range(len(votes))} - dict(valid_games).keys())
    quarantined = [
        (row["file"].rpartition("/")[2], row["position"])
        for row in read_jsonl(version_dir / "quarantine.jsonl")
    ]
    assert sorted(quarantined) == [
        (file, position)
        for file in ("agents.json", "tools.json")
        for position in rejected_positions
    ]
    assert "ELO Ratings for Code category:" in read_lines(
        get_latest_version_dir(version_dir / "categories") / "ratings.txt"
    )
    ranked_names = sorted(
        ratings_by_pool["elo", "all"],
        key=ratings_by_pool["elo", "all"].get,
        reverse=True,
    )
    assert [
        row["name"] for row in read_csv(version_dir / "boards.csv" / "board=elo")
    ] == ranked_names
    assert_rows_equal(
        online_elo(spark, str(version_dir)).select("agent", "rating"),
        ratings_by_pool["elo", "all"].items(),
    )
