"""Sequential reference implementation of Elo, and optimality checks for a Bradley-Terry fit."""

import math
from collections import Counter, defaultdict

from tests.plain.testset import get_path
from tests.support import group_by_key, deduplicate_rows

POINTS_BY_RATING = {"A is better": 1, "B is better": 0, "Tie": 0.5, "Both are bad": 0.5}


def get_valid_battles(battles):
    """Return (agent A, agent B, A's points, date) for each valid battle, deduplicated and in chronological order."""
    return [
        (
            row["agent_a"],
            row["agent_b"],
            POINTS_BY_RATING[row["rating"]],
            row["ts"].date(),
        )
        for row in sorted(
            deduplicate_rows(battles, "battle_id"),
            key=lambda row: (row["ts"], row["battle_id"]),
        )
        if row["rating"] in POINTS_BY_RATING
        and None
        not in (get_path(row, "agent_a", "name"), get_path(row, "agent_b", "name"))
    ]


def group_games_by_category(battles):
    """Group (a, b, points) games by each category the two agents share, excluding self-play."""
    games = [
        (category, (a["name"], b["name"], points))
        for a, b, points, _ in get_valid_battles(battles)
        for category in set(a["categories"] or []) & set(b["categories"] or []) - {None}
        if a["name"] != b["name"]
    ]
    return {
        category: [game for _, game in group]
        for category, group in group_by_key(games, lambda pair: pair[0]).items()
    }


def score_residual(points, rating_diff):
    """Return the actual points minus the expected points for a rating difference."""
    return points - 1 / (1 + 10 ** (-rating_diff / 400))


def compute_elo(games):
    """Return the final Elo ratings after applying the games in order."""
    ratings = defaultdict(lambda: 1000.0)
    for a, b, points in games:
        delta = 4 * score_residual(points, ratings[a] - ratings[b])
        ratings[a] += delta
        ratings[b] -= delta
    return ratings


def max_gradient(ratings, games, weight, l2_penalty):
    """Return the largest absolute loss gradient (zero at the optimum) for (team_a, team_b, points) games."""
    gradient = Counter(
        {
            player: l2_penalty * (rating - 1000) / 400
            for player, rating in ratings.items()
        }
    )
    for team_a, team_b, points in games:
        game_gradient = (
            weight
            * math.log(10)
            * score_residual(
                points, sum(map(ratings.get, team_a)) - sum(map(ratings.get, team_b))
            )
        )
        gradient.subtract(dict.fromkeys(team_a, game_gradient))
        gradient.update(dict.fromkeys(team_b, game_gradient))
    return max(map(abs, gradient.values()))


def strongly_connected_components(games):
    """Map each player to the smallest name in its strongly connected component of the win/tie graph."""
    reachability = {player: {player} for game in games for player in game[:2]}
    for a, b, points in games:
        reachability[a] |= {b} if points > 0 else set()
        reachability[b] |= {a} if points < 1 else set()
    for intermediate in reachability:
        for reachable in reachability.values():
            reachable |= (
                reachability[intermediate] if intermediate in reachable else set()
            )
    return {
        player: min(other for other in reachable if player in reachability[other])
        for player, reachable in reachability.items()
    }
