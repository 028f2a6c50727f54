"""Jobs that rate agents and their components (models, tools and frameworks) from pairwise votes.

Each vote is converted to a *game* between players `a` and `b`, where a's `score` is 1, 0.5 or 0. Players are
rated within a `pool`, such as a category. Two rating systems are supported. Elo processes games sequentially.
Bradley-Terry is order-independent and fits strengths to pairwise win counts, so its cost scales with the
number of players rather than the number of votes.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.functions.json_values import NUMBER_PATTERN
from callgauge.operators.minimise import minimise
from callgauge.operators.ranking import (
    DEFAULT_TASK_ROWS,
    TASK_ROWS_SETTING,
    groups_fit_in_task,
    with_ranks,
    with_running_total,
)
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import BATTLES, JSON_TIMESTAMP_FORMAT

# Side A's score for each possible vote.
VOTE_SCORES = {"A is better": 1.0, "B is better": 0.0, "Tie": 0.5, "Both are bad": 0.5}

# Maps each component kind to the agent's array field whose first element is the component name.
COMPONENT_LISTS = {"model": "models", "tool": "tools", "framework": "frameworks"}

# Players start at 1000; a lead of 400 means odds of 10 to 1; one game changes an Elo rating by at most 4.
INITIAL_RATING = 1000.0
ELO_SCALE = 400.0
ELO_BASE = 10.0
K_FACTOR = 4.0

# Caps the daily rating change at the equivalent of this many games.
DAILY_GAME_LIMIT = 100

# L2 regularisation coefficients, which shrink fitted strengths towards 0.
AGENT_PENALTY = 1 / 1.4
JOINT_PENALTY = 1 / 2

# Header line of each category section in the ratings file.
RATING_HEADER = "ELO Ratings for %s category:"

_ELO_TOLERANCE = 1e-9
_FIT_TOLERANCE = 1e-8
_DISTRIBUTED_FIT_TOLERANCE = 2e-11
_MAX_NEWTON_STEPS = 200
_MAX_PASSES = 5000
_NON_CONVERGENCE_MESSAGE = (
    "the ratings do not converge; without a penalty, all players must reach each other"
)


def with_score(
    battles: DataFrame, a: str = "agent_a.name", b: str = "agent_b.name"
) -> DataFrame:
    """Add the players `a` and `b`, the vote's `score`, and a rejection `reason` for battles that cannot be rated."""
    score_map = F.create_map(*map(F.lit, chain(*VOTE_SCORES.items())))
    reason = F.when(F.col("a").isNull() | F.col("b").isNull(), "missing_agent").when(
        F.col("score").isNull(), "unknown_rating"
    )
    scored = battles.withColumns(
        {"a": F.col(a), "b": F.col(b), "score": score_map[F.col("rating")]}
    )
    return scored.withColumn("reason", reason)


def build_category_games(battles: DataFrame) -> DataFrame:
    """Return deduplicated games between different agents, with one row per shared category (`pool`)."""
    shared_categories = F.array_compact(
        F.array_intersect("agent_a.categories", "agent_b.categories")
    )
    return (
        with_score(battles)
        .where(F.col("reason").isNull() & (F.col("a") != F.col("b")))
        .select(
            shared_categories.alias("shared"),
            F.unix_micros("ts").alias("time"),
            "battle_id",
            "a",
            "b",
            "score",
        )
        .distinct()
        .select(
            F.explode("shared").alias("pool"), "time", "battle_id", "a", "b", "score"
        )
    )


def _build_win_table(games: DataFrame) -> DataFrame:
    """Aggregate `games`, `wins`, `ties` and `weight` (2 per win, 1 per tie) by pool, player and opponent."""
    both_sides = F.stack(F.lit(2), "a", "b", "score", "b", "a", 1 - F.col("score"))
    return (
        games.select("pool", both_sides.alias("player", "opponent", "points"))
        .groupBy("pool", "player", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("points") == 1).alias("wins"),
            F.count_if(F.col("points") == 0.5).alias("ties"),
        )
        .withColumn("weight", 2 * F.col("wins") + F.col("ties"))
    )


def pair_win_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-category head-to-head wins, ties and weights used to fit agent ratings."""
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")
    return _build_win_table(build_category_games(battles)).select(
        F.col("pool").alias("category"),
        F.col("player").alias("agent"),
        "opponent",
        "wins",
        "ties",
        "weight",
    )


# Elo


def _play_segments(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Run sequential Elo within each (pool, segment), starting from the initial ratings in `openings`.

    `retention` estimates the sensitivity of a player's final rating in the segment to its initial rating.
    """

    def rate_segment(
        key: tuple, games_pdf: pd.DataFrame, initial_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        initial_ratings = dict(zip(initial_pdf["player"], initial_pdf["rating"]))
        ratings = defaultdict(lambda: INITIAL_RATING, initial_ratings)
        retention = defaultdict(lambda: 1.0)
        games_pdf = games_pdf.sort_values(["time", "battle_id"])
        for a, b, score in zip(games_pdf["a"], games_pdf["b"], games_pdf["score"]):
            if a != b:
                expected = 1 / (1 + ELO_BASE ** ((ratings[b] - ratings[a]) / ELO_SCALE))
                decay_factor = 1 - K_FACTOR * math.log(
                    ELO_BASE
                ) / ELO_SCALE * expected * (1 - expected)
                ratings[a] += K_FACTOR * (score - expected)
                ratings[b] -= K_FACTOR * (score - expected)
                retention[a] *= decay_factor
                retention[b] *= decay_factor
        return pd.DataFrame(
            (
                *key,
                player,
                initial_ratings.get(player, INITIAL_RATING),
                ratings[player],
                retention[player],
                battles,
            )
            for player, battles in Counter(
                chain(games_pdf["a"], games_pdf["b"])
            ).items()
        )

    schema = """pool string, segment bigint, player string, opening double, rating double, retention double,
        battles bigint"""
    return (
        games.groupBy("pool", "segment")
        .cogroup(openings.groupBy("pool", "segment"))
        .applyInPandas(rate_segment, schema)
    )


def _refine_initial_ratings(segment_results: DataFrame) -> DataFrame:
    """Return corrected initial ratings for each segment, with the absolute correction in `shift`.

    The correction has two stages. First, each player's initial rating error is propagated through that player's
    segments, scaled by `retention`. Second, because Elo is zero-sum, the error that a segment's players do not
    retain is accumulated into a pool-wide offset for later segments. Segment -1 holds the starting ratings.
    """

    def propagate_shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_key, prev_rating = None, INITIAL_RATING
        for batch in batches:
            shifts, has_played = [], []
            for row in batch.itertuples():
                has_played.append((row.pool, row.player) == prev_key)
                shifts.append(
                    0.0
                    if row.segment < 0
                    else (prev_rating if has_played[-1] else INITIAL_RATING)
                    - row.opening
                )
                prev_key = (row.pool, row.player)
                prev_rating = row.rating + row.retention * shifts[-1]
            yield batch.assign(shift=shifts, has_played=has_played)

    player_shifts = (
        segment_results.fillna(1.0, "retention")
        .repartition("pool", "player")
        .sortWithinPartitions("pool", "player", "segment")
        .mapInPandas(
            propagate_shifts,
            f"{segment_results.schema.toDDL()}, shift double, has_played boolean",
        )
        .where(F.col("segment") >= 0)
        .checkpoint()
    )
    preceding_window = (
        Window.partitionBy("pool")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pool_offsets = (
        player_shifts.groupBy("pool", "segment")
        .agg(F.avg((1 - F.col("retention")) * F.col("shift")).alias("released"))
        .select(
            "pool", "segment", F.sum("released").over(preceding_window).alias("lift")
        )
    )
    shift = F.col("shift") + F.coalesce(
        F.when(F.col("has_played"), F.col("lift")), F.lit(0.0)
    )
    return player_shifts.join(pool_offsets, ["pool", "segment"]).select(
        "pool",
        "segment",
        "player",
        (F.col("opening") + shift).alias("rating"),
        F.abs(shift).alias("shift"),
    )


def sequential_elo(games: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Return each player's final Elo `rating` and `battles` per pool, ordering games by `time` and `battle_id`.

    `start` holds previous results to resume from. A pool too large for a single task is split into segments,
    which are processed in parallel from estimated initial ratings. The estimates are refined iteratively until
    each segment's initial ratings match the preceding final ratings. At least one more segment converges per
    iteration, and because the effect of initial ratings decays, a few iterations are usually enough.
    """
    spark = games.sparkSession
    ensure_checkpoint_dir(spark)
    games = games.select("pool", "time", "battle_id", "a", "b", "score").checkpoint()
    if start is None:
        start = spark.createDataFrame(
            [], "pool string, player string, rating double, battles bigint"
        ).limit(0)
    start = start.select(
        "pool", F.lit(-1).cast("bigint").alias("segment"), "player", "rating", "battles"
    )
    openings = start.withColumn("segment", F.lit(0).cast("bigint"))

    if groups_fit_in_task(games, ["pool"]):
        segment_results = _play_segments(
            games.withColumn("segment", F.lit(0).cast("bigint")), openings
        )
    else:
        segment_size = int(spark.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
        numbered_games = with_ranks(games, ["pool"], game_no=["time", "battle_id"])
        segments = numbered_games.withColumn(
            "segment", F.floor((F.col("game_no") - 1) / segment_size)
        ).checkpoint()
        while True:
            segment_results = _play_segments(segments, openings).checkpoint()
            openings = _refine_initial_ratings(
                segment_results.unionByName(start, allowMissingColumns=True)
            ).checkpoint()
            if openings.where(F.col("shift") > _ELO_TOLERANCE).isEmpty():
                break
    return (
        segment_results.unionByName(start, allowMissingColumns=True)
        .groupBy("pool", "player")
        .agg(
            F.max_by("rating", "segment").alias("rating"),
            F.sum("battles").alias("battles"),
        )
    )


def online_elo(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute sequential Elo ratings for all agents in forward and reverse order to show order sensitivity.

    Battles that cannot be rated are written to `quarantine`.
    """
    battles = with_score(
        spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")
    )
    invalid_battles = (
        battles.where(F.col("reason").isNotNull())
        .drop("a", "b", "score")
        .dropDuplicates(["battle_id"])
    )
    invalid_battles.write.json(
        f"{new_version_path(spark, out_dir)}/quarantine.jsonl",
        timestampFormat=JSON_TIMESTAMP_FORMAT,
    )

    # Bitwise NOT on the time and ID reverses the sort order.
    sort_keys = {
        name: F.when(F.col("pool") == "reverse", F.bitwise_not(name)).otherwise(
            F.col(name)
        )
        for name in ("time", "battle_id")
    }
    games = (
        battles.where(F.col("reason").isNull())
        .select(F.unix_micros("ts").alias("time"), "battle_id", "a", "b", "score")
        .distinct()
        .withColumn("pool", F.explode(F.lit(["forward", "reverse"])))
        .withColumns(sort_keys)
    )
    ratings = (
        sequential_elo(games)
        .groupBy(F.col("player").alias("agent"))
        .agg(
            F.max(F.when(F.col("pool") == "forward", F.col("rating"))).alias("rating"),
            F.max(F.when(F.col("pool") == "reverse", F.col("rating"))).alias(
                "reverse_rating"
            ),
        )
    )
    return with_ranks(ratings, dtype="int", rank=[F.round("rating", 6).desc(), "agent"])


def batched_elo(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update Elo ratings in daily (UTC) batches, scoring each battle against the start-of-day ratings.

    Order within a day does not matter, so games are pre-aggregated by day and agent pair, and each day needs
    one join and aggregation step. A `ratings` snapshot of all agents is written after every day. Returns each
    agent's battle count and end-of-day rating for the days on which it played.
    """
    battles = with_score(
        spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")
    )
    run_dir = new_version_path(spark, out_dir)

    epoch_day = F.floor(F.unix_seconds("ts") / 86_400).cast("int")
    games = (
        battles.where(F.col("reason").isNull() & (F.col("a") != F.col("b")))
        .select(epoch_day.alias("pool"), "battle_id", "a", "b", "score")
        .distinct()
    )
    daily_wins = _build_win_table(games).withColumnsRenamed(
        {"pool": "day", "player": "agent"}
    )
    daily_wins.write.partitionBy("day").parquet(f"{run_dir}/meetings")
    matchups = spark.read.schema(daily_wins.schema).parquet(f"{run_dir}/meetings")
    days = sorted(row.day for row in matchups.select("day").distinct().collect())

    expected = 1 / (
        1 + F.pow(ELO_BASE, (F.col("opposing") - F.col("rating")) / ELO_SCALE)
    )
    score_residual = F.col("weight") / 2 - F.col("games") * expected
    rating_delta = (
        K_FACTOR
        * F.least(F.sum("games"), F.lit(DAILY_GAME_LIMIT))
        * F.sum("surplus")
        / F.sum("games")
    )
    schema = "day int, agent string, battles bigint, rating double"
    ratings = spark.createDataFrame([], "agent string, rating double").limit(0)
    for day in days:
        updated_ratings = (
            matchups.where(F.col("day") == day)
            .join(ratings, "agent", "left")
            .join(ratings.toDF("opponent", "opposing"), "opponent", "left")
            .fillna(INITIAL_RATING, ["rating", "opposing"])
            .select("day", "agent", "rating", "games", score_residual.alias("surplus"))
            .unionByName(ratings, allowMissingColumns=True)
            .groupBy("agent")
            .agg(
                F.max("day").alias("day"),
                F.sum("games").alias("battles"),
                (F.max("rating") + F.coalesce(rating_delta, F.lit(0))).alias("rating"),
            )
        )
        updated_ratings.write.parquet(f"{run_dir}/ratings/{day}")
        ratings = (
            spark.read.schema(schema)
            .parquet(f"{run_dir}/ratings/{day}")
            .select("agent", "rating")
        )

    history = spark.read.schema(schema).parquet(
        *(f"{run_dir}/ratings/{day}" for day in days)
    )
    return history.where(F.col("battles").isNotNull()).withColumn(
        "day", F.date_from_unix_date("day")
    )


# Strongly connected components (SCCs) of the win/tie graph, found by label propagation. Each player gets a forward
# label (the smallest name it can reach) and a backward label (the smallest name that can reach it). Members of an
# SCC share both labels, so edges between players with different labels can be pruned. This repeats until each
# player's two labels match.


def _find_scc_local(wins: pd.DataFrame) -> pd.DataFrame:
    names, vertex_ids = np.unique(
        wins[["player", "opponent"]].to_numpy(), return_inverse=True
    )

    def propagate_min_labels(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        labels = np.arange(len(names))
        while (labels[target] < labels[source]).any():
            np.minimum.at(labels, source, labels[target])
            labels = labels[labels]
        return labels

    winner, loser = vertex_ids.reshape(-1, 2)[wins["weight"] > 0].T
    while True:
        forward = propagate_min_labels(winner, loser)
        backward = propagate_min_labels(loser, winner)
        if (forward == backward).all():
            return pd.DataFrame(
                {
                    "pool": wins["pool"].iloc[0],
                    "player": names,
                    "group_id": names[forward],
                }
            )
        same_labels = (forward[winner] == forward[loser]) & (
            backward[winner] == backward[loser]
        )
        winner = winner[same_labels]
        loser = loser[same_labels]


def _find_scc_distributed(wins: DataFrame) -> DataFrame:
    players = wins.select("pool", "player").distinct()
    edges = wins.where(F.col("weight") > 0).select("pool", "player", "opponent")
    both_directions = F.stack(
        F.lit(2), "opponent", "player", F.lit(True), "player", "opponent", F.lit(False)
    )
    while True:
        bidirectional_edges = edges.select(
            "pool", both_directions.alias("player", "heir", "onward")
        )
        labels = players.withColumns(
            {
                "ahead": F.col("player"),
                "behind": F.col("player"),
                "changed": F.lit(True),
            }
        )
        while not labels.where(F.col("changed")).isEmpty():
            messages = (
                labels.where(F.col("changed"))
                .join(bidirectional_edges, ["pool", "player"])
                .select(
                    "pool",
                    F.col("heir").alias("player"),
                    F.when(F.col("onward"), F.col("ahead")).alias("ahead"),
                    F.when(~F.col("onward"), F.col("behind")).alias("behind"),
                )
            )
            labels = (
                labels.withColumn("before", F.array("ahead", "behind"))
                .unionByName(messages, allowMissingColumns=True)
                .groupBy("pool", "player")
                .agg(
                    F.min("ahead").alias("ahead"),
                    F.min("behind").alias("behind"),
                    F.min("before").alias("before"),
                )
                .withColumn("changed", F.array("ahead", "behind") != F.col("before"))
                .checkpoint()
            )
        labels = labels.select("pool", "player", "ahead", "behind")
        if labels.where(F.col("ahead") != F.col("behind")).isEmpty():
            return labels.select("pool", "player", F.col("ahead").alias("group_id"))
        opponent_labels = labels.withColumnRenamed("player", "opponent")
        remaining_edges = edges.join(labels, ["pool", "player"]).join(
            opponent_labels, opponent_labels.columns, "left_semi"
        )
        path = new_scratch_path(wins.sparkSession)
        remaining_edges.select(*edges.columns).write.parquet(path)
        edges = wins.sparkSession.read.schema(edges.schema).parquet(path)


def _with_scc_ids(wins: DataFrame) -> DataFrame:
    """Add the SCC IDs `group_id` and `opponent_group` to a win table. An SCC's ID is its smallest player name."""
    ensure_checkpoint_dir(wins.sparkSession)
    wins = wins.checkpoint()
    if groups_fit_in_task(wins, ["pool"]):
        schema = "pool string, player string, group_id string"
        groups = (
            wins.groupBy("pool").applyInPandas(_find_scc_local, schema).checkpoint()
        )
    else:
        groups = _find_scc_distributed(wins)
    opponent_groups = groups.toDF("pool", "opponent", "opponent_group")
    return wins.join(groups, ["pool", "player"]).join(
        opponent_groups, ["pool", "opponent"]
    )


def rating_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the agents of each category into strongly connected components of the win/tie graph.

    Unregularised ratings exist only for a category that forms a single SCC (`connected`). An SCC is
    `undefeated` if no agent outside it has won or tied against it.
    """
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    has_external_loss_or_tie = (F.col("group_id") != F.col("opponent_group")) & (
        F.col("wins") < F.col("games")
    )
    agents = (
        _with_scc_ids(_build_win_table(build_category_games(battles)))
        .groupBy(
            F.col("pool").alias("category"), F.col("player").alias("agent"), "group_id"
        )
        .agg(F.bool_or(has_external_loss_or_tie).alias("conceded"))
        .checkpoint()
    )
    groups = agents.groupBy("category", "group_id").agg(
        F.count("*").cast("int").alias("group_size"),
        (~F.bool_or("conceded")).alias("undefeated"),
    )
    categories = agents.groupBy("category").agg(
        (F.min("group_id") == F.max("group_id")).alias("connected")
    )
    return (
        agents.join(groups, ["category", "group_id"])
        .join(categories, "category")
        .select(
            "category", "agent", "group_id", "group_size", "undefeated", "connected"
        )
    )


# Bradley-Terry. An outcome records that the players in `winners` beat those in `losers`, `weight` times. With the
# margin m defined as the winners' total strength minus the losers', the strengths s of a pool minimise
#
#     penalty * sum(s^2) / 2 + sum(weight * ln(1 + 10^-m)).
#
# Fitting only needs per-player aggregates of the outcomes. Pools that fit in a single task are solved there with
# Newton-CG. For larger pools, the strengths stay in a DataFrame and the aggregates are computed with joins.


def _compute_loss_terms(
    outcomes: pa.Table, strengths: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Return the per-player loss, gradient, Hessian diagonal and Hessian-vector product with `direction`.

    Each outcome has a `weight` and, in `numbers`, the indices of its winners followed by equally many losers.
    """
    player_idx, outcome_idx = (
        func(outcomes["numbers"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    weight = outcomes["weight"].to_numpy()[outcome_idx]
    outcome_size = np.bincount(outcome_idx)[outcome_idx]
    position = np.arange(len(outcome_idx)) - np.searchsorted(outcome_idx, outcome_idx)
    sign = np.where(2 * position < outcome_size, 1, -1) * math.log(ELO_BASE)

    margin, margin_delta = (
        np.bincount(outcome_idx, sign * vec[player_idx])[outcome_idx]
        for vec in (strengths, direction)
    )
    lose_prob = np.exp(-np.logaddexp(0, margin))
    hess_coef = weight * lose_prob * (1 - lose_prob) * sign
    terms = (
        weight * np.logaddexp(0, -margin) / outcome_size,
        -weight * lose_prob * sign,
        hess_coef * sign,
        hess_coef * margin_delta,
    )
    return np.array([np.bincount(player_idx, term, len(strengths)) for term in terms])


def _solve_newton(
    loss_terms_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_players: int,
    penalty: float,
) -> np.ndarray:
    """Fit zero-mean strengths with Newton-CG. `loss_terms_fn` returns the output of `_compute_loss_terms`."""

    def centre(values: np.ndarray) -> np.ndarray:
        return values - values.mean()

    def evaluate(strengths: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, gradient, hessian_diag, _ = loss_terms_fn(strengths, strengths)
        loss = losses.sum() + penalty * strengths @ strengths / 2
        return loss, centre(gradient + penalty * strengths), hessian_diag + penalty

    estimate = np.zeros(num_players)
    loss, gradient, hessian_diag = evaluate(estimate)
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.zeros(num_players)
        direction = np.zeros(num_players)
        residual = -gradient
        rho = 1.0
        for _ in range(2 * num_players):
            if residual @ (residual / hessian_diag) <= 1e-6 * (
                gradient @ (gradient / hessian_diag)
            ):
                break
            rho, prev_rho = residual @ (residual / hessian_diag), rho
            direction = centre(residual / hessian_diag) + rho / prev_rho * direction
            hessian_product = centre(
                loss_terms_fn(estimate, direction)[3] + penalty * direction
            )
            step_size = rho / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
        if np.abs(step).max() < _FIT_TOLERANCE:
            return estimate + step
        while (trial_result := evaluate(estimate + step))[0] > loss * (1 + 1e-12):
            step /= 2
        estimate, (loss, gradient, hessian_diag) = estimate + step, trial_result
    raise ArithmeticError(_NON_CONVERGENCE_MESSAGE)


def _fit_local(outcomes: pa.Table, penalty: float) -> pa.Table:
    """Fit the `strength` of every player in a single pool in memory."""
    player_lists = outcomes["players"].combine_chunks()
    players = player_lists.flatten().dictionary_encode()
    offsets = np.append(0, np.cumsum(player_lists.value_lengths()))
    encoded = pa.table(
        {
            "numbers": pa.ListArray.from_arrays(offsets, players.indices),
            "weight": outcomes["weight"],
        }
    )
    strengths = _solve_newton(
        lambda *vectors: _compute_loss_terms(encoded, *vectors),
        len(players.dictionary),
        penalty,
    )
    pool = pa.repeat(outcomes["pool"][0], len(strengths))
    return pa.table({"pool": pool, "player": players.dictionary, "strength": strengths})


def _fit_distributed(outcomes: DataFrame, penalty: float) -> DataFrame:
    """Fit every player's `strength`, processing all pools in each pass without collecting strengths to the driver.

    The outcomes are the rows of a sparse design matrix with +1 for a winner and -1 for a loser. Each pass multiplies
    the matrix by the strengths (a join) to get the margins, then its transpose by the residuals (an aggregation).
    """
    key_cols = ["pool", "player"]
    weight = F.col("weight")
    margin = F.col("margin")

    def explode_players(df: DataFrame) -> DataFrame:
        sign = F.when(
            2 * F.col("place") < F.size("players"), math.log(ELO_BASE)
        ).otherwise(-math.log(ELO_BASE))
        return df.select(
            "*", F.posexplode("players").alias("place", "player")
        ).withColumn("sign", sign)

    def with_strength(players: DataFrame) -> DataFrame:
        """Mean-centre each pool so that neither margins nor penalty depend on its mean, which can converge slowly."""
        means = players.groupBy("pool").agg(F.avg("value").alias("mean"))
        with_means = players.join(
            F.broadcast(means) if can_broadcast else means, "pool"
        )
        return with_means.withColumn("strength", F.col("value") - F.col("mean"))

    def evaluate(players: DataFrame) -> DataFrame:
        margins = (
            design_matrix.join(players.select(*key_cols, "value"), key_cols)
            .groupBy(outcomes.columns)
            .agg(F.sum(F.col("sign") * F.col("value")).alias("margin"))
        )
        loss = (
            weight
            * (F.greatest(-margin, F.lit(0)) + F.log1p(F.exp(-F.abs(margin))))
            / F.size("players")
        )
        neg_gradient = weight * F.col("sign") / (1 + F.exp(margin))
        totals = (
            explode_players(margins)
            .groupBy(key_cols)
            .agg(F.sum(loss).alias("loss"), F.sum(neg_gradient).alias("pull"))
        )
        strength = F.col("strength")
        return (
            with_strength(players)
            .join(totals, key_cols)
            .withColumn("loss", F.col("loss") + penalty * strength * strength / 2)
            .withColumn("gradient", penalty * strength - F.col("pull"))
        )

    design_matrix = explode_players(outcomes)
    can_broadcast = groups_fit_in_task(outcomes.select("pool").distinct())
    curvature = F.sum(weight * F.col("sign") ** 2) / 4 + penalty
    fitted = minimise(
        design_matrix.groupBy(key_cols).agg(curvature.alias("curvature")),
        evaluate,
        _DISTRIBUTED_FIT_TOLERANCE,
        _MAX_PASSES,
    )
    if fitted is None:
        raise ArithmeticError(_NON_CONVERGENCE_MESSAGE)
    return with_strength(fitted)


def _fit_ratings(outcomes: DataFrame, penalty: float) -> DataFrame:
    """Fit each player's `rating`, with a mean of 1000 per pool. Both sides of an outcome must be the same size."""
    ensure_checkpoint_dir(outcomes.sparkSession)
    players = F.concat("winners", "losers").alias("players")
    outcomes = (
        outcomes.where(F.col("weight") > 0)
        .select("pool", players, "weight")
        .checkpoint()
    )
    if groups_fit_in_task(outcomes, ["pool"]):
        schema = "pool string, player string, strength double"
        strengths = outcomes.groupBy("pool").applyInArrow(
            lambda table: _fit_local(table, penalty), schema
        )
    else:
        strengths = _fit_distributed(outcomes, penalty)
    # Round off floating-point noise from the summation order, which would break ties nondeterministically.
    return strengths.select(
        "pool",
        "player",
        F.round(INITIAL_RATING + ELO_SCALE * F.col("strength"), 7).alias("rating"),
    )


def _parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse a ratings file into `category`, `agent` and `rating`, taking the category from the preceding header."""

    def extract_name(pattern: str) -> Column:
        name = F.get(
            F.regexp_extract_all("value", F.lit(rf"(?s)\A{pattern}\s*\z"), 1), 0
        )
        return F.replace(
            F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        )

    parsed = lines.select(
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        ).alias("place"),
        extract_name(RATING_HEADER % "(.*)").alias("category"),
        extract_name(f"(.*): {NUMBER_PATTERN}").alias("agent"),
        F.substring_index("value", ": ", -1).try_cast("double").alias("rating"),
    )
    is_header = F.col("category").isNotNull()
    sections = with_running_total(
        parsed, is_header.cast("int"), ["place"]
    ).withColumnRenamed("so_far", "section")
    headers = sections.where(is_header).select("section", "category")
    ratings = sections.where(F.col("agent").isNotNull()).select(
        "section", "agent", "rating"
    )
    return ratings.join(headers, "section").select("category", "agent", "rating")


def publish_agent_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Rate the agents of each category with a regularised Bradley-Terry model and publish `ratings.txt`.

    Each category has a header line, `agent: rating` lines in descending rating order, and a blank line.
    Battles that cannot be rated are written to `quarantine`. Returns ranked ratings parsed back from the file.
    """
    battles = spark.read.load(
        f"{data_dir}/battles.{input_format}", input_format, BATTLES, mode="FAILFAST"
    )
    run_dir = new_version_path(spark, out_dir)

    invalid_battles = (
        with_score(battles).where(F.col("reason").isNotNull()).drop("a", "b", "score")
    )
    invalid_battles.dropDuplicates(["battle_id"]).write.json(
        f"{run_dir}/quarantine.jsonl", timestampFormat=JSON_TIMESTAMP_FORMAT
    )

    wins = _build_win_table(build_category_games(battles))
    outcomes = wins.withColumns(
        {"winners": F.array("player"), "losers": F.array("opponent")}
    )
    ratings = _fit_ratings(outcomes, AGENT_PENALTY).checkpoint()

    def escape_newlines(col_name: str) -> Column:
        return F.replace(
            F.regexp_replace(col_name, "%(?=0A|25)", "%25"), F.lit("\n"), F.lit("%0A")
        )

    rating_lines = ratings.withColumns(
        {
            "part": F.lit(1),
            "line": F.concat_ws(
                ": ", escape_newlines("player"), F.col("rating").cast("string")
            ),
        }
    )
    header_footer = F.create_map(
        F.lit(0),
        F.format_string(RATING_HEADER, escape_newlines("pool")),
        F.lit(2),
        F.lit(""),
    )
    header_footer_lines = (
        ratings.select("pool")
        .distinct()
        .select("pool", F.explode(header_footer).alias("part", "line"))
    )
    lines = rating_lines.unionByName(header_footer_lines, allowMissingColumns=True)
    lines.orderBy("pool", "part", F.desc("rating"), "player").select("line").write.text(
        f"{run_dir}/ratings.txt"
    )

    published = _parse_rating_lines(
        spark.read.text(f"{run_dir}/ratings.txt", lineSep="\n")
    )
    return with_ranks(published, ["category"], "int", rank=[F.desc("rating"), "agent"])


def agent_board(
    spark: SparkSession, data_dir: str, ratings_dir: str | None = None
) -> DataFrame:
    """Build the public leaderboard, listing each rated agent under every category in its latest snapshot.

    `score` is the published rating for that category, falling back to the agent's manually assigned skill.
    `ratings_dir` is the output directory of `publish_agent_ratings`; if omitted, ratings are published first.
    """
    if ratings_dir is None:
        ratings = publish_agent_ratings(spark, data_dir).drop("rank")
    elif versions := list_completed_versions(spark, ratings_dir, "ratings.txt"):
        ratings = _parse_rating_lines(
            spark.read.text(f"{versions[max(versions)]}/ratings.txt", lineSep="\n")
        )
    else:
        raise FileNotFoundError(f"no ratings have been published in {ratings_dir}")
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    recency_window = Window.partitionBy("agent").orderBy(
        F.desc("ts"), F.desc("battle_id"), "side"
    )
    latest_snapshots = (
        battles.select(
            "ts",
            "battle_id",
            F.posexplode(F.array("agent_a", "agent_b")).alias("side", "snapshot"),
        )
        .withColumn("agent", F.col("snapshot.name"))
        .withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") == 1)
    )
    leaderboard = (
        latest_snapshots.join(ratings, "agent", "left_semi")
        .withColumn(
            "category",
            F.explode(F.array_distinct(F.array_compact("snapshot.categories"))),
        )
        .join(ratings.where(F.col("rating") != 0), ["category", "agent"], "left")
        .select(
            "category",
            "agent",
            F.coalesce("rating", "snapshot.skill").alias("score"),
            F.col("rating").isNotNull().alias("fitted"),
            (~F.col("snapshot.modification_needed").eqNullSafe(True)).alias("usable"),
        )
    )
    return with_ranks(
        leaderboard,
        ["category"],
        "int",
        name_rank=["agent"],
        score_rank=[F.desc("score"), "agent"],
    )


def _extract_battle_components(battles: DataFrame) -> DataFrame:
    """Return one row per valid battle with its `score`, both sides' `components` by kind, and `tools_comparable`."""
    components = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.get(f"agent_a.{field}", 0).alias("a"),
            F.get(f"agent_b.{field}", 0).alias("b"),
        )
        for kind, field in COMPONENT_LISTS.items()
    ]
    tools_comparable = F.arrays_overlap(
        "agent_a.tool_categories", "agent_b.tool_categories"
    ).eqNullSafe(True)
    return (
        with_score(battles)
        .where(F.col("reason").isNull())
        .select(
            "battle_id",
            "score",
            F.array(*components).alias("components"),
            tools_comparable.alias("tools_comparable"),
        )
        .distinct()
    )


def rate_components(games: DataFrame) -> DataFrame:
    """Fit unregularised ratings per component `kind` from games (`a`, `b`, `score`) between different components.

    Returns each `component` with its `group_id`, `battles` and `rating`. `diverges` flags those with cross-SCC games.
    """
    wins = (
        _with_scc_ids(
            _build_win_table(
                games.where(F.col("a") != F.col("b")).withColumnRenamed("kind", "pool")
            )
        )
        .withColumnRenamed("pool", "kind")
        .withColumn("pool", F.concat_ws(":", "kind", "group_id"))
    )
    within_group = F.col("group_id") == F.col("opponent_group")
    outcomes = wins.where(within_group).withColumns(
        {"winners": F.array("player"), "losers": F.array("opponent")}
    )
    return (
        wins.groupBy("pool", "kind", "group_id", "player")
        .agg(
            F.sum("games").alias("battles"), F.bool_or(~within_group).alias("diverges")
        )
        .join(_fit_ratings(outcomes, penalty=0.0), ["pool", "player"], "left")
        .select(
            "kind",
            F.col("player").alias("component"),
            "group_id",
            "battles",
            "rating",
            "diverges",
        )
        .checkpoint()
    )


def component_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shown_tools: Sequence[str] | None = None,
) -> DataFrame:
    """Rate agents' models, tools and frameworks, fitting each kind separately and without regularisation.

    Unregularised ratings are finite only within an SCC of the win/tie graph, so each SCC is fitted independently
    and a singleton SCC has no rating. Writes one ranked CSV per kind, restricting tools to `shown_tools` if
    given. Components that also played against other SCCs are written to `diverging`.
    """
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    games = _extract_battle_components(battles).select(F.inline("components"), "score")
    ratings = rate_components(games)

    visible_ratings = ratings.where(F.col("rating").isNotNull())
    if shown_tools is not None:
        visible_ratings = visible_ratings.where(
            (F.col("kind") != "tool") | F.col("component").isin(*shown_tools)
        )
    ranked_ratings = (
        with_ranks(visible_ratings, ["kind"], rank=[F.desc("rating"), "component"])
        .orderBy("kind", "rank")
        .select("kind", "rank", "component", "rating", "battles", "group_id")
    )
    run_dir = new_version_path(spark, out_dir)
    ratings.where(F.col("diverges")).write.json(
        f"{run_dir}/diverging.jsonl", ignoreNullFields=False
    )
    ranked_ratings.write.partitionBy("kind").csv(
        f"{run_dir}/ratings.csv", header=True, escape='"'
    )
    return ratings.drop("diverges")


def joint_component_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate models, tools and frameworks jointly, so that each rating controls for the agent's other components.

    A side's strength is the sum of its components' strengths. Tools count only if both sides share a tool
    category, and ties count as wins for side B.
    """
    ensure_checkpoint_dir(spark)
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    a_won = (F.col("score") == 1).alias("a_won")
    matchup_counts = (
        _extract_battle_components(battles)
        .groupBy("components", "tools_comparable", a_won)
        .count()
        .checkpoint()
    )
    comparable_pairs = F.filter(
        "components",
        lambda pair: (pair["a"] != pair["b"])
        & ((pair["kind"] != "tool") | F.col("tools_comparable")),
    )

    def get_players(is_side_a: Column) -> Column:
        return F.transform(
            comparable_pairs,
            lambda pair: F.concat_ws(
                ":", pair["kind"], F.when(is_side_a, pair["a"]).otherwise(pair["b"])
            ),
        )

    outcomes = (
        matchup_counts.where(F.array_size(comparable_pairs) > 0)
        .withColumns(
            {
                "pool": F.lit("all"),
                "winners": get_players(F.col("a_won")),
                "losers": get_players(~F.col("a_won")),
            }
        )
        .groupBy("pool", "winners", "losers")
        .agg(F.sum("count").alias("weight"))
    )
    return (
        matchup_counts.select(F.inline("components"))
        .select(
            "kind", F.explode(F.array_compact(F.array("a", "b"))).alias("component")
        )
        .distinct()
        .withColumn("player", F.concat_ws(":", "kind", "component"))
        .join(_fit_ratings(outcomes, JOINT_PENALTY), "player", "left")
        .fillna(INITIAL_RATING, "rating")
        .select("kind", "component", "rating")
    )
