"""Import exported vote files and compute ratings for agents, models, tools and frameworks.

Each export is one JSON array per leaderboard. Votes have no ids or timestamps, so they are ordered by their position in
the file, which matters for Elo. Files of any size are read in parallel (see the `records` module).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.operators.ranking import with_ranks
from callgauge.plans.leaderboard import CSV_OPTIONS
from callgauge.plans.ratings import (
    build_category_games,
    publish_agent_ratings,
    rate_components,
    sequential_elo,
    with_score,
)
from callgauge.sources.folders import new_version_path
from callgauge.sources.records import read_json_array
from callgauge.sources.schemas import BATTLES

# Schemas of an exported agent vote, of each agent in that vote (fields ordered as in the `battles` table), and of a
# component vote.
AGENT_VOTE_SCHEMA = "Agent_A string, Agent_B string, Rating string, Prompt string"
EXPORTED_AGENT_SCHEMA = """
    `Agent name` string, Category array<string>, Models array<string>, Tools array<string>,
    Frameworks array<string>, `Tool Categories` array<string>, skill double, modificationNeeded boolean"""
COMPONENT_VOTE_SCHEMA = (
    "leftSubcomponent string, rightSubcomponent string, rating string"
)


def _with_battle_columns(votes: DataFrame, battle_id: Column, ts: Column) -> DataFrame:
    """Parse exported votes and add the `battles` columns that can be derived from them."""
    agent_type = StructType.fromDDL(BATTLES)["agent_a"].dataType
    return votes.withColumn("vote", F.from_json("value", AGENT_VOTE_SCHEMA)).select(
        *votes.columns,
        battle_id.alias("battle_id"),
        ts.alias("ts"),
        F.from_json("vote.Agent_A", EXPORTED_AGENT_SCHEMA)
        .cast(agent_type)
        .alias("agent_a"),
        F.from_json("vote.Agent_B", EXPORTED_AGENT_SCHEMA)
        .cast(agent_type)
        .alias("agent_b"),
        F.col("vote.Rating").alias("rating"),
        F.col("vote.Prompt").alias("prompt"),
    )


def import_battles(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Build the `battles` table from a directory of `*.json` exports, numbering votes by file path and position.

    Each vote's timestamp is the modification time of its file.
    """
    votes = with_ranks(
        read_json_array(spark, source_dir, ".json"), number=["file", "position"]
    )
    _with_battle_columns(votes, F.col("number"), F.col("modified")).drop(
        *votes.columns
    ).write.parquet(f"{data_dir}/battles.parquet")
    return spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")


def _count_votes(games: DataFrame, *by: str) -> DataFrame:
    """Count the games in which each `name` appears as `a`, `b` or both, and return their first and last `position`."""
    return (
        games.select(
            *by,
            "position",
            F.explode(F.array_distinct(F.array("a", "b"))).alias("name"),
        )
        .groupBy(*by, "name")
        .agg(
            F.count("*").alias("votes"),
            F.min("position").alias("first_vote"),
            F.max("position").alias("last_vote"),
        )
    )


def _build_agent_boards(spark: SparkSession, run_dir: str) -> DataFrame:
    """Build the `elo` and `category` leaderboards from the battles in `run_dir`, whose ids are their file positions."""
    battles = spark.read.schema(BATTLES).parquet(f"{run_dir}/battles.parquet")
    valid_games = (
        with_score(battles)
        .filter(F.col("reason").isNull())
        .withColumns(
            {
                "pool": F.lit("all"),
                "time": F.unix_micros("ts"),
                "position": F.col("battle_id"),
            }
        )
    )
    elo_board = (
        sequential_elo(valid_games)
        .withColumnRenamed("player", "name")
        .join(_count_votes(valid_games), "name")
    )

    category_vote_counts = _count_votes(
        build_category_games(battles).withColumnRenamed("battle_id", "position"), "pool"
    )
    category_board = (
        publish_agent_ratings(spark, run_dir, f"{run_dir}/categories")
        .withColumnsRenamed({"category": "pool", "agent": "name"})
        .join(category_vote_counts, ["pool", "name"])
    )
    elo_board = elo_board.withColumn("board", F.lit("elo"))
    category_board = category_board.withColumn("board", F.lit("category"))
    return elo_board.drop("battles").unionByName(category_board.drop("rank"))


def import_votes(
    spark: SparkSession,
    agent_votes: str,
    model_votes: str | None = None,
    tool_votes: str | None = None,
    framework_votes: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute ratings from exported votes alone, for agents and for each component type whose file is provided.

    The `elo` board rates all agents in file order, and the `category` board fits ratings per category, as
    `publish_agent_ratings` does. Models, tools and frameworks are fitted as in `component_ratings`, where each `pool` is
    a group of mutually reachable components. Each `name` has a `rating`, a `votes` count, and the positions of its first
    and last vote.

    Output goes to a new version under `out_dir`, whose `battles` table makes it a data directory for the other rating
    jobs. It also contains the ratings text file under `categories`, a ranked table per board in `boards.csv`, and a
    `quarantine` of votes with an unknown rating or a missing name, identified by file and position. If a file is not a
    well-formed JSON array, the job fails before anything is written.
    """
    raw_votes = read_json_array(spark, agent_votes)
    battles = _with_battle_columns(
        raw_votes, F.col("position"), F.timestamp_seconds(F.lit(0))
    )
    component_files = {
        "model": model_votes,
        "tool": tool_votes,
        "framework": framework_votes,
    }
    component_vote_dfs = [
        read_json_array(spark, path).withColumn("kind", F.lit(kind))
        for kind, path in component_files.items()
        if path
    ]
    component_games = (
        reduce(
            DataFrame.unionByName,
            component_vote_dfs,
            raw_votes.limit(0).withColumn("kind", F.lit("")),
        )
        .withColumn("vote", F.from_json("value", COMPONENT_VOTE_SCHEMA))
        .select("kind", *raw_votes.columns, "vote.*")
        .transform(with_score, "leftSubcomponent", "rightSubcomponent")
        .checkpoint()
    )

    run_dir = new_version_path(spark, out_dir)
    quarantine_columns = ["file", "position", "reason", "value"]
    all_votes = (
        with_score(battles)
        .select(quarantine_columns)
        .unionByName(component_games.select(quarantine_columns))
    )
    all_votes.filter(F.col("reason").isNotNull()).write.json(
        f"{run_dir}/quarantine.jsonl"
    )
    battles.drop(*raw_votes.columns).write.parquet(f"{run_dir}/battles.parquet")

    component_boards = (
        rate_components(component_games.filter(F.col("reason").isNull()))
        .withColumnsRenamed({"group_id": "pool", "component": "name"})
        .join(_count_votes(component_games, "kind"), ["kind", "name"])
        .select(
            F.col("kind").alias("board"),
            "pool",
            "name",
            "rating",
            "votes",
            "first_vote",
            "last_vote",
        )
    )
    ratings = component_boards.unionByName(_build_agent_boards(spark, run_dir))
    ranked = with_ranks(ratings, ["board", "pool"], rank=[F.desc("rating"), "name"])
    ranked.orderBy("board", "pool", "rank").write.partitionBy("board").csv(
        f"{run_dir}/boards.csv", **CSV_OPTIONS
    )
    return ranked.select(ratings.columns)
