"""Agent arena reports: battle matchups, published prompts, user rankings and agent run health.

Both the battle log and the run log contain duplicate rows. Each job deduplicates after selecting only the
columns it needs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.operators.ranking import with_ranks
from callgauge.sources.folders import (
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import AGENT_RUNS, BATTLES

UNKNOWN_AGENT = "Unknown Agent"

UNDO_ATTEMPTS_SCHEMA = (
    "run_id bigint, forward_call string, undo_call string, undo_ok boolean"
)
UNDO_PAIRS_SCHEMA = "forward_call string, attempts bigint, working_undo string, failed_undos array<string>"


def battle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count battles per rating (`kind` = "outcome") and per agent on either side (`kind` = "agent")."""
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    outcome_kind = F.lit("outcome")
    agent_kind = F.lit("agent")
    return (
        battles.select(
            "battle_id",
            "rating",
            F.col("agent_a.name").alias("a"),
            F.col("agent_b.name").alias("b"),
        )
        .distinct()
        .select(
            F.stack(
                F.lit(3), outcome_kind, "rating", agent_kind, "a", agent_kind, "b"
            ).alias("kind", "name")
        )
        .filter(F.col("name").isNotNull())
        .groupBy("kind", "name")
        .agg(F.count("*").alias("battles"))
    )


def battle_matrix(spark: SparkSession, data_dir: str, agents: int = 30) -> DataFrame:
    """Build a dense head-to-head count matrix of the top `agents` by battle count: overall, ties and non-ties."""
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    outcome_subset = F.when(F.col("rating").contains("Tie"), "ties").when(
        F.col("rating").isNotNull(), "no_ties"
    )
    matchup_counts = (
        battles.select(
            "battle_id",
            "rating",
            F.col("agent_a.name").alias("a"),
            F.col("agent_b.name").alias("b"),
        )
        .dropna(subset=["a", "b"])
        .distinct()
        .withColumn(
            "subset", F.explode(F.array_compact(F.array(F.lit("all"), outcome_subset)))
        )
        .select(
            "subset", F.stack(F.lit(2), "a", "b", "b", "a").alias("agent", "opponent")
        )
        .groupBy("subset", "agent", "opponent")
        .agg(F.count("*").alias("battles"))
    )
    subset_window = Window.partitionBy("subset")
    top_agent_pairs = (
        matchup_counts.groupBy("subset", "agent")
        .agg(F.sum("battles").alias("total"))
        .withColumn(
            "agent_rank",
            F.row_number().over(subset_window.orderBy(F.desc("total"), "agent")),
        )
        .filter(F.col("agent_rank") <= agents)
        .withColumn("busiest", F.collect_list("agent").over(subset_window))
        .withColumn("opponent", F.explode("busiest"))
    )
    return (
        top_agent_pairs.join(matchup_counts, ["subset", "agent", "opponent"], "left")
        .fillna(0, "battles")
        .select("subset", "agent", "opponent", "battles", "agent_rank")
    )


def search_prompts(
    spark: SparkSession, data_dir: str, text: str = "budget", agent: str | None = None
) -> DataFrame:
    """Search published prompts by `text` and by `agent`, and rank the results by likes and dislikes.

    `agent` defaults to the agent with the most battles.
    """
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")
    if agent is None:
        agent_counts = battle_counts(spark, data_dir).filter(F.col("kind") == "agent")
        top_agent = agent_counts.orderBy(F.desc("battles"), "name").first()
        agent = top_agent and top_agent.name

    mentions_text = F.lower("prompt").contains(text.lower())
    involves_agent = F.array_contains(
        F.array("agent_a.name", "agent_b.name"), F.lit(agent).cast("string")
    )
    match_types = F.array_compact(
        F.array(F.when(mentions_text, "text"), F.when(involves_agent, "agent"))
    )
    hits = (
        battles.filter(F.col("saved"))
        .select(
            F.explode(match_types).alias("search_by"),
            "battle_id",
            "prompt",
            "likes",
            "dislikes",
        )
        .fillna(0, ["likes", "dislikes"])
        .distinct()
    )
    return with_ranks(
        hits,
        ["search_by"],
        likes_rank=[F.desc("likes"), "battle_id"],
        dislikes_rank=[F.desc("dislikes"), "battle_id"],
    )


def rank_users(spark: SparkSession, data_dir: str, text: str = "research") -> DataFrame:
    """Rank signed-in users by likes and by published prompts; `matches` flags latest profiles containing `text`."""
    battles = spark.read.schema(BATTLES).parquet(f"{data_dir}/battles.parquet")

    profile_fields = F.array_compact(F.array("user_name", "user_bio", "user_role"))
    users = (
        battles.filter(F.col("user_id").isNotNull())
        .withColumn(
            "matches",
            F.exists(
                profile_fields, lambda field: F.lower(field).contains(text.lower())
            ),
        )
        .select("battle_id", "ts", "user_id", "user_name", "matches", "saved", "likes")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.max(F.struct("ts", "battle_id", "user_name", "matches")).alias("latest"),
            F.count_if("saved").alias("saved_prompts"),
            F.coalesce(F.sum(F.when(F.col("saved"), F.col("likes"))), F.lit(0)).alias(
                "total_likes"
            ),
        )
    )
    by_likes = F.desc("total_likes")
    by_prompts = F.desc("saved_prompts")
    return with_ranks(
        users,
        likes_rank=[by_likes, by_prompts, "user_id"],
        prompts_rank=[by_prompts, by_likes, "user_id"],
    ).select(
        "user_id",
        "latest.user_name",
        "saved_prompts",
        "total_likes",
        "likes_rank",
        "prompts_rank",
        "latest.matches",
    )


def run_health(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Rank agents by failure count and compute the overall success rate for the last `minutes` of the log.

    A run with a null `is_success` counts as a failure.
    """
    runs = spark.read.schema(AGENT_RUNS).parquet(f"{data_dir}/agent_runs.parquet")

    is_recent = F.col("ts") > runs.agg(F.max("ts")).scalar() - F.make_dt_interval(
        mins=F.lit(minutes)
    )
    counts = (
        runs.fillna(UNKNOWN_AGENT, "agent")
        .select(
            "run_id",
            "agent",
            (~F.col("is_success").eqNullSafe(True)).alias("failed"),
            is_recent.alias("recent"),
        )
        .distinct()
        .groupBy("agent")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failures"),
            F.count_if("recent").alias("recent_runs"),
            F.count_if(F.col("recent") & F.col("failed")).alias("recent_failures"),
        )
    )
    ranked_agents = with_ranks(
        counts, dtype="int", fail_rank=[F.desc("failures"), "agent"]
    )
    successes = F.sum("recent_runs") - F.sum("recent_failures")
    success_rate = ranked_agents.agg(
        100 * F.try_divide(successes, F.sum("recent_runs"))
    ).scalar()
    return ranked_agents.select(
        "agent",
        "runs",
        "failures",
        "fail_rank",
        "recent_runs",
        "recent_failures",
        success_rate.alias("recent_success_rate"),
    )


def undo_pairs(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Map each forward call to its number of `attempts`, its first `working_undo` and all its `failed_undos`.

    Results are upserted into the `pairs` lookup table in `table_dir`. The source runs are stored there as
    `attempts`, so batches may overlap and arrive out of order. Only forward calls with new attempts are
    recomputed.
    """
    table_dir = table_dir or new_scratch_path(spark)
    runs = spark.read.schema(AGENT_RUNS).parquet(f"{data_dir}/agent_runs.parquet")
    versions = list(list_completed_versions(spark, table_dir, "pairs").values())
    existing_attempts = spark.read.schema(UNDO_ATTEMPTS_SCHEMA).parquet(
        *(f"{path}/attempts" for path in versions)
    )
    existing_pairs = spark.read.schema(UNDO_PAIRS_SCHEMA).parquet(
        *(f"{path}/pairs" for path in versions[-1:])
    )

    run_dir = new_version_path(spark, table_dir)
    incoming_attempts = runs.select(*existing_attempts.columns).dropna().distinct()
    incoming_attempts.join(existing_attempts, "run_id", "left_anti").write.parquet(
        f"{run_dir}/attempts"
    )
    new_attempts = spark.read.schema(UNDO_ATTEMPTS_SCHEMA).parquet(
        f"{run_dir}/attempts"
    )
    affected_calls = new_attempts.select("forward_call").distinct()

    # Pre-aggregate by run ID range so that sorting a hot key's attempts is spread across tasks.
    attempt = F.struct("run_id", "undo_call")
    partial_aggs = (
        new_attempts.unionByName(
            existing_attempts.join(affected_calls, "forward_call", "left_semi")
        )
        .groupBy("forward_call", F.shiftright("run_id", 16).alias("page"))
        .agg(
            F.count("*").alias("attempts"),
            F.min(F.when(F.col("undo_ok"), attempt)).alias("working"),
            F.sort_array(F.collect_list(F.when(~F.col("undo_ok"), attempt)))[
                "undo_call"
            ].alias("failed"),
        )
    )
    updated_pairs = partial_aggs.groupBy("forward_call").agg(
        F.sum("attempts").alias("attempts"),
        F.min("working")["undo_call"].alias("working_undo"),
        F.flatten(
            F.sort_array(F.collect_list(F.struct("page", "failed")))["failed"]
        ).alias("failed_undos"),
    )
    updated_pairs.unionByName(
        existing_pairs.join(affected_calls, "forward_call", "left_anti")
    ).write.parquet(f"{run_dir}/pairs")
    return spark.read.schema(UNDO_PAIRS_SCHEMA).parquet(f"{run_dir}/pairs")
