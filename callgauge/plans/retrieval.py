"""Jobs that validate contributed API records and retrieve records from the API catalog for questions.

Each hub is a separate corpus. Retrieval jobs persist their index in `index_dir` and reuse it if it exists,
so later question sets do not need to scan the catalog. Use a new directory whenever the catalog changes.
An index stores deduplicated records with a mapping to their original ids, and supports any top-k size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    parse_json_strict,
    get_json_string,
)
from callgauge.operators.hashing_join import (
    count_exact_neighbours,
    cluster_near_vectors,
)
from callgauge.operators.neighbours import (
    CELLS_SCHEMA,
    MEMBERS_SCHEMA,
    TIE_DECIMALS,
    Side,
    approximate_neighbours,
    build_index,
    keep_nearest,
    nearest_neighbours,
    search_in_tiles,
    with_copies,
)
from callgauge.operators.ranking import with_running_total
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import API_DOCS, API_QUESTIONS

# Fields required in every record, and fields limited to MAX_WORDS words.
REQUIRED_FIELDS = (
    "user_name",
    "api_name",
    "api_call",
    "api_version",
    "api_arguments",
    "functionality",
)
SHORT_FIELDS = ("api_name", "functionality")
MAX_WORDS = 20

# BM25 parameters. A negative IDF is replaced by IDF_FLOOR times the mean IDF.
BM25_K1 = 1.5
B = 0.75
IDF_FLOOR = 0.25

# Set above the documented 90% recall because the approximate search is tuned on a sample.
TARGET_RECALL = 0.96

TERMS_SCHEMA = "hub string, token string, idf double, mean_length double"
POSTINGS_SCHEMA = "hub string, token string, api_id bigint, weight double"
BOUNDS_SCHEMA = (
    "hub string, token string, holders bigint, highest double, lowest double"
)

INSTRUCTIONS = (
    "Solve this with a short Python program that makes one call to an API from %s.\n"
    "Reply in five parts, each opened by its marker and a colon:\n"
    "<<<domain>>>: the one of these domains that fits: %s\n"
    "<<<api_call>>>: the call, on one line\n"
    "<<<api_provider>>>: who provides the API\n"
    "<<<explanation>>>: the steps of the solution\n"
    "<<<code>>>: the program"
)
DOCUMENTS_HEADING = "\nHere are some reference docs:"

# Tokens with at most this document frequency are selective enough to use as join keys.
_RARE_TOKEN_MAX_DOC_FREQ = 64
# To avoid shard searches, a question may join this many extra postings per shard of its hub, capped to fit one task.
_POSTINGS_PER_VISIT = 64
_MAX_JOINED_POSTINGS = 100_000

_QUESTIONS_PER_TILE = 65_536
_ROUTED_QUESTIONS_PER_TILE = 4096
_TILE_POSTINGS = 1_000_000
_EXACT_CELL_ROWS = 2048
_APPROXIMATE_CELL_ROWS = 16
_TRAINING_ROUNDS = 2


def ingest_api_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate contributed API records, returning their `missing` and `too_long` fields and an `admitted` flag.

    Writes valid records to the catalog table `api_docs`, and invalid records to `quarantine` with their
    failure reasons and raw text.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    apis = spark.read.schema(API_DOCS).parquet(f"{data_dir}/api_docs.parquet")

    def is_missing(field_name: Column) -> Column:
        return F.col("fields")[field_name].isNull() | F.is_variant_null(
            F.col("fields")[field_name]
        )

    def is_too_long(field_name: Column) -> Column:
        return (
            F.regexp_count(get_json_string(F.col("fields")[field_name]), F.lit(r"\S+"))
            > MAX_WORDS
        )

    validated = (
        apis.withColumn("fields", parse_json_strict("record", DICT_TYPE))
        .withColumn("parsed", F.col("fields").isNotNull())
        .withColumn("missing", F.filter(F.lit(list(REQUIRED_FIELDS)), is_missing))
        .withColumn("too_long", F.filter(F.lit(list(SHORT_FIELDS)), is_too_long))
        .withColumn("admitted", F.array_size("missing") + F.array_size("too_long") == 0)
        .withColumns(
            {
                name: get_json_string(F.col("fields")[name])
                for name in ("api_name", "api_call", "domain")
            }
        )
        .drop("fields")
        .checkpoint()
    )

    run_dir = new_version_path(spark, out_dir)
    invalid_records = validated.filter(~F.col("admitted")).select(
        "api_id", "hub", "parsed", "missing", "too_long", "record"
    )
    invalid_records.write.json(f"{run_dir}/quarantine.jsonl")
    valid_records = validated.filter(F.col("admitted")).drop(
        "parsed", "missing", "too_long", "admitted"
    )
    valid_records.write.parquet(f"{run_dir}/api_docs.parquet")
    return validated.drop("record", "embedding")


def _compute_term_statistics(apis: DataFrame) -> DataFrame:
    """Compute each token's `idf` per hub, along with the hub's `mean_length`. Records are split on single spaces."""
    tokens = F.split("record", " ")
    doc_freq = F.col("holders")
    hub_stats = apis.groupBy("hub").agg(
        F.count("*").alias("records"), F.avg(F.array_size(tokens)).alias("mean_length")
    )
    vocabulary = (
        apis.select("hub", F.explode(F.array_distinct(tokens)).alias("token"))
        .groupBy("hub", "token")
        .agg(F.count("*").alias("holders"))
        .join(hub_stats, "hub")
        .withColumn("idf", F.ln((F.col("records") - doc_freq + 0.5) / (doc_freq + 0.5)))
    )
    idf_floors = vocabulary.groupBy("hub").agg(
        (IDF_FLOOR * F.avg("idf")).alias("floor")
    )
    idf = F.when(F.col("idf") < 0, F.col("floor")).otherwise(F.col("idf"))
    return vocabulary.join(idf_floors, "hub").select(
        "hub", "token", idf.alias("idf"), "mean_length"
    )


def _repartition_for_explode(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` before an explode, since Spark would otherwise size tasks by the pre-explode bytes."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _build_postings(apis: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Compute the BM25 `weight` of each token in each distinct record that contains it."""
    tokens = F.split("record", " ")
    idf = F.col("idf")
    term_freq = F.col("frequency")
    length_norm = BM25_K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    distinct_records = apis.groupBy("hub", "record").agg(
        F.max("api_id").alias("api_id")
    )
    return (
        _repartition_for_explode(distinct_records, "api_id")
        .select(
            "hub",
            "api_id",
            F.array_size(tokens).alias("length"),
            tokens.alias("tokens"),
        )
        .withColumn("token", F.explode("tokens"))
        .groupBy("hub", "api_id", "length", "token")
        .agg(F.count("*").alias("frequency"))
        .join(term_stats, ["hub", "token"], "left")
        .select(
            "hub",
            "token",
            "api_id",
            (idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)).alias(
                "weight"
            ),
        )
    )


def _tokenize_questions(
    questions: DataFrame, bounds: DataFrame, is_sharded: bool
) -> DataFrame:
    """Explode questions into tokens with their weight bounds, flagging those usable as join keys with `is_rare`.

    In a sharded catalog, also flag each question's tokens with the highest maximum weight per posting, while joining them
    costs less than searching all shards. A token with the same relative frequency thus stays rare as the catalog grows.
    """
    query_tokens = questions.select(
        "hub", "question_id", F.explode(F.split("text", " ")).alias("token")
    )
    query_tokens = query_tokens.join(bounds, ["hub", "token"]).withColumn(
        "is_rare", F.col("holders") <= _RARE_TOKEN_MAX_DOC_FREQ
    )
    if not is_sharded:
        return query_tokens
    budget = F.least(
        F.floor(F.sum("holders") / _TILE_POSTINGS) * _POSTINGS_PER_VISIT,
        F.lit(_MAX_JOINED_POSTINGS),
    )
    impact_window = Window.partitionBy("question_id").orderBy(
        F.desc(F.col("highest") / F.col("holders")), "token"
    )
    cumulative_cost = F.sum(
        F.when(F.col("is_rare"), 0).otherwise(F.col("holders"))
    ).over(impact_window)
    hub_budgets = bounds.groupBy("hub").agg(budget.alias("budget"))
    return query_tokens.join(hub_budgets, "hub").withColumn(
        "is_rare", F.col("is_rare") | (cumulative_cost <= F.col("budget"))
    )


def _filter_queried_postings(postings: DataFrame, asked: DataFrame) -> DataFrame:
    """Filter postings to the queried tokens, flagging whether any question uses each `as_rare` or `as_common`."""
    is_rare = F.col("is_rare")
    token_usage = asked.groupBy("token").agg(
        F.bool_or(is_rare).alias("as_rare"), F.bool_or(~is_rare).alias("as_common")
    )
    # Spark only splits the skewed partition of a very common token when both join sides are plain shuffles.
    return postings.join(token_usage.checkpoint(), "token").checkpoint()


def _compute_partial_scores(rare_tokens: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute a partial `score` per question and record from `rare_tokens`, partitioned by question.

    Each token's short posting list is joined as an array, so question-record pairs are only expanded after the shuffle.
    """
    join_keys = ["hub", "token"]
    posting_lists = (
        postings.join(rare_tokens.select(*join_keys).distinct(), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("api_id", "weight")).alias("held"))
        .select(*join_keys, "held.api_id", "held.weight")
    )
    return (
        _repartition_for_explode(
            rare_tokens.join(posting_lists, join_keys), "question_id"
        )
        .select("question_id", F.inline(F.arrays_zip("api_id", "weight")))
        .groupBy("question_id", "api_id")
        .agg(F.sum("weight").alias("score"))
    )


def _join_on_rare_tokens(
    asked: DataFrame, postings: DataFrame, count: int
) -> DataFrame:
    """Return full candidate scores for the questions whose top `count` records can be found from rare tokens alone.

    Rare tokens give a partial score to the few records that contain them. Common tokens can raise any score by at
    most `gain` and lower it by at most `loss`. If `count` records are guaranteed to score above `gain`, no record
    without a rare token can outrank them.
    """
    is_rare = F.col("is_rare")
    common_token_bounds = (
        asked.filter(~is_rare)
        .groupBy("question_id")
        .agg(
            F.collect_list("token").alias("common"),
            F.sum(F.greatest("highest", F.lit(0))).alias("gain"),
            F.sum(F.greatest(-F.col("lowest"), F.lit(0))).alias("loss"),
        )
    )
    score_window = Window.partitionBy("question_id").orderBy(F.desc("score"))
    kth_score = F.nth_value("score", count).over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_candidate = (F.col("assured") > F.col("gain")) & (
        F.col("score") + F.col("gain") >= F.col("assured")
    )
    is_top_k = F.col("last_place").isNull() | (
        F.col("score") >= F.col("last_place") - 1e-6
    )
    candidates = (
        _compute_partial_scores(
            asked.filter(is_rare), postings.filter(F.col("as_rare"))
        )
        .withColumn("last_place", kth_score)
        .join(common_token_bounds, "question_id", "left")
        .withColumn("assured", F.col("last_place") - F.col("loss") - 1e-6)
        .filter(F.when(F.col("common").isNull(), is_top_k).otherwise(is_candidate))
    )
    return (
        candidates.select(
            "question_id", "api_id", "score", F.explode_outer("common").alias("token")
        )
        .join(
            postings.filter(F.col("as_common")).hint("merge"),
            ["api_id", "token"],
            "left",
        )
        .groupBy("question_id", "api_id")
        .agg((F.max("score") + F.coalesce(F.sum("weight"), F.lit(0))).alias("score"))
    )


def _search_postings(questions: pa.Table, postings: pa.Table, count: int) -> pa.Table:
    """Return each question's top `count` records in one shard, among those that share a token with it.

    Tokens are processed rarest first. Once the remaining tokens cannot move an unseen record into the
    top k, they are looked up only for the current candidates (MaxScore; Turtle and Flood, 1995).
    """
    api_ids, doc_indices = np.unique(
        pc.list_flatten(postings["api_ids"]).to_numpy(), return_inverse=True
    )
    weights = pc.list_flatten(postings["weights"]).to_numpy()
    token_to_id = {
        token: token_id for token_id, token in enumerate(postings["token"].to_pylist())
    }
    lengths = pc.list_value_length(postings["api_ids"]).to_numpy().astype(int)
    offsets = lengths.cumsum() - lengths
    max_abs_weights = np.maximum.reduceat(np.abs(weights), offsets)
    partial_scores = np.zeros(len(api_ids))
    seen = np.zeros(len(api_ids), bool)

    def get_posting_list(token_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(offsets[token_id], offsets[token_id] + lengths[token_id])
        return doc_indices[span], weights[span]

    def search_top_k(text: str) -> tuple[np.ndarray, np.ndarray]:
        pending_tokens = [
            token_to_id[token] for token in text.split(" ") if token in token_to_id
        ]
        pending_tokens.sort(key=lambda token_id: -lengths[token_id])
        seen_docs = candidates = np.empty(0, int)
        while pending_tokens:
            token_docs, token_weights = get_posting_list(pending_tokens.pop())
            seen_docs = candidates = np.concatenate(
                [seen_docs, token_docs[~seen[token_docs]]]
            )
            seen[token_docs] = True
            partial_scores[token_docs] += token_weights
            if (
                pending_tokens
                and count <= len(seen_docs) < lengths[pending_tokens].sum()
            ):
                min_score = (
                    np.partition(partial_scores[seen_docs], -count)[-count]
                    - max_abs_weights[pending_tokens].sum()
                    - 1e-6
                )
                if min_score > 0:
                    candidates = seen_docs[partial_scores[seen_docs] >= min_score]
                    break
        scores = partial_scores[candidates]
        partial_scores[seen_docs], seen[seen_docs] = 0, False
        for token_docs, token_weights in map(get_posting_list, pending_tokens):
            positions = np.minimum(
                np.searchsorted(token_docs, candidates), len(token_docs) - 1
            )
            scores += np.where(
                token_docs[positions] == candidates, token_weights[positions], 0
            )
        if len(candidates) > count:
            is_top_k = scores >= np.partition(scores, -count)[-count] - 1e-6
            candidates = candidates[is_top_k]
            scores = scores[is_top_k]
        top_indices = np.lexsort((candidates, scores.round(TIE_DECIMALS)))[-count:]
        return api_ids[candidates[top_indices]], scores[top_indices]

    top_ids, scores = zip(*map(search_top_k, questions["text"].to_pylist()))
    question_ids = np.repeat(
        questions["question_id"].to_numpy(), [len(ids) for ids in top_ids]
    )
    return pa.table(
        {
            "question_id": question_ids,
            "api_id": np.concatenate(top_ids),
            "score": np.concatenate(scores),
        }
    )


def _assign_shards(postings: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add each record's `shard_no`. Records are sorted by their rarest common token, so a topic spans few shards."""
    is_rare = F.col("holders") <= _RARE_TOKEN_MAX_DOC_FREQ
    records = (
        postings.join(bounds, ["hub", "token"])
        .groupBy("hub", "api_id")
        .agg(
            F.min(F.struct(is_rare, "holders", "token"))["token"].alias("topic"),
            F.count("*").alias("size"),
        )
    )
    cumulative_sizes = with_running_total(
        records, F.col("size"), ["topic", "api_id"], ["hub"]
    )
    shard_no = F.floor((F.col("so_far") - 1) / _TILE_POSTINGS).alias("shard_no")
    return postings.join(cumulative_sizes.select("api_id", shard_no), "api_id")


def _select_candidate_shards(questions: pa.Table, ceilings: pa.Table) -> pa.Table:
    """Select the shards whose `bound` reaches a question's `needed` score, or the highest-bound shard if that is null.

    `bound` is an upper bound on any score in a shard: the sum of the shard's `ceilings` over the question's tokens.
    """
    shard_nos, shard_indices = np.unique(
        ceilings["shard_no"].to_numpy(), return_inverse=True
    )
    by_token = ceilings.append_column(
        "row", pa.array(np.arange(len(ceilings)))
    ).group_by("token", use_threads=False)
    token_to_rows = dict(
        zip(
            *by_token.aggregate([("row", "list")])
            .select(["token", "row_list"])
            .to_pydict()
            .values()
        )
    )
    max_weights = ceilings["ceiling"].to_numpy()
    routes = []
    for question_id, text, min_score in zip(
        *questions.select(["question_id", "text", "needed"]).to_pydict().values()
    ):
        rows = np.array(
            [row for token in text.split(" ") for row in token_to_rows.get(token, ())],
            int,
        )
        matched_shards = np.unique(shard_indices[rows])
        upper_bounds = np.bincount(shard_indices[rows], max_weights[rows])[
            matched_shards
        ].astype(float)
        selected = (
            np.argsort(-upper_bounds)[:1]
            if min_score is None
            else np.flatnonzero(upper_bounds >= min_score)
        )
        routes.append(
            (
                np.full(len(selected), question_id),
                shard_nos[matched_shards[selected]],
                upper_bounds[selected],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*routes))), ["question_id", "shard_no", "bound"]
    )


def _build_posting_lists(postings: DataFrame, questions: DataFrame) -> DataFrame:
    """Collect the sorted `api_ids` and their `weights` for each shard and queried token.

    A shard is replicated to every block of questions, and arrays are much smaller than one row per posting.
    """
    query_tokens = questions.select(
        "hub", F.explode(F.split("text", " ")).alias("token")
    ).distinct()
    return (
        postings.join(query_tokens, ["hub", "token"], "left_semi")
        .groupBy("hub", "shard_no", "token")
        .agg(F.sort_array(F.collect_list(F.struct("api_id", "weight"))).alias("held"))
        .withColumns({"api_ids": F.col("held.api_id"), "weights": F.col("held.weight")})
        .drop("held")
        .checkpoint()
    )


def _search_shards(visits: DataFrame, lists: DataFrame, count: int) -> DataFrame:
    """Return the top `count` records and their `score` for each question-shard pair in `visits`."""
    return search_in_tiles(
        Side(
            visits.select("hub", "shard_no", "question_id", "text"),
            "question_id",
            _QUESTIONS_PER_TILE,
        ),
        # Shard size is already bounded, and a shard's posting lists must stay in the same tile.
        Side(lists, "shard_no", 2 * _TILE_POSTINGS),
        ["hub", "shard_no"],
        lambda question_block, shard: _search_postings(question_block, shard, count),
        "question_id bigint, api_id bigint, score double",
    )


def _search_candidate_shards(
    questions: DataFrame, lists: DataFrame, ceilings: DataFrame, count: int
) -> DataFrame:
    """Search each question's highest-bound shard, then only the shards whose bound reaches the k-th score found there."""

    def route_to_shards(queries: DataFrame) -> DataFrame:
        sides = Side(queries, "question_id", _ROUTED_QUESTIONS_PER_TILE), Side(
            ceilings, "shard_no", _TILE_POSTINGS
        )
        return search_in_tiles(
            *sides,
            ["hub"],
            _select_candidate_shards,
            "question_id bigint, shard_no bigint, bound double",
        )

    top_shards = (
        route_to_shards(questions.withColumn("needed", F.lit(None).cast("double")))
        .groupBy("question_id")
        .agg(F.max_by("shard_no", "bound").alias("shard_no"))
        .checkpoint()
    )
    initial_results = _search_shards(
        questions.join(top_shards, "question_id"), lists, count
    ).checkpoint()
    min_scores = initial_results.groupBy("question_id").agg(
        F.when(F.count("*") >= count, F.min("score") - 1e-6).alias("needed")
    )
    remaining_shards = (
        route_to_shards(
            questions.join(min_scores.fillna(-np.inf, "needed"), "question_id")
        )
        .join(top_shards, ["question_id", "shard_no"], "left_anti")
        .checkpoint()
    )
    return initial_results.unionByName(
        _search_shards(questions.join(remaining_shards, "question_id"), lists, count)
    )


def bm25_top_apis(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    count: int = 5,
    input_format: str = "parquet",
) -> DataFrame:
    """Retrieve the exact top `count` API records for each question by BM25 over the raw record text.

    Common tokens match nearly every question to nearly every record, so joining on all tokens would approach a cross join.
    Joining on rare tokens alone resolves most questions. The rest search the index's `postings` in place. A catalog
    too large for one task is split into `shards`, which are pruned per question using the upper bounds in `ceilings`.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    ensure_checkpoint_dir(spark)
    index_dir = f"{index_dir or new_scratch_path(spark)}/keywords"
    reader = spark.read.format(input_format).option("mode", "FAILFAST")
    questions = reader.schema(API_QUESTIONS).load(
        f"{data_dir}/api_questions.{input_format}"
    )

    if versions := list_completed_versions(spark, index_dir, "bounds"):
        index_path = versions[max(versions)]
    else:
        index_path = new_version_path(spark, index_dir)
        apis = reader.schema(API_DOCS).load(f"{data_dir}/api_docs.{input_format}")
        content_hash = F.sha2(F.to_json(F.struct("hub", "record")), 256)
        apis.select(content_hash.alias("content"), "api_id").write.parquet(
            f"{index_path}/copies"
        )
        _compute_term_statistics(apis).write.parquet(f"{index_path}/terms")
        term_stats = spark.read.schema(TERMS_SCHEMA).parquet(f"{index_path}/terms")
        _build_postings(apis, term_stats).write.parquet(f"{index_path}/postings")
        postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{index_path}/postings")
        bounds = postings.groupBy("hub", "token").agg(
            F.count("*").alias("holders"),
            F.max("weight").alias("highest"),
            F.min("weight").alias("lowest"),
        )
        if postings.count() > _TILE_POSTINGS:
            _assign_shards(postings, bounds.checkpoint()).write.parquet(
                f"{index_path}/shards"
            )
            # Clamp the upper bound at 0: a record without the token scores 0 for it, which exceeds a negative weight.
            max_weight = F.greatest(F.max("weight"), F.lit(0.0)).alias("ceiling")
            ceilings = (
                spark.read.parquet(f"{index_path}/shards")
                .groupBy("hub", "shard_no", "token")
                .agg(max_weight)
            )
            ceilings.write.parquet(f"{index_path}/ceilings")
        bounds.write.parquet(f"{index_path}/bounds")
    bounds = spark.read.schema(BOUNDS_SCHEMA).parquet(f"{index_path}/bounds")
    postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{index_path}/postings")
    copies = spark.read.schema("content string, api_id bigint").parquet(
        f"{index_path}/copies"
    )

    questions = questions.select("hub", "question_id", "text").dropna()
    is_sharded = max(
        list_completed_versions(spark, index_dir, "bounds")
    ) in list_completed_versions(spark, index_dir, "ceilings")
    query_tokens = _tokenize_questions(questions, bounds, is_sharded).checkpoint()
    postings = _filter_queried_postings(postings, query_tokens)
    rare_token_results = _join_on_rare_tokens(
        query_tokens, postings, count
    ).checkpoint()
    unresolved = questions.join(
        rare_token_results, "question_id", "left_anti"
    ).checkpoint()
    if not is_sharded:
        posting_lists = _build_posting_lists(
            postings.withColumn("shard_no", F.lit(0)), unresolved
        )
        shard_results = _search_shards(
            unresolved.withColumn("shard_no", F.lit(0)), posting_lists, count
        )
    else:
        shards, ceilings = (
            spark.read.parquet(f"{index_path}/{table}")
            for table in ("shards", "ceilings")
        )
        shard_results = _search_candidate_shards(
            unresolved, _build_posting_lists(shards, unresolved), ceilings, count
        )
    rank_window = Window.partitionBy("question_id").orderBy(
        F.round("score", TIE_DECIMALS).desc(), F.desc("api_id")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    top_records = (
        rare_token_results.unionByName(shard_results)
        .select("*", rank)
        .filter(F.col("rank") <= count)
    )
    return (
        with_copies(top_records, copies, "api_id", F.desc("api_id"), count)
        .select("question_id", rank, "api_id", "score")
        .filter(F.col("rank") <= count)
    )


def _normalize_embeddings(rows: DataFrame, id_col: Column) -> DataFrame:
    """L2-normalize embeddings, dropping zero and non-finite ones, and assign one `space` per hub and dimension."""
    squares = F.transform("embedding", lambda x: x.cast("double") * x)

    def normalize(squared_norm: Column) -> Column:
        is_valid = (squared_norm > 0) & (squared_norm < float("inf"))
        return F.when(
            is_valid,
            F.array(F.transform("embedding", lambda x: x / F.sqrt(squared_norm))),
        )

    optional_unit_vector = F.aggregate(
        squares, F.lit(0.0), lambda acc, x: acc + x, normalize
    )
    space = F.concat_ws(" ", F.array_size("embedding").cast("string"), "hub")
    return rows.select(
        space.alias("space"),
        id_col.alias("id"),
        F.explode(optional_unit_vector).alias("vector"),
    )


def _load_or_build_vector_index(
    apis: DataFrame, index_dir: str, cell_rows: int, rounds: int, seed: int = 0
) -> list[DataFrame]:
    """Load the members, cells and copies tables of the index in `index_dir`, building and saving it first if missing.

    The index breaks ties by lowest id. Its ids are the bitwise NOT of `api_id`, so the highest `api_id` ranks first.
    """
    spark = apis.sparkSession
    if versions := list_completed_versions(spark, index_dir, "cells"):
        index_path = versions[max(versions)]
    else:
        index_path = new_version_path(spark, index_dir)
        vectors = _normalize_embeddings(apis, F.bitwise_not("api_id"))
        vectors = vectors.withColumn(
            "content", F.sha2(F.to_json(F.struct("space", "vector")), 256)
        )
        distinct_vectors = vectors.groupBy("content", "space", "vector").agg(
            F.min("id").alias("id")
        )
        members, cells = build_index(distinct_vectors, cell_rows, rounds, seed)
        vectors.select("content", F.col("id").alias("neighbour")).write.parquet(
            f"{index_path}/copies"
        )
        members.write.parquet(f"{index_path}/members")
        cells.write.parquet(f"{index_path}/cells")
    schemas = {
        "members": MEMBERS_SCHEMA,
        "cells": CELLS_SCHEMA,
        "copies": "content string, neighbour bigint",
    }
    return [
        spark.read.schema(schema).parquet(f"{index_path}/{table}")
        for table, schema in schemas.items()
    ]


def cosine_top_apis(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    count: int = 5,
    input_format: str = "parquet",
) -> DataFrame:
    """Retrieve the exact top `count` API records for each question by cosine similarity of their embeddings."""
    if count < 1:
        raise ValueError("count must be at least 1")
    reader = spark.read.format(input_format).option("mode", "FAILFAST")
    apis = reader.schema(API_DOCS).load(f"{data_dir}/api_docs.{input_format}")
    questions = reader.schema(API_QUESTIONS).load(
        f"{data_dir}/api_questions.{input_format}"
    )

    index_dir = f"{index_dir or new_scratch_path(spark)}/vectors"
    members, cells, copies = _load_or_build_vector_index(
        apis, index_dir, _EXACT_CELL_ROWS, _TRAINING_ROUNDS
    )
    neighbours = nearest_neighbours(
        _normalize_embeddings(questions, F.col("question_id")), members, cells, count
    )
    return keep_nearest(
        with_copies(neighbours, copies, "neighbour", F.col("neighbour"), count), count
    ).select(
        F.col("id").alias("question_id"),
        "rank",
        F.bitwise_not("neighbour").alias("api_id"),
        (1 - F.col("distance")).alias("score"),
    )


def approx_top_apis(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    count: int = 5,
    input_format: str = "parquet",
    seed: int = 42,
    trial_questions: int = 1000,
) -> DataFrame:
    """Approximate `cosine_top_apis` with at least 90% recall, scanning only part of the catalog for each question.

    The fraction to scan is calibrated against an exact search on a hash-based sample of `trial_questions` questions.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    reader = spark.read.format(input_format).option("mode", "FAILFAST")
    apis = reader.schema(API_DOCS).load(f"{data_dir}/api_docs.{input_format}")
    questions = reader.schema(API_QUESTIONS).load(
        f"{data_dir}/api_questions.{input_format}"
    )

    index_dir = f"{index_dir or new_scratch_path(spark)}/cells-{seed}"
    members, cells, copies = _load_or_build_vector_index(
        apis, index_dir, _APPROXIMATE_CELL_ROWS, _TRAINING_ROUNDS, seed
    )
    query_vectors = _normalize_embeddings(questions, F.col("question_id"))
    neighbours = approximate_neighbours(
        query_vectors, members, cells, count, TARGET_RECALL, trial_questions, seed
    )
    return keep_nearest(
        with_copies(neighbours, copies, "neighbour", F.col("neighbour"), count), count
    ).select(
        F.col("id").alias("question_id"),
        "rank",
        F.bitwise_not("neighbour").alias("api_id"),
        (1 - F.col("distance")).alias("score"),
    )


def near_duplicate_apis(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 42,
) -> DataFrame:
    """Cluster the near-duplicate APIs in each hub, which would otherwise compete for the top retrieval results.

    Two APIs are linked if their embeddings have a cosine similarity of at least `threshold`. A locality-sensitive hashing
    join finds each link with probability at least `recall`. Returns every API with its `n_links`, `class_id` (the smallest
    id in its connected component) and `class_size`. An API without a valid embedding forms a singleton cluster.
    """
    apis = spark.read.schema(API_DOCS).parquet(f"{data_dir}/api_docs.parquet")
    clusters = cluster_near_vectors(
        _normalize_embeddings(apis, F.col("api_id")), threshold, recall, seed
    )
    return apis.join(
        clusters.withColumnRenamed("id", "api_id"), "api_id", "left"
    ).select(
        "api_id",
        "hub",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "api_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def near_duplicate_recall(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 42,
    step: int = 100,
) -> DataFrame:
    """Measure the link recall of `near_duplicate_apis` per hub, to validate its settings on a catalog.

    Ground truth is an exact search for the APIs whose id is divisible by `step`. `recall` is null if they have no links.
    """
    apis = spark.read.schema(API_DOCS).parquet(f"{data_dir}/api_docs.parquet")
    vectors = _normalize_embeddings(apis, F.col("api_id"))
    ground_truth = count_exact_neighbours(
        vectors.filter(F.col("id") % step == 0), vectors, threshold
    ).withColumnRenamed("id", "api_id")
    return (
        near_duplicate_apis(spark, data_dir, threshold, recall, seed)
        .join(ground_truth, "api_id", "left")
        .groupBy("hub")
        .agg(
            F.count("*").alias("apis"),
            F.count("true_links").alias("searched"),
            F.sum(F.coalesce("true_links", F.lit(0))).alias("true_links"),
            F.sum(F.nvl2("true_links", "n_links", F.lit(0))).alias("found_links"),
        )
        .withColumn("recall", F.try_divide("found_links", "true_links"))
    )


def retriever_hit_rate(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compare BM25 and cosine retrieval per hub by hit rate at 1 and 5 against each question's ground-truth API."""
    apis = spark.read.schema(API_DOCS).parquet(f"{data_dir}/api_docs.parquet")
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )

    join_keys = ["question_id", "api_id"]
    bm25_ranks = bm25_top_apis(spark, data_dir, index_dir).select(
        *join_keys, F.col("rank").alias("bm25")
    )
    cosine_ranks = cosine_top_apis(spark, data_dir, index_dir).select(
        *join_keys, F.col("rank").alias("cosine")
    )
    return (
        questions.select("hub", *join_keys)
        .join(apis, "api_id", "left_semi")
        .join(bm25_ranks.hint("merge"), join_keys, "left")
        .join(cosine_ranks.hint("merge"), join_keys, "left")
        .unpivot("hub", ["bm25", "cosine"], "retriever", "rank")
        .groupBy("hub", "retriever")
        .agg(
            F.count("*").alias("questions"),
            F.count_if(F.col("rank") == 1).alias("hits_at_1"),
            F.count("rank").alias("hits_at_5"),
        )
        .withColumn("rate_at_1", F.col("hits_at_1") / F.col("questions"))
        .withColumn("rate_at_5", F.col("hits_at_5") / F.col("questions"))
    )


def build_retrieval_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
    retriever: str = "bm25",
    count: int = 1,
    input_format: str = "parquet",
) -> DataFrame:
    """Write `prompts` that combine each question with its hub's instructions and the top `count` retrieved records.

    `retriever` is bm25, cosine or approximate. If `count` is 0, the prompts contain no records and no index
    is needed.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    retrievers = {
        "bm25": bm25_top_apis,
        "cosine": cosine_top_apis,
        "approximate": approx_top_apis,
    }
    if retriever not in retrievers:
        raise ValueError(
            f"unknown retriever {retriever!r}; choose from {', '.join(retrievers)}"
        )
    reader = spark.read.format(input_format).option("mode", "FAILFAST")
    apis = reader.schema(API_DOCS).load(f"{data_dir}/api_docs.{input_format}")
    questions = reader.schema(API_QUESTIONS).load(
        f"{data_dir}/api_questions.{input_format}"
    )

    prompt_inputs = questions.select("question_id", "hub", "text").filter(
        F.col("text").isNotNull()
    )
    if count == 0:
        prompt_inputs = prompt_inputs.withColumns(
            {"api_id": F.lit(None).cast("bigint"), "docs_block": F.lit("")}
        )
    else:
        retrieved_docs = (
            retrievers[retriever](spark, data_dir, index_dir, count, input_format)
            .join(apis.select("api_id", "record"), "api_id")
            .groupBy("question_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rank", "api_id", "record"))
                ).alias("docs")
            )
        )
        doc_lines = F.transform(
            "docs", lambda doc, i: F.format_string("\nAPI %d: %s", i, doc["record"])
        )
        prompt_inputs = prompt_inputs.join(
            retrieved_docs, "question_id", "left"
        ).withColumns(
            {
                "api_id": F.get("docs.api_id", 0),
                "docs_block": F.concat_ws("", F.lit(DOCUMENTS_HEADING), doc_lines),
            }
        )

    domain = get_json_string(parse_json_strict("record"), "$.domain")
    hub_domains = apis.groupBy("hub").agg(
        F.sort_array(F.collect_set(domain)).alias("domains")
    )
    instructions = F.format_string(INSTRUCTIONS, "hub", F.array_join("domains", ", "))
    prompts = (
        prompt_inputs.join(hub_domains, "hub", "left")
        .withColumn("domains", F.coalesce("domains", F.array()))
        .withColumn("prompt", F.concat("text", F.lit("\n"), instructions, "docs_block"))
        .select("question_id", "hub", "api_id", "domains", "docs_block", "prompt")
    )
    output_path = f"{new_version_path(spark, out_dir)}/prompts.jsonl"
    prompts.write.json(output_path, ignoreNullFields=False)
    return spark.read.schema(prompts.schema).json(output_path)
