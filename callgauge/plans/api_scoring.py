"""Jobs that score model responses to API questions, covering both the API call and the generated program.

Calls are matched against the API catalog. Programs are compared with their question's reference programs by
tokens (BLEU; Papineni et al., 2002), syntax tree and data flow. Trees and flows come from an external parser.
Each response is joined with its references in a single row, so individual n-grams, subtrees and edges are
never shuffled.
"""

import keyword
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    parse_json_strict,
    get_json_string,
)
from callgauge.operators.ranking import groups_fit_in_task
from callgauge.sources.folders import ensure_checkpoint_dir, new_version_path
from callgauge.sources.schemas import API_DOCS, API_QUESTIONS, API_RESPONSES

# Markers that delimit the API call in a response.
CALL_MARKER = "api_call"
PROVIDER_MARKER = "api_provider"

# By default, an API is identified by all of its argument values. KEYWORD_HUB uses only two keyword arguments
# and requires the call marker in responses. VERBATIM_HUB matches every argument except `model` with its keyword.
KEYWORD_HUB = "netdepot"
IDENTIFYING_KEYWORDS = ("repo_or_dir", "model")
VERBATIM_HUB = "layerbay"

# BLEU's maximum n-gram order, the smoothing value for zero counts, and the weight of non-keyword tokens.
ORDERS = 4
EPSILON = 0.1
PLAIN_TOKEN_WEIGHT = 0.2

# Salted join key for responses and questions; `lane` is the salt.
LANE_KEY = ["question_id", "lane"]

# Quoted string with backslash escapes. Possessive quantifiers avoid regex stack overflows on long inputs.
_QUOTED_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NAME_CHARACTER = "[A-Za-z0-9_.]"
_WHITESPACE = " \t\n\r\f\v"

_RESPONSES_PER_LANE = 1000
_LANES_PER_PARTITION = 16
_ANCHOR_LENGTH = 12
_SMALL_CATALOG_THRESHOLD = 8


def _salt_skewed_questions(
    responses: DataFrame, questions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated responses and the questions, both salted and repartitioned by `LANE_KEY`.

    Expensive work follows their join, so questions with many responses are salted by response ID to avoid skew.
    Only those questions are replicated, once per salt value; all others get salt 0.
    """
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    skewed_keys = (
        responses.groupBy("question_id")
        .agg(F.ceil(F.count("*") / _RESPONSES_PER_LANE).alias("lanes"))
        .filter(F.col("lanes") > 1)
        .checkpoint()
    )
    if groups_fit_in_task(skewed_keys):
        skewed_keys = F.broadcast(skewed_keys)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(
        F.coalesce("lanes", F.lit(1)), F.lit(_LANES_PER_PARTITION * num_partitions)
    ).cast("bigint")
    salted = (
        responses.distinct()
        .join(skewed_keys, "question_id", "left")
        .select(
            *responses.columns,
            F.pmod(F.xxhash64("response_id"), num_salts).alias("lane"),
        )
    )
    replicated = questions.join(skewed_keys, "question_id", "left").select(
        *questions.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
    )
    # Force a sort-merge join: Spark would broadcast the questions based on file size, ignoring derived columns.
    return salted.repartition(num_partitions, *LANE_KEY), replicated.repartition(
        num_partitions, *LANE_KEY
    ).hint("merge")


# API call matching


def _split_top_level_arguments(body: Column) -> Column:
    """Split an argument list on commas outside quotes and brackets, and trim each argument."""

    def consume_token(state: Column, token: Column) -> Column:
        is_separator = (token == ",") & (state["depth"] == 0)
        depth_delta = (
            F.when(token.isin("(", "[", "{"), 1)
            .when(token.isin(")", "]", "}"), -1)
            .otherwise(0)
        )
        return F.struct(
            (state["depth"] + depth_delta).alias("depth"),
            F.when(is_separator, F.array_append(state["done"], state["open"]))
            .otherwise(state["done"])
            .alias("done"),
            F.when(is_separator, "")
            .otherwise(F.concat(state["open"], token))
            .alias("open"),
        )

    tokens = F.regexp_extract_all(body, F.lit(rf"(?s){_QUOTED_PATTERN}|[\w\s=.]+|."), 0)
    initial = F.struct(
        F.lit(0).alias("depth"),
        F.array().cast("array<string>").alias("done"),
        F.lit("").alias("open"),
    )
    arguments = F.aggregate(
        tokens,
        initial,
        consume_token,
        lambda state: F.array_append(state["done"], state["open"]),
    )
    return F.array_remove(
        F.transform(arguments, lambda argument: F.btrim(argument, F.lit(_WHITESPACE))),
        "",
    )


def _build_signatures(apis: DataFrame) -> DataFrame:
    """Return the catalog's distinct call signatures, each with its lowest API ID and that API's domain.

    `name` is the function name, `head` its trailing dotted identifier, and `checked` the required substrings.
    """

    def get_required_text(argument: Column) -> Column:
        kwarg_pattern = r"\A(\w+)\s*=(?!=)\s*"
        hub = F.col("hub")
        name = F.regexp_extract(argument, kwarg_pattern, 1)
        value = F.regexp_replace(argument, kwarg_pattern, "")
        text = (
            F.when(hub == KEYWORD_HUB, F.when(name.isin(*IDENTIFYING_KEYWORDS), value))
            .when((hub == VERBATIM_HUB) & (name != "model"), argument)
            .otherwise(value)
        )
        return F.btrim(text, F.lit("'"))

    arguments = _split_top_level_arguments(
        F.regexp_extract("call", r"(?s)\A[^(]+\((.*)\)\s*\z", 1)
    )
    return (
        apis.withColumn("fields", parse_json_strict("record"))
        .withColumns(
            {
                "call": get_json_string("fields", "$.api_call"),
                "domain": get_json_string("fields", "$.domain"),
            }
        )
        .withColumn(
            "name", F.btrim(F.substring_index("call", "(", 1), F.lit(_WHITESPACE))
        )
        .withColumn(
            "checked", F.array_compact(F.transform(arguments, get_required_text))
        )
        .groupBy("hub", "name", "checked")
        .agg(
            F.min("api_id").alias("api_id"),
            F.min_by("domain", "api_id").alias("api_domain"),
        )
        .withColumn(
            "head",
            F.regexp_extract(
                "name", rf"(?<!{_NAME_CHARACTER}){_NAME_CHARACTER}*+\z", 0
            ),
        )
    )


def _distinct_substrings(text: Column, length: Column) -> Column:
    """Return the distinct substrings of the given length."""
    pattern = F.format_string("(?s)(?=(.{%d}))", length)
    return F.when(length == 0, F.lit([""])).otherwise(
        F.array_distinct(F.regexp_extract_all(text, pattern, 1))
    )


def _select_anchors(signatures: DataFrame) -> DataFrame:
    """Select each signature's blocking key (`anchor`): the rarest short substring that any match must contain.

    Many APIs share one function, such as a generic loader, so joining on the name alone would pair all of them
    with every response that calls it. When few APIs share the name, the anchor is empty and matches any response.
    """
    substrings = F.transform(
        "checked",
        lambda text: _distinct_substrings(
            text, F.least(F.length(text), F.lit(_ANCHOR_LENGTH))
        ),
    )
    candidates = signatures.filter(F.array_size("checked") > 0).select(
        "hub",
        "head",
        "api_id",
        F.explode(F.array_union(F.flatten(substrings), F.lit([""]))).alias("anchor"),
    )
    join_key = ["hub", "head", "anchor"]
    cost = F.when(
        (F.col("anchor") == "") & (F.col("count") <= _SMALL_CATALOG_THRESHOLD), 0
    ).otherwise(F.col("count"))
    return (
        candidates.join(candidates.groupBy(*join_key).count().hint("merge"), join_key)
        .groupBy("hub", "head", "api_id")
        .agg(F.min(F.struct(cost, "anchor"))["anchor"].alias("anchor"))
    )


def match_calls(
    responses: DataFrame, questions: DataFrame, apis: DataFrame
) -> DataFrame:
    """Return the lowest matching `api_id`, the `outcome` and the `hub` for each response to a known question."""
    section = F.col("section")
    colon_pos = F.instr("section", ":")
    start = F.when(colon_pos > 0, colon_pos + 2).otherwise(1)
    end = F.length(section) - F.length(F.substring_index(section, ")", -1))
    fallback_text = F.when(F.col("hub") != KEYWORD_HUB, F.col("text"))
    salted_responses, salted_questions = _salt_skewed_questions(
        responses.select("response_id", "model", "question_id", "text"), questions
    )
    extracted_calls = (
        salted_responses.join(
            salted_questions.select(*LANE_KEY, "hub", "domain"), LANE_KEY
        )
        .withColumn(
            "section",
            F.substring_index(
                F.get(F.split("text", CALL_MARKER, 3), 1), PROVIDER_MARKER, 1
            ),
        )
        .withColumn(
            "candidate",
            F.coalesce(F.substr(section, start, end - start + 1), fallback_text),
        )
        .drop("lane", "text", "section")
        .checkpoint()
    )
    signatures = _build_signatures(apis).checkpoint()
    anchors = _select_anchors(signatures).checkpoint()
    anchor_lengths = anchors.groupBy("hub", "head").agg(
        F.collect_set(F.length("anchor")).alias("lengths")
    )
    if groups_fit_in_task(anchors):
        anchors = F.broadcast(anchors)
        anchor_lengths = F.broadcast(anchor_lengths)
    else:
        # AQE only splits the skewed partition of a frequently called function if both join sides are plain shuffles.
        anchor_lengths = anchor_lengths.checkpoint()

    called_names = F.regexp_extract_all(
        "candidate", F.lit(rf"(?<!{_NAME_CHARACTER})({_NAME_CHARACTER}*+)\("), 1
    )
    substrings = F.flatten(
        F.transform(
            "lengths", lambda length: _distinct_substrings(F.col("candidate"), length)
        )
    )
    escaped_name = F.regexp_replace("name", r"(\p{Punct})", r"\\$1")
    calls_function = F.regexp_like(
        "candidate",
        F.concat(F.lit(f"(?<!{_NAME_CHARACTER})"), escaped_name, F.lit(r"\(")),
    )
    matches = (
        extracted_calls.withColumn("head", F.explode(F.array_distinct(called_names)))
        .join(anchor_lengths, ["hub", "head"])
        .select("response_id", "hub", "head", F.explode(substrings).alias("anchor"))
        .join(anchors, ["hub", "head", "anchor"])
        .select("response_id", "api_id")
        .join(signatures, "api_id")
        .join(extracted_calls.select("response_id", "candidate"), "response_id")
        .filter(F.forall("checked", lambda text: F.col("candidate").contains(text)))
        .filter((F.col("name") == F.col("head")) | calls_function)
        .groupBy("response_id")
        .agg(
            F.min("api_id").alias("api_id"),
            F.min_by("api_domain", "api_id").alias("api_domain"),
        )
    )
    outcome = (
        F.when(F.col("candidate").isNull(), "unparsed")
        .when(F.col("api_id").isNull(), "hallucinated")
        .when(F.col("api_domain") == F.col("domain"), "correct")
        .otherwise("wrong_domain")
    )
    return extracted_calls.join(matches, "response_id", "left").select(
        "response_id", "model", "question_id", "api_id", outcome.alias("outcome"), "hub"
    )


def match_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each response's call to the catalog and classify it as correct, wrong-domain, hallucinated or unparsed.

    A response matches an API in its question's hub if it calls the API's function and contains all of the API's
    identifying arguments. It is correct if the matching API with the lowest ID has the question's domain.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    apis = spark.read.schema(API_DOCS).parquet(f"{data_dir}/api_docs.parquet")
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    return match_calls(responses, questions, apis).drop("hub")


def score_api_benchmark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_format: str = "parquet",
    api_file: str = "api_docs",
    question_file: str = "api_questions",
    response_file: str = "api_responses",
) -> DataFrame:
    """Compute API-call accuracy and hallucination rate per model and hub.

    The three file names omit their extension, which is the `input_format`: parquet, or json for JSON Lines.
    Writes `scores`, plus `problems` for responses that are corrupt, unparsed or refer to an unknown question.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    reader = spark.read.format(input_format).option("mode", "FAILFAST")
    apis = reader.schema(API_DOCS).load(f"{data_dir}/{api_file}.{input_format}")
    questions = reader.schema(API_QUESTIONS).load(
        f"{data_dir}/{question_file}.{input_format}"
    )
    raw_responses = spark.read.load(
        f"{data_dir}/{response_file}.{input_format}",
        input_format,
        f"{API_RESPONSES}, broken_line string",
        columnNameOfCorruptRecord="broken_line",
    )
    responses = raw_responses.filter(F.col("broken_line").isNull())

    matched = match_calls(responses, questions, apis).checkpoint()
    scores = (
        matched.groupBy("model", "hub")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("outcome") == "correct").alias("correct"),
            F.count_if(F.col("outcome") == "hallucinated").alias("hallucinated"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("responses"))
        .withColumn("hallucination_rate", F.col("hallucinated") / F.col("responses"))
    )

    unparsed = matched.filter(F.col("outcome") == "unparsed").select(
        "response_id", F.col("outcome").alias("problem")
    )
    orphaned = (
        responses.join(questions, "question_id", "left_anti")
        .select("response_id", F.lit("unknown_question").alias("problem"))
        .distinct()
    )
    corrupt = raw_responses.filter(F.col("broken_line").isNotNull()).select(
        "response_id", F.lit("broken_line").alias("problem"), "broken_line"
    )
    problems = unparsed.unionByName(orphaned).unionByName(
        corrupt, allowMissingColumns=True
    )

    run_dir = new_version_path(spark, out_dir)
    problems.write.json(f"{run_dir}/problems.jsonl")
    scores.write.json(f"{run_dir}/scores.jsonl")
    return spark.read.schema(scores.schema).json(f"{run_dir}/scores.jsonl")


# Program similarity metrics


def _to_multisets(arrays: Column) -> Column:
    """Encode each string array as a multiset by appending an occurrence number to duplicates.

    `array_intersect` on two encoded arrays then keeps each string with the lower of its two counts.
    """

    def with_run_ends(sorted_items: Column) -> Column:
        ends = F.transform(
            sorted_items,
            lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
        )
        return F.struct(
            sorted_items.alias("items"), F.array_compact(ends).alias("ends")
        )

    def suffix_duplicates(runs: Column) -> Column:
        def expand_run(end: Column, run_idx: Column) -> Column:
            item = F.get(runs["items"], end)
            length = end - F.coalesce(F.get(runs["ends"], run_idx - 1), F.lit(-1))
            copies = F.array_repeat(item, length)
            return F.transform(
                copies,
                lambda text, i: F.concat_ws(
                    "\n", text, F.when(i > 0, i.cast("string"))
                ),
            )

        all_distinct = F.array_size(runs["ends"]) == F.array_size(runs["items"])
        return F.when(all_distinct, runs["items"]).otherwise(
            F.flatten(F.transform(runs["ends"], expand_run))
        )

    return F.transform(
        F.transform(
            F.transform(arrays, lambda items: F.sort_array(items)), with_run_ends
        ),
        suffix_duplicates,
    )


def _ngram_multisets(programs: Column, longest: int) -> Column:
    """Return each program's token n-gram multisets, one per order from 1 to `longest`."""

    def build_ngrams(tokens: Column, length: int) -> Column:
        windows = F.slice(tokens, length, F.array_size(tokens))
        return F.transform(
            windows,
            lambda _, i: F.concat_ws(
                " ", *(F.get(tokens, i + k) for k in range(length))
            ),
        )

    return F.transform(
        F.transform(
            programs, lambda code: F.regexp_extract_all(code, F.lit(r"\S+"), 0)
        ),
        lambda tokens: _to_multisets(
            F.array(
                tokens,
                *(build_ngrams(tokens, length) for length in range(2, longest + 1)),
            )
        ),
    )


def _build_ngram_pairs(
    responses: DataFrame, questions: DataFrame, longest: int = ORDERS
) -> DataFrame:
    """Join programs to their references, adding the n-grams (`own`, `refs`) and token lengths of both sides.

    Programs without a reference are dropped. For each n-gram order, `totals` counts the program's n-grams
    (at least 1) and `matches` is the clipped count of those found in a reference.
    """
    programs = responses.filter(F.col("code").isNotNull()).select(
        "response_id", "model", "question_id", "code"
    )
    ref_codes = F.array_compact("refs.code")
    programs, salted_questions = _salt_skewed_questions(
        programs, questions.select("question_id", ref_codes.alias("codes"))
    )
    references = salted_questions.filter(F.array_size("codes") > 0).withColumn(
        "refs", _ngram_multisets(F.col("codes"), longest)
    )

    def count_clipped_matches(ngrams: Column, n: Column) -> Column:
        return F.array_size(
            F.array_intersect(
                ngrams, F.flatten(F.transform("refs", lambda ref: ref[n]))
            )
        )

    candidate_length = F.array_size(F.get("own", 0))
    length_diffs = F.transform(
        "refs",
        lambda ref: F.struct(
            F.abs(F.array_size(ref[0]) - candidate_length),
            F.array_size(ref[0]).alias("length"),
        ),
    )
    return (
        programs.join(references, LANE_KEY)
        .withColumn("own", F.explode(_ngram_multisets(F.array("code"), longest)))
        .withColumns(
            {
                "candidate_length": candidate_length,
                "reference_length": F.array_min(length_diffs)["length"],
                "matches": F.transform("own", count_clipped_matches),
                "totals": F.transform(
                    "own", lambda ngrams: F.greatest(F.array_size(ngrams), F.lit(1))
                ),
            }
        )
    )


def _bleu(ratios: list[Column]) -> Column:
    """Return the geometric mean of the ratios times the brevity penalty, or 0 if no unigram matches."""
    brevity_penalty = F.least(
        F.lit(1.0), F.exp(1 - F.try_divide("reference_length", "candidate_length"))
    )
    return F.when(F.get("matches", 0) == 0, 0.0).otherwise(
        brevity_penalty * F.pow(math.prod(ratios), 1 / len(ratios))
    )


def _corpus_scores(pairs: DataFrame, *by: str) -> DataFrame:
    """Sum n-gram counts and lengths by model and the `by` columns, then compute corpus-level BLEU."""
    matches = F.col("matches")
    totals = F.col("totals")
    ratios = [
        F.when(matches[n] == 0, EPSILON).otherwise(matches[n]) / totals[n]
        for n in range(ORDERS)
    ]
    return (
        pairs.groupBy("model", *by)
        .agg(
            F.count("*").alias("pairs"),
            F.array(*(F.sum(matches[n]) for n in range(ORDERS))).alias("matches"),
            F.array(*(F.sum(totals[n]) for n in range(ORDERS))).alias("totals"),
            F.sum("candidate_length").alias("candidate_length"),
            F.sum("reference_length").alias("reference_length"),
        )
        .withColumn("bleu", _bleu(ratios))
    )


def corpus_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus-level BLEU per model, along with the underlying n-gram counts and lengths."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )
    return _corpus_scores(_build_ngram_pairs(responses, questions))


def sentence_bleu_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence-level BLEU for each program using smoothing methods 0 to 7 of Chen and Cherry (2014).

    The score is null where a method is undefined for the program.
    """
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )

    matches = F.col("matches")
    totals = F.col("totals")
    length = F.col("candidate_length")
    *unsmoothed, fivegram_precision = (
        matches[n] / totals[n] for n in range(ORDERS + 1)
    )

    def smooth_zero_counts(pseudocounts: list[Column]) -> list[Column]:
        return [
            F.when(matches[n] == 0, count).otherwise(matches[n]) / totals[n]
            for n, count in enumerate(pseudocounts)
        ]

    def average_adjacent_orders(precisions: list[Column]) -> list[Column]:
        smoothed = [precisions[0] + 1]
        for precision, next_precision in zip(
            precisions, [*precisions[1:], fivegram_precision]
        ):
            smoothed.append((smoothed[-1] + precision + next_precision) / 3)
        return smoothed[1:]

    cumulative_zeros = [
        sum((matches[k] == 0).cast("int") for k in range(n + 1)) for n in range(ORDERS)
    ]
    length_smoothed = smooth_zero_counts(
        [n + F.try_divide(F.lit(5), F.ln(length)) for n in range(ORDERS)]
    )
    extrapolated = unsmoothed[:2]
    for n in range(2, ORDERS):
        prior = F.try_divide(F.pow(extrapolated[-1], 2), extrapolated[-2])
        extrapolated.append(
            F.when(matches[2] > 0, (matches[n] + 5 * prior) / (length - n + 5))
        )
    precisions_by_method = [
        unsmoothed,
        smooth_zero_counts([F.lit(EPSILON)] * ORDERS),
        [(matches[n] + 1) / (totals[n] + 1) for n in range(ORDERS)],
        smooth_zero_counts([F.pow(0.5, num_zeros) for num_zeros in cumulative_zeros]),
        length_smoothed,
        average_adjacent_orders(unsmoothed),
        extrapolated,
        average_adjacent_orders(length_smoothed),
    ]
    scores = F.posexplode(F.array(*map(_bleu, precisions_by_method))).alias(
        "method", "bleu"
    )
    return _build_ngram_pairs(responses, questions, ORDERS + 1).select(
        "response_id", scores
    )


def _keyword_counts() -> dict[str, Column]:
    """Return `matches` and `totals` expressions for n-gram recall, with keyword unigrams weighted higher."""

    def weighted_count(ngrams: Column, n: Column) -> Column:
        def add_token_weight(acc: Column, token: Column) -> Column:
            is_keyword = F.substring_index(token, "\n", 1).isin(keyword.kwlist)
            return acc + F.when(is_keyword, 1.0).otherwise(PLAIN_TOKEN_WEIGHT)

        return F.when(
            n == 0, F.aggregate(ngrams, F.lit(0.0), add_token_weight)
        ).otherwise(F.array_size(ngrams))

    def sum_matched_weights(ngrams: Column, n: Column) -> Column:
        return F.aggregate(
            "refs",
            F.lit(0.0),
            lambda acc, ref: acc + weighted_count(F.array_intersect(ref[n], ngrams), n),
        )

    def sum_reference_weights(_: Column, n: Column) -> Column:
        return F.aggregate(
            "refs",
            F.lit(0.0),
            lambda acc, ref: acc + F.greatest(weighted_count(ref[n], n), F.lit(1.0)),
        )

    return {
        "matches": F.transform("own", sum_matched_weights),
        "totals": F.transform("own", sum_reference_weights),
    }


def keyword_recall_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall of reference n-grams, with Python keywords weighted higher."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )

    pairs = _build_ngram_pairs(responses, questions).withColumns(_keyword_counts())
    recalls = (
        (F.get("matches", n) / F.get("totals", n)).alias(f"recall_{n + 1}")
        for n in range(ORDERS)
    )
    return _corpus_scores(pairs).select("model", *recalls, F.col("bleu").alias("score"))


def _with_subtrees(rows: DataFrame) -> DataFrame:
    """Replace `trees` with `subtrees`: for each tree, the hashes of its root and non-leaf nodes."""

    # Bracket matching needs a sort by depth, which is too slow with Column expressions. The rest runs natively.
    @F.arrow_udf("array<array<struct<start: int, length: int>>>")
    def find_nodes(tree_lists: pa.Array) -> pa.Array:
        trees = tree_lists.flatten().cast(pa.binary())
        text = np.frombuffer(b"".join(trees.to_pylist()), np.uint8)
        offsets = np.append(0, np.cumsum(pc.binary_length(trees), dtype=np.int64))
        brackets = np.flatnonzero((text == ord("(")) | (text == ord(")")))
        is_open = text[brackets] == ord("(")
        tree_idx = np.searchsorted(offsets, brackets, side="right") - 1
        depth = np.cumsum(2 * is_open - 1) - is_open

        # Within the same tree and depth, each opening bracket pairs with the next bracket to form a node.
        sort_order = np.lexsort((depth, tree_idx))
        left, right = sort_order[:-1], sort_order[1:]
        is_node = (
            is_open[left]
            & (depth[left] == depth[right])
            & (tree_idx[left] == tree_idx[right])
        )
        start_order = np.argsort(left[is_node])
        left = left[is_node][start_order]
        right = right[is_node][start_order]
        is_internal_or_root = (right > left + 1) | (
            right == np.maximum.accumulate(right)
        )
        left = left[is_internal_or_root]
        right = right[is_internal_or_root]

        spans = (
            np.array(
                [
                    brackets[left] - offsets[tree_idx[left]],
                    brackets[right] - brackets[left],
                ],
                np.int32,
            )
            + 1
        )
        nodes = pa.StructArray.from_arrays(list(spans), ["start", "length"])
        nodes_per_tree = pa.ListArray.from_arrays(
            np.searchsorted(tree_idx[left], np.arange(len(trees) + 1)), nodes
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(tree_lists.value_lengths())), nodes_per_tree
        )

    def hash_subtrees(tree: Column, nodes: Column) -> Column:
        return F.transform(
            nodes,
            lambda node: F.xxhash64(F.substr(tree, node["start"], node["length"])),
        )

    subtrees = F.zip_with(
        F.col("trees").cast("array<binary>"), find_nodes("trees"), hash_subtrees
    )
    return rows.withColumn("subtrees", subtrees).drop("trees")


def _count_subtree_matches(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """For each program with a tree, count matching reference subtrees (`matched` of `total`) and syntax errors."""
    programs = responses.filter(F.col("tree").isNotNull()).select(
        "response_id", "model", "question_id", "tree"
    )
    ref_trees = F.coalesce(F.array_compact("refs.tree"), F.array())
    programs, salted_questions = _salt_skewed_questions(
        programs, questions.select("question_id", ref_trees.alias("trees"))
    )
    references = _with_subtrees(salted_questions).select(
        *LANE_KEY, F.flatten("subtrees").alias("wanted")
    )
    match_count = F.array_size(
        F.filter("wanted", lambda subtree: F.array_contains("shared", subtree))
    )
    return (
        _with_subtrees(programs.withColumn("trees", F.array("tree")))
        .join(references, LANE_KEY)
        .withColumn(
            "shared",
            F.explode(
                F.transform(
                    "subtrees", lambda hashes: F.array_intersect(hashes, "wanted")
                )
            ),
        )
        .select(
            "response_id",
            "model",
            match_count.alias("matched"),
            F.array_size("wanted").alias("total"),
            (-F.regexp_count("tree", F.lit("ERROR"))).alias("error_score"),
        )
    )


def syntax_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each program by the reference subtrees it contains; `error_score` is its negated syntax error count.

    Writes each model's corpus-level score to `corpus_scores`.
    """
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )

    score = F.coalesce(F.try_divide("matched", "total"), F.lit(0.0))
    counts = _count_subtree_matches(responses, questions).checkpoint()
    scored = counts.select(
        "response_id", "model", "matched", "total", score.alias("score"), "error_score"
    )
    model_totals = scored.groupBy("model").agg(
        F.sum("matched").alias("matched"), F.sum("total").alias("total")
    )
    model_totals.withColumn("score", score).write.json(
        f"{new_version_path(spark, out_dir)}/corpus_scores.jsonl"
    )
    return scored


def _edge_multisets(flows: Column) -> Column:
    """Return each data flow's edges as a multiset, with variable names normalized to their order of first use."""

    def get_variable_names(edge: Column) -> Column:
        parents = F.array_compact(F.coalesce(edge["parents"], F.array()))
        return F.array_append(parents, F.coalesce(edge["name"], F.lit("")))

    def with_variable_names(flow: Column) -> Column:
        edges = F.array_compact(flow)
        return F.struct(
            edges.alias("edges"),
            F.array_distinct(F.flatten(F.transform(edges, get_variable_names))).alias(
                "names"
            ),
        )

    def normalize_edges(flow: Column) -> Column:
        def serialize_edge(edge: Column) -> Column:
            variable_ids = F.transform(
                get_variable_names(edge),
                lambda name: F.array_position(flow["names"], name),
            )
            return F.concat_ws("", variable_ids.cast("string"), edge["relation"])

        return F.transform(flow["edges"], serialize_edge)

    return _to_multisets(
        F.transform(F.transform(flows, with_variable_names), normalize_edges)
    )


def _count_edge_matches(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """For each program with a data flow, count matching reference edges (`matched` of `total`)."""
    programs = responses.filter(F.col("flow").isNotNull()).select(
        "response_id", "model", "question_id", "flow"
    )
    ref_flows = F.coalesce(F.array_compact("refs.flow"), F.array())
    programs, salted_questions = _salt_skewed_questions(
        programs, questions.select("question_id", ref_flows.alias("flows"))
    )
    references = salted_questions.withColumn("refs", _edge_multisets(F.col("flows")))
    match_count = F.aggregate(
        "refs",
        F.lit(0),
        lambda acc, edges: acc + F.array_size(F.array_intersect(edges, "own")),
    )
    return (
        programs.join(references, LANE_KEY)
        .withColumn("own", F.explode(_edge_multisets(F.array("flow"))))
        .select(
            "response_id",
            "model",
            match_count.alias("matched"),
            F.array_size(F.flatten("refs")).alias("total"),
        )
    )


def dataflow_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each program by the reference data-flow edges it contains, ignoring variable names.

    Writes each model's corpus-level score to `corpus_scores`.
    """
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )

    score = F.coalesce(F.try_divide("matched", "total"), F.lit(0.0))
    scored = (
        _count_edge_matches(responses, questions)
        .checkpoint()
        .withColumn("score", score)
    )
    model_totals = scored.groupBy("model").agg(
        F.sum("matched").alias("matched"), F.sum("total").alias("total")
    )
    model_totals.withColumn("score", score).write.json(
        f"{new_version_path(spark, out_dir)}/corpus_scores.jsonl"
    )
    return scored


def code_similarity(
    spark: SparkSession,
    data_dir: str,
    bleu_weight: float = 0.25,
    keyword_weight: float = 0.25,
    syntax_weight: float = 0.25,
    dataflow_weight: float = 0.25,
) -> DataFrame:
    """Combine each model's four program metrics into one weighted `score` (CodeBLEU; Ren et al., 2020).

    Uses the corpus-level metrics of `corpus_bleu`, `keyword_recall_bleu`, `syntax_match` and `dataflow_match`.
    A metric that cannot be computed for a model defaults to 0.
    """
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )
    questions = spark.read.schema(API_QUESTIONS).parquet(
        f"{data_dir}/api_questions.parquet"
    )

    # Compute both token metrics from the same n-grams in a single pass.
    bleu_counts = (F.col(name).cast("array<double>") for name in ("matches", "totals"))
    counts = F.stack(
        F.lit(2),
        F.lit("bleu"),
        *bleu_counts,
        F.lit("keyword_recall"),
        *_keyword_counts().values(),
    )
    pairs = _build_ngram_pairs(responses, questions).select(
        "model",
        "candidate_length",
        "reference_length",
        counts.alias("metric", "matches", "totals"),
    )
    token_scores = (
        _corpus_scores(pairs, "metric")
        .groupBy("model")
        .pivot("metric", ["bleu", "keyword_recall"])
        .max("bleu")
    )
    match_rate = F.try_divide(F.sum("matched"), F.sum("total"))
    syntax_scores = (
        _count_subtree_matches(responses, questions)
        .groupBy("model")
        .agg(match_rate.alias("syntax"))
    )
    dataflow_scores = (
        _count_edge_matches(responses, questions)
        .groupBy("model")
        .agg(match_rate.alias("dataflow"))
    )

    score = (
        bleu_weight * F.col("bleu")
        + keyword_weight * F.col("keyword_recall")
        + syntax_weight * F.col("syntax")
        + dataflow_weight * F.col("dataflow")
    )
    return (
        token_scores.join(syntax_scores, "model", "full")
        .join(dataflow_scores, "model", "full")
        .fillna(0.0)
        .withColumn("score", score)
    )


def strip_code_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove C-style comments and blank lines from every program, preserving comment markers in string literals."""
    responses = spark.read.schema(API_RESPONSES).parquet(
        f"{data_dir}/api_responses.parquet"
    )

    def blank_if_comment(token: Column) -> Column:
        return F.when(token.startswith("//") | token.startswith("/*"), " ").otherwise(
            token
        )

    tokens = F.regexp_extract_all(
        "code", F.lit(rf"""(?s){_QUOTED_PATTERN}|//[^\n]*|/\*.*?\*/|[^'"/]+|."""), 0
    )
    lines = F.split(F.array_join(F.transform(tokens, blank_if_comment), ""), "\n")
    clean_code = F.array_join(F.filter(lines, lambda line: line.rlike(r"(?U)\S")), "\n")
    return (
        responses.select("response_id", "code")
        .distinct()
        .select("response_id", clean_code.alias("clean_code"))
    )
