"""Score models that emit calls in a custom format, using caller-supplied decoders.

A decoder is built from a Column expression or a Python function (see `functions.reply_formats`). It only extracts
the calls; type inference, validation and score storage are the same as for the built-in formats.
"""

import pkgutil
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.reply_formats import Decoder
from callgauge.plans.checks import judge_results
from callgauge.plans.decoding import SYNTAXES
from callgauge.plans.inference import select_models
from callgauge.plans.leaderboard import materialize_verdicts, store_scores
from callgauge.plans.testset import CONVERSATIONAL_PATTERN, list_entries
from callgauge.sources.folders import new_version_path, new_scratch_path
from callgauge.sources.imports import import_results
from callgauge.sources.schemas import EVAL_CASES, MODEL_REGISTRY

# Name of the default decoder, used for models that have no custom decoder assigned.
BUILTIN_DECODER = "builtin"


def evaluate_custom_replies(
    spark: SparkSession,
    data_dir: str,
    results_dir: str,
    decoders: Mapping[str, Decoder | str] | None = None,
    model_decoders: Mapping[str, str] | None = None,
    score_dir: str | None = None,
) -> DataFrame:
    """Score result files, using custom decoders for the replies of selected models.

    `decoders` maps each name to a decoder or to its import path in the form `MODULE:NAME`.
    `model_decoders` maps models to decoder names; all other models use the built-in decoder. Unknown decoder names
    are rejected before any data is read. A reply that its decoder cannot parse counts as failed.

    `results_dir` uses the `import_results` layout, and cases and models are read from `data_dir`. As in
    `evaluate_results`, scores and failing entries are written to the score store in `score_dir`, from which leaderboards
    can be published. Returns the single-turn replies with their `decoder`, `status`, `call_count` and verdict.
    """
    decoders = {
        name: pkgutil.resolve_name(decoder) if isinstance(decoder, str) else decoder
        for name, decoder in (decoders or {}).items()
    }
    overrides = {
        model: name
        for model, name in (model_decoders or {}).items()
        if name != BUILTIN_DECODER
    }
    if reserved_names := decoders.keys() & {BUILTIN_DECODER, *SYNTAXES}:
        raise ValueError(
            f"these decoder names are built in: {', '.join(sorted(reserved_names))}"
        )
    if unknown_names := set(overrides.values()) - decoders.keys():
        raise ValueError(f"unknown decoders: {', '.join(sorted(unknown_names))}")
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    if overrides:
        select_models(registry, list(overrides))
        registry = registry.withColumn(
            "decoder",
            F.create_map(*map(F.lit, chain(*overrides.items())))[F.col("model")],
        )

    score_dir = score_dir or new_scratch_path(spark)
    import_dir = new_version_path(spark, f"{score_dir}/imports")
    registry.write.parquet(f"{import_dir}/model_registry.parquet")
    results = import_results(spark, results_dir, import_dir)
    entries = list_entries(cases)

    output_columns = [
        "model",
        "entry_id",
        "category",
        "decoder",
        "status",
        "call_count",
        "valid",
        "error_type",
    ]
    judged_results = judge_results(results, entries, registry, decoders).withColumns(
        {
            "decoder": F.coalesce("decoder", F.lit(BUILTIN_DECODER)),
            "call_count": F.array_size("calls"),
        }
    )
    verdicts = materialize_verdicts(
        judged_results, F.struct(*output_columns).alias("outline")
    )
    store_scores(verdicts, results, entries, registry, score_dir)
    return verdicts.filter(~F.col("category").rlike(CONVERSATIONAL_PATTERN)).select(
        "outline.*"
    )
