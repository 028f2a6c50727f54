"""Expose a data directory's tables and the library's rules for ad hoc SQL queries.

The rules are SQL UDFs rather than Python UDFs, so Catalyst inlines them: they need no Python worker, and filters on
them are optimised like any other expression.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from callgauge.functions.json_values import ALLOW_DUPLICATE_KEYS
from callgauge.plans.checks import IGNORED_IN_ARGUMENTS, IGNORED_IN_MESSAGES
from callgauge.plans.testset import CONVERSATIONAL_PATTERN, FORMAT_CATEGORY
from callgauge.sources.schemas import MODEL_RESULTS, TABLES

# Maps each function signature to (description, body). A function may call those defined before it.
SQL_FUNCTIONS = {
    "standard_argument(text STRING)": (
        "A string argument as scoring compares it: in lower case, without spaces and marks.",
        rf"""lower(translate(text, '\'{IGNORED_IN_ARGUMENTS}', '"'))""",
    ),
    "standard_message(text STRING)": (
        "A chat message as scoring searches it: in lower case and without marks, but with its spaces.",
        rf"""lower(translate(text, '\'{IGNORED_IN_MESSAGES}', '"'))""",
    ),
    "entry_category(entry_id STRING)": (
        "The category that an entry id spells out, else unknown.",
        r"coalesce(nullif(regexp_extract(entry_id, r'\A([^:]+)_', 1), ''), 'unknown')",
    ),
    "entry_config(entry_id STRING)": (
        "The prompt format of an entry of the format test, else null.",
        rf"nullif(regexp_extract(entry_id, r'\A{FORMAT_CATEGORY}_[^:]*:([^:]+):', 1), '')",
    ),
    "entry_backend(entry_id STRING)": (
        "The memory backend of a memory entry, else null.",
        r"nullif(regexp_extract(entry_id, r'\Amemory_(kv|vector|rec_sum)_', 1), '')",
    ),
    "entry_case_id(entry_id STRING)": (
        "The id of the case that an entry runs, without its prompt format, backend or search variant.",
        rf"""regexp_replace(
            entry_id,
            r'\A(?:{FORMAT_CATEGORY}_[^:]*:[^:]+:|(memory_)(?:kv|vector|rec_sum)_|(web_search_)(?:base|no_snippet)_)',
            '$1$2')""",
    ),
}

REPLY_AGREEMENT_QUERY = """
    WITH aged AS (
        SELECT entry_id, standard_argument(result) AS reply,
            row_number() OVER (PARTITION BY entry_id, model ORDER BY written_at DESC, write_id DESC) AS age
        FROM {writes}
        WHERE NOT entry_category(entry_id) RLIKE {conversational}
    ),
    camps AS (
        SELECT entry_id, reply, count(*) AS models FROM aged WHERE age = 1 AND reply IS NOT NULL GROUP BY ALL
    ),
    entries AS (
        SELECT entry_id, sum(models) AS models, count(*) AS different_replies, max(models) AS agreeing,
            min(struct(-models, reply)).reply AS usual_reply
        FROM camps
        GROUP BY entry_id
    )
    SELECT entry_id, entry_category(entry_id) AS category, entry_case_id(entry_id) AS case_id,
        entry_config(entry_id) AS config, models, different_replies, agreeing, usual_reply
    FROM entries
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register `SQL_FUNCTIONS` as temporary functions. `DESCRIBE FUNCTION EXTENDED` shows their descriptions."""
    for signature, (comment, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING COMMENT '{comment}' RETURN {body}"
        )


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query on the tables in `data_dir`, with the scoring and ID-parsing functions registered."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    register_sql_functions(spark)
    for table, schema in TABLES.items():
        try:
            spark.read.schema(schema).parquet(
                f"{data_dir}/{table}.parquet"
            ).createOrReplaceTempView(table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Drop any stale view from another data directory so that it is not queried in place of the missing table.
            spark.catalog.dropTempView(table)
    return spark.sql(query)


def reply_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models whose latest replies agree on each single-turn entry, ignoring case, spaces and punctuation.

    If most models fail an entry with the same `usual_reply`, its accepted answer is often wrong. Ties for the most
    common reply are broken by sort order.
    """
    register_sql_functions(spark)
    model_results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    return spark.sql(
        REPLY_AGREEMENT_QUERY,
        writes=model_results,
        conversational=CONVERSATIONAL_PATTERN,
    )
