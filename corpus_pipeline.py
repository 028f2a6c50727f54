"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, mask and encode.

Every stage takes the Spark session, the output of the previous stage, and the data directory. All but the last return
only `DOCUMENT_COLUMNS`; any other input columns are dropped. Empty input produces empty output, and every stage
processes the full text of each document without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.byte_pairs import encode_texts, read_ranks
from callgauge.llm.decontamination import find_contamination
from callgauge.llm.language import fit_languages, identify_languages
from callgauge.llm.near_duplicates import group_similar
from callgauge.llm.personal_data import find_personal_data, mask_spans
from callgauge.operators.batches import limit_batch_bytes
from callgauge.sources.folders import new_version_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Broadcast the keys of documents to drop up to this many rows (about 50 MB). Above that, the anti join shuffles the texts.
MAX_BROADCAST_DOCUMENTS = 500_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels, and drop texts that match none of those languages.

    Null texts and texts without letters are also dropped. A null `lang` does not cause a row to be dropped, and is filled
    with the predicted language. Rows are classified independently, so duplicate rows are all kept or all dropped.
    """
    limit_batch_bytes(spark)
    accepted_docs = identify_languages(docs, fit_languages(docs)).filter(
        ~F.col("rejected")
    )
    return accepted_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (0.8 similarity on 5-word shingles).

    Rows with the same id and text are deduplicated to one. Texts without words never match other texts, and are kept.
    """
    limit_batch_bytes(spark)
    # Wrap the key in a struct so that null ids compare as equal.
    duplicates = (
        group_similar(docs, shingle_words=5, threshold=0.8)
        .groupBy(F.struct("doc_id", "text_sha256").alias("document"), "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
        .checkpoint()
    )
    num_duplicates, has_duplicate_rows = duplicates.agg(
        F.count("*"), F.bool_or("is_first")
    ).first()
    keys_to_drop = duplicates.filter(~F.col("is_first"))
    if num_duplicates <= MAX_BROADCAST_DOCUMENTS:
        keys_to_drop = F.broadcast(keys_to_drop)

    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_sha256")
    deduplicated_docs = docs.withColumn("document", F.struct("doc_id", digest)).join(
        keys_to_drop, "document", "left_anti"
    )
    if has_duplicate_rows:
        deduplicated_docs = deduplicated_docs.dropDuplicates(["document"])
    return deduplicated_docs.select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages from the `benchmark` table in `sf_dir`.

    Each row is checked on its own text; null and empty texts are kept.
    """
    limit_batch_bytes(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contaminated_keys = (
        find_contamination(docs, benchmark)
        .filter(F.col("contaminated"))
        .select(F.struct("doc_id", "text_hash").alias("document"))
        .checkpoint()
    )
    if contaminated_keys.count() <= MAX_BROADCAST_DOCUMENTS:
        contaminated_keys = F.broadcast(contaminated_keys)
    return (
        docs.withColumn(
            "document", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
        )
        .join(contaminated_keys, "document", "left_anti")
        .select(DOCUMENT_COLUMNS)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, and recompute `n_chars` for the modified texts.

    No rows are dropped. Rows without PII are unchanged, including their null values.
    """
    return (
        find_personal_data(docs.select(DOCUMENT_COLUMNS))
        .withColumn("text", mask_spans(F.col("text"), F.col("spans")))
        .withColumn(
            "n_chars",
            F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` using the byte-level BPE vocabulary in `TOKENIZER_DIR`.

    Returns one row per input row, including duplicates. A null text has no tokens.
    """
    limit_batch_bytes(spark)
    encoded = encode_texts(docs.select(DOCUMENT_COLUMNS), read_ranks())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output under `out_dir`."""
    run_dir = new_version_path(spark, out_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{run_dir}/{name}.parquet")
    return docs
