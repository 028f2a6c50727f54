"""Jobs that build fine-tuning datasets from documents and logged responses from external models.

Documents are split into chunks. A teacher model generates questions for each chunk and a chain-of-thought answer
for each question; those responses are logged with the document. Each dataset row pairs a question with its
oracle (source) chunk and some distractor chunks, so a model learns to find the evidence in retrieved context.

Chunks have a dense index, so uniform sampling is a hash modulo the chunk count and fetching the sampled chunks
is a single equi-join. Sampling depends only on the seed and the question key, never on partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    parse_json_strict,
    get_json_string,
)
from callgauge.operators.ranking import with_ranks, with_running_total
from callgauge.sources.folders import (
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.imports import import_documents
from callgauge.sources.schemas import SOURCE_DOCS

CHUNK_SIZE = 512
QUESTION_KEY = ["doc_id", "chunk_no", "line_no"]
DATASET_COLUMNS = [
    *QUESTION_KEY,
    "id",
    "type",
    "question",
    "oracle_context",
    "cot_answer",
    "context",
    "instruction",
]

# Spark data source format for each supported output file type.
FILE_FORMATS = {"jsonl": "json", "parquet": "parquet"}

# Input columns required by each dataset format.
REQUIRED_COLUMNS = {
    "unchanged": [],
    "completion": ["instruction", "cot_answer"],
    "chat": ["instruction", "cot_answer"],
    "eval": ["instruction", "cot_answer", "question"],
}

# Final-answer prefix, completion stop token, and default system message.
ANSWER_TAG = "<ANSWER>: "
STOP_TOKEN = "<STOP>"
SYSTEM_MESSAGE = (
    "The following is a conversation with an AI assistant. "
    "The assistant is helpful, clever, friendly and gives concise and accurate answers."
)

# Teacher model prompt templates for API records and for all other document types.
API_QUESTIONS_PROMPT = "Write requests that a user could solve with this API, one per line, without naming the API.\n\n%s"
TEXT_QUESTIONS_PROMPT = "Write questions that this passage answers in a few words, one per line, and nothing else.\n\n%s"
API_ANSWER_PROMPT = "Request: %s\nAPI: %s\nWrite the call that serves the request."
TEXT_ANSWER_PROMPT = (
    "Question: %s\nPassage: %s\nReason step by step, quoting the passage between ##begin_quote## and "
    "##end_quote##. End with a line that starts with <ANSWER>: and holds only the answer."
)

_PROGRESS_SCHEMA = "chunk_index bigint, question_request string, rows int"
_MAX_BATCHES = 8
_MIN_BATCH_SIZE = 1_000_000
_PROBABILITY_SCALE = 1_000_000_000


@dataclass(frozen=True)
class SamplingConfig:
    """Context sampling settings. When the oracle chunk is omitted, an extra distractor replaces it."""

    distractors: int = 3
    own_chunk_probability: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if self.distractors < 0 or not 0 <= self.own_chunk_probability <= 1:
            raise ValueError(
                "distractors must not be negative, and the probability must lie from 0 to 1"
            )


# Chunking


def _extract_document_text() -> Column:
    """Return the content of a text or API document, or the `text` field of a JSON document; null if unreadable."""
    doctype = F.col("doctype")
    json_text = get_json_string(parse_json_strict("content"), "$.text")
    return F.when(doctype.isin("txt", "api"), F.col("content")).when(
        doctype == "json", json_text
    )


def _split_fixed_size_chunks(docs: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Split documents into chunks of `size` characters, each with its logged `reply`. API records are not split."""
    if size < 1:
        raise ValueError("the chunk size must be positive")

    def attach_reply(chunk: Column, chunk_no: Column) -> Column:
        return F.struct(
            chunk_no.alias("chunk_no"),
            chunk.alias("chunk"),
            F.get("replies", chunk_no).alias("reply"),
        )

    # A single regex scan is linear, whereas each `substring` call would rescan the UTF-8 string from the start.
    pattern = F.when(F.col("doctype") == "api", "(?s).+").otherwise(
        f"(?s).{{1,{size}}}"
    )
    chunk_texts = F.regexp_extract_all(_extract_document_text(), pattern, 0)
    return docs.select(
        "doc_id", "doctype", F.inline(F.transform(chunk_texts, attach_reply))
    )


def chunk_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = CHUNK_SIZE,
    loose_files: bool = False,
) -> DataFrame:
    """Split text, JSON and API documents into fixed-size `chunks`, writing those that yield none to `quarantine`.

    If `loose_files` is set, documents are imported recursively from the files in `data_dir` instead of a table.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    run_dir = new_version_path(spark, out_dir)
    if loose_files:
        docs = import_documents(spark, data_dir, run_dir)
    else:
        docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    reason = (
        F.when(~F.col("doctype").isin("txt", "json", "api"), "unsupported_type")
        .when(_extract_document_text().isNull(), "unreadable")
        .otherwise("empty")
    )
    invalid_docs = docs.filter(F.coalesce(_extract_document_text(), F.lit("")) == "")
    invalid_docs.select("doc_id", "path", "doctype", reason.alias("reason")).write.json(
        f"{run_dir}/quarantine.jsonl"
    )

    chunks = _split_fixed_size_chunks(docs, chunk_size).select(
        "doc_id", "chunk_no", "chunk"
    )
    chunks.write.parquet(f"{run_dir}/chunks.parquet")
    return spark.read.schema(chunks.schema).parquet(f"{run_dir}/chunks.parquet")


def semantic_chunks(
    spark: SparkSession, data_dir: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Split documents into chunks at the sentence boundaries with the largest semantic distance.

    The target chunk count is the same as for fixed-size chunking with `chunk_size`. The distance is the cosine
    distance between the logged embeddings of adjacent sentences, or 0 where that is undefined.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")
    sentences = F.col("all_sentences")

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    def score_boundary(_: Column, index: Column) -> Column:
        prev_vec = F.get("sentence_vectors", index - 1)
        curr_vec = F.get("sentence_vectors", index)
        cosine = F.try_divide(
            dot(prev_vec, curr_vec),
            F.sqrt(dot(prev_vec, prev_vec)) * F.sqrt(dot(curr_vec, curr_vec)),
        )
        distance = F.coalesce(F.nanvl(1 - cosine, F.lit(0.0)), F.lit(0.0))
        return F.struct((0.0 - F.round(distance, 9)).alias("order"), index.alias("at"))

    def build_chunk(start: Column, chunk_no: Column) -> Column:
        end = F.coalesce(F.get("starts", chunk_no + 1), F.array_size(sentences))
        text = F.array_join(
            F.transform(F.sequence(start, end - 1), lambda i: F.get(sentences, i)), " "
        )
        return F.struct(
            chunk_no.alias("chunk_no"),
            start.alias("first_sentence"),
            (end - start).alias("sentences"),
            text.alias("chunk"),
        )

    boundaries = F.sort_array(
        F.filter(
            F.transform(sentences, score_boundary), lambda boundary: boundary["at"] > 0
        )
    )
    split_points = F.slice(
        boundaries, 1, F.ceil(F.length("text") / chunk_size).cast("int") - 1
    )["at"]
    return (
        docs.filter(F.col("doctype") != "api")
        .withColumn("text", _extract_document_text())
        .filter(F.col("text") != "")
        .withColumn(
            "all_sentences", F.array_remove(F.split("text", r"(?<=[.?!])\s+"), "")
        )
        .withColumn("starts", F.sort_array(F.array_append(split_points, 0)))
        .select("doc_id", F.inline(F.transform("starts", build_chunk)))
    )


# Teacher model questions and answers


def _parse_question_lines() -> Column:
    """Parse a chunk's logged questions into an array of (`line_no`, `question`, `outcome`) structs.

    Lines without a letter are skipped. API questions are stripped of leading numbering and of anything after
    their closing punctuation.
    """

    def parse_line(line: Column, line_no: Column) -> Column:
        trimmed = F.regexp_extract(line, r"(?s)\p{L}.*\p{L}.?|\p{L}.*", 0)
        text = F.when(F.col("doctype") == "api", trimmed).otherwise(line)
        outcome = F.get("reply.answers", line_no)
        return F.when(
            line.rlike(r"\p{L}"),
            F.struct(
                line_no.alias("line_no"),
                text.alias("question"),
                outcome.alias("outcome"),
            ),
        )

    return F.array_compact(
        F.transform(F.split(F.coalesce("reply.questions", F.lit("")), "\n"), parse_line)
    )


def _build_question_prompt() -> Column:
    template = F.when(F.col("doctype") == "api", API_QUESTIONS_PROMPT).otherwise(
        TEXT_QUESTIONS_PROMPT
    )
    return F.printf(template, "chunk")


def _build_answer_prompt() -> Column:
    template = F.when(F.col("doctype") == "api", API_ANSWER_PROMPT).otherwise(
        TEXT_ANSWER_PROMPT
    )
    return F.printf(template, "question", "chunk")


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the teacher model's raw responses into one question per row."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")
    return (
        _split_fixed_size_chunks(docs)
        .select("doc_id", "chunk_no", F.inline(_parse_question_lines()))
        .drop("outcome")
    )


def teacher_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending teacher model requests: question prompts for chunks (null `line_no`) and answer prompts."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    request = F.when(F.col("reply.questions").isNull(), _build_question_prompt()).when(
        F.col("question").isNotNull() & F.col("outcome").isNull(),
        _build_answer_prompt(),
    )
    return (
        _split_fixed_size_chunks(docs)
        .select("*", F.inline_outer(_parse_question_lines()))
        .select(*QUESTION_KEY, request.alias("request"))
        .filter(F.col("request").isNotNull())
    )


def collect_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attach the evaluated model's `answer` or `error` to each question, marking those with neither as pending.

    Writes the `answers` and a `summary` with the error rate.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    error = F.col("outcome.error")
    answer = F.col("outcome.model_answer")
    status = (
        F.when(error.isNotNull(), "error")
        .when(answer.isNotNull(), "answered")
        .otherwise("pending")
    )
    answers = (
        _split_fixed_size_chunks(docs)
        .select("*", F.inline(_parse_question_lines()))
        .withColumns(
            {"status": status, "answer": F.when(error.isNull(), answer), "error": error}
        )
        .select(*QUESTION_KEY, "question", "status", "answer", "error")
    )

    run_dir = new_version_path(spark, out_dir)
    answers.write.json(f"{run_dir}/answers.jsonl", ignoreNullFields=False)
    saved_answers = spark.read.schema(answers.schema).json(f"{run_dir}/answers.jsonl")
    summary = saved_answers.agg(
        F.count("*").alias("questions"), F.count("error").alias("errors")
    )
    summary.withColumn("error_share", F.try_divide("errors", "questions")).write.json(
        f"{run_dir}/summary.jsonl"
    )
    return saved_answers


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the model calls, token counts and throughput for a dataset, per document type and overall."""
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    duration_micros = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast(
        "double"
    )
    tokens = F.col("total_tokens")
    seconds = F.col("seconds")
    return (
        docs.select("doctype", F.inline(F.array_compact("replies")))
        .fillna(0, ["calls", "prompt_tokens", "completion_tokens"])
        .rollup("doctype")
        .agg(
            F.count("*").alias("replies"),
            F.sum("calls").alias("calls"),
            F.sum("prompt_tokens").alias("prompt_tokens"),
            F.sum("completion_tokens").alias("completion_tokens"),
            (F.sum("prompt_tokens") + F.sum("completion_tokens")).alias("total_tokens"),
            F.min("started_at").alias("first_start"),
            F.max("ended_at").alias("last_end"),
            (F.coalesce(F.sum(duration_micros), F.lit(0)) / 1e6).alias("seconds"),
        )
        .withColumn(
            "tokens_per_second", F.when(seconds > 0, tokens / seconds).otherwise(0.0)
        )
        .select(
            F.when(F.col("doctype").isNull(), "all")
            .otherwise("doctype")
            .alias("scope"),
            "*",
        )
        .fillna("", "doctype")
    )


# Context sampling and dataset construction


def _with_chunk_index(chunks: DataFrame) -> DataFrame:
    """Add a global 1-based `chunk_index` in document order. Only per-document counts are sorted, not chunk text."""
    offsets = with_running_total(
        chunks.groupBy("doc_id").count(), F.col("count"), ["doc_id"]
    )
    index = F.col("so_far") - F.col("count") + F.col("chunk_no") + 1
    return chunks.join(offsets, "doc_id", "left").select(
        *chunks.columns, index.alias("chunk_index")
    )


def _sample_context_slots(
    asked: DataFrame, chunks: DataFrame, chunk_count: int, sampling: SamplingConfig
) -> DataFrame:
    """Sample a shuffled context for each question in `asked`, returning one row per question and `slot`.

    Each row holds the sampled chunk, and `is_own` flags the oracle chunk. If there are too few chunks for the
    requested distractors, all available chunks are used.
    """

    def hash_mod(salt: str, counter: Column, modulus: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(sampling.seed), F.lit(salt), *QUESTION_KEY, counter),
            modulus,
        )

    def sample_excluding(excluded: Column, salt: str) -> Column:
        # Sample a rank among the remaining chunks, then shift it past the excluded indices.
        rank = (
            hash_mod(salt, F.array_size(excluded), chunk_count - F.array_size(excluded))
            + 1
        )
        return F.aggregate(
            F.sort_array(excluded), rank, lambda acc, x: acc + (x <= acc).cast("int")
        )

    oracle = F.array("chunk_index")
    iterations = F.array_repeat(F.lit(0), min(sampling.distractors, chunk_count - 1))
    sampled = F.aggregate(
        iterations,
        oracle,
        lambda acc, _: F.array_append(acc, sample_excluding(acc, "distractor")),
    )
    if sampling.own_chunk_probability < 1 and chunk_count > 1:
        keep_oracle = (
            hash_mod("own", F.lit(0), _PROBABILITY_SCALE)
            < sampling.own_chunk_probability * _PROBABILITY_SCALE
        )
        replacement = sample_excluding(oracle, "stand-in")
        sampled = F.transform(
            sampled,
            lambda index, pos: F.when((pos > 0) | keep_oracle, index).otherwise(
                replacement
            ),
        )
    sort_keys = F.transform(
        sampled,
        lambda index, pos: F.struct(
            hash_mod("order", pos, _PROBABILITY_SCALE), index.alias("index")
        ),
    )

    slots = asked.select(
        *QUESTION_KEY,
        "chunk_index",
        F.posexplode(F.sort_array(sort_keys)["index"]).alias("slot", "drawn"),
    )
    chunk_lookup = chunks.select(
        F.col("chunk_index").alias("drawn"),
        F.col("doc_id").alias("context_doc_id"),
        F.col("chunk_no").alias("context_chunk_no"),
        F.col("chunk").alias("context_text"),
    )
    return (
        slots.join(chunk_lookup.hint("merge"), "drawn")
        .withColumn("is_own", F.col("drawn") == F.col("chunk_index"))
        .drop("drawn", "chunk_index")
    )


def sample_distractors(
    spark: SparkSession,
    data_dir: str,
    distractors: int = 3,
    own_chunk_probability: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Sample a shuffled context for each question, one row per slot. Returns no rows if there are too few chunks."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    chunks = _with_chunk_index(_split_fixed_size_chunks(docs)).checkpoint()
    chunk_count = chunks.count()
    questions = chunks.filter(F.lit(chunk_count > distractors)).select(
        "*", F.inline(_parse_question_lines())
    )
    return _sample_context_slots(
        questions,
        chunks,
        chunk_count,
        SamplingConfig(distractors, own_chunk_probability, seed),
    )


def _with_training_columns(answered_questions: DataFrame) -> DataFrame:
    """Add the remaining `DATASET_COLUMNS` to answered questions that have a `context`."""
    documents = F.transform(
        "context",
        lambda text: F.concat(F.lit("<DOCUMENT>"), text, F.lit("</DOCUMENT>\n")),
    )
    return answered_questions.withColumns(
        {
            "id": F.concat_ws("-", *QUESTION_KEY),
            "type": F.when(F.col("doctype") == "api", "api call").otherwise("general"),
            "oracle_context": F.col("chunk"),
            "cot_answer": F.col("outcome.cot_answer"),
            "instruction": F.concat_ws("", documents, "question"),
        }
    )


def _write_wave(
    wave: DataFrame,
    chunks: DataFrame,
    chunk_count: int,
    sampling: SamplingConfig,
    wave_dir: str,
) -> None:
    """Write the `rows` for a batch of chunks, then one `progress` record per chunk, including chunks with no rows."""
    answered_lines = F.filter(
        _parse_question_lines(), lambda line: line["outcome"]["cot_answer"].isNotNull()
    )
    answered_questions = wave.select("*", F.inline(answered_lines)).drop("reply")
    contexts = (
        _sample_context_slots(answered_questions, chunks, chunk_count, sampling)
        .groupBy(*QUESTION_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "context_text")))[
                "context_text"
            ].alias("context")
        )
    )
    dataset = _with_training_columns(
        answered_questions.join(contexts.hint("merge"), QUESTION_KEY)
    )
    dataset.select(
        *DATASET_COLUMNS, _build_answer_prompt().alias("answer_request")
    ).write.parquet(f"{wave_dir}/rows")

    progress = wave.withColumns(
        {
            "question_request": _build_question_prompt(),
            "rows": F.array_size(answered_lines),
        }
    )
    progress.select("chunk_index", "question_request", "rows").write.parquet(
        f"{wave_dir}/progress"
    )


def _build_in_batches(
    docs: DataFrame,
    work_dir: str,
    chunk_size: int,
    sampling: SamplingConfig,
    wave_chunks: int | None = None,
    enough_rows: int | None = None,
) -> DataFrame:
    """Process chunks in document order, checkpointing each batch, and return all saved rows.

    A rerun resumes with the unprocessed chunks, stopping early once there are `enough_rows`. Each batch scans
    all chunks to fetch its distractors, so the default batch count is small. Each configuration has its own
    subdirectory of `work_dir`, so checkpoints from different configurations are never mixed.
    """
    spark = docs.sparkSession
    chunks_dir = f"{work_dir}/size-{chunk_size}"
    if chunk_versions := list_completed_versions(spark, chunks_dir, "chunks"):
        chunks_path = f"{chunk_versions[max(chunk_versions)]}/chunks"
    else:
        chunks_path = f"{new_version_path(spark, chunks_dir)}/chunks"
        _with_chunk_index(_split_fixed_size_chunks(docs, chunk_size)).write.parquet(
            chunks_path
        )
    chunks = spark.read.parquet(chunks_path)
    chunk_count = chunks.count()

    config_name = f"distractors-{sampling.distractors}-own-{sampling.own_chunk_probability:g}-seed-{sampling.seed}"
    batches_dir = f"{chunks_dir}/{config_name}"
    max_batch_size = wave_chunks or max(
        _MIN_BATCH_SIZE, chunk_count // _MAX_BATCHES + 1
    )
    while True:
        batch_paths = list_completed_versions(spark, batches_dir, "progress").values()
        progress = spark.read.schema(_PROGRESS_SCHEMA).parquet(
            *(f"{path}/progress" for path in batch_paths)
        )
        processed_count, row_count = (
            progress.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
            if batch_paths
            else (0, 0)
        )
        if batch_paths and (
            processed_count >= chunk_count
            or (enough_rows is not None and row_count >= enough_rows)
        ):
            return spark.read.parquet(*(f"{path}/rows" for path in batch_paths)).select(
                *DATASET_COLUMNS
            )
        batch_size = (
            max_batch_size
            if enough_rows is None
            else min(max_batch_size, max(enough_rows - row_count, processed_count))
        )
        batch = chunks.filter(
            F.col("chunk_index").between(
                processed_count + 1, processed_count + batch_size
            )
        )
        _write_wave(
            batch, chunks, chunk_count, sampling, new_version_path(spark, batches_dir)
        )


def build_finetune_set(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    chunk_size: int = CHUNK_SIZE,
    distractors: int = 3,
    own_chunk_probability: float = 1.0,
    seed: int = 42,
    set_format: str = "unchanged",
    file_type: str = "parquet",
    wave_chunks: int | None = None,
) -> DataFrame:
    """Build a dataset of questions, each with its oracle chunk, distractors and the teacher's chain-of-thought answer.

    Progress is checkpointed in `work_dir` up to eight times, or after every `wave_chunks` chunks, and a rerun
    resumes from the last checkpoint. The full dataset is published to `work_dir/published` in the given
    `set_format` (see `convert_set`) and `file_type` (jsonl or parquet).
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    work_dir = work_dir or new_scratch_path(spark)
    file_format = FILE_FORMATS[file_type]
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    dataset = _build_in_batches(
        docs,
        work_dir,
        chunk_size,
        SamplingConfig(distractors, own_chunk_probability, seed),
        wave_chunks,
    )
    run_dir = new_version_path(spark, f"{work_dir}/published")
    _convert_to_format(dataset, set_format).write.save(
        f"{run_dir}/set.{file_type}", file_format, ignoreNullFields=False
    )
    return dataset


def stop_at_row_limit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 500
) -> DataFrame:
    """Build only the first `limit` rows of the fine-tuning dataset and publish them to `work_dir/published`.

    Rows checkpointed in `work_dir` by an earlier run count towards the limit and keep their ids.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    work_dir = work_dir or new_scratch_path(spark)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    dataset = _build_in_batches(
        docs, work_dir, CHUNK_SIZE, SamplingConfig(), enough_rows=limit
    )
    first_rows = (
        with_ranks(dataset, place=QUESTION_KEY)
        .filter(F.col("place") <= limit)
        .withColumn("id", F.format_string("seed_task_%d", F.col("place") - 1))
        .drop("place")
    )
    path = new_version_path(spark, f"{work_dir}/published") + "/set.parquet"
    first_rows.write.parquet(path)
    return (
        spark.read.schema(first_rows.schema)
        .parquet(path)
        .select(*QUESTION_KEY, "id", "question", "cot_answer")
    )


# Export formats for training and evaluation


def _convert_to_format(
    rows: DataFrame,
    set_format: str,
    passthrough_columns: Sequence[str] = (),
    prompt_column: str = "prompt",
    completion_column: str = "completion",
    stop_token: str = STOP_TOKEN,
    system_message: str = SYSTEM_MESSAGE,
) -> DataFrame:
    """Convert a dataset, dropping rows without an instruction or an answer. `passthrough_columns` come first."""
    if set_format not in REQUIRED_COLUMNS:
        raise ValueError(
            f"unknown format {set_format!r}; choose from {', '.join(REQUIRED_COLUMNS)}"
        )
    if missing := [
        name for name in REQUIRED_COLUMNS[set_format] if name not in rows.columns
    ]:
        raise ValueError(
            f"the {set_format} format needs the columns {', '.join(missing)}"
        )
    if set_format == "unchanged":
        return rows

    instruction = F.col("instruction")
    cot_answer = F.col("cot_answer")
    valid_rows = rows.filter((instruction != "") & (cot_answer != ""))
    if set_format == "completion":
        completion = F.concat(cot_answer, F.lit(stop_token))
        return valid_rows.select(
            *passthrough_columns,
            instruction.alias(prompt_column),
            completion.alias(completion_column),
        )
    if set_format == "chat":
        system_turns = [("system", F.lit(system_message))] if system_message else []
        turns = [*system_turns, ("user", instruction), ("assistant", cot_answer)]
        messages = F.array(
            *(
                F.struct(F.lit(role).alias("role"), text.alias("content"))
                for role, text in turns
            )
        )
        return valid_rows.select(*passthrough_columns, messages.alias("messages"))

    def extract_final_answer(text: Column) -> Column:
        return F.when(text != "", F.substring_index(text, ANSWER_TAG, -1))

    last_line = F.substring_index(instruction, "\n", -1)
    context = F.left(instruction, F.length(instruction) - F.length(last_line) - 1)
    answer_columns = (
        ["answer", extract_final_answer(F.col("answer")).alias("final_answer")]
        if "answer" in rows.columns
        else []
    )
    return valid_rows.select(
        *passthrough_columns,
        "question",
        context.alias("context"),
        extract_final_answer(cot_answer).alias("gold_final_answer"),
        *answer_columns,
    )


def convert_set(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    set_format: str = "unchanged",
    file_type: str = "jsonl",
    prompt_column: str = "prompt",
    completion_column: str = "completion",
    stop_token: str = STOP_TOKEN,
    system_message: str = SYSTEM_MESSAGE,
) -> DataFrame:
    """Convert a saved dataset to the completion, chat or eval format, or copy it with its columns unchanged.

    The input is read as JSON Lines if its path ends in .jsonl, otherwise as Parquet. The `file_type` extension
    is appended to the output path if absent. Raises ValueError if a column required by the format is missing.
    """
    dataset = spark.read.load(
        input_path,
        "json" if input_path.endswith(".jsonl") else "parquet",
        mode="FAILFAST",
    )
    converted = _convert_to_format(
        dataset,
        set_format,
        (),
        prompt_column,
        completion_column,
        stop_token,
        system_message,
    )

    path = f"{output_path.removesuffix(f'.{file_type}')}.{file_type}"
    converted.write.save(path, FILE_FORMATS[file_type], ignoreNullFields=False)
    return spark.read.load(path, FILE_FORMATS[file_type], converted.schema)


def _build_dataset_without_distractors(docs: DataFrame) -> DataFrame:
    """Build a dataset whose contexts contain only the oracle chunk, including the evaluated model's `answer`."""
    answered_questions = (
        _split_fixed_size_chunks(docs)
        .select("*", F.inline(_parse_question_lines()))
        .filter(F.col("outcome.cot_answer").isNotNull())
        .withColumn("context", F.array("chunk"))
    )
    return _with_training_columns(answered_questions).select(
        *DATASET_COLUMNS, F.col("outcome.model_answer").alias("answer")
    )


def export_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_type: str = "jsonl",
    stop_token: str = STOP_TOKEN,
) -> DataFrame:
    """Save the dataset without distractors to `set.parquet` and export it as prompt/completion pairs.

    Returns the pairs with their question key columns, which are omitted from the exported files.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")
    run_dir = new_version_path(spark, out_dir)
    _build_dataset_without_distractors(docs).write.parquet(f"{run_dir}/set.parquet")

    dataset = spark.read.parquet(f"{run_dir}/set.parquet")
    pairs = _convert_to_format(
        dataset, "completion", QUESTION_KEY, stop_token=stop_token
    )
    pairs.drop(*QUESTION_KEY).write.save(
        f"{run_dir}/completion.{file_type}", FILE_FORMATS[file_type]
    )
    return pairs


def export_chat(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_type: str = "jsonl",
    system_message: str = SYSTEM_MESSAGE,
) -> DataFrame:
    """Export the dataset without distractors as `chat` conversations. An empty `system_message` is omitted."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    chats = _convert_to_format(
        _build_dataset_without_distractors(docs),
        "chat",
        QUESTION_KEY,
        system_message=system_message,
    )
    path = f"{new_version_path(spark, out_dir)}/chat.{file_type}"
    chats.drop(*QUESTION_KEY).write.save(path, FILE_FORMATS[file_type])
    return chats


def export_eval(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_type: str = "jsonl",
) -> DataFrame:
    """Export the dataset without distractors as `eval` rows: question, context, and gold and model final answers."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    docs = spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")

    eval_rows = _convert_to_format(
        _build_dataset_without_distractors(docs), "eval", QUESTION_KEY
    )
    path = f"{new_version_path(spark, out_dir)}/eval.{file_type}"
    eval_rows.drop(*QUESTION_KEY).write.save(
        path, FILE_FORMATS[file_type], ignoreNullFields=False
    )
    return eval_rows
