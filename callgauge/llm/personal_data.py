"""Detect and mask personal data (PII) using only built-in Spark functions.

Regex rules detect well-formed email addresses, IP addresses, card numbers and phone numbers. These *seeds* are used
to bootstrap the contexts in which PII appears in the corpus, so that identifiers no rule covers are detected too.

1. Every seed and every identifier-like token is a *mention*. The words around a mention form its lexical
   *patterns*, such as `call me _` or `account: _`.
2. Patterns and distinct values form a bipartite graph. A pattern's confidence is the smoothed mean confidence of its
   values, and a value gets the decayed confidence of its best accepted pattern. Each round propagates confidence one
   step further from the seeds, and the decay limits semantic drift.
3. A mention that matches an accepted pattern is labeled as PII of kind `identifier`.

Pattern learning shuffles only mentions. Each distinct value counts once, so duplicates cannot get a pattern accepted
or skew a task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.sources.folders import ensure_checkpoint_dir

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"
PII_KINDS = [*PII_PATTERNS, LEARNED_KIND]

# A token of letters, digits and separators that contains a digit or an @ and ends in a letter or digit.
_IDENTIFIER_CHAR = r"[\p{L}\p{N}._@/+-]"
_IDENTIFIER_PATTERN = rf"(?<!{_IDENTIFIER_CHAR})(?=[\p{{L}}._/+-]*+[0-9@]){_IDENTIFIER_CHAR}{{5,}}[\p{{L}}\p{{N}}]"
_CONTEXT_CHARS = 60

# Use a broadcast join for up to this many spans (about 50 MB). Above that, the documents are shuffled.
_MAX_BROADCAST_SPANS = 400_000


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers, doubling the stride at each step."""
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(steps, values, scan_step)


def _passes_rule(kind: Column, value: Column) -> Column:
    """Return whether a regex match passes the validation check for its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    # The Luhn checksum doubles every second digit from the right and subtracts 9 from results above 9.
    luhn_terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    passes_luhn = (
        F.aggregate(luhn_terms, F.lit(0), lambda acc, term: acc + term.cast("int")) % 10
        == 0
    )
    is_valid_ip = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", is_valid_ip)
        .when((kind == "card") & F.length(digits).between(12, 19), passes_luhn)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or identifier-like token: `document`, `kind`, `start`, `end`, `value`, `patterns`.

    `document` holds the document ID and a hash of the text. Offsets are zero-based code points, with `end` exclusive.
    """
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
        "text",
    )

    # A regex splits a text into alternating gaps and matches, so their cumulative lengths give the match offsets.
    def extract_matches(kind: str, regex: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(regex), 0)
        return F.transform(
            F.filter(F.array(values), lambda matched: F.size(matched) > 0),
            lambda matched: F.struct(
                F.lit(kind).alias("kind"),
                matched.alias("values"),
                F.split("text", regex).alias("gaps"),
            ),
        )

    lengths = F.transform(
        "values", lambda value, i: F.length(F.get("gaps", i)) + F.length(value)
    )
    matches = F.transform(
        _prefix_scan(lengths, lambda left, right: left + right),
        lambda end, i: F.struct(
            end.alias("end"),
            F.get("values", i).alias("value"),
            F.right(F.get("gaps", i), F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )
    mentions = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select(
            "document",
            F.inline(
                F.concat(
                    *(
                        extract_matches(*rule)
                        for rule in (
                            PII_PATTERNS | {LEARNED_KIND: _IDENTIFIER_PATTERN}
                        ).items()
                    )
                )
            ),
        )
        .select("document", "kind", F.inline(matches))
        .filter(
            (F.col("kind") == LEARNED_KIND)
            | _passes_rule(F.col("kind"), F.col("value"))
        )
    )

    # Patterns use only the mention's line. Numbers are normalized to 0, and punctuation attaches to the preceding word.
    left_context, right_context = (
        F.trim(
            F.regexp_replace(
                F.regexp_replace(F.lower(context), r"\s+", " "), "[0-9]+", "0"
            )
        )
        for context in (
            F.substring_index("before", "\n", -1),
            F.substring_index("after", "\n", 1),
        )
    )
    word_regex = r"(?<!\p{L})\p{L}++\P{L}*+"
    context_cols = {
        "one_before": F.regexp_substr(left_context, F.lit(f"{word_regex}$")),
        "two_before": F.regexp_substr(
            left_context, F.lit(f"{word_regex}{word_regex}$")
        ),
        "one_after": F.regexp_substr(right_context, F.lit(r"^\P{L}*+\p{L}++")),
        "two_after": F.regexp_substr(
            right_context, F.lit(rf"^\P{{L}}*+{word_regex}\p{{L}}++")
        ),
    }
    patterns = F.array(
        F.concat("one_before", F.lit(" _")),
        F.concat("two_before", F.lit(" _")),
        F.concat("one_before", F.lit(" _ "), "one_after"),
        F.concat(F.lit("_ "), "two_after"),
    )
    return mentions.withColumns(context_cols).select(
        "document",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
        F.array_compact(patterns).alias("patterns"),
    )


def learn_patterns(
    mentions: DataFrame, min_confidence: float, rounds: int, decay: float, doubt: float
) -> DataFrame:
    """Return each accepted `pattern` and its `confidence`, given mentions with `value`, `patterns` and `is_seed`."""
    mentions = mentions.select(
        F.xxhash64("value").alias("instance"), "patterns", "is_seed"
    )
    edges = (
        mentions.select("instance", F.explode("patterns").alias("pattern"))
        .distinct()
        .checkpoint()
    )
    seeds = mentions.filter(F.col("is_seed")).select(
        "instance", F.lit(1.0).alias("confidence")
    )

    # Checkpoint scores before joining so that Spark plans plain shuffle joins, whose skewed keys it can split.
    scores = seeds
    for _ in range(rounds):
        instances = (
            scores.groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
            .checkpoint()
        )
        accepted = (
            edges.join(instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                (
                    F.sum(F.col("confidence").cast("decimal(10, 9)"))
                    / (F.count("*") + doubt)
                ).alias("confidence")
            )
            .filter(F.col("confidence") >= min_confidence)
            .checkpoint()
        )
        inferred = edges.join(accepted, "pattern").select(
            "instance", (decay * F.col("confidence")).alias("confidence")
        )
        scores = seeds.unionByName(inferred)
    return accepted


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    min_confidence: float = 0.6,
    rounds: int = 3,
    decay: float = 0.9,
    doubt: float = 3.0,
) -> DataFrame:
    """Add a `spans` column with the `start`, `end` and `kind` of each piece of PII in `text`.

    Offsets are zero-based code points, with `end` exclusive. Spans are sorted by start, then in `PII_KINDS` order.
    Each rule takes its leftmost non-overlapping matches and drops those that fail validation. Spans from different
    rules may overlap, but learned spans never overlap another span. Mentions listed in the `value` column of `known`
    are used as additional seeds and are also reported.

    A pattern is accepted if its confidence is at least `min_confidence`. `doubt` is a smoothing pseudocount: each
    pattern is scored as if it had that many extra non-PII values, so it needs several seeds. Confidence is propagated
    for `rounds` iterations and multiplied by `decay` in each.

    Null or empty texts have no spans, and long texts are not truncated. Each row gets the spans of its own text, so
    duplicate and null IDs are safe. Empty input returns an empty result. Other columns pass through, and an existing
    `spans` column is replaced.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    ensure_checkpoint_dir(docs.sparkSession)

    # Drop tokens that overlap a seed, since they are part of it and add no information.
    is_rule_match = F.col("kind") != LEARNED_KIND
    asc_window = Window.partitionBy("document").orderBy("start")
    desc_window = Window.partitionBy("document").orderBy(F.col("start").desc())
    overlaps_seed = (
        F.max(F.when(is_rule_match, F.col("end"))).over(asc_window) > F.col("start")
    ) | (F.min(F.when(is_rule_match, F.col("start"))).over(desc_window) < F.col("end"))
    mentions = (
        find_mentions(docs)
        .distinct()
        .withColumn("is_part", ~is_rule_match & F.coalesce(overlaps_seed, F.lit(False)))
        .filter(~F.col("is_part"))
        .withColumn("is_seed", is_rule_match)
    )
    if known is not None:
        known_df = (
            known.select("value", F.lit(True).alias("is_listed"))
            .distinct()
            .checkpoint()
        )
        mentions = mentions.join(known_df, "value", "left").withColumn(
            "is_seed", F.coalesce("is_listed", "is_seed")
        )
    mentions = mentions.checkpoint()

    accepted_patterns = learn_patterns(
        mentions, min_confidence, rounds, decay, float(doubt)
    )
    span_cols = ["document", "start", "end", "kind"]
    learned_spans = (
        mentions.filter(~F.col("is_seed"))
        .select(*span_cols, F.explode("patterns").alias("pattern"))
        .join(accepted_patterns, "pattern", "left_semi")
    )
    ranked_span = F.struct(
        "start",
        F.array_position(F.lit(PII_KINDS), F.col("kind")).alias("rank"),
        "end",
        "kind",
    )
    spans_by_doc = (
        mentions.filter(F.col("is_seed"))
        .select(span_cols)
        .unionByName(learned_spans.select(span_cols))
        .groupBy("document")
        .agg(
            F.transform(
                F.sort_array(F.collect_set(ranked_span)),
                lambda span: span.dropFields("rank"),
            ).alias("spans")
        )
        .checkpoint()
    )
    if (
        spans_by_doc.agg(F.sum(F.size("spans"))).first()[0] or 0
    ) <= _MAX_BROADCAST_SPANS:
        spans_by_doc = F.broadcast(spans_by_doc)

    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return (
        docs.drop("spans")
        .select(F.struct("*").alias("row"), join_key.alias("document"))
        .join(spans_by_doc, "document", "left")
        .select("row.*", F.coalesce("spans", F.array()).alias("spans"))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag such as `[EMAIL]`. Spans must be sorted; overlapping spans share a tag."""

    # Indexing a character array takes constant time at any offset, unlike `substring`.
    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.sequence(start, end), lambda i: F.when(i < end, characters[i])
                ),
                "",
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    inputs = F.struct(
        F.split(text, "").alias("characters"),
        _prefix_scan(spans["end"], F.greatest).alias("covered"),
    )
    return F.when(
        F.size(spans) > 0, F.transform(F.array(inputs), build_masked_text)[0]
    ).otherwise(text)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans of each document, with per-kind counts and a SHA-256 digest of the rule-based spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = F.col("spans.kind")
    return find_personal_data(docs).select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
