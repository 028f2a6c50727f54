"""Mine collocations from exact counts of all frequent phrases in a corpus.

Phrases are counted by direct addressing, which avoids a hash table entry or a Spark row per occurrence.

1. Texts are tokenized once and stored in *blocks*, each dictionary-encoded against its own vocabulary.
2. Each language's words are ranked by frequency, and the ranks are joined to every block's vocabulary. A word that is
   too rare for any frequent phrase has no rank and acts as a phrase delimiter, like punctuation.
3. Bigrams are the cells of a matrix indexed by rank. Its rows are partitioned into *stripes* with equal numbers of
   occurrences, and each task splits its stripe into square *tiles*. Ranking concentrates most occurrences in a few
   tiles, which are counted in dense arrays. Sparse tiles are sorted in coordinate (COO) format.
4. The frequent bigrams are ranked in turn and become the rows of the next matrix, whose cells are trigrams, and so
   on.

To handle skew, a word that exceeds one stripe is salted across several by a hash of the words that follow it, and
each block pre-aggregates identical n-grams. This bounds the load per task however frequent a word or phrase is.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.llm.blocks import store_blocks
from callgauge.llm.matrices import pack_integers, unpack_integers
from callgauge.llm.words import mix64
from callgauge.operators.ranking import with_ranks, with_running_total

# Characters that end a phrase, and the language code used when `lang` is null.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

# Scores are integers from 0 to this value.
SCORE_SCALE = 1_000_000

# A ranked vocabulary larger than this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20

# A tile is 256 x 256 ranks, and is dense if it has at least one entry per eight cells.
_TILE_SIDE_BITS = 8
_TILE_CELLS = 1 << 2 * _TILE_SIDE_BITS
_DENSE_TILE_THRESHOLD = _TILE_CELLS // 8

_BLOCK_SCHEMA = (
    "lang string, n_words long, words array<binary>, counts array<long>, codes binary"
)


def _encode_block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """Dictionary-encode texts into distinct `words` and `codes` (1-based word indices, with 0 for a delimiter)."""
    separators = bytes.maketrans(
        b"\t" + PHRASE_DELIMITERS, b" " + b"\n" * len(PHRASE_DELIMITERS)
    )
    normalized = (
        b"\n".join([b"", *texts]).lower().translate(separators).replace(b"\n", b" \n ")
    )
    tokens = pc.split_pattern(pa.array([normalized], pa.large_binary()), b" ").flatten()
    encoded = tokens.filter(pc.greater(pc.binary_length(tokens), 0)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)[1:]
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [counts.sum()],
            "words": pa.ListArray.from_arrays(
                [0, len(counts)], encoded.dictionary[1:].cast(pa.binary())
            ),
            "counts": pa.ListArray.from_arrays([0, len(counts)], counts),
            "codes": [pack_integers(codes)],
        }
    )


def _encode_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Encode the texts into per-language blocks, buffering about `block_bytes` at a time."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, buffered_bytes = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                buffers[lang].append(text.as_py() or b"")
                buffered_bytes += len(buffers[lang][-1]) + 64
                if buffered_bytes >= block_bytes:
                    yield from map(_encode_block, buffers, buffers.values())
                    buffers, buffered_bytes = defaultdict(list), 0
        yield from map(_encode_block, buffers, buffers.values())

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return docs.select(
        lang.alias("lang"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(encode, _BLOCK_SCHEMA)


def _rank_words(block_vocab: DataFrame, min_count: int, stripe_words: int) -> DataFrame:
    """Return each language's frequent words with their `count`, 1-based `rank` and assigned stripe range."""
    counts = (
        block_vocab.groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    ranked = with_ranks(counts, ["lang"], rank=[F.desc("count"), "word"])
    return with_running_total(ranked, F.col("count"), ["rank"], ["lang"]).select(
        *ranked.columns,
        F.expr(f"(so_far - count) div {stripe_words:d}").alias("first_stripe"),
        F.expr(f"greatest(count div {stripe_words:d}, 1)").alias("stripes"),
    )


def _partition_ngrams_by_stripe(
    block: pa.StructScalar, max_words: int
) -> pa.RecordBatch:
    """Return a block's distinct n-grams and counts, one row per stripe. Ranks are zero-padded to `max_words`."""
    codes = unpack_integers(block["codes"].as_py())
    vocab = block["known"].values
    rank, first_stripe, stripes = by_code = np.zeros((3, codes.max() + 1), np.int64)
    by_code[:, vocab.field("code").to_numpy()] = [
        vocab.field(name) for name in ("rank", "first_stripe", "stripes")
    ]

    codes = np.pad(codes * (rank[codes] > 0), (0, max_words)).astype(np.int32)
    ngram_starts = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    code_cols = [codes[ngram_starts]]
    for offset in range(1, max_words):
        code_cols.append(codes[ngram_starts + offset] * (code_cols[-1] > 0))
    ngrams = pa.table(code_cols, [str(offset) for offset in range(max_words)])
    ngrams = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    code_cols = [ngrams[str(offset)].to_numpy() for offset in range(max_words)]

    salt = np.zeros(len(ngrams), np.uint64)
    for next_codes in code_cols[1:]:
        salt = mix64(salt + rank[next_codes].view(np.uint64))
    stripe = (
        first_stripe[code_cols[0]] + (salt >> 1).view(np.int64) % stripes[code_cols[0]]
    )
    order = np.argsort(stripe)
    stripe_ids, starts = np.unique(stripe[order], return_index=True)
    entries = np.stack(
        [
            *(rank[col[order]] for col in code_cols),
            ngrams["count_all"].to_numpy()[order],
        ]
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(block["lang"], len(stripe_ids)),
            "stripe": stripe_ids,
            "is_shared": stripes[code_cols[0][order[starts]]] > 1,
            "runs": pa.array(
                map(pack_integers, np.split(entries, starts, axis=1)[1:]), pa.binary()
            ),
        }
    )


def _count_cells(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum weights by matrix cell. Return each entry's cell address and the sums indexed by address."""
    rows = rows - rows.min()
    tiles = (rows >> _TILE_SIDE_BITS) * ((columns.max() >> _TILE_SIDE_BITS) + 1) + (
        columns >> _TILE_SIDE_BITS
    )
    cell_offsets = (rows % (1 << _TILE_SIDE_BITS) << _TILE_SIDE_BITS) + columns % (
        1 << _TILE_SIDE_BITS
    )
    tile_ids, entry_counts = np.unique(tiles, return_counts=True)
    dense_tiles = tile_ids[entry_counts >= _DENSE_TILE_THRESHOLD]
    is_dense = np.isin(tiles, dense_tiles)

    addresses = np.searchsorted(dense_tiles, tiles) * _TILE_CELLS + cell_offsets
    dense_sums = np.bincount(
        addresses[is_dense], weights[is_dense], len(dense_tiles) * _TILE_CELLS
    )

    sparse_idx = np.flatnonzero(~is_dense)
    cells = tiles * _TILE_CELLS + cell_offsets
    sparse_idx = sparse_idx[np.argsort(cells[sparse_idx])]
    is_new_cell = np.diff(cells[sparse_idx], prepend=-1) > 0
    addresses[sparse_idx] = len(dense_sums) + np.cumsum(is_new_cell) - 1
    sparse_sums = np.add.reduceat(weights[sparse_idx], np.flatnonzero(is_new_cell))
    return addresses, np.concatenate([dense_sums.astype(np.int64), sparse_sums])


def _mine_frequent_phrases(
    runs: np.ndarray, prefix_ranks: np.ndarray, length: int, min_counts: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the frequent `length`-word prefixes of the n-grams with their counts, then recurse to longer ones.

    Each column of `runs` is an n-gram's word ranks followed by its count, and `prefix_ranks` holds the rank of its
    first `length` - 1 words. `min_counts` holds the minimum count for this length and for each longer one.
    """
    if not min_counts or not len(prefix_ranks):
        return
    addresses, sums = _count_cells(prefix_ranks, runs[length - 1], runs[-1])
    frequent = np.flatnonzero(sums >= min_counts[0])
    frequent = frequent[np.argsort(-sums[frequent])]
    rank_by_address = np.full(len(sums), -1, np.int32)
    rank_by_address[frequent] = np.arange(len(frequent))
    ranks = rank_by_address[addresses].astype(np.int64)

    example_idx = np.empty(len(frequent), np.int64)
    example_idx[ranks[ranks >= 0]] = np.flatnonzero(ranks >= 0)
    yield runs[:length, example_idx].T, sums[frequent]
    can_extend = (ranks >= 0) & (runs[length] > 0)
    yield from _mine_frequent_phrases(
        runs[:, can_extend], ranks[can_extend], length + 1, min_counts[1:]
    )


def _count_encoded_phrases(
    docs: DataFrame, max_words: int, min_count: int, block_bytes: int, stripe_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the frequent phrases (`lang`, `ranks`, `count`), frequent words, and word count `n` per language."""
    if max_words < 2 or min(min_count, block_bytes, stripe_words) < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count, block_bytes and stripe_words at least 1"
        )
    blocks = store_blocks(_encode_blocks(docs, block_bytes))
    block_vocab = blocks.select(
        "block", "lang", F.posexplode(F.arrays_zip("words", "counts"))
    ).select(
        "block",
        "lang",
        (F.col("pos") + 1).alias("code"),
        F.col("col.words").alias("word"),
        F.col("col.counts"),
    )
    words = _rank_words(
        block_vocab.withColumnRenamed("counts", "count"), min_count, stripe_words
    ).checkpoint()
    vocab_bytes = (
        words.agg(F.sum(F.octet_length("word") + F.octet_length("lang") + 64)).first()[
            0
        ]
        or 0
    )
    rank_lookup = (
        block_vocab.join(
            F.broadcast(words) if vocab_bytes <= MAX_BROADCAST_BYTES else words,
            ["lang", "word"],
        )
        .groupBy("block")
        .agg(
            F.collect_list(F.struct("code", "rank", "first_stripe", "stripes")).alias(
                "known"
            )
        )
    )

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_ngrams_by_stripe(block, max_words)
            for batch in batches
            for block in batch.to_struct_array()
        )

    def count_stripe(stripe: pa.Table) -> pa.Table:
        ngrams = np.hstack(
            [
                unpack_integers(packed.as_py()).reshape(max_words + 1, -1)
                for packed in stripe["runs"]
            ]
        )
        # For a word salted across stripes, only maximum-length phrases have complete counts within a stripe.
        # Shorter phrases have partial counts, so they cannot be pruned yet.
        min_counts = [1 if stripe["is_shared"][0].as_py() else min_count] * (
            max_words - 2
        ) + [min_count]
        return pa.concat_tables(
            pa.table(
                {
                    "lang": pa.repeat(stripe["lang"][0], len(counts)),
                    "ranks": pa.ListArray.from_arrays(
                        np.arange(len(ranks) + 1) * ranks.shape[1], ranks.reshape(-1)
                    ),
                    "count": counts,
                }
            )
            for ranks, counts in _mine_frequent_phrases(
                ngrams, ngrams[0], 2, min_counts
            )
        )

    phrases = (
        blocks.select("block", "lang", "codes")
        .join(rank_lookup.hint("merge"), "block")
        .mapInArrow(
            partition_ngrams, "lang string, stripe long, is_shared boolean, runs binary"
        )
        .groupBy("lang", "stripe")
        .applyInArrow(count_stripe, "lang string, ranks array<long>, count long")
        .groupBy("lang", "ranks")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    return (
        phrases.checkpoint(),
        words,
        blocks.groupBy("lang").agg(F.sum("n_words").alias("n")),
    )


def _decode_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace each phrase's `ranks` with its text, in a `phrase` column."""
    tokens = F.sort_array(
        F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))
    )["word"]
    return (
        phrases.select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(words.select("lang", "rank", "word"), ["lang", "rank"])
        .groupBy(*phrases.columns)
        .agg(F.array_join(tokens, " ").alias("phrase"))
        .drop("ranks")
    )


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    block_bytes: int = 8 << 20,
    stripe_words: int = 1 << 19,
) -> DataFrame:
    """Return the `count` of each `phrase` of 2 to `max_words` words with at least `min_count` occurrences in a `lang`.

    Words are split on spaces and tabs, A-Z are lowercased, and phrases never span `PHRASE_DELIMITERS`.
    Occurrences may overlap. `block_bytes` and `stripe_words` control task size and do not affect the result.

    Only `text` and `lang` are read. A null text is treated as empty, and a null language as "und". Duplicate rows
    are counted, and texts are never truncated. The result is empty if the input is empty or has no frequent phrase.
    """
    phrases, words, _ = _count_encoded_phrases(
        docs, max_words, min_count, block_bytes, stripe_words
    )
    return _decode_phrases(phrases, words).select("lang", "phrase", "count")


def _drop_subsumed_phrases(
    phrases: DataFrame, subsumption_threshold: Fraction
) -> DataFrame:
    """Drop a phrase if a single longer one accounts for at least `subsumption_threshold` of its occurrences."""
    size = F.size("ranks")

    def get_subphrases(length: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), size - length + 1),
            lambda start: F.slice("ranks", start, length),
        )

    subphrases = (
        phrases.filter(size > 2)
        .withColumn(
            "ranks",
            F.explode(
                F.flatten(F.transform(F.sequence(F.lit(2), size - 1), get_subphrases))
            ),
        )
        .groupBy("lang", "ranks")
        .agg(F.max("count").cast("decimal(19, 0)").alias("within"))
    )
    scaled_count = (
        F.col("count").cast("decimal(19, 0)") * subsumption_threshold.numerator
    )
    is_retained = F.col("within").isNull() | (
        F.col("within") * subsumption_threshold.denominator < scaled_count
    )
    return (
        phrases.join(subphrases, ["lang", "ranks"], "left")
        .filter(is_retained)
        .drop("within")
    )


def _with_min_split_score(phrases: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Add each phrase's count `a`, its minimum split `score`, and that split's left and right counts `l` and `r`."""
    phrase_count, left_count, right_count = (
        F.col(name).cast("decimal(16, 0)") for name in ("a", "l", "r")
    )
    score = F.call_function(
        "div", phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    )
    return (
        phrases.withColumnRenamed("count", "a")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("ranks") - 1)))
        .withColumn("head", F.slice("ranks", 1, F.col("cut")))
        .withColumn("tail", F.slice("ranks", F.col("cut") + 1, F.size("ranks")))
        .join(subphrases.toDF("lang", "head", "l"), ["lang", "head"])
        .join(subphrases.toDF("lang", "tail", "r"), ["lang", "tail"])
        .groupBy("lang", "ranks", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "ranks", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_threshold: float = 0.5,
    top: int = 2000,
    block_bytes: int = 8 << 20,
    stripe_words: int = 1 << 19,
) -> DataFrame:
    """Return the `top` phrases of each language, ranked by association score.

    For a phrase that occurs `a` times, split into sides that occur `l` and `r` times, the `score` is a^2 / (l * r) in
    integer millionths. The lowest-scoring split is used, and the first one on ties. A phrase is dropped as subsumed
    if a single longer frequent phrase accounts for at least `subsumption_threshold` of its occurrences.

    Returns `lang`, 1-based `rank`, `phrase`, `a`, `l`, `r`, the language's word count `n`, and `score`. Ties on score
    are broken by count, then by the phrase's UTF-8 bytes. Tokenization, nulls, long texts, duplicate rows, extra
    columns and empty input are handled as in `count_phrases`.
    """
    phrases, words, word_totals = _count_encoded_phrases(
        docs, max_words, min_count, block_bytes, stripe_words
    )
    unigrams = words.select("lang", F.array("rank").alias("ranks"), "count")
    subphrases = unigrams.unionByName(phrases.filter(F.size("ranks") < max_words))
    scored = _with_min_split_score(
        _drop_subsumed_phrases(
            phrases, Fraction(subsumption_threshold).limit_denominator()
        ),
        subphrases,
    )

    # A language's top-k is a subset of the top-k of its hash buckets. Keep ties until the phrases are decoded.
    bucket = F.pmod(
        F.xxhash64("ranks"),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucket_rank = F.rank().over(
        Window.partitionBy("lang", bucket).orderBy(F.desc("score"), F.desc("a"))
    )
    candidates = (
        scored.withColumn("standing", bucket_rank)
        .filter(F.col("standing") <= top)
        .drop("standing")
    )
    return (
        with_ranks(
            _decode_phrases(candidates, words),
            ["lang"],
            rank=[F.desc("score"), F.desc("a"), "phrase"],
        )
        .filter(F.col("rank") <= top)
        .join(word_totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
) -> DataFrame:
    """Return the highest-scoring collocations per language for the documents in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mine_collocations(docs, max_words, min_count, top=top)
