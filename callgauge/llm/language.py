"""Identify the language of documents with a nearest-centroid classifier that has several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. The training texts of each
language are clustered by spherical k-means, so a language with two scripts or registers gets a centroid for each. A
document is assigned the language of the centroid with the highest cosine similarity, and is *rejected* if that
similarity is too low. Short texts are less similar to every centroid than long ones, so the threshold is calibrated
on training texts of the same size.

The model is fitted by Spark on a bounded sample and broadcast. Classification is a single scan with no shuffle.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.llm.words import iter_text_slices
from callgauge.sources.folders import ensure_checkpoint_dir

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_BITS = 16
_NUM_FEATURES = 1 << _NGRAM_HASH_BITS
# Matches tokens containing a digit or "@" (addresses, numbers, codes), which look the same in every language.
_CODE_TOKEN_PATTERN = re.compile(r"(?<![!-~])[!-/:-?A-~]*+[0-9@][!-~]*+")
# A centroid takes 256 KB, so the model is at most 512 MB.
_MAX_CENTROIDS = 2048


class LanguageModel(NamedTuple):
    """A fitted language classifier. `centroids` has one row per entry of `languages`.

    `sizes` and `cosines` form a calibration curve per language: the median cosine similarity by distinct n-gram count.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    sizes: dict[str, list[float]]
    cosines: dict[str, list[float]]


def _normalize_text(text: bytes) -> str:
    """Lowercase a text and strip its code tokens, unless that would remove all of its letters."""
    lowercased = text.decode(errors="replace").lower()
    if len(text.translate(None, b"0123456789@")) == len(text):
        return lowercased
    stripped = _CODE_TOKEN_PATTERN.sub(" ", lowercased)
    return stripped if any(map(str.isalpha, stripped)) else lowercased


def _count_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct n-grams per text, and the n-gram hashes and counts concatenated in text order.

    Non-letters are treated as spaces, and an n-gram may contain spaces only at its ends, next to a letter.
    """
    padded = [f" {_normalize_text(text)} " for text in texts]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    codes = characters.view(np.uint32) * is_letter + np.uint32(1)
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS,
        [len(text) for text in padded],
    )

    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    is_within_word = np.ones(len(codes) - 1, bool)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] ^ codes[length - 1 :]) * np.uint32(0x9E3779B1)
        if length == 1:
            is_valid = is_letter
        elif length == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        else:
            is_valid = is_within_word = is_within_word[:-1] & is_letter[length - 2 : -1]
        # Invalid n-grams get key 0, which sorts first.
        keys.append(
            (
                (text_keys[: len(hashes)] | hashes >> (32 - _NGRAM_HASH_BITS))
                + np.uint32(1)
            )
            * is_valid
        )
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    unique_keys = keys[starts] - np.uint32(1)
    sizes = np.bincount(unique_keys >> _NGRAM_HASH_BITS, minlength=len(texts))
    return (
        sizes,
        (unique_keys % _NUM_FEATURES).astype(np.int32),
        np.diff(starts, append=len(keys)).astype(np.int32),
    )


def _normalized_tfidf(
    sizes: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return TF-IDF weights with sublinear term frequency, L2-normalized per text. All `sizes` must be nonzero."""
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
    return weights / np.repeat(
        np.sqrt(np.add.reduceat(weights**2, np.cumsum(sizes) - sizes)), sizes
    )


def _cosine_similarities(
    sizes: np.ndarray, ngrams: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return cosine similarities with one row per centroid and one column per text. All `sizes` must be nonzero."""
    starts, ngrams = np.cumsum(sizes) - sizes, ngrams.astype(np.intp)
    return np.array(
        [np.add.reduceat(centroid[ngrams] * weights, starts) for centroid in centroids]
    )


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_train_docs: int = 2000,
    rounds: int = 15,
) -> LanguageModel:
    """Fit centroids on `text` and `lang`, with up to `rounds` iterations of spherical k-means per language.

    At most `max_train_docs` untruncated texts per language are used, sampled by text hash and deduplicated.
    Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
    The model must fit in each executor's memory, so it is limited to 2,048 centroids across all languages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labeled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    labeled = labeled.withColumn("draw", F.xxhash64("text"))

    lang_counts = (
        labeled.groupBy("lang")
        .agg(F.approx_count_distinct("draw").alias("texts"))
        .checkpoint()
    )
    if lang_counts.count() * centroids_per_language > _MAX_CENTROIDS:
        raise ValueError(
            f"more than {_MAX_CENTROIDS} centroids cannot be broadcast; is `lang` a language code?"
        )

    @F.arrow_udf("grams array<int>, counts array<int>")
    def vectorize(column: pa.Array) -> pa.Array:
        sizes, ngrams, counts = map(
            np.concatenate, zip(*map(_count_ngrams, iter_text_slices(column)))
        )
        arrays = [
            pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)
            for values in (ngrams, counts)
        ]
        return pa.StructArray.from_arrays(arrays, ["grams", "counts"])

    # Hash sampling reduces each language to roughly the limit before the shuffle; row_number enforces it exactly.
    sample = (
        labeled.join(F.broadcast(lang_counts), "lang")
        .filter(F.pmod("draw", "texts") < max_train_docs)
        .dropDuplicates(["lang", "draw"])
        .select("lang", "draw", vectorize("text").alias("vector"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter((F.col("place") <= max_train_docs) & (F.size("vector.grams") > 0))
        .select("lang", "place", "vector.*")
        .checkpoint()
    )

    frequencies = (
        sample.select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
        .toArrow()
    )
    doc_freq = np.zeros(_NUM_FEATURES)
    doc_freq[frequencies["gram"].to_numpy()] = frequencies["count"].to_numpy()
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freq))).astype(np.float32)

    def fit_centroids(lang_sample: pa.Table) -> pa.Table:
        lang_sample = lang_sample.sort_by("place")
        ngrams, counts = (
            lang_sample[name].combine_chunks() for name in ("grams", "counts")
        )
        sizes = ngrams.value_lengths().to_numpy()
        ngrams = ngrams.flatten().to_numpy()
        weights = _normalized_tfidf(sizes, ngrams, counts.flatten().to_numpy(), idf)

        # The texts are in hash order, so round-robin assignment is a random initialization.
        nearest = np.arange(len(sizes)) % centroids_per_language
        for _ in range(rounds):
            labels = np.unique(nearest, return_inverse=True)[1]
            flat_idx = np.repeat(labels, sizes) * _NUM_FEATURES + ngrams
            sums = np.bincount(
                flat_idx, weights, (labels.max() + 1) * _NUM_FEATURES
            ).reshape(-1, _NUM_FEATURES)
            norms = np.linalg.norm(sums, axis=1)
            centroids = (sums / norms[:, None]).astype(np.float32)
            cosines = _cosine_similarities(sizes, ngrams, weights, centroids)
            nearest = cosines.argmax(axis=0)
            if np.array_equal(nearest, labels):
                break

        # Leave-one-out: unseen texts do not contribute to a centroid, so exclude each training text from its own.
        assigned_idx = (labels, np.arange(len(sizes)))
        cluster_norms = norms[labels]
        dot_products = cosines[assigned_idx] * cluster_norms
        cosines[assigned_idx] = (dot_products - 1) / np.sqrt(
            np.maximum(cluster_norms**2 - 2 * dot_products + 1, 1)
        )
        max_cosines = cosines.max(axis=0)
        size_bins = np.log2(sizes).astype(int)
        medians = [
            [np.median(values[size_bins == b]) for b in np.unique(size_bins)]
            for values in (sizes, max_cosines)
        ]
        return pa.table(
            {
                "lang": lang_sample["lang"][:1],
                "centroids": [[centroid.tobytes() for centroid in centroids]],
                "sizes": [[0.0, *map(float, medians[0])]],
                "cosines": [[0.0, *map(float, medians[1])]],
            }
        )

    schema = "lang string, centroids array<binary>, sizes array<double>, cosines array<double>"
    fitted = sorted(
        sample.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(centroid for row in fitted for centroid in row["centroids"]),
        np.float32,
    )
    return LanguageModel(
        idf=idf,
        languages=[row["lang"] for row in fitted for _ in row["centroids"]],
        centroids=centroids.reshape(-1, _NUM_FEATURES),
        sizes={row["lang"]: row["sizes"] for row in fitted},
        cosines={row["lang"]: row["cosines"] for row in fitted},
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.35
) -> DataFrame:
    """Add `lang_pred` (the language of the nearest centroid), `score` (its cosine similarity) and `rejected`.

    A text is rejected if its score is at most `min_score_ratio` times the expected score for its size in that
    language. A rejected text still gets the nearest language. Ties go to the first language in sort order.

    A text that is null or has no letters is labeled `und` with score 0 and rejected. A model with no languages labels
    every text `und`, but rejects only those without letters. Texts are never truncated. Rows are classified
    independently, so duplicate rows and empty input need no special handling. Other columns pass through, and
    existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(column: pa.Array) -> pa.Array:
        idf, languages, centroids, median_sizes, median_cosines = broadcast_model.value
        rows = []
        for texts in iter_text_slices(column, 1 << 17):
            sizes, ngrams, counts = _count_ngrams(texts)
            nonzero_sizes = sizes[sizes > 0]
            cosines = iter(
                _cosine_similarities(
                    nonzero_sizes,
                    ngrams,
                    _normalized_tfidf(nonzero_sizes, ngrams, counts, idf),
                    centroids,
                ).T
            )
            for size in sizes.tolist():
                if size and languages:
                    text_cosines = next(cosines)
                    language = languages[text_cosines.argmax()]
                    score = min(float(text_cosines.max()), 1.0)
                    expected_score = float(
                        np.interp(
                            size, median_sizes[language], median_cosines[language]
                        )
                    )
                    rows.append(
                        (language, score, score <= min_score_ratio * expected_score)
                    )
                else:
                    rows.append((UNDETERMINED, 0.0, size == 0))
        return pa.array(
            rows,
            pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "rejected": pa.bool_(),
                }
            ),
        )

    # Without asNondeterministic, a filter on the prediction would evaluate the UDF twice, using two workers per task.
    classified = docs.withColumn(
        "lang_pred", classify.asNondeterministic()(F.col("text").cast("string"))
    )
    return classified.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "rejected")}
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on three quarters of the documents and predict the language of all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        "text",
        "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
