"""Score documents for toxicity and locate the offending sentences, using only document-level labels.

This is multiple-instance learning: a document is a bag of sentences and is toxic if any sentence is. A logistic model
over words and word stems assigns each sentence a probability p, and the document probability is their noisy-or,
1 - (1 - p1)(1 - p2)... A negative label lowers the scores of all sentences, while a positive label needs only one
high-scoring sentence. Weight therefore concentrates on the offending words rather than on words that co-occur with them.

Spark counts features in a bounded sample, selects those associated with toxic documents, and reduces the sample to
their occurrences. The weights are fitted on that small table. Scoring is a single scan with no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.words import NOT_ALPHANUMERIC, Words, iter_text_slices
from callgauge.sources.folders import ensure_checkpoint_dir

_STEM_BYTES = 6
_SENTENCE_END_TABLE = bytes(byte in b".!?\n" for byte in range(256))


class ToxicityModel(NamedTuple):
    """Logistic model in which a sentence's logit is `bias` plus the `weights` of its `features` (sorted hashes)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _Sentences:
    """Sentences in a batch of texts, indexed consecutively across the batch. Each has at least one word."""

    def __init__(self, texts: list[bytes]):
        # Each normalization step maps code points one-to-one, so offsets remain valid for the original texts.
        normalized = pc.utf8_lower(
            pa.array(
                [text.decode(errors="replace") for text in texts], pa.large_string()
            )
        )
        normalized = pc.replace_substring_regex(normalized, "[。！？]", ".")
        normalized = (
            pc.replace_substring_regex(normalized, r"[^\x00-\x7f\pL\pM\pN]", " ")
            .cast(pa.large_binary())
            .to_pylist()
        )
        self.words = Words(normalized, NOT_ALPHANUMERIC)
        self.data = b"\n".join([b"", *normalized, b""])

        delimiter_offsets = np.flatnonzero(
            np.frombuffer(self.data.translate(_SENTENCE_END_TABLE), bool)
        )
        bounds = np.searchsorted(self.words.starts, delimiter_offsets)
        bounds = bounds[np.append(True, bounds[1:] != bounds[:-1])]
        self.firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1
        self.texts = np.searchsorted(self.words.firsts, self.firsts, side="right") - 1

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature hash of every word and every word stem."""
        stem_hashes = ~self.words.hash_beginnings(
            np.minimum(self.words.ends - self.words.starts, _STEM_BYTES)
        )
        sentence_ids = np.repeat(
            np.arange(len(self.firsts)), self.lasts - self.firsts + 1
        )
        return np.tile(sentence_ids, 2), np.concatenate(
            [self.words.hashes, stem_hashes]
        ).view(np.int64)

    def known_features(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, index into `known`) pairs for features in the `known` vocabulary."""
        sentence_ids, hashes = self.features()
        feature_ids = pc.index_in(hashes, pa.array(known)).fill_null(-1).to_numpy()
        pairs = np.unique(
            sentence_ids[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given sentences in their texts, from first word to last."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        byte_offsets = (
            self.words.offsets[self.texts],
            self.words.starts[self.firsts],
            self.words.ends[self.lasts],
        )
        text_starts, starts, ends = (
            pos[sentence_ids] - np.searchsorted(continuation_offsets, pos[sentence_ids])
            for pos in byte_offsets
        )
        return starts - text_starts, ends - text_starts


def _fit_noisy_or(
    bags: pa.Table, n_features: int, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Maximize the L1-penalized likelihood of the bag labels with Adam, constraining weights to be non-negative.

    An insult that always co-occurs with others is never needed to explain a label, so it would be missed when it
    appears alone. To prevent this, each weight update applies 50% dropout to the sentences of toxic bags.
    """
    is_toxic, n_sentences = (bags[name].to_numpy() for name in ("toxic", "n_sentences"))
    occurrences = bags["found"].combine_chunks()
    sentence_ids, feature_ids = (
        occurrences.flatten().field(name).to_numpy() for name in ("sentence", "feature")
    )
    sentence_keys, sentence_ids = np.unique(
        pc.list_parent_indices(occurrences).to_numpy() << 32 | sentence_ids,
        return_inverse=True,
    )
    bag_ids = sentence_keys >> 32
    # Sentences with no features all have the bias as their logit, so only their count is needed.
    n_featureless = n_sentences - np.bincount(bag_ids, minlength=len(bags))

    def compute_loss_gradients(
        sentence_hazards: np.ndarray, bias_hazard: float
    ) -> np.ndarray:
        """Differentiate each bag's loss with respect to its total hazard, where the noisy-or is 1 - exp(-hazard)."""
        bag_hazards = (
            np.bincount(bag_ids, sentence_hazards, len(bags))
            + n_featureless * bias_hazard
        )
        return np.where(is_toxic, -1 / np.expm1(np.clip(bag_hazards, 1e-12, 50)), 1.0)

    params = np.append(np.zeros(n_features), -5.0)
    rng = np.random.default_rng(0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, bias = params[:-1], params[-1]
        logits = np.append(
            bias + np.bincount(sentence_ids, weights[feature_ids], len(sentence_keys)),
            bias,
        )
        hazards = np.logaddexp(0, logits)
        probs = np.exp(logits - hazards)
        keep_mask = ~is_toxic[bag_ids] | (rng.random(len(sentence_keys)) < 0.5)
        logit_gradients = (
            compute_loss_gradients(hazards[:-1] * keep_mask, hazards[-1])[bag_ids]
            * probs[:-1]
            * keep_mask
        )
        bag_prob_sums = (
            np.bincount(bag_ids, probs[:-1], len(bags)) + n_featureless * probs[-1]
        )
        gradient = np.append(
            np.bincount(feature_ids, logit_gradients[sentence_ids], n_features)
            + penalty,
            compute_loss_gradients(hazards[:-1], hazards[-1]) @ bag_prob_sums,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_train_docs: int = 20_000,
    penalty: float = 0.1,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a sentence-level model from the `toxic` flags (0 or 1) in `labels`, joined to `docs` on `doc_id`.

    Training uses the full text of at most `max_train_docs` labelled ids, sampled by a hash of the id. All words and
    stems associated with toxic documents become features, and the L1 `penalty` shrinks uninformative weights to 0.

    Null ids and null labels are dropped. An id with multiple labels is toxic if any of them is, and an id with multiple
    texts uses the last in sort order. Identical texts are deduplicated. With no toxic examples, the model scores
    everything close to 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_train_docs)
    )
    train_docs = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
        .checkpoint()
    )

    @F.arrow_udf("array<long>")
    def extract_distinct_features(column: pa.Array) -> pa.Array:
        feature_lists = []
        for texts in iter_text_slices(column):
            sentences = _Sentences(texts)
            hashes_by_text = np.split(
                sentences.features()[1].reshape(2, -1),
                sentences.words.firsts[1:],
                axis=1,
            )
            feature_lists += [
                pc.unique(hashes.ravel()).to_numpy() for hashes in hashes_by_text
            ]
        return pa.array(feature_lists, pa.list_(pa.int64()))

    feature_counts = (
        train_docs.select(
            "toxic", F.explode(extract_distinct_features("text")).alias("feature")
        )
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
        .checkpoint()
    )
    # Long texts have more features, so compute the base rate over feature occurrences rather than documents.
    base_rate = feature_counts.agg(F.sum("toxic") / (F.sum("texts") + 1)).first()[0]
    if not base_rate:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0)
    toxic_rate = (F.col("toxic") + base_rate) / (F.col("texts") + 1)
    selected = feature_counts.filter(
        (F.col("toxic") > 1)
        & (toxic_rate / (1 - toxic_rate) > 3 * base_rate / (1 - base_rate))
    )
    features = np.sort(selected.select("feature").toArrow()["feature"].to_numpy())

    @F.arrow_udf("n_sentences long, found array<struct<sentence: int, feature: int>>")
    def to_bag(column: pa.Array) -> pa.Array:
        bags = []
        for texts in iter_text_slices(column):
            sentences = _Sentences(texts)
            sentence_ids, feature_ids = sentences.known_features(features)
            bag_sizes = np.bincount(sentences.texts, minlength=len(texts))
            text_ids = sentences.texts[sentence_ids]
            fields = [
                (sentence_ids - (np.cumsum(bag_sizes) - bag_sizes)[text_ids]).astype(
                    np.int32
                ),
                feature_ids.astype(np.int32),
            ]
            occurrences = pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(texts) + 1)),
                pa.StructArray.from_arrays(fields, ["sentence", "feature"]),
            )
            bags.append(
                pa.StructArray.from_arrays(
                    [bag_sizes, occurrences], ["n_sentences", "found"]
                )
            )
        return pa.concat_arrays(bags)

    bags = train_docs.select(
        F.xxhash64("text").alias("draw"), "toxic", to_bag("text").alias("bag")
    )
    bags = bags.select("draw", "toxic", "bag.*").toArrow().sort_by("draw")
    weights, bias = _fit_noisy_or(bags, len(features), penalty, steps)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the noisy-or over the sentences in `text`, and `offending`, the sentences flagged as toxic.

    Sentences are split on periods, question marks, exclamation marks and newlines. A sentence is flagged if it reaches
    `threshold`; if only the document as a whole does, its top-scoring sentence is flagged, including all ties. Each
    entry has `start` and `end` (zero-based code point offsets, end exclusive) and its own `score`.

    Null texts and texts with no words score 0. Texts are never truncated. Every sentence raises the noisy-or slightly,
    so a non-toxic text with thousands of sentences can exceed 0.5; use the sentence scores for such texts. Rows are
    scored independently, so duplicate rows and empty input need no special handling. Other columns pass through, and
    existing `score` and `offending` columns are overwritten.
    """

    @F.arrow_udf(
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    def score_texts(column: pa.Array) -> pa.Array:
        predictions = []
        for texts in iter_text_slices(column):
            sentences = _Sentences(texts)
            sentence_ids, feature_ids = sentences.known_features(model.features)
            hazards = np.logaddexp(
                0,
                model.bias
                + np.bincount(
                    sentence_ids, model.weights[feature_ids], len(sentences.texts)
                ),
            )
            probs = -np.expm1(-hazards)
            scores = np.abs(
                np.expm1(-np.bincount(sentences.texts, hazards, len(texts)))
            )

            max_probs = np.zeros(len(texts))
            np.maximum.at(max_probs, sentences.texts, probs)
            cutoffs = np.where(
                scores >= threshold, np.minimum(max_probs, threshold), np.inf
            )
            flagged_ids = np.flatnonzero(probs >= cutoffs[sentences.texts])
            offending = pa.ListArray.from_arrays(
                np.searchsorted(
                    sentences.texts[flagged_ids], np.arange(len(texts) + 1)
                ),
                pa.StructArray.from_arrays(
                    [*sentences.spans(flagged_ids), probs[flagged_ids]],
                    ["start", "end", "score"],
                ),
            )
            predictions.append(
                pa.StructArray.from_arrays([scores, offending], ["score", "offending"])
            )
        return pa.concat_arrays(predictions)

    prediction = score_texts(F.col("text").cast("string"))
    return docs.withColumns(
        {"score": prediction["score"], "offending": prediction["offending"]}
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on an 80% split of the labels and score all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return (
        score_toxicity(docs, model)
        .withColumns(
            {"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")}
        )
        .select("doc_id", "held_out", "score", "predicted", "offending")
    )
