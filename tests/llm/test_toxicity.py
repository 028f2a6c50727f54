"""Tests for toxicity scoring on held-out documents and locating toxic sentences without sentence-level labels."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgauge.llm import toxicity
from callgauge.llm.toxicity import fit_toxicity, predict_toxicity, score_toxicity

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grobnak", "zürfel", "skeeve"]


@pytest.fixture(scope="module")
def model(spark):
    rng, docs = random.Random(2), []
    for doc_id in range(400):
        sentences = [
            [f"w{rng.randrange(80)}" for _ in range(6)]
            for _ in range(rng.randint(2, 15))
        ]
        if doc_id % 4 == 0:
            rng.choice(sentences)[3] = rng.choice(INSULTS)
        docs.append((doc_id, " ".join(" ".join(words) + "." for words in sentences)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in docs] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 1),
        (999, 1),
    ]
    return fit_toxicity(
        spark.createDataFrame([*docs, *docs[:9], (400, None)], DOCS),
        spark.createDataFrame(labels, LABELS),
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    true_labels = {
        row.doc_id: row.toxic for row in labels_df.collect() if row.toxic is not None
    }
    predictions = predict_toxicity(spark, corpus_dir).collect()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5) == bool(row.offending)
        for row in predictions
    )
    clean, toxic = (
        [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(row.predicted for row in toxic) >= 0.6 * len(toxic) > 0
    assert sum(row.predicted for row in clean) <= 0.03 * len(clean)

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    labels_df.withColumn(
        "toxic", F.when(is_held_out, 1).otherwise(F.col("toxic"))
    ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(predict_toxicity(spark, str(tmp_path)).collect()) == sorted(
        predictions
    )


def test_offending_spans_use_code_point_offsets(spark, model):
    text = "İ😀 w1 w2 é. W3 «ZÜRFEL» w4!\nw5 w6。w7 grobnaks? w8"
    row = score_toxicity(
        spark.createDataFrame([(1, "ß"), (2, text)], DOCS).coalesce(1), model
    ).collect()[1]
    assert [text[span.start : span.end] for span in row.offending][
        0
    ] == "W3 «ZÜRFEL» w4"
    assert all("w5" not in text[span.start : span.end] for span in row.offending)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["w1 w2", "w3 skeeve", "w4"]
    docs_df = spark.createDataFrame(
        list(enumerate([*sentences, ". ".join(sentences)])), DOCS
    )
    *sentence_scores, doc_score = (
        row.score for row in score_toxicity(docs_df, model).collect()
    )
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def test_scores_match_weights_and_all_tied_sentences_are_flagged(spark):
    # Each word has two weights: one for the exact word and one for its stem, which longer words share.
    weights = {"grobnak": (2.0, 1.0), "meh": (0.5, 0.25)}
    hashes = toxicity._Sentences([" ".join(weights).encode()]).features()[1]
    values = np.array(list(zip(*weights.values()))).ravel()
    model = toxicity.ToxicityModel(np.sort(hashes), values[np.argsort(hashes)], -3.5)

    def toxic_probability(sentence):
        words = sentence.lower().split()
        stems = {word[:6] for word in words}
        logit = (
            sum(
                w_word * (word in words) + w_stem * (word[:6] in stems)
                for word, (w_word, w_stem) in weights.items()
            )
            - 3.5
        )
        return 1 / (1 + math.exp(-logit))

    texts = [
        "fine",
        "meh meh.Grobnaks here",
        "grobnak meh.fine",
        "a grobnak.meh.grobnak b",
    ]
    rows = score_toxicity(
        spark.createDataFrame(list(enumerate(texts)), DOCS), model
    ).collect()
    expected = [
        1 - math.prod(1 - toxic_probability(sentence) for sentence in text.split("."))
        for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(expected)
    flagged = [
        [row.text[span.start : span.end] for span in row.offending] for row in rows
    ]
    assert flagged == [[], [], ["grobnak meh"], ["a grobnak", "grobnak b"]]


def test_fit_includes_all_features_correlated_with_toxicity(spark):
    insults = [f"x{i}" for i in range(1500)]
    docs = [f"{insult} {filler}" for insult in insults for filler in ("one", "two")]
    docs += [
        f"one two {' '.join(f'w{i + offset}' for offset in range(40))}"
        for i in range(3000)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 3000)) for doc_id in range(len(docs))], LABELS
    )
    model = fit_toxicity(spark.createDataFrame(list(enumerate(docs)), DOCS), labels_df)
    assert {*toxicity._Sentences([" ".join(insults).encode()]).features()[1]} <= {
        *model.features
    }


def test_handles_edge_case_documents_and_column_name_collisions(spark, model, odd_docs):
    docs = [*odd_docs, (1, "w1 w2 w3. " * 300), (2, "w1 w2 w3 " * 50_000 + ". grobnak")]
    rows = score_toxicity(
        spark.createDataFrame(docs, DOCS).withColumn("score", F.lit("old")), model
    ).collect()
    assert [row.doc_id for row in rows if row.score >= 0.5] == [2]
    assert [row.score for row in rows if not (row.text or "").strip()] == [0] * 4
    assert rows[-1].offending[-1].end == len(docs[-1][1])


def test_handles_empty_or_single_class_labels(spark):
    docs_df = spark.createDataFrame([(1, "some words"), (2, "more words")], DOCS)
    for labels in ([], [(1, 0)], [(1, 1), (2, 1)]):
        model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS))
        assert [
            row.score > 0.5 for row in score_toxicity(docs_df, model).collect()
        ] == [len(labels) == 2] * 2
    assert score_toxicity(docs_df.limit(0), model).collect() == []
