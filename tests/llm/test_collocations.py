"""Test phrase counts and collocations against a pure-Python n-gram count."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callgauge.llm import collocations
from callgauge.llm.collocations import (
    count_phrases,
    mine_collocations,
    top_collocations,
)
from tests.support import assert_rows_equal, group_by_key, create_small_df

DOCS_SCHEMA = "text string, lang string"


def reference_ngram_counts(docs, max_words):
    counts = Counter()
    for text, lang in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(docs, max_words=3, min_count=10, top_k=2000):
    counts = reference_ngram_counts(docs, max_words)
    word_totals = Counter()
    subsumed = set()
    rows = []
    for (lang, words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        subphrases = {
            words[start:end]
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
        }
        subsumed |= {
            (lang, subphrase)
            for subphrase in subphrases - {words}
            if 2 * count >= counts[lang, subphrase]
        }
    for lang, words in candidates.keys() - subsumed:
        phrase_count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        left, right = min(
            split_counts,
            key=lambda pair: 10**6 * phrase_count**2 // (pair[0] * pair[1]),
        )
        rows.append(
            (
                lang,
                " ".join(words),
                phrase_count,
                left,
                right,
                word_totals[lang],
                10**6 * phrase_count**2 // (left * right),
            )
        )
    rows.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    by_language = group_by_key(rows, lambda row: row[0]).items()
    return [
        (lang, rank, *row[1:])
        for lang, lang_rows in by_language
        for rank, row in enumerate(lang_rows[:top_k], 1)
    ]


def test_corpus_collocations_match_reference(spark, corpus_dir, stated):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    actual = top_collocations(spark, corpus_dir).collect()
    assert_rows_equal(
        actual,
        reference_collocations(
            [(row["text"], row["lang"]) for row in documents.to_pylist()]
        ),
    )
    assert_rows_equal(actual, stated("top_collocations", documents=documents))


def test_edge_case_rows_and_ties_in_small_tasks(
    spark, odd_docs, corpus, monkeypatch, limit_task_rows
):
    monkeypatch.setattr(collocations, "MAX_BROADCAST_BYTES", 0)
    limit_task_rows(50)
    tied_phrases = "É b. é b; � x! 😀 y? z\tz:Z Z\rq\x00 q, a\x01 c\va d\f"
    docs = (
        [(text, None) for _, text in odd_docs]
        + [(tied_phrases, "")] * 3
        + [(text, "en") for _, text in corpus[:60]]
    )
    docs_df = create_small_df(spark, docs, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["rank", "count", "block", "word"], F.lit("x"))
    )
    result_df = mine_collocations(
        docs_df, max_words=4, min_count=2, top=25, block_bytes=20_000, stripe_words=200
    )
    assert_rows_equal(result_df, reference_collocations(docs, 4, 2, 25))


def test_skewed_word_is_counted_across_stripes(spark):
    docs = [(f"hot pair w{i % 97} hot x{i % 7}", "en") for i in range(3000)]
    counts = reference_ngram_counts(docs, 3).items()
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts
        if len(words) > 1 and count >= 10
    ]
    assert_rows_equal(
        count_phrases(
            create_small_df(spark, docs, DOCS_SCHEMA),
            block_bytes=9000,
            stripe_words=300,
        ),
        expected,
    )


@pytest.mark.parametrize(
    "docs", [[], [(None, None), ("", "en"), ("no phrase twice", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, docs):
    result_df = mine_collocations(create_small_df(spark, docs, DOCS_SCHEMA))
    assert result_df.collect() == [] and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_dense_and_sparse_tile_counts_match_reference():
    rows, columns, weights = np.random.default_rng(3).zipf(1.3, (3, 60_000)) % 5000
    cell_indices, sums = collocations._count_cells(rows, columns, weights)
    expected = Counter()
    for row, column, weight in zip(rows, columns, weights):
        expected[row, column] += weight
    assert (
        cell_indices.min() < collocations._TILE_CELLS <= cell_indices.max()
    ), "both kinds of tile must occur"
    assert sums[cell_indices].tolist() == [
        expected[cell] for cell in zip(rows, columns)
    ]
    assert len(set(cell_indices)) == len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 - 1
    left = 10**15 - 1
    right = 10**15
    schema = "lang string, ranks array<long>, count long"
    subphrases_df = create_small_df(
        spark, [("en", [1], left), ("en", [2], right)], schema
    )
    scored_df = collocations._with_min_split_score(
        create_small_df(spark, [("en", [1, 2], phrase_count)], schema), subphrases_df
    )
    assert (
        scored_df.first().score == 10**6 * phrase_count**2 // (left * right) == 999_999
    )
