"""Test benchmark overlap against a brute-force lookup of every window at every position."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callgauge.llm import decontamination
from callgauge.llm.decontamination import benchmark_overlap, find_contamination

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(docs, items, window_words=13):
    """Yield the ID, word count, matched word count and matched benchmark item IDs of each document."""
    windows = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words, 0) + 1 if words else 0):
            windows[words[start : start + window_words]].add(item_id)
    lengths = {len(window) for window in windows}
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in windows:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= windows[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids - {None}))
        )


def compute_overlap(spark, docs, items, **options):
    result_df = find_contamination(
        spark.createDataFrame(docs, DOCS),
        spark.createDataFrame(items, ITEMS),
        **options,
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result_df.collect()
    )


def test_corpus_report_matches_reference(spark, corpus_dir, corpus):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, n_words, n_hit, ids in reference_overlap(corpus, items)
    ]
    assert any(row[-1] for row in expected)
    assert Counter(
        map(tuple, benchmark_overlap(spark, corpus_dir).collect())
    ) == Counter(expected)


def test_short_items_and_near_misses_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_BYTES", 4096)
    rng = random.Random(4)
    docs = [
        (doc_id, ", ".join(rng.choices("abcDé", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("Abcdé", k=rng.randrange(4, 20))))
        for item_id in range(60)
    ]
    items += [
        (60, "a a a"),
        (61, "é b"),
        (62, " ".join(f"filler{i}" for i in range(20_000))),
    ]
    assert compute_overlap(
        spark, docs, items, window_words=6, shingle_words=3
    ) == Counter(reference_overlap(docs, items, 6))


@pytest.mark.parametrize("size", [40, 160])
def test_shared_preamble_does_not_cause_join_explosion(spark, monkeypatch, size):
    preamble = " ".join(f"shared{i}" for i in range(20))
    texts = [(i, f"{preamble} own{i}") for i in range(size)]
    joined_dfs = []
    original_quoted_items = decontamination._quoted_items
    monkeypatch.setattr(
        decontamination,
        "_quoted_items",
        lambda *args: joined_dfs.append(original_quoted_items(*args)) or joined_dfs[0],
    )
    assert compute_overlap(spark, texts, texts) == Counter(
        reference_overlap(texts, texts)
    )
    assert joined_dfs[0].count() == 2 * size


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = spark.createDataFrame(
        [(1, "Rare-Pair " + "x " * 38), (2, "x " * 39 + "rare pair")], DOCS
    )
    rows = (
        find_contamination(docs_df, spark.createDataFrame([(7, "rare pair!")], ITEMS))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.matches, row.contaminated) for row in rows] == [
        ([(0, 2)], True),
        ([(39, 41)], False),
    ]


def test_edge_case_documents_and_items(spark, odd_docs):
    passage = " ".join(f"word{i}" for i in range(5, 25))
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (None, "la la"),
        (3, None),
        (4, "?!"),
        (5, "TEXT"),
        (6, "é"),
    ]
    assert compute_overlap(spark, odd_docs, items) == Counter(
        reference_overlap(odd_docs, items)
    )


def test_empty_input_and_column_name_collisions(spark):
    extra_columns = {
        name: F.lit("x")
        for name in ("document", "window", "shingle", "n_words", "matches")
    }
    docs_df = spark.createDataFrame([(1, "a b c")], DOCS).withColumns(extra_columns)
    items_df = spark.createDataFrame([(2, "b c")], ITEMS).withColumns(extra_columns)
    assert find_contamination(docs_df, items_df).first().matches == [(1, 3)]
    assert find_contamination(docs_df, items_df.limit(0)).drop(
        "text_hash"
    ).collect() == [(1, 3, 0, [], [], False)]
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
