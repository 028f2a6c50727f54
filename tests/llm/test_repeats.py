"""Test repeated-passage removal against a brute-force reference that indexes every window."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from callgauge.llm import repeats
from callgauge.llm.repeats import remove_repeated_passages, repeated_passages

DOCS_SCHEMA = "doc_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_remove_repeats(docs, min_words):
    """Yield the ID, original word count and retained words of each distinct document."""
    docs = [
        (doc_id, tokenize_words(text))
        for doc_id, text in {(doc_id, text or "") for doc_id, text in docs}
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        removed, seen = set(), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if (
                first_doc_by_window.setdefault(window, doc_id) != doc_id
                or window in seen
            ):
                removed.update(range(start, start + min_words))
            seen.add(window)
        yield doc_id, len(words), tuple(
            word for position, word in enumerate(words) if position not in removed
        )


def run_repeat_removal(spark, docs, min_words, **options):
    rows = remove_repeated_passages(
        spark.createDataFrame(docs, DOCS_SCHEMA), min_words, **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, tuple(tokenize_words(row.text))) for row in rows
    )


def test_corpus_report_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in reference_remove_repeats(corpus, 20)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert Counter(
        map(tuple, repeated_passages(spark, corpus_dir).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("width", [1, 7, 12])
def test_finds_repeats_at_every_alignment_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    docs = [
        (
            rng.choice([None, *range(40)]),
            " ".join(rng.choices("ab", k=rng.randrange(40))),
        )
        for _ in range(90)
    ]
    assert run_repeat_removal(spark, docs, width, pack_bytes=500) == Counter(
        reference_remove_repeats(docs, width)
    )


def test_minimum_repeat_length_applies_at_every_offset(spark):
    source = [f"s{i}" for i in range(1200)]
    docs = [(0, " ".join(source))]
    for shift in range(20):
        docs.append(
            (
                100 + shift,
                " ".join(["before", *source[51 * shift : 51 * shift + 20], "after"]),
            )
        )
        docs.append(
            (
                200 + shift,
                " ".join(
                    ["ahead", *source[51 * shift + 25 : 51 * shift + 44], "behind"]
                ),
            )
        )
    retained_counts = {
        doc_id: len(words) for doc_id, _, words in run_repeat_removal(spark, docs, 20)
    }
    assert retained_counts == {0: 1200} | {100 + shift: 2 for shift in range(20)} | {
        200 + shift: 21 for shift in range(20)
    }


def test_repeats_are_maximal_and_whitespace_is_preserved(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b c d e"), (2, "x\ty\n\na b  c d e\nz\n\nb c d")], DOCS_SCHEMA
    )
    first, second = (
        remove_repeated_passages(docs_df, min_words=3).orderBy("doc_id").collect()
    )
    assert (first.text, first.repeats) == ("a b c d e", [])
    assert (second.text, second.repeats) == ("x\ty\n\nz\n\n", [(2, 7), (8, 11)])


def test_hash_collisions_do_not_cause_false_matches(spark, colliding_words):
    rng = random.Random(3)
    docs = [
        (doc_id, " ".join([word] * 20)) for doc_id, word in enumerate(colliding_words)
    ]
    assert {
        len(retained) for _, _, retained in run_repeat_removal(spark, docs, 20)
    } == {20}

    docs = [
        (rng.randrange(30), " ".join(rng.choices([*colliding_words, "a"], k=25)))
        for _ in range(60)
    ]
    assert run_repeat_removal(spark, docs, 7, pack_bytes=900) == Counter(
        reference_remove_repeats(docs, 7)
    )


def test_frequent_passage_is_compared_against_a_single_occurrence(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = [
        (n, f"a{n} " * (n % 17) + (passage if n % 3 == 0 else "") + f" z{n}")
        for n in range(900)
    ]
    captured, original_extend = [], repeats._extend

    def spy_extend(alignments_df, *args):
        captured.extend(
            (row.reference, bytes(row.words)) for row in alignments_df.collect()
        )
        return original_extend(alignments_df, *args)

    monkeypatch.setattr(repeats, "_extend", spy_extend)
    assert run_repeat_removal(spark, docs, 20, pack_bytes=20_000) == Counter(
        reference_remove_repeats(docs, 20)
    )
    assert len(captured) == 299 and [words for _, words in set(captured)] == [
        passage.encode()
    ]


def test_near_duplicates_are_compared_in_shards(spark, monkeypatch):
    docs = [
        (
            n,
            " ".join(
                f"e{n}" if pos in (n, n * n % 150) else f"w{pos}" for pos in range(150)
            ),
        )
        for n in range(150)
    ]
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 5000)
    assert run_repeat_removal(spark, docs, 20) == Counter(
        reference_remove_repeats(docs, 20)
    )


def test_edge_case_documents(spark, odd_docs):
    assert run_repeat_removal(spark, odd_docs, 20) == Counter(
        reference_remove_repeats(odd_docs, 20)
    )


def test_empty_input_and_column_name_collisions(spark):
    docs_df = spark.createDataFrame([(1, "a b a b")], DOCS_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("pack", "rows", "hits", "n_words", "repeats")}
    )
    assert remove_repeated_passages(docs_df, 2).collect() == [(1, "a b ", 4, [(2, 4)])]
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []
