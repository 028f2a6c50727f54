"""Test PII detection rules against Python regexes, and test pattern learning. All identifiers here are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from callgauge.llm import personal_data
from callgauge.llm.personal_data import (
    find_personal_data,
    learn_patterns,
    mask_spans,
    personal_data_report,
)

DOCS_SCHEMA = "doc_id long, text string"
PII_REGEXES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    kinds = [kind for kind in PII_REGEXES if text and (kind != "email" or "@" in text)]
    spans = [
        (*match.span(), kind)
        for kind in kinds
        for match in re.finditer(PII_REGEXES[kind], text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def mask_texts(spark, texts, **options):
    spans_df = find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), **options
    ).orderBy("doc_id")
    return [
        row[0]
        for row in spans_df.select(mask_spans(F.col("text"), F.col("spans"))).collect()
    ]


def test_corpus_report_matches_reference_without_python_workers(
    spark, corpus_dir, corpus, monkeypatch
):
    # An invalid worker interpreter fails any job with a Python stage, even if a checkpoint hides it from the plan.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    with pytest.raises(Py4JJavaError, match="no-such-interpreter"):
        spark.range(1).mapInArrow(lambda batches: batches, "id long").collect()

    report_df = personal_data_report(spark, corpus_dir)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert len(rows_by_id) == len(corpus) and any(
        row.spans for row in rows_by_id.values()
    )
    for doc_id, text in corpus:
        spans = reference_spans(text)
        serialized, counts = [
            f"{kind}:{start}:{end}" for start, end, kind in spans
        ], Counter(span[2] for span in spans)
        assert rows_by_id[doc_id][1:6] == (
            *(counts[kind] for kind in PII_REGEXES),
            sha256(",".join(serialized).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span and "identifier" not in span
        ] == serialized
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_rules_match_reference_on_edge_case_and_random_texts(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr(personal_data, "_MAX_BROADCAST_SPANS", 0)
    rng = random.Random(8)
    fragments = [
        *"0123456789" * 2,
        *"..  --++@()_a😀\n",
        "255",
        "256",
        "a@b.c",
        "1.2.3",
        "4111 1111",
        "+1 (555)",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.1.1.1",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é 1.1.1.1" * 5000,
    ]
    docs_df = spark.createDataFrame(
        odd_docs + list(enumerate(texts)) + [(None, "x@y.z"), (3, "1.1.1.1")] * 2,
        DOCS_SCHEMA,
    )
    rows = find_personal_data(docs_df, rounds=1).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert [
            span for span in row.spans if span.kind != "identifier"
        ] == reference_spans(row.text), row.text[:200]
    assert {span.kind for row in rows for span in row.spans} >= set(PII_REGEXES)


def test_confidence_propagates_from_seeds_one_hop_per_round(spark):
    texts = [f"Please reach me on user{i}@example.org" for i in range(200)]
    texts += [f"Reach me on QX-{i:05}.\nMy badge: QX-{i:05}" for i in range(20)]
    texts += [
        "Her badge: ZZ/77123, they said",
        "Built on build-2024",
        "See chapter 123456",
    ]
    texts += [f"It runs on v1.0.{i}" for i in range(200)]
    one_round, two_rounds = (
        mask_texts(spark, texts, rounds=rounds) for rounds in (1, 2)
    )
    assert one_round[199:201] == [
        "Please reach me on [EMAIL]",
        "Reach me on [IDENTIFIER].\nMy badge: QX-00000",
    ]
    assert one_round[220:] == texts[220:]
    assert two_rounds[219:221] == [
        "Reach me on [IDENTIFIER].\nMy badge: [IDENTIFIER]",
        "Her badge: [IDENTIFIER], they said",
    ]
    assert two_rounds[221:] == texts[221:]


def test_pattern_confidences_match_reference_graph_propagation(spark):
    rng = random.Random(4)
    mentions = [
        (f"v{n}", [f"p{n // 10 + rng.randrange(3)}" for _ in range(3)], n < 30)
        for n in range(120)
    ] * 2
    edges = {
        (value, pattern) for value, patterns, _ in mentions for pattern in patterns
    }
    seeds = {value: 1.0 for value, _, is_seed in mentions if is_seed}
    confidences, accepted_counts = seeds, []
    for _ in range(3):
        scores_by_pattern = {
            pattern: [
                confidences.get(value, 0)
                for value, edge_pattern in edges
                if edge_pattern == pattern
            ]
            for _, pattern in edges
        }
        accepted = {
            pattern: score
            for pattern, scores in scores_by_pattern.items()
            if (score := sum(scores) / (len(scores) + 3)) >= 0.31
        }
        propagated = sorted(
            (value, 0.9 * accepted[pattern])
            for value, pattern in edges
            if pattern in accepted
        )
        confidences = dict(propagated) | seeds
        accepted_counts.append(len(accepted))
    mentions_df = spark.createDataFrame(
        mentions, "value string, patterns array<string>, is_seed boolean"
    )
    assert dict(
        learn_patterns(mentions_df, 0.31, rounds=3, decay=0.9, doubt=3.0).collect()
    ) == pytest.approx(accepted)
    assert accepted_counts[0] < accepted_counts[-1] < len(scores_by_pattern)


def test_known_values_are_seeds_and_duplicates_add_no_confidence(spark):
    known_df = spark.createDataFrame([(f"P{i:06}",) for i in range(12)], "value string")
    texts = (
        [f"patient P{i:06}" for i in range(13)]
        + ["write to a@example.org"] * 50
        + ["write to room-101"]
    )
    assert set(mask_texts(spark, texts, known=known_df, rounds=1)) == {
        "patient [IDENTIFIER]",
        "write to [EMAIL]",
        texts[-1],
    }


def test_masking_merges_overlaps_and_counts_code_points(spark):
    texts = [
        "😀 1.2.3.4@example.org, é +1 (555) 010-0199!",
        "4111 1111 1111 1111",
        "x" * 300_000 + " 1",
        "",
        None,
    ]
    assert mask_texts(spark, texts, rounds=1) == [
        "😀 [EMAIL], é [PHONE]!",
        "[CARD]",
        *texts[2:],
    ]


def test_empty_input_and_column_name_collisions(spark):
    extra_columns = {
        name: F.lit("x") for name in ("document", "kind", "value", "spans")
    }
    docs_df = spark.createDataFrame([(1, "at 10.0.0.1")], DOCS_SCHEMA).withColumns(
        extra_columns
    )
    assert find_personal_data(docs_df, rounds=1).collect() == [
        (1, "at 10.0.0.1", "x", "x", "x", [(3, 11, "ip")])
    ]
    assert find_personal_data(docs_df.limit(0)).collect() == []
