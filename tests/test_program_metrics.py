"""Tests for code similarity metrics against plain Python reference implementations and published values."""

import keyword
import math
from collections import Counter
from functools import reduce
from operator import or_

import numpy as np

from callgauge.plans import api_scoring
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    deduplicate_rows,
    read_jsonl,
)


def pair_with_references(data, field):
    """Return (response, value, reference values) for each response with a non-null field and a known question."""
    refs_by_question = {
        q["question_id"]: [
            ref[field] for ref in q["refs"] or [] if ref and ref[field] is not None
        ]
        for q in data["api_questions"]
    }
    responses = deduplicate_rows(data["api_responses"], "response_id")
    return [
        (row, row[field], refs_by_question[row["question_id"]])
        for row in responses
        if row[field] is not None and row["question_id"] in refs_by_question
    ]


def count_ngrams(code, n):
    return Counter(zip(*(code.split()[start:] for start in range(n))))


def lengths(code, refs):
    candidate_length = len(code.split())
    return candidate_length, min(
        (len(ref.split()) for ref in refs),
        key=lambda length: (abs(length - candidate_length), length),
    )


def precision_counts(code, refs, max_order):
    matches = [
        (
            count_ngrams(code, n) & reduce(or_, (count_ngrams(ref, n) for ref in refs))
        ).total()
        for n in range(1, max_order + 1)
    ]
    return matches, [
        max(count_ngrams(code, n).total(), 1) for n in range(1, max_order + 1)
    ]


def compute_bleu(ratios, candidate_length, reference_length):
    return (
        min(1, math.exp(1 - reference_length / candidate_length))
        * math.prod(ratios) ** 0.25
    )


def score_per_model(data, count_fn):
    """Yield each model's name, pair count, summed numerators and denominators, candidate and reference lengths, and BLEU."""
    for model, rows in group_by_key(
        (pair for pair in pair_with_references(data, "code") if pair[2]),
        lambda pair: pair[0]["model"],
    ).items():
        numerators, denominators = np.sum(
            [count_fn(code, refs) for _, code, refs in rows], axis=0
        ).tolist()
        total_lengths = np.sum(
            [lengths(code, refs) for _, code, refs in rows], axis=0
        ).tolist()
        yield (
            model,
            len(rows),
            numerators,
            denominators,
            *total_lengths,
            (
                compute_bleu(
                    [(a or 0.1) / b for a, b in zip(numerators, denominators)],
                    *total_lengths,
                )
                if numerators[0]
                else 0.0
            ),
        )


def smooth_precisions(method, matches, totals, length):
    if (method in (4, 7) and length == 1) or (method == 6 and not matches[2]):
        return None
    precisions = []
    for n in range(4):
        pseudocount = {1: 0.1, 3: 0.5 ** matches[: n + 1].count(0)}.get(
            method, n + 5 / math.log(length) if method in (4, 7) else 0
        )
        precisions.append(
            (matches[n] + 1) / (totals[n] + 1)
            if method == 2
            else (matches[n] or pseudocount) / totals[n]
        )
        if method == 6 and n > 1:
            precisions[n] = (
                matches[n] + 5 * precisions[n - 1] ** 2 / precisions[n - 2]
            ) / (length - n + 5)
    padded = [precisions[0] + 1, *precisions, matches[4] / totals[4]]
    for n in range(1, 5) if method in (5, 7) else ():
        padded[n] = sum(padded[n - 1 : n + 2]) / 3
    return padded[1:5]


def test_corpus_bleu(spark, data):
    assert_rows_equal(
        api_scoring.corpus_bleu(spark, data.path),
        score_per_model(data, lambda code, refs: precision_counts(code, refs, 4)),
    )


def test_sentence_bleu(spark, data):
    expected = []
    for row, code, refs in pair_with_references(data, "code"):
        for method in range(8) if refs else ():
            matches, totals = precision_counts(code, refs, 5)
            precisions = matches[0] and smooth_precisions(
                method, matches, totals, len(code.split())
            )
            expected.append(
                (
                    row["response_id"],
                    method,
                    (
                        precisions and compute_bleu(precisions, *lengths(code, refs))
                        if matches[0]
                        else 0.0
                    ),
                )
            )
    assert_rows_equal(api_scoring.sentence_bleu_smoothing(spark, data.path), expected)


def test_precisions_match_bleu_paper_example(spark, make_data):
    refs = [{"code": "the cat is on the mat"}, {"code": "there is a cat on the mat"}]
    data = make_data(
        api_questions=[{"question_id": 1, "hub": "h", "refs": refs}],
        api_responses=[
            {"response_id": 1, "model": "m", "question_id": 1, "code": "the " * 7}
        ],
    )
    actual = api_scoring.corpus_bleu(spark, data.path).first()
    assert (actual.matches, actual.totals) == ([2, 0, 0, 0], [7, 6, 5, 4])


def test_smoothed_scores_for_bleu_paper_sentence(spark, make_data):
    candidate = "It is a guide to action which ensures that the military always obeys the commands of the party"
    reference = "It is a guide to action that ensures that the military will forever heed Party commands"
    data = make_data(
        api_questions=[{"question_id": 1, "hub": "h", "refs": [{"code": reference}]}],
        api_responses=[
            {"response_id": 1, "model": "m", "question_id": 1, "code": candidate}
        ],
    )
    # Known BLEU scores for this pair under smoothing methods 0 to 7.
    scores = (0.4118, 0.4118, 0.4489, 0.4118, 0.4118, 0.4905, 0.4135, 0.4905)
    expected = [(1, method, score) for method, score in enumerate(scores)]
    assert_rows_equal(
        api_scoring.sentence_bleu_smoothing(spark, data.path), expected, tolerance=1e-4
    )


def test_keyword_recall(spark, data):
    def sum_weighted_counts(counts):
        return sum(
            count * (0.2 if len(ngram) == 1 and ngram[0] not in keyword.kwlist else 1)
            for ngram, count in counts.items()
        )

    def compute_recall_counts(code, refs):
        matches = [
            sum(
                sum_weighted_counts(count_ngrams(ref, n) & count_ngrams(code, n))
                for ref in refs
            )
            for n in range(1, 5)
        ]
        return matches, [
            sum(max(sum_weighted_counts(count_ngrams(ref, n)), 1) for ref in refs)
            for n in range(1, 5)
        ]

    expected = [
        (row[0], *np.divide(row[2], row[3]), row[-1])
        for row in score_per_model(data, compute_recall_counts)
    ]
    assert_rows_equal(api_scoring.keyword_recall_bleu(spark, data.path), expected)


def extract_subtrees(tree):
    depths = np.cumsum([{"(": 1, ")": -1}.get(character, 0) for character in tree])
    close_offsets = {
        pos: np.flatnonzero(depths[pos:] < depths[pos])
        for pos, character in enumerate(tree)
        if character == "("
    }
    spans = [
        (start, start + offsets[0] + 1)
        for start, offsets in close_offsets.items()
        if len(offsets)
    ]
    return [
        tree[a:b]
        for a, b in spans
        if "(" in tree[a + 1 : b] or not any(c < a and b < d for c, d in spans)
    ]


def test_syntax_match(spark, data, out):
    expected = []
    for row, tree, refs in pair_with_references(data, "tree"):
        candidate_subtrees, ref_subtrees = extract_subtrees(tree), [
            subtree for ref in refs for subtree in extract_subtrees(ref)
        ]
        matched = sum(subtree in candidate_subtrees for subtree in ref_subtrees)
        expected.append(
            (
                row["response_id"],
                row["model"],
                matched,
                len(ref_subtrees),
                matched / (len(ref_subtrees) or 1),
                -tree.count("ERROR"),
            )
        )
    assert_rows_equal(api_scoring.syntax_match(spark, data.path, out), expected)
    totals_by_model = {
        model: np.sum([row[2:4] for row in rows], axis=0).tolist()
        for model, rows in group_by_key(expected, lambda row: row[1]).items()
    }
    assert_rows_equal(
        read_jsonl(get_latest_version_dir(out) / "corpus_scores.jsonl"),
        [(model, a, b, a / (b or 1)) for model, (a, b) in totals_by_model.items()],
    )


def normalize_flow_edges(flow):
    variable_ids, edges = {}, Counter()
    for edge in filter(None, flow):
        names = [
            *(name for name in edge["parents"] or [] if name is not None),
            edge["name"] or "",
        ]
        edges[
            edge["relation"] or "",
            *(variable_ids.setdefault(name, len(variable_ids)) for name in names),
        ] += 1
    return edges


def test_dataflow_match(spark, data):
    expected = []
    for row, flow, refs in pair_with_references(data, "flow"):
        matched = sum(
            (normalize_flow_edges(ref) & normalize_flow_edges(flow)).total()
            for ref in refs
        )
        total = sum(normalize_flow_edges(ref).total() for ref in refs)
        expected.append(
            (row["response_id"], row["model"], matched, total, matched / (total or 1))
        )
    assert_rows_equal(api_scoring.dataflow_match(spark, data.path), expected)


def test_code_similarity_is_weighted_sum_of_four_metrics(spark, make_data):
    # Synthetic programs: an exact copy of the reference, and one with only half of its subtrees and no code.
    program = {
        "code": "import a from b",
        "tree": "(m (x (y)))",
        "flow": [{"name": "a", "relation": "r"}],
    }
    data = make_data(
        api_questions=[{"question_id": 1, "hub": "h", "refs": [program]}],
        api_responses=[
            {"response_id": 1, "model": "copy", "question_id": 1} | program,
            {"response_id": 2, "model": "part", "question_id": 1, "tree": "(x (y))"},
        ],
    )
    actual_df = api_scoring.code_similarity(spark, data.path, 0.1, 0.2, 0.3, 0.4)
    assert_rows_equal(
        actual_df,
        [("copy", 1.0, 1.0, 1.0, 1.0, 1.0), ("part", 0.0, 0.0, 0.5, 0.0, 0.15)],
    )


def remove_comments(code):
    clean_code = ""
    while code:
        end = 1
        while code[0] in "'\"" and end < len(code) and code[end] != code[0]:
            end += 2 if code[end] == "\\" else 1
        if code.startswith("//"):
            clean_code, code = clean_code + " ", "".join(code.partition("\n")[1:])
        elif code.startswith("/*") and "*/" in code[2:]:
            clean_code, code = clean_code + " ", code[2:].partition("*/")[2]
        else:
            end = end + 1 if code[0] in "'\"" and end < len(code) else 1
            clean_code, code = clean_code + code[:end], code[end:]
    return "\n".join(line for line in clean_code.split("\n") if line.strip())


def test_comments_are_stripped(spark, data):
    expected = [
        (row["response_id"], row["code"] and remove_comments(row["code"]))
        for row in deduplicate_rows(data["api_responses"], "response_id")
    ]
    assert_rows_equal(api_scoring.strip_code_comments(spark, data.path), expected)
