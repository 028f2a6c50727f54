"""Tests for building fine-tuning datasets from source documents."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from callgauge.plans import finetune
from callgauge.plans.finetune import SYSTEM_MESSAGE
from tests.plain.testset import try_parse_json, get_path
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    read_jsonl,
    collect_dicts,
    write_jsonl,
)


def get_or_none(values, index):
    return values[index] if index < len(values or []) else None


def extract_doc_text(doc):
    text_by_doctype = {
        "txt": doc["content"],
        "api": doc["content"],
        "json": get_path(try_parse_json(doc["content"]), "text", of=str),
    }
    return text_by_doctype.get(doc["doctype"]) or ""


def key_of(row):
    return row["doc_id"], row["chunk_no"], row["line_no"]


@pytest.fixture(scope="module")
def chunks(data):
    chunks_by_key = {}
    for doc in data["source_docs"]:
        text = extract_doc_text(doc)
        size = len(text) + 1 if doc["doctype"] == "api" else 512
        chunks_by_key |= {
            (doc["doc_id"], start // size): text[start : start + size]
            for start in range(0, len(text), size)
        }
    return chunks_by_key


@pytest.fixture(scope="module")
def questions(data, chunks):
    """Map each (doc_id, chunk_no, line_no) key to the question text and its logged outcome."""
    docs = {doc["doc_id"]: doc for doc in data["source_docs"]}
    questions_by_key = {}
    for doc_id, chunk_no in chunks:
        reply = get_or_none(docs[doc_id]["replies"], chunk_no)
        for line_no, line in enumerate(
            (get_path(reply, "questions") or "").split("\n")
        ):
            if letter_indices := [i for i, char in enumerate(line) if char.isalpha()]:
                trimmed = line[
                    letter_indices[0] : (
                        letter_indices[-1] + 2 if letter_indices[1:] else None
                    )
                ]
                questions_by_key[doc_id, chunk_no, line_no] = (
                    trimmed if docs[doc_id]["doctype"] == "api" else line,
                    get_or_none(reply["answers"], line_no),
                )
    return questions_by_key


@pytest.fixture(scope="module")
def answered(questions):
    return {
        key: (text, outcome)
        for key, (text, outcome) in sorted(questions.items())
        if get_path(outcome, "cot_answer") is not None
    }


def test_fixed_size_chunking(spark, data, chunks, out):
    assert_rows_equal(
        finetune.chunk_documents(spark, data.path, out),
        [(*key, text) for key, text in chunks.items()],
    )
    quarantined = {
        row["doc_id"]
        for row in read_jsonl(get_latest_version_dir(out) / "quarantine.jsonl")
    }
    assert quarantined == {
        doc["doc_id"] for doc in data["source_docs"] if not extract_doc_text(doc)
    }


def test_chunks_files_in_nested_directories(spark, tmp_path, out):
    # Synthetic files, two of them deliberately unreadable.
    files = {
        "a/b/1.txt": "abcdé".encode(),
        "a/2.json": b'{"text": "xy"}',
        "3.api.json": b'{"k": 1}',
        "4.json": b"{",
        "5.txt": b"\xff",
        "6.pdf": b"x",
    }
    for name, content in files.items():
        (tmp_path / "docs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "docs" / name).write_bytes(content)
    chunks_df = finetune.chunk_documents(
        spark, str(tmp_path / "docs"), out, chunk_size=3, loose_files=True
    )
    assert_rows_equal(
        chunks_df, [(1, 0, '{"k": 1}'), (5, 0, "xy"), (6, 0, "abc"), (6, 1, "dé")]
    )
    reasons = {
        row["doc_id"]: row["reason"]
        for row in read_jsonl(get_latest_version_dir(out) / "quarantine.jsonl")
    }
    assert reasons == {2: "unreadable", 3: "unreadable", 4: "unsupported_type"}


def test_semantic_chunking(spark, data):
    def cosine_distance(*vectors):
        a, b = (np.array(vector or [], float) for vector in vectors)
        is_defined = (
            len(a) == len(b) and a.any() and b.any() and np.isfinite([a, b]).all()
        )
        return (
            round(1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b), 9)
            if is_defined
            else 0
        )

    expected = []
    for doc in (
        doc
        for doc in data["source_docs"]
        if extract_doc_text(doc) and doc["doctype"] != "api"
    ):
        sentences, vectors = (
            list(filter(None, re.split(r"(?a)(?<=[.?!])\s+", extract_doc_text(doc)))),
            doc["sentence_vectors"],
        )
        ranked_breakpoints = sorted(
            range(1, len(sentences)),
            key=lambda i, vectors=vectors: -cosine_distance(
                get_or_none(vectors, i - 1), get_or_none(vectors, i)
            ),
        )
        spans = pairwise(
            [
                0,
                *sorted(
                    ranked_breakpoints[
                        : math.ceil(len(extract_doc_text(doc)) / 512) - 1
                    ]
                ),
                len(sentences),
            ]
        )
        expected += [
            (doc["doc_id"], n, start, end - start, " ".join(sentences[start:end]))
            for n, (start, end) in enumerate(spans)
        ]
    assert_rows_equal(finetune.semantic_chunks(spark, data.path), expected)


def test_extract_questions(spark, data, questions):
    assert_rows_equal(
        finetune.extract_questions(spark, data.path),
        [(*key, text) for key, (text, _) in questions.items()],
    )


def test_teacher_requests_cover_missing_questions_and_answers(
    spark, data, chunks, questions
):
    replies = {doc["doc_id"]: doc["replies"] for doc in data["source_docs"]}
    pending_chunks = {
        (*key, None): ""
        for key in chunks
        if get_path(get_or_none(replies[key[0]], key[1]), "questions") is None
    }
    expected = pending_chunks | {
        key: text for key, (text, outcome) in questions.items() if outcome is None
    }
    actual = collect_dicts(finetune.teacher_requests(spark, data.path))
    assert_rows_equal(map(key_of, actual), expected.keys())
    assert all(
        chunks[key_of(row)[:2]] in row["request"]
        and expected[key_of(row)] in row["request"]
        for row in actual
    )


def test_distractor_sampling_is_uniform_and_independent_of_partitioning(
    spark, data, make_data, chunks, questions, limit_task_rows
):
    actual = collect_dicts(finetune.sample_distractors(spark, data.path))
    contexts = group_by_key(actual, key_of)
    tolerance = 2 / math.sqrt(len(questions))
    assert contexts.keys() == questions.keys()
    for key, slots in contexts.items():
        sampled_keys = [
            (slot["context_doc_id"], slot["context_chunk_no"]) for slot in slots
        ]
        assert sorted(slot["slot"] for slot in slots) == [0, 1, 2, 3]
        assert [(slot["context_text"], slot["is_own"]) for slot in slots] == [
            (chunks[chunk_key], chunk_key == key[:2]) for chunk_key in sampled_keys
        ]
        assert len(set(sampled_keys) - {key[:2]}) >= 3
    oracle_counts = Counter(row["slot"] for row in actual if row["is_own"])
    assert oracle_counts.total() / len(questions) == pytest.approx(0.8, abs=tolerance)
    assert [oracle_counts[slot] / len(questions) for slot in range(4)] == pytest.approx(
        [0.2] * 4, abs=tolerance
    )
    distractor_counts = Counter(
        (row["context_doc_id"], row["context_chunk_no"])
        for row in actual
        if not row["is_own"]
    )
    assert np.var(
        [distractor_counts[chunk_key] for chunk_key in chunks]
    ) < 1.5 * distractor_counts.total() / len(chunks)

    limit_task_rows(10)
    assert_rows_equal(
        finetune.sample_distractors(
            spark, make_data(source_docs=data["source_docs"][::-1]).path
        ),
        actual,
    )


def test_too_few_chunks_for_distractors(spark, make_data):
    reply = {"questions": "Why?", "answers": [{"cot_answer": "So."}]}
    data = make_data(
        source_docs=[
            {
                "doc_id": n,
                "path": "p",
                "doctype": "txt",
                "content": text,
                "replies": [reply],
            }
            for n, text in enumerate("ab")
        ]
    )
    assert finetune.sample_distractors(spark, data.path).isEmpty()
    assert [
        sorted(row.context)
        for row in finetune.build_finetune_set(spark, data.path).collect()
    ] == [["a", "b"]] * 2


def test_resumed_build_matches_uninterrupted_build(
    spark, data, chunks, answered, out, monkeypatch
):
    baseline = collect_dicts(finetune.build_finetune_set(spark, data.path))
    text_counts = Counter(chunks.values())
    assert_rows_equal(
        [
            (*key_of(row), row["question"], row["oracle_context"], row["cot_answer"])
            for row in baseline
        ],
        [
            (*key, text, chunks[key[:2]], outcome["cot_answer"])
            for key, (text, outcome) in answered.items()
        ],
    )
    assert len({row["id"] for row in baseline}) == len(baseline)
    for row in baseline:
        assert (
            len(row["context"]) == 4
            and row["oracle_context"] in row["context"]
            and Counter(row["context"]) <= text_counts
        )
        assert (
            row["instruction"]
            == "".join(f"<DOCUMENT>{text}</DOCUMENT>\n" for text in row["context"])
            + row["question"]
        )

    batch_offsets = []
    batch_size = len(chunks) // 2 + 1

    def fail_on_second_batch(batch_df, *args, original_write=finetune._write_wave):
        batch_offsets.append(min(row.chunk_index for row in batch_df.collect()) - 1)
        if len(batch_offsets) == 2:
            raise InterruptedError
        original_write(batch_df, *args)

    monkeypatch.setattr(finetune, "_write_wave", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        finetune.build_finetune_set(spark, data.path, out, wave_chunks=batch_size)
    assert_rows_equal(
        finetune.build_finetune_set(
            spark, data.path, out, file_type="jsonl", wave_chunks=batch_size
        ),
        baseline,
    )
    assert batch_offsets == [0, batch_size, batch_size]
    assert_rows_equal(
        read_jsonl(get_latest_version_dir(f"{out}/published") / "set.jsonl"), baseline
    )


def test_increasing_row_limit_preserves_existing_rows(spark, data, answered, out):
    expected = [
        (*key, f"seed_task_{n}", text, outcome["cot_answer"])
        for n, (key, (text, outcome)) in enumerate(answered.items())
    ]
    assert_rows_equal(
        finetune.stop_at_row_limit(spark, data.path, out, limit=7), expected[:7]
    )
    assert_rows_equal(finetune.stop_at_row_limit(spark, data.path, out), expected[:500])


@pytest.mark.parametrize("set_format", ["completion", "chat", "eval"])
def test_export_formats(spark, data, chunks, answered, out, set_format):
    def format_example(key, question, outcome):
        context = f"<DOCUMENT>{chunks[key[:2]]}</DOCUMENT>"
        gold = outcome["cot_answer"]
        answer = outcome["model_answer"]
        gold_final, model_final = (
            text.split("<ANSWER>: ")[-1] if text else None for text in (gold, answer)
        )
        return {
            "completion": (f"{context}\n{question}", f"{gold}<STOP>"),
            "chat": (
                [
                    ("system", SYSTEM_MESSAGE),
                    ("user", f"{context}\n{question}"),
                    ("assistant", gold),
                ],
            ),
            "eval": (question, context, gold_final, answer, model_final),
        }[set_format]

    expected = [
        (*key, *format_example(key, *qa_pair))
        for key, qa_pair in answered.items()
        if qa_pair[1]["cot_answer"]
    ]
    assert_rows_equal(
        getattr(finetune, f"export_{set_format}")(spark, data.path, out), expected
    )
    assert_rows_equal(
        read_jsonl(get_latest_version_dir(out) / f"{set_format}.jsonl"),
        [row[3:] for row in expected],
    )


def test_converts_saved_dataset(spark, tmp_path):
    def convert(name, *args, **kwargs):
        return collect_dicts(
            finetune.convert_set(
                spark,
                str(tmp_path / "set.jsonl"),
                str(tmp_path / name),
                *args,
                **kwargs,
            )
        )

    row = {"cot_answer": "a", "instruction": "c\nq", "question": "q"}
    write_jsonl(tmp_path / "set.jsonl", [row])
    assert convert("same.jsonl") == [row]
    assert convert("pairs", "completion", "parquet", "in", "out", "!") == [
        {"in": "c\nq", "out": "a!"}
    ]
    assert [
        message["role"]
        for message in convert("chat", "chat", system_message="")[0]["messages"]
    ] == ["user", "assistant"]
    assert convert("eval", "eval") == [
        {"question": "q", "context": "c", "gold_final_answer": "a"}
    ]
    assert {"same.jsonl", "pairs.parquet"} <= {path.name for path in tmp_path.iterdir()}
    with pytest.raises(ValueError, match="needs the columns instruction, cot_answer"):
        finetune.convert_set(
            spark, str(tmp_path / "eval.jsonl"), str(tmp_path / "refused"), "chat"
        )


def test_collect_answers_replaces_previous_output(
    spark, data, make_data, questions, out
):
    expected = []
    for key, (text, outcome) in questions.items():
        answer = get_path(outcome, "model_answer")
        error = get_path(outcome, "error")
        status = (
            "error"
            if error is not None
            else "pending" if answer is None else "answered"
        )
        expected.append(
            (*key, text, status, answer if status == "answered" else None, error)
        )
    finetune.collect_answers(
        spark, make_data(source_docs=data["source_docs"][:3]).path, out
    )
    assert_rows_equal(finetune.collect_answers(spark, data.path, out), expected)
    assert_rows_equal(
        read_jsonl(get_latest_version_dir(out) / "answers.jsonl"), expected
    )
    error_count = sum(row[4] == "error" for row in expected)
    assert_rows_equal(
        read_jsonl(get_latest_version_dir(out) / "summary.jsonl"),
        [(len(expected), error_count, error_count / len(expected))],
    )
