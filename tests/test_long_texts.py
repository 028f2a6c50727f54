"""Tests that very long or deeply nested values are processed without truncation. All inputs are synthetic."""

import json
from functools import reduce

import pytest

from callgauge.plans import api_scoring, checks, decoding, finetune, memory, pages
from tests.odd_rows import (
    make_eval_case,
    make_function_doc,
    make_list_param,
    model,
    make_memory_op,
    write,
)
from tests.support import assert_rows_equal, create_small_df

NUM_REPEATS = 40_000


def test_chunks_long_documents(spark, make_data):
    text = "Ünïcode 🙂 sentence. " * NUM_REPEATS
    data = make_data(
        source_docs=[
            {
                "doc_id": 1,
                "path": "p",
                "doctype": "json",
                "content": json.dumps({"text": text}),
            }
        ]
    )
    assert (
        "".join(
            row.chunk
            for row in sorted(finetune.chunk_documents(spark, data.path).collect())
        )
        == text
    )
    assert (
        " ".join(
            row.chunk
            for row in sorted(finetune.semantic_chunks(spark, data.path).collect())
        )
        == text.strip()
    )


def test_scores_long_programs_and_replies(spark, make_data):
    literal = '"' + 'a\\" // ' * NUM_REPEATS + '"'
    program = {
        "code": f"{literal} /*{'* ' * NUM_REPEATS}*/",
        "tree": f"({'(a (b))' * NUM_REPEATS})",
    }
    data = make_data(
        api_docs=[
            {
                "api_id": n,
                "hub": "h",
                "record": json.dumps({"api_call": f"f('model-{n}')"}),
            }
            for n in range(10, 30)
        ],
        api_questions=[{"question_id": 1, "hub": "h", "refs": [program]}],
        api_responses=[
            {
                "response_id": 1,
                "model": "m",
                "question_id": 1,
                "text": f"{literal} f('model-27')",
            }
            | program
        ],
    )
    assert (
        api_scoring.strip_code_comments(spark, data.path).first().clean_code
        == f"{literal}  "
    )
    assert api_scoring.corpus_bleu(spark, data.path).first().bleu == 1
    assert api_scoring.syntax_match(spark, data.path).first().matched == NUM_REPEATS + 1
    assert api_scoring.match_api_calls(spark, data.path).first().api_id == 27


def test_extracts_text_from_long_pages(spark, make_data):
    html = f"<a {'k=v ' * NUM_REPEATS}><script>{'</p>' * NUM_REPEATS}</script><!--{'-' * NUM_REPEATS}-->{'<p>é' * NUM_REPEATS}"
    actual_df = pages.page_text(
        spark,
        make_data(pages=[{"page_id": 1, "url": "http://a.example", "html": html}]).path,
    )
    assert actual_df.collect()[0].text == "\n".join("é" * NUM_REPEATS)


def test_validates_long_arguments(spark, make_data):
    numbers = list(range(NUM_REPEATS))
    text = '"\\' * NUM_REPEATS
    data = make_data(
        model_registry=[model("m")],
        eval_cases=[
            make_eval_case(
                "simple_python",
                1,
                [make_function_doc("f", a="any")],
                [{"f": {"a": [[text, numbers]]}}],
            ),
            make_eval_case(
                "simple_javascript",
                1,
                [make_function_doc("f", a=make_list_param("array", "integer"))],
                [{"f": {"a": [numbers]}}],
            ),
        ],
        model_results=[
            write("m", "simple_python_1", f"f(a=({text!r}, {numbers}))"),
            write("m", "simple_javascript_1", f"f(a='{[*numbers[:-1], 0]}')"),
        ],
    )
    actual_df = checks.check_single_calls(spark, data.path).select(
        "category", "error_type"
    )
    assert_rows_equal(
        actual_df,
        [("simple_python", None), ("simple_javascript", "value_error:list/tuple")],
    )


@pytest.mark.parametrize(
    ("syntax", "call"),
    [
        ("python", "f()"),
        ("json", '[{"function": "f", "parameters": {}}]'),
        ("concise_xml", '<functions><function name="f"/></functions>'),
    ],
)
def test_decodes_calls_after_long_preamble(spark, syntax, call):
    valid_reply = (
        f"{'so [ ' * NUM_REPEATS}<TOOLCALL>{call}{' ' * NUM_REPEATS}</TOOLCALL>"
    )
    unclosed_reply = "<TOOLCALL>[{" * NUM_REPEATS
    rows = [
        ("parallel", json.dumps(reply), syntax, True)
        for reply in (valid_reply, unclosed_reply)
    ]
    replies_df = create_small_df(
        spark, rows, "category string, result string, syntax string, tagged boolean"
    )
    assert [
        row.status
        for row in decoding.decode_replies(replies_df).select("status").collect()
    ] == ["ok", "failed"]


def test_validates_long_memory_keys(spark, make_data):
    data = make_data(
        memory_ops=[
            make_memory_op("add", mem_key="a" + "_b" * NUM_REPEATS + suffix)
            for suffix in ("", "!")
        ]
    )
    assert [
        row.outcome
        for row in sorted(memory.replay_kv_memory(spark, data.path).collect())
    ] == ["ok", "bad_key"]
