"""Tests that compare each scoring step with the plain-Python reference implementation."""

import pytest

from callgauge.plans import checks, decoding, testset
from tests.odd_rows import (
    JAVA_LITERALS,
    JS_LITERALS,
    make_eval_case,
    make_function_doc,
    make_list_param,
    model,
    write,
)
from tests.plain import literals, scoring
from tests.plain.replies import described, parse_reply_calls, to_typed_calls
from tests.plain.testset import items, try_parse_json, get_path
from tests.support import assert_rows_equal, collect_dicts, has_python_step


@pytest.fixture(scope="module")
def replies(data):
    return scoring.matched(data)


def get_declared_type_tags(reply):
    doc = next(iter(items(reply.entry["function_docs"])), None)
    properties = get_path(doc, "parameters", "properties", of=dict) or {}
    return {
        param: (get_path(spec, "type", of=str), get_path(spec, "items", "type", of=str))
        for param, spec in properties.items()
    }


@pytest.mark.parametrize("syntax", ["native", "python", "json", "xml"])
def test_decoding(spark, data, replies, syntax):
    expected = [
        (*r.key, r.status, to_typed_calls(r.calls))
        for r in replies
        if r.single_turn and r.syntax.endswith(syntax)
    ]
    actual_df = getattr(decoding, f"decode_{syntax}_calls")(spark, data.path)
    assert_rows_equal(actual_df, expected)
    assert has_python_step(actual_df) == (syntax == "python")


def test_decoding_handles_values_not_serializable_as_utf8_or_json(spark, make_data):
    # Synthetic replies: an unpaired surrogate, and a product that exceeds the int-to-string digit limit.
    reply_texts = [r"f(a='\ud800')", f"f(a={'9' * 4000}*{'9' * 4000})"]
    data = make_data(
        model_registry=[model("m")],
        eval_cases=[make_eval_case("irrelevance", i) for i in range(2)],
        model_results=[
            write("m", f"irrelevance_{i}", text) for i, text in enumerate(reply_texts)
        ],
    )
    statuses_df = decoding.decode_python_calls(spark, data.path).select(
        "entry_id", "status"
    )
    assert_rows_equal(
        statuses_df, [("irrelevance_0", "ok"), ("irrelevance_1", "failed")]
    )
    assert_rows_equal(
        decoding.render_call_strings(spark, data.path),
        [("m", "irrelevance_0", 0, reply_texts[0])],
    )


@pytest.mark.parametrize(
    ("convert", "examples"),
    [(literals.java, JAVA_LITERALS), (literals.javascript, JS_LITERALS)],
)
def test_literals_are_parsed_as_declared_type(spark, data, replies, convert, examples):
    for tags, values in examples.items():
        assert [described(convert(text, *tags.split(":"))) for text in values] == list(
            map(described, values.values())
        )
    expected = [
        (*reply.key, call_no, param, tags[0], *described(convert(text, *tags)))
        for reply in replies
        if reply.convert is convert and not reply.entry["format"]
        for call_no, (_, call_args) in enumerate(reply.calls or [])
        for param, tags in get_declared_type_tags(reply).items()
        if isinstance(text := call_args.get(param), str)
    ]
    job = (
        decoding.type_java_literals
        if convert is literals.java
        else decoding.type_js_literals
    )
    assert_rows_equal(job(spark, data.path), expected)


def test_rendered_calls_round_trip(spark, data, replies):
    rendered = {
        (r["model"], r["entry_id"], r["call_no"]): r["call_text"]
        for r in collect_dicts(decoding.render_call_strings(spark, data.path))
    }
    decoded = {
        (*reply.key, call_no): call
        for reply in replies
        for call_no, call in enumerate(reply.calls or [])
    }
    assert rendered.keys() == decoded.keys()
    for key, (name, call_args) in decoded.items():
        expected_text = f"{name}({', '.join(f'{param}={value!r}' for param, value in call_args.items())})"
        assert rendered[key] == expected_text or parse_reply_calls(
            rendered[key], "python"
        ) == parse_reply_calls(expected_text, "python")
    assert "m.f(n=g(a=1, b=h(c='é')))" in rendered.values()


def test_delimited_calls(spark, data):
    expected = [
        (*key, call_no, text)
        for key, result_row in scoring.get_latest_results(data["model_results"]).items()
        for segments in [
            (get_path(try_parse_json(result_row["result"]), of=str) or "").split(
                "<<function>>"
            )[2:]
        ]
        for call_no, text in enumerate(
            filter(None, (segment.strip(" \t\n\r\f\v") for segment in segments))
        )
    ]
    assert_rows_equal(decoding.split_delimited_calls(spark, data.path), expected)


def test_argument_types_and_values(spark, data, replies):
    argument_rows = [
        (*reply.key, *argument) for reply in replies for argument in reply.arguments()
    ]
    type_error_rows = {
        row for row in argument_rows if (row[-1] or "").startswith("type_error")
    }
    assert_rows_equal(
        checks.check_argument_types(spark, data.path),
        [row if row in type_error_rows else (*row[:-1], None) for row in argument_rows],
    )
    assert_rows_equal(
        checks.check_argument_values(spark, data.path),
        [(*row[:-2], row[-1]) for row in argument_rows if row not in type_error_rows],
    )


@pytest.mark.parametrize(
    ("check", "job"),
    [
        ("single", checks.check_single_calls),
        ("parallel", checks.check_parallel_calls),
        ("relevance", checks.check_relevance),
        ("agentic", checks.check_agentic_answers),
        ("multi_turn", checks.check_multi_turn),
    ],
)
def test_check_results_match_reference(spark, data, replies, check, job):
    expected = [
        (*r.key, r.category, r.outcome[0] is None, *r.outcome)
        for r in replies
        if r.check == check
    ]
    assert_rows_equal(job(spark, data.path), expected)


def test_parallel_matching_does_not_backtrack(replies):
    outcomes = {
        reply.value: reply.outcome
        for reply in replies
        if reply.key[1] == "parallel_9000001"
    }
    assert outcomes["f(n=1), f(n=2)"] == ("cannot_find_match", 1, False)
    assert outcomes["f(n=2), f(n=1)"] == (None, None, True)


def test_missing_outputs(spark, data, replies):
    expected = [
        (*r.key, turn, *missing)
        for r in replies
        for turn in r.turns()
        for missing in r.missing_outputs(turn)
    ]
    assert_rows_equal(checks.turn_missing_outputs(spark, data.path), expected)


def test_state_differences(spark, data, replies):
    expected = [
        (*r.key, turn, *diff)
        for r in replies
        for turn in r.turns()
        for diff in r.state_differences(turn)
    ]
    assert_rows_equal(checks.turn_state_diff(spark, data.path), expected)


def test_method_order(spark, data, replies):
    counts = [
        (*reply.key, turn, *reply.method_order(turn))
        for reply in replies
        for turn in reply.turns()
    ]
    assert_rows_equal(
        checks.turn_method_order(spark, data.path),
        [(*row, row[-1] == row[-2]) for row in counts],
    )


def test_unwanted_calls(spark, data, replies):
    expected = []
    for reply in replies:
        if unwanted_counts := {
            turn: len(reply.logged("calls", turn)[1])
            for turn in reply.turns(active=False)
        }:
            expected.append(
                (
                    *reply.key,
                    len(unwanted_counts),
                    sum(unwanted_counts.values()),
                    next(filter(unwanted_counts.get, unwanted_counts), None),
                    not any(unwanted_counts.values()),
                )
            )
    assert_rows_equal(checks.turn_unwanted_calls(spark, data.path), expected)


def test_verbatim_fast_path_only_accepts_lists_of_declared_item_type(spark, make_data):
    accepted = [{"f": {"a": [[1, 2], [1, "x", True], []]}}]
    # Synthetic replies.
    reply_texts = [
        "f(a=[1, 2])",
        "f(a=[1, 'x', True])",
        "f(a=[])",
        "f(a=[1, 2.0])",
        "f(a=[2], b=1)",
        "",
        None,
    ]
    result_rows = [
        write(f"m{i}", "multiple_1", text) for i, text in enumerate(reply_texts)
    ]
    data = make_data(
        model_registry=[model(row["model"]) for row in result_rows],
        eval_cases=[
            make_eval_case(
                "multiple",
                1,
                [make_function_doc("f", a=make_list_param("array", "integer"))],
                accepted,
            )
        ],
        model_results=[
            *result_rows,
            *result_rows,
            write(None, "multiple_1", reply_texts[0]),
            write("m0", None, reply_texts[0]),
        ],
    )
    errors = [
        row.error_type
        for row in sorted(checks.check_single_calls(spark, data.path).collect())
    ]
    nested_error = "type_error:nested"
    assert errors == [
        None,
        nested_error,
        None,
        nested_error,
        "value_error:list/tuple",
        "wrong_count",
        "decoder_failed",
    ]
    entries_df = testset.list_entries(
        spark.read.parquet(f"{data.path}/eval_cases.parquet")
    )
    assert checks._with_answer_keys(entries_df).first().answers[0].parameters[
        "a"
    ].verbatim == ["[1,2]", "[]"]


def test_steps_before_final_chat_message_are_not_decoded(spark, make_data):
    # Synthetic conversations.
    steps_by_model = {
        "native_closed": [[{"f": "{}"}], "It is 7."],
        "native_open": ["It is 7.", [{"f": "{}"}]],
        "prompted_closed": ["[f()]", "It is 7."],
        "prompted_open": ["It is 7.", "[f()]"],
        "prompted_silent": [],
    }
    data = make_data(
        model_registry=[
            model(name, native=name.startswith("native")) for name in steps_by_model
        ],
        eval_cases=[make_eval_case("web_search", 1, accepted=["7"])],
        model_results=[
            write(name, "web_search_base_1", [steps])
            for name, steps in steps_by_model.items()
        ],
    )
    table_names = ("model_results", "eval_cases", "model_registry")
    results_df, cases_df, registry_df = (
        spark.read.parquet(f"{data.path}/{name}.parquet") for name in table_names
    )
    decoded_df = decoding.decode_replies(
        decoding.join_results_to_entries(
            results_df, testset.list_entries(cases_df), registry_df
        )
    )
    actual = sorted(decoded_df.select("model", "chat_step", "calls").collect())
    assert [row.chat_step for row in actual] == [1, 0, 1, 0, None]
    assert all(row.calls is None for row in actual)
