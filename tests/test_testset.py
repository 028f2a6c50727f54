"""Tests for test set validation and preparation."""

import keyword
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from callgauge.plans import testset
from callgauge.plans.testset import (
    FORMAT_SETTINGS,
    parse_format_entry_id,
    resolve_categories,
)
from tests import odd_rows
from tests.plain import testset as plain
from tests.plain.testset import items, try_parse_json, get_path
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    read_jsonl,
    collect_dicts,
    create_small_df,
)


def explode_function_docs(cases):
    return [
        (case, doc_index, doc)
        for case in cases
        for doc_index, doc in enumerate(items(case["function_docs"]))
    ]


def parameters(doc):
    return get_path(doc, "parameters", "properties", of=dict) or {}


def get_python_cases(data):
    return [
        case
        for case in data["eval_cases"]
        if "java" not in case["dataset"] and case["function_docs"] is not None
    ]


def read_written_function_docs(out_dir, case_id):
    rows = read_jsonl(get_latest_version_dir(out_dir) / "function_docs.jsonl")
    return next(
        items(row["function_docs"]) for row in rows if row["case_id"] == case_id
    )


def test_expand_entries_matches_reference(spark, data, out):
    entries = [
        entry for entry in plain.entries(data["eval_cases"]) if not entry["format"]
    ]
    entries_by_category = group_by_key(entries, lambda entry: entry["category"])
    expected = [
        (
            entry["entry_id"],
            entry["case_id"],
            entry["category"],
            {"web_search_base": True, "web_search_no_snippet": False}.get(
                entry["category"]
            ),
            plain.get_tool_classes(entry),
            plain.get_prerequisite_ids(entry, entries_by_category),
            ["system"] * (entry["dataset"] in ("web_search", "memory"))
            + [
                get_path(message, "role")
                for turn in entry["question"][:1]
                for message in turn or []
            ],
        )
        for entry in entries
    ]
    assert_rows_equal(testset.expand_entries(spark, data.path, out), expected)
    written_rows = read_jsonl(
        get_latest_version_dir(out) / "entries.jsonl" / "category=memory_kv"
    )
    assert_rows_equal(
        [(row["entry_id"], row["accepted"]) for row in written_rows],
        [(e["entry_id"], e["accepted"]) for e in entries_by_category["memory_kv"]],
    )


def test_format_entry_ids_round_trip(spark, data):
    grid_df = testset.format_grid(spark, data.path)
    expected = [
        (
            e["entry_id"],
            e["case_id"],
            e["index"],
            e["config"],
            *e["format"],
            e["accepted"],
        )
        for e in plain.entries(data["eval_cases"])
        if e["format"]
    ]
    assert_rows_equal(grid_df, expected)
    parsed_df = grid_df.select(
        parse_format_entry_id(grid_df["entry_id"]).alias("parsed")
    ).select("parsed.*")
    assert_rows_equal(
        parsed_df,
        collect_dicts(grid_df.select("entry_index", "case_id", *FORMAT_SETTINGS)),
    )
    malformed_df = create_small_df(
        spark, [[expected[0][0].replace("classic", "modern")]], "id string"
    )
    with pytest.raises(PySparkException, match="malformed format entry id"):
        malformed_df.select(parse_format_entry_id(malformed_df["id"])).collect()


def test_names_resolve_to_sorted_distinct_categories(spark, data):
    catalog_df = testset.category_catalog(spark, data.path)
    assert resolve_categories(
        catalog_df, ["web_search", "simple_java", "non_python"]
    ) == [
        "simple_java",
        "simple_javascript",
        "web_search_base",
        "web_search_no_snippet",
    ]
    with pytest.raises(ValueError, match="memory_kv_prereq, nonsense"):
        resolve_categories(catalog_df, ["live", "nonsense", "memory_kv_prereq"])


def test_attach_toolkit_functions_matches_reference(spark, data, out):
    docs_by_class = group_by_key(
        sorted(data["toolkit_docs"], key=lambda row: row["line_no"]),
        lambda row: row["class_name"],
    )
    expected = []
    for entry in plain.entries(data["eval_cases"]):
        if any(
            marker in entry["category"]
            for marker in ("multi_turn", "web_search", "memory")
        ):
            for doc_index, row in enumerate(
                row
                for class_name in plain.get_tool_classes(entry) or []
                for row in docs_by_class[class_name]
            ):
                function_name, holdouts = get_path(
                    try_parse_json(row["doc"]), "name", of=str
                ), filter(None, entry["missed_function"] or [])
                holdout_turns = [
                    holdout["turn"]
                    for holdout in holdouts
                    if function_name
                    and function_name in (holdout["names"] or [])
                    and holdout["turn"] is not None
                ]
                expected.append(
                    (
                        entry["entry_id"],
                        doc_index,
                        row["class_name"],
                        function_name,
                        row["doc"],
                        min(holdout_turns, default=None),
                    )
                )
    assert_rows_equal(testset.attach_toolkit_functions(spark, data.path, out), expected)
    written_by_entry_id = {
        row.pop("entry_id"): row
        for row in read_jsonl(get_latest_version_dir(out) / "entry_functions.jsonl")
    }
    assert written_by_entry_id["multi_turn_base_9000001"] == {
        "offered": ["broken"] * 2,
        "held_back": [{"turn": 1, "docs": ['{"name": "a"}'] * 2}],
    }
    assert written_by_entry_id["multi_turn_base_9000002"] == {
        "offered": [],
        "held_back": [],
    }


def test_reshape_conversations_matches_reference(spark, data):
    expected = []
    for case in data["eval_cases"]:
        for turn_index, turn in enumerate(case["question"]):
            messages, merged = [
                (m["role"], m["content"] or "") for m in turn or [] if m
            ], []
            for is_system_or_user, group in groupby(
                messages, lambda message: message[0] in ("system", "user")
            ):
                merged += (
                    [("user", "\n\n".join(text for _, text in group))]
                    if is_system_or_user
                    else group
                )
            system_prompt = dict(reversed(messages)).get("system")
            last_user_message = dict(messages).get(
                "user", "User did not specify a query."
            )
            expected.append(
                (
                    case["case_id"],
                    turn_index,
                    system_prompt,
                    last_user_message,
                    [m[0] for m in merged],
                    [m[1] for m in merged],
                )
            )
    assert_rows_equal(testset.reshape_conversations(spark, data.path), expected)


def test_accepted_conversations_match_reference(spark, data):
    expected = []
    for row in (row for row in data["eval_cases"] if "multi_turn" in row["dataset"]):
        for turn_index, turn_log in enumerate(row["replay_log"] or []):
            prompt_messages = [
                message
                for turn in row["question"][turn_index : turn_index + 1]
                for message in turn or []
                if message
            ]
            messages, outputs = [
                tuple(message.values()) for message in prompt_messages
            ], iter(get_path(turn_log, "outputs") or [])
            for call in get_path(turn_log, "calls") or []:
                messages += [("assistant", call), ("tool", next(outputs, None))]
            for class_name, state in sorted(
                (
                    get_path(try_parse_json(get_path(turn_log, "state")), of=dict) or {}
                ).items()
            ):
                if isinstance(state, dict):
                    public_state = {
                        key: value
                        for key, value in state.items()
                        if not key.startswith("_")
                    }
                    messages.append(("state_info", {class_name: public_state}))
            expected += [
                (row["case_id"], row["dataset"], turn_index, i, *message)
                for i, message in enumerate(messages)
            ]
    actual = sorted(testset.accepted_conversations(spark, data.path).collect())
    assert [
        (
            *row[:-1],
            try_parse_json(row.content) if row.role == "state_info" else row.content,
        )
        for row in actual
    ] == sorted(expected)


def test_accepted_conversations_report_failed_calls(spark, make_data, out):
    # Synthetic tool outputs, two of which report an error.
    outputs = [
        '{"error": "no such file"}',
        '{"note": "error"}',
        "Error during execution: bad name",
    ]
    replay_log = [{"calls": ["a()", "b()", "c()"], "outputs": outputs}]
    data = make_data(
        eval_cases=[
            odd_rows.make_eval_case("multi_turn_base", 1, replay_log=replay_log)
        ]
    )
    testset.accepted_conversations(spark, data.path, out)
    assert [
        row["content"]
        for row in read_jsonl(get_latest_version_dir(out) / "failed_calls.jsonl")
    ] == outputs[::2]
