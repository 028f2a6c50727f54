"""Tests for importing raw files as tables. All input files, including the malformed ones, are synthetic."""

import json

import pandas as pd
import pytest

from callgauge.plans import leaderboard, ratings, retrieval, testset
from callgauge.sources import imports
from callgauge.sources.votes import import_battles
from tests.odd_rows import make_eval_case, make_function_doc, model
from tests.support import (
    assert_rows_equal,
    get_latest_version_dir,
    read_jsonl,
    collect_dicts,
    write_jsonl,
)

QUESTION = [[{"role": "user", "content": "Go."}]]


@pytest.fixture
def put(tmp_path):
    """Return a helper that writes a file under `tmp_path`, one item per line, and returns its top-level directory."""

    def write_file(relative_path, *lines):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text(
            "\n".join(
                line if isinstance(line, str) else json.dumps(line) for line in lines
            )
        )
        return str(tmp_path / relative_path.split("/")[0])

    return write_file


def test_cases_and_results_can_be_scored_after_import(spark, make_data, put):
    docs = [make_function_doc("f", x="float")]
    cases_dir = put(
        "set/suite_v4_simple_python.json",
        *(
            {"id": f"simple_python_{n}", "question": QUESTION, "function": docs}
            for n in (5, 3)
        ),
    )
    put(
        "set/possible_answer/suite_v4_simple_python.json",
        *({"id": "other", "ground_truth": [{"f": {"x": [x]}}]} for x in (1.0, 2.0)),
    )
    put(
        "set/suite_v4_multi_turn_miss_func.json",
        {
            "id": "multi_turn_miss_func_0",
            "question": [],
            "missed_function": {"2": ["f"]},
        },
    )
    put(
        "set/memory_prereq_conversation/notes.json",
        {"id": "memory_prereq_0-notes-0", "question": QUESTION, "scenario": "notes"},
    )
    put("set/unused/suite_v4_sql.json", {"id": "sql_0", "question": QUESTION})
    put(
        "set/suite_v4_format_sensitivity.json",
        "{",
        '"simple_python": ["simple_python_3"]',
        "}",
    )
    replies = [
        ("simple_python_5", "[f(x=9)]"),
        ("simple_python_3", "[f(x=1)]"),
        ("simple_python_5", "[f(x=1)]"),
    ]
    results_dir = put(
        "runs/org_m 1/non_live/suite_v4_simple_python_result.json",
        *(
            {"id": entry_id, "result": reply, "latency": [[1.0]]}
            for entry_id, reply in replies
        ),
        "{cut",
    )
    data = make_data(model_registry=[model("org/m 1")])

    imports.import_test_set(spark, cases_dir, data.path)
    imported_df = spark.read.parquet(f"{data.path}/eval_cases.parquet")
    assert_rows_equal(
        imported_df.select(
            "case_id", "dataset", "line_no", "accepted", "missed_function", "format_pos"
        ),
        [
            ("simple_python_5", "simple_python", 0, '[{"f":{"x":[1.0]}}]', None, None),
            ("simple_python_3", "simple_python", 1, '[{"f":{"x":[2.0]}}]', None, 0),
            (
                "multi_turn_miss_func_0",
                "multi_turn_miss_func",
                0,
                None,
                [(2, ["f"])],
                None,
            ),
            ("memory_prereq_0-notes-0", "memory_prereq", 0, None, None, None),
        ],
    )
    writes_df = imports.import_results(spark, results_dir, data.path).select(
        "write_id", "model", "entry_id", "result", "latency"
    )
    assert_rows_equal(
        writes_df,
        [
            (n, "org/m 1", entry_id, json.dumps(reply), "[[1.0]]")
            for n, (entry_id, reply) in enumerate(replies, 1)
        ],
    )
    assert_rows_equal(
        leaderboard.evaluate_results(spark, data.path),
        [("org/m 1", "simple_python", 1, 2, 0.5)],
    )
    assert read_jsonl(f"{data.path}/results_quarantine.jsonl") == [
        {
            "file": "org_m 1/non_live/suite_v4_simple_python_result.json",
            "position": 3,
            "value": "{cut",
        }
    ]


def test_malformed_lines_keep_line_numbers_across_file_splits(
    spark, make_data, put, limit_task_rows
):
    lines = [
        {
            "id": f"multi_turn_base_{n}",
            "question": QUESTION,
            "involved_classes": ["Box", "?", "Box"],
        }
        for n in range(5)
    ]
    source_dir = put(
        "set/suite_v4_multi_turn_base.json", lines[0], '{"id": "cu', *lines[2:]
    )
    answers = [
        {"ground_truth": {"b": 2.0, "a": "é"}},
        {"ground_truth": 1},
        "[]",
        {"ground_truth": None},
    ]
    put("set/possible_answer/suite_v4_multi_turn_base.json", *answers)
    put(
        "set/multi_turn_func_doc/Box.json",
        {"name": "open"},
        "",
        {"name": 7},
        {"name": "shut"},
    )
    data = make_data()
    functions = ["open", "shut"] * 2

    limit_task_rows(2)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        imported_df = imports.import_test_set(spark, source_dir, data.path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        imported_df,
        [
            (
                "case",
                "multi_turn_base",
                0,
                "ok",
                "multi_turn_base_0",
                '{"a":"é","b":2.0}',
                functions,
            ),
            ("case", "multi_turn_base", 1, "broken", None, None, None),
            ("case", "multi_turn_base", 2, "broken_answer", None, None, None),
            ("case", "multi_turn_base", 3, "ok", "multi_turn_base_3", None, functions),
            ("case", "multi_turn_base", 4, "ok", "multi_turn_base_4", None, functions),
            ("tool", "Box", 0, "ok", "open", None, None),
            ("tool", "Box", 1, "broken", None, None, None),
            ("tool", "Box", 2, "ok", None, None, None),
            ("tool", "Box", 3, "ok", "shut", None, None),
        ],
    )
    assert {
        line["value"] for line in read_jsonl(f"{data.path}/test_set_quarantine.jsonl")
    } == {'{"id": "cu', "[]", ""}
    assert read_jsonl(f"{data.path}/uneven_answers.jsonl") == [
        {"source": "multi_turn_base", "case": 5, "answer": 4}
    ]
    assert testset.attach_toolkit_functions(spark, data.path).count() == 3 * 2 * 3


def test_raw_inference_logs_are_evaluated(spark, make_data, put, out):
    def make_state(weight):
        return [
            {"role": "state_info", "class_name": "Box", "content": {"weight": weight}}
        ]

    def make_step(*calls):
        handler_log = {
            "role": "handler_log",
            "content": "Decoded.",
            "model_response_decoded": calls,
        }
        return [
            {"role": "assistant", "content": [{"f": "{}"}]},
            handler_log,
            *({"role": "tool", "content": "done"} for _ in calls),
        ]

    turn_query = {"begin_of_turn_query": QUESTION[0]}
    ground_truth = [
        make_state(0),
        [
            turn_query,
            {"role": "assistant", "content": "fill()"},
            {"role": "tool", "content": "done"},
        ],
        make_state(2),
    ]
    ground_truth_dir = put(
        "truth/base.json",
        {"id": "multi_turn_base_0", "ground_truth_log": ground_truth},
        "{cut",
    )
    steps = turn_query | {
        "step_10": make_step("shut()"),
        "step_2": make_step("open()", "fill()"),
        "step_11": make_step(),
    }
    logs = {
        "right": [make_state(0), steps, make_state(2.0)],
        "wrong": [steps, make_state(3)],
        "mute": [make_state(0), turn_query],
    }
    for name, log in logs.items():
        lines = (
            {"id": f"multi_turn_base_{n}", "result": [["x"]], "inference_log": log}
            for n in range(2)
        )
        results_dir = put(
            f"runs/{name}/multi_turn/suite_v4_multi_turn_base_result.json", *lines
        )
    data = make_data(
        eval_cases=[make_eval_case("multi_turn_base", n) for n in range(2)],
        model_registry=[model(name) for name in ("right", "wrong", "mute")],
    )

    calls_and_outputs = ([["open()", "fill()", "shut()"]], [["done"] * 3])
    assert_rows_equal(
        imports.import_inference_logs(
            spark, results_dir, ground_truth_dir, data.path, out
        ).drop("entry_id"),
        [
            ("right", *calls_and_outputs, ['{"Box":{"weight":2.0}}'], True, None, None),
            (
                "wrong",
                *calls_and_outputs,
                ['{"Box":{"weight":3}}'],
                False,
                "instance_state_mismatch",
                0,
            ),
            ("mute", [[]], [[]], [None], False, "empty_turn_model_response", 0),
        ],
    )
    assert read_jsonl(get_latest_version_dir(out) / "refused_cases.jsonl") == [
        {"case_id": "multi_turn_base_1"}
    ]
    assert (
        len(read_jsonl(get_latest_version_dir(out) / "expected_quarantine.jsonl")) == 1
    )


def test_api_files_are_joined_by_line_number_and_scored(spark, make_data, put):
    apis = [
        {"api_call": f"load('{name}')", "domain": name} for name in ("vision", "speech")
    ]
    source_dir = put("bench/apis/hub.jsonl", "{cut", *apis, apis[1])
    put(
        "bench/pairs/hub.jsonl",
        {"api_data": apis[1]},
        "{cut",
        {"api_data": {"domain": "vision"}},
    )
    put(
        "bench/questions/hub.jsonl",
        {"question_id": 3, "text": "See."},
        {"question_id": 1, "text": "Hear."},
    )
    replies = [
        (1, "load('speech')"),
        (1, "load('vision')"),
        (3, "load('smell')"),
        (3, None),
        (2, "x"),
        (9, "x"),
    ]
    lines = (
        {"answer_id": 10 + n, "question_id": question_id, "text": text}
        for n, (question_id, text) in enumerate(replies)
    )
    put("bench/responses/hub/m.jsonl", *lines)
    data = make_data()

    assert_rows_equal(
        imports.import_api_benchmark(spark, source_dir, data.path),
        [
            (10, "m", "hub", 1, "Hear.", "speech", 3, 3, "correct"),
            (11, "m", "hub", 1, "Hear.", "speech", 3, 2, "wrong_domain"),
            (12, "m", "hub", 3, "See.", "vision", None, None, "hallucinated"),
            (13, "m", "hub", 3, "See.", "vision", None, None, "unparsed"),
        ],
    )
    assert_rows_equal(
        read_jsonl(f"{data.path}/scores.jsonl"), [("m", "hub", 0.25, 0.25)]
    )
    assert {
        line["answer_id"]
        for line in read_jsonl(f"{data.path}/unpaired_responses.jsonl")
    } == {14, 15}
    assert len(read_jsonl(f"{data.path}/api_quarantine.jsonl")) == 2
    assert retrieval.build_retrieval_prompts(spark, data.path, count=0).count() == 2


def test_tables_round_trip_through_csv_and_nested_json(spark, data, tmp_path, out):
    tasks = [
        task
        for task in data["agent_tasks"]
        if task["tool_names"] != "" and task["query"]
    ]
    pd.DataFrame(tasks).to_csv(tmp_path / "tasks.csv", index=False)
    (tmp_path / "votes.json").write_text(
        json.dumps(data["battles"], indent=1, default=lambda ts: ts.isoformat())
    )
    assert_rows_equal(
        imports.import_table(spark, f"{tmp_path}/tasks.csv", out, "agent_tasks"), tasks
    )
    assert_rows_equal(
        imports.import_table(
            spark, f"{tmp_path}/votes.json", out, "battles", multi_line=True
        ),
        data["battles"],
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (testset.expand_entries, ["eval_cases"]),
        (ratings.publish_agent_ratings, ["battles"]),
        (retrieval.build_retrieval_prompts, ["api_docs", "api_questions"]),
    ],
)
def test_job_output_matches_for_jsonl_and_parquet_input(
    spark, data, tmp_path, job, tables
):
    for table in tables:
        write_jsonl(tmp_path / f"{table}.json", data[table])
    assert_rows_equal(
        job(spark, str(tmp_path), input_format="json"),
        collect_dicts(job(spark, data.path)),
    )


def test_import_preserves_vote_order(spark, make_data, put):
    votes = [
        {"Agent_A": {"Agent name": name, "Tool Categories": ["t"]}, "Rating": "Tie"}
        for name in "ba"
    ]
    battles = collect_dicts(
        import_battles(
            spark, put("votes/all.json", json.dumps(votes, indent=1)), make_data().path
        )
    )
    actual = [
        (
            row["battle_id"],
            row["agent_a"]["name"],
            row["agent_a"]["tool_categories"],
            row["agent_b"],
            row["rating"],
        )
        for row in battles
    ]
    assert_rows_equal(
        actual, [(1, "b", ["t"], None, "Tie"), (2, "a", ["t"], None, "Tie")]
    )


def test_imported_api_records_are_validated(spark, make_data, put):
    valid_record = {
        "user_name": "u",
        "api_name": "n",
        "api_call": "f()",
        "api_version": 2.0,
        "api_arguments": [],
        "functionality": "",
    }
    put("apis/a.json", [valid_record, valid_record | {"api_version": None}])
    data = make_data()
    imports.import_api_records(spark, put("apis/b.json", '[{"user_name":'), data.path)
    validated_df = retrieval.ingest_api_store(spark, data.path).select(
        "api_id", "parsed", "admitted"
    )
    assert_rows_equal(
        validated_df, [(1, True, True), (2, True, False), (3, False, False)]
    )


def test_document_ids_are_assigned_in_path_order(spark, make_data, put):
    put("docs/b/deep.txt", "text")
    docs_df = imports.import_documents(
        spark, put("docs/a.json", {"text": "t"}), make_data().path
    )
    assert_rows_equal(
        docs_df.select("doc_id", "doctype", "content"),
        [(1, "json", '{"text": "t"}'), (2, "txt", "text")],
    )
