"""Tests for provider-specific tool schemas against hand-written examples."""

import json
from itertools import count

import pytest
from callgauge.plans.inference import build_inference_requests
from tests.odd_rows import make_eval_case, make_function_doc, model
from tests.support import assert_rows_equal, get_latest_version_dir, read_jsonl

HINTED_DESCRIPTION = "d Note that the provided function is in Python 3 syntax."
FLOAT_DESCRIPTION = "d This is a float type value."


@pytest.fixture
def toolkit(make_data):
    tool = make_function_doc(
        "shop.buy",
        size={"enum": ["s", "m"], "format": "code", "type": "string", "default": None},
        count={
            "type": "integer",
            "description": "Many.",
            "enum": [1, 2],
            "maximum": 2.0,
            "optional": True,
        },
        price={"type": "float", "description": "d", "default": "free"},
        extras={
            "type": "dict",
            "additionalProperties": {"type": "x", "a": 1},
            "properties": {"k": {"default": 1}},
        },
    )
    tool["parameters"]["optional"] = ["count"]
    docs = [
        tool | {"response": {"z": "é", "a": 1}},
        make_function_doc("later"),
        {"name": 7, "parameters": [1], "x": 1.0},
    ]
    withheld_functions = [{"turn": 2, "names": ["later"]}]
    return make_data(
        eval_cases=[
            make_eval_case(
                "multi_turn_miss_func",
                1,
                involved_classes=["Shop"],
                missed_function=withheld_functions,
            )
        ],
        toolkit_docs=[
            {"class_name": "Shop", "line_no": n, "doc": json.dumps(doc)}
            for n, doc in enumerate(docs)
        ],
        model_registry=[model("native", native=True), model("prompted")],
        model_results=[],
        memory_ops=[],
    )


def test_requests_use_selected_tool_style(spark, toolkit, out):
    summary_df = build_inference_requests(
        spark, toolkit.path, out, tool_style="reduced_wrapped"
    )
    assert_rows_equal(
        summary_df.select("model", "offered"),
        [("native", ["shop.buy"]), ("prompted", ["shop.buy"])],
    )
    native_request, prompted_request = read_jsonl(
        get_latest_version_dir(out) / "requests.jsonl"
    )
    assert [
        json.loads(tool)["function"]["name"] for tool in native_request["tools"]
    ] == ["shop.buy"]
    assert "tools" not in prompted_request
