"""Edge-case rows appended to the sample tables in every comparison test.

All rows are synthetic, including the chat turns, replies and malformed text.
"""

import json
from itertools import count, product

from tests.support import timestamp_at

NAN, INF = float("nan"), float("inf")
_id_counter = count(900_000_000)


def make_function_doc(name, required=(), **parameters):
    """Build a function doc. Each parameter is either a type tag or a full schema."""
    properties = {
        key: {"type": spec, "description": "d"} if isinstance(spec, str) else spec
        for key, spec in parameters.items()
    }
    return {
        "name": name,
        "description": "d",
        "parameters": {
            "type": "dict",
            "properties": properties,
            "required": list(required),
        },
    }


def make_list_param(tag, item_tag):
    """Build the schema of a list parameter."""
    return {"type": tag, "description": "d", "items": {"type": item_tag}}


def make_eval_case(dataset, line_no, docs=None, accepted=None, **overrides):
    """Build an eval case row. Docs and accepted answers are serialized to JSON unless they are strings or None."""
    docs, accepted = (
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in (docs, accepted)
    )
    question = [[{"role": "user", "content": "What now?"}]]
    row = {
        "case_id": f"{dataset}_{line_no}",
        "dataset": dataset,
        "line_no": line_no,
        "question": question,
    }
    return row | {"function_docs": docs, "accepted": accepted} | overrides


def write(model, entry_id, reply, minutes=0, **overrides):
    """Build a result log row."""
    row = {
        "write_id": next(_id_counter),
        "written_at": timestamp_at(minutes),
        "model": model,
        "entry_id": entry_id,
    }
    return row | {"result": json.dumps(reply)} | overrides


def model(name, native=False, **overrides):
    """Build a model registry row."""
    row = {
        "model": name,
        "display_name": f'{name}, "odd"',
        "url": "u",
        "org": "o",
        "license": "l",
    }
    return row | {"is_fc_model": native, "underscore_to_dot": native} | overrides


def make_native_call(name, **arguments):
    """Build a call in the format returned by a function-calling model."""
    return {name: json.dumps(arguments)}


def make_turn(calls=(), outputs=(), state=None):
    """Build one turn of a conversation log."""
    return {"calls": list(calls), "outputs": list(outputs), "state": state}


def agent(name, categories=("Odd",), **overrides):
    """Build the agent struct for one side of a battle."""
    return {"name": name, "categories": list(categories)} | overrides


def make_battle(a, b, rating="A is better", minutes=0, **overrides):
    """Build a battle row. Each side is either an agent name or a full agent struct."""
    a, b = (agent(side) if isinstance(side, str) else side for side in (a, b))
    return {
        "battle_id": next(_id_counter),
        "ts": timestamp_at(minutes),
        "agent_a": a,
        "agent_b": b,
        "rating": rating,
    } | overrides


def make_memory_op(op, backend="kv", minutes=0, **overrides):
    """Build an operation row for a core memory store."""
    store_key = {"model": "odd", "scenario": "odd", "backend": backend, "tier": "core"}
    return {
        "op_id": next(_id_counter),
        "ts": timestamp_at(minutes),
        **store_key,
        "op": op,
    } | overrides


PYTHON_PARAMETERS = {
    "n": ("integer", [1, 20]),
    "x": ("float", [100.0, 0.00001, 1e22]),
    "city": ("string", ["New York, NY", "it's"]),
    "flag": ("boolean", [True]),
    "variable": ("integer", ["some_name"]),
    "anything": ("any", [[1, {"b": 1, "a": None}]]),
    "words": (make_list_param("array", "string"), [["A b", "c"]]),
    "mixed": (make_list_param("tuple", "float"), [[1, 2.5]]),
    "options": ("dict", [{"k": ["V v"], "spare": ["", 1]}]),
    "rows": (
        make_list_param("array", "dict"),
        [[{"k": [1]}, {"k": [2]}], [{"k": [3]}]],
    ),
}
PYTHON_VALUES = (
    "1",
    "1.0",
    "True",
    "None",
    "100",
    "1e2",
    "1e-5",
    "10000000000000000000000",
    "4*5",
    "-(-1)",
    "'1'",
    "''",
    "' '",
    "'new-york ny'",
    "'IT\"S'",
    "some_name",
    "'Some_Name'",
    "[]",
    "('ab', 'C')",
    "['c', 'ab']",
    "[1, 2.5]",
    "[1.0, 2.5]",
    "[True, 2.5]",
    "[1.0, {'a': None, 'b': True}]",
    "{}",
    "{'k': 'vv'}",
    "{'k': 'x'}",
    "{'k': 'vv', 'spare': True}",
    "{'k': 'x', 'extra': 1}",
    "{'spare': 2}",
    "[{'k': 1}, {'k': 2.0}]",
    "[{'k': 4}]",
    "[{'k': 2}, {'k': 1}]",
    "[{'j': 3}]",
    "g(a=1, b=h(c='é'))",
    "g(1,  2)",
    "rows[ 0 ]",
    "{2: 'a', 10: \"b'\"}",
)
PYTHON_REPLIES = (
    "",
    "[]",
    "```\nm.f()\n```",
    "[m.f(1, n=1)]",
    "[m.f(n=2, x=100, n=1)]",
    "[M.f()]",
    "[m.f(), m.f()]",
    "[m.f(other=1)]",
    "[m.f(n=1/0)]",
    "[m.f(n=2**3)]",
    "[m.f(n='a'+'b')]",
    "[m.f(n=a.b)]",
    "[m.f(n={1})]",
    "[m.f(n=b'x')]",
    "[m.f(**k)]",
    "[m.f(n=lambda: 1)]",
    "[[m.f()]]",
    "[m.f(n=1)",
    "Sorry, I cannot.",
    "[m.f(n=" + "[" * 500 + "]" * 500 + ")]",
    "a\0b",
    "a<<function>>b<<function>> f() <<function>>\t<<function>>f()",
    "Error during inference:  odd ",
    7,
    None,
    [],
)
JAVA_LITERALS = {
    "integer": {"7": 7, "-007": -7, "-0": 0, "7L": "7L", " 7": " 7", "٧": "٧"},
    "long": {"7L": 7, "123456789012345678901l": 123456789012345678901, "7": "7"},
    "double": {"7": 7.0, "1e16": 1e16, "0.00001": 0.00001, "7f": "7f", "7.": "7."},
    "float": {"7f": 7.0, "-2.5E3F": -2500.0, "2.5": "2.5"},
    "boolean": {"true": True, "True": "True"},
    "String": {'"a"': '"a"'},
    "Set:integer": {"new HashSet<>()": "new HashSet<>()"},
    "Array:integer": {
        "new int[]{1, 2 ,x}": [1, 2, "x"],
        "new int[]{}": [],
        "{1}": "{1}",
    },
    "Array:String": {'new String[]{"a", "b,c"}': ['"a"', '"b', 'c"']},
    "ArrayList:String": {
        'new ArrayList<>(Arrays.asList("a", "é"))': ["a", "é"],
        "new ArrayList<String>()": [],
    },
    "ArrayList:long": {
        "new ArrayList<Long>() {{ add(1L); add(2); }}": [1, "2"],
        "x new ArrayList<>()": "x new ArrayList<>()",
    },
    "HashMap": {
        'new HashMap<K, V>() {{ put("b", 1L); put("a", "x y"); put("c", 2.5f); put("d", v); put("b", true); }}': {
            "a": "x y",
            "b": True,
            "c": 2.5,
            "d": "v",
        },
        "new HashMap<>()": {},
    },
}
JS_LITERALS = {
    "integer": {"7": 7, "7.0": "7.0"},
    "float": {"7": 7.0, "-0.50": -0.5, "1e3": "1e3"},
    "Bigint": {"7n": 7, "7": "7"},
    "Boolean": {"false": False, "0": "0"},
    "String": {"'a'": "a", '""a""': '"a"', "\"a'": "\"a'", '"': '"'},
    "any": {"'a'": "'a'"},
    "array:integer": {
        " [1, 2, x] ": [1, 2, "x"],
        "new Array(3)": [3],
        "[]": [],
        "1, 2": "1, 2",
    },
    "array:array": {
        "[[1, 2.5], ['a', true], []]": [[1, 2.5], ["a", True], []],
        "new Array([x])": [["x"]],
    },
    "dict": {
        "{b: 1, 'a': \"x, y\", c: [1, 'z'], d: \"2\"}": {
            "a": "x, y",
            "b": 1,
            "c": [1, "z"],
            "d": 2,
        },
        "{}": {},
        "{a}": "{a}",
    },
}


def _make_literal_case(dataset, literals):
    param_specs = {
        tag: make_list_param(*tag.split(":")) if ":" in tag else tag for tag in literals
    }
    first_values = {
        tag: next(iter(values.values())) for tag, values in literals.items()
    }
    accepted = {
        tag: [
            {k: [v] for k, v in value.items()} if isinstance(value, dict) else value,
            "",
        ]
        for tag, value in first_values.items()
    }
    return make_eval_case(
        dataset, 9000001, [make_function_doc("f", **param_specs)], [{"f": accepted}]
    )


def _make_results_per_model(entry_id, replies, is_native=False):
    """Build one result row per reply, each from a different model. Models are reused across entries."""
    return [
        write(f"odd/{'native' if is_native else 'text'}-{n}", entry_id, reply)
        for n, reply in enumerate(replies)
    ]


def _make_literal_results(entry_id, literals):
    calls = [
        make_native_call("f", **{tag: text})
        for tag, values in literals.items()
        for text in values
    ]
    return _make_results_per_model(
        entry_id,
        [[call] for call in [*calls, make_native_call("f", integer=7)]],
        is_native=True,
    )


def _malformed_variants(value):
    """Yield copies of a JSON value, each with one element null, of the wrong type or missing."""
    yield from (None, 7 if isinstance(value, (list, dict)) else [])
    if isinstance(value, list):
        yield from (
            [*value[:n], variant, *value[n + 1 :]]
            for n, item in enumerate(value)
            for variant in _malformed_variants(item)
        )
    if isinstance(value, dict):
        yield from (
            value | {key: variant}
            for key, item in value.items()
            for variant in _malformed_variants(item)
        )
        yield from (
            {key: item for key, item in value.items() if key != dropped_key}
            for dropped_key in value
        )


_SOUND_DOCS = [make_function_doc("f", ["rows"], rows=make_list_param("array", "dict"))]
_SOUND_ANSWERS = [{"f": {"rows": [[{"k": [1]}]]}}]
_MALFORMED_CASES = [
    make_eval_case(dataset, 9001000 + n, docs, answers)
    for dataset in ("multiple", "simple_javascript")
    for n, (docs, answers) in enumerate(
        [
            *product(_malformed_variants(_SOUND_DOCS), [_SOUND_ANSWERS]),
            *product([_SOUND_DOCS], _malformed_variants(_SOUND_ANSWERS)),
        ]
    )
]
_NESTED_PARAM = {
    "type": "dict",
    "description": "d",
    "properties": {"in": {"type": "float", "description": "d", "enum": [1]}},
}
_INVALID_FUNCTION_DOC = make_function_doc(
    "slips",
    ["from", "gone", "deep"],
    deep={
        "type": "dict",
        "description": "d",
        "properties": {"er": _NESTED_PARAM},
        "default": 1.0,
    },
    rows={
        "type": "array",
        "description": "d",
        "items": _NESTED_PARAM,
        "enum": "x",
        "default": None,
    },
    bare=7,
    odd="Boolean",
    stray={
        "type": "any",
        "description": None,
        "items": {},
        "enum": [1, "a"],
        "default": 1,
    },
    **{"from": "dict"},
)
_GROUND_TRUTH_TURNS = [
    make_turn(
        ["a(x=1)", "a(x=2)"],
        ["r", "r", None],
        '{"K": {"n": 1, "list": [1, 2], "_p": 1}, "L": 5}',
    ),
    make_turn(),
    make_turn(
        ["b", None], ["r", "s"], '{"K": {"d": {"x": 1.0, "y": null}}, "M": {"z": null}}'
    ),
    None,
]
_CONVERSATIONS = (
    _GROUND_TRUTH_TURNS,
    [
        make_turn(["a()"], ["r"], '{"K": {"list": [1,2], "n": true}}'),
        make_turn(["c()", None]),
        make_turn(["b()"], ["s"], "broken"),
    ],
    [
        make_turn(["b()", "a()"], ["r", "r"], '{"K": {"n": "1", "list": [2, 1]}}'),
        None,
        make_turn(["a()"], [], '{"K": {"d": {"y": null, "x": 1}}}'),
    ],
    [_GROUND_TRUTH_TURNS[0]],
    None,
)
_CHAT_REPLIES = (
    "It is 38.",
    "é38",
    "𝒜38",
    "138",
    "costs $5",
    "a$5 it is",
    "IT'S (Done)",
    "",
    "[f()]",
    38,
)
_MESSAGES = (
    ("system", None),
    ("user", " a "),
    (None, "b"),
    (None, "c"),
    ("user", None),
    ("system", "d"),
)
_NATIVE_REPLIES = (
    [make_native_call("m_f", n=1)],
    [make_native_call("m.f", n=1)],
    [{"m_f": "[1]"}],
    [{"m_f": "[1]"}, {}],
    [{"m_f": {"n": 1}}],
    "text",
    [],
    [{"m_f": '{"n": 2, "x": 1E2, "n": 1}', "other": 1}],
    [{"m_f": '{"n": NaN}'}],
)

EVAL_CASES = [
    *_MALFORMED_CASES,
    *(
        make_eval_case(
            "simple_python",
            9000100 + n,
            [make_function_doc("m.f", **{name: spec})],
            [{"m.f": {name: [*values, ""]}}],
        )
        for n, (name, (spec, values)) in enumerate(PYTHON_PARAMETERS.items())
    ),
    make_eval_case(
        "simple_python",
        9000001,
        [make_function_doc("m.f", n="integer", x="float")],
        [{"m.f": {"n": [1], "x": [100, ""]}}],
        format_pos=9000,
    ),
    make_eval_case("simple_python", 9000002, '[{"name": "f"}] trailing', [{"f": {}}]),
    make_eval_case(
        "simple_python",
        9000003,
        [_INVALID_FUNCTION_DOC, 5, {"name": "f"}],
        [{"slips": {"from": [1.0], "deep": [{"in": [1]}]}}, 3],
    ),
    make_eval_case(
        "parallel",
        9000001,
        [make_function_doc("f", ["n"], n="integer")],
        [{"f": {"n": [1, 2]}}, {"f": {"n": [1]}}],
    ),
    make_eval_case(
        "parallel", 9000002, [make_function_doc("f")], [{"f": {}}, {"unknown": {}}]
    ),
    _make_literal_case("simple_java", JAVA_LITERALS),
    _make_literal_case("simple_javascript", JS_LITERALS),
    make_eval_case(
        "simple_javascript", 9000002, [make_function_doc("f", options=_NESTED_PARAM)]
    ),
    make_eval_case(
        "multi_turn_base",
        9000001,
        replay_log=_GROUND_TRUTH_TURNS,
        involved_classes=["OddKit", None, "Unknown", "OddKit"],
        missed_function=[
            {"turn": 2, "names": ["a"]},
            None,
            {"turn": None, "names": ["a"]},
            {"turn": 1, "names": [None, "a"]},
        ],
    ),
    make_eval_case("multi_turn_base", 9000002),
    make_eval_case(
        "web_search", 9000001, accepted=["38", "$5", 'it"s done', 138], question=[]
    ),
    make_eval_case("memory", 9000001, accepted="broken", question=[None, []]),
    make_eval_case("memory_prereq", 9000001),
    make_eval_case(
        "irrelevance",
        9000001,
        [],
        question=[
            [None, *({"role": role, "content": text} for role, text in _MESSAGES)]
        ],
    ),
]

MODEL_RESULTS = [
    *(
        result_row
        for malformed_case in _MALFORMED_CASES
        for result_row in _make_results_per_model(
            malformed_case["case_id"], ["f(rows=[{'k': 1}])", "f(rows='[]')", "f()"]
        )
    ),
    *(
        result_row
        for n, name in enumerate(PYTHON_PARAMETERS)
        for result_row in _make_results_per_model(
            f"simple_python_{9000100 + n}",
            [f"m.f({name}={value})" for value in PYTHON_VALUES],
        )
    ),
    *_make_results_per_model("simple_python_9000001", PYTHON_REPLIES),
    *_make_results_per_model("simple_python_9000001", _NATIVE_REPLIES, is_native=True),
    *_make_results_per_model("simple_python_9000002", ["[f()]"]),
    *_make_results_per_model(
        "parallel_9000001",
        ["f(n=1), f(n=2)", "f(n=2), f(n=1)", "f(n=3), f(n=1)", "f(n=1)", "f(), f(n=1)"],
    ),
    *_make_results_per_model("parallel_9000002", ["f(), unknown()"]),
    *_make_literal_results("simple_java_9000001", JAVA_LITERALS),
    *_make_literal_results("simple_javascript_9000001", JS_LITERALS),
    *(
        write(f"odd/text-{n}", "multi_turn_base_9000001", [[]] * 4, inference_log=log)
        for n, log in enumerate(_CONVERSATIONS)
    ),
    *_make_results_per_model("multi_turn_base_9000002", [[], [[]], {}]),
    *_make_results_per_model(
        "web_search_base_9000001",
        [
            *([["early 38", reply, "[f()]"]] for reply in _CHAT_REPLIES),
            [[]],
            [[], []],
            ["38"],
        ],
    ),
    *_make_results_per_model("memory_kv_9000001", [[["38"]]]),
    *(
        write("odd/text-0", entry_id, "x")
        for entry_id in ("plain", "_1", "a b=%/c_1:x_2", "memory_kv_prereq_prereq_1")
    ),
    write("odd/text-0", "irrelevance_9000001", "Error during inference: first", 5),
    write(
        "odd/text-0",
        "irrelevance_9000001",
        "Error during inference: tied",
        5,
        latency='[[1, 0, true, "2", [3]], []]',
    ),
    write("odd/text-0", "irrelevance_9000001", "[f()]", 4),
    write(
        "odd/text-1",
        "irrelevance_9000001",
        "",
        result='"cut',
        latency="[[1], 2]",
        input_token_count=" 1e2 ",
    ),
    write(
        "odd/native-0",
        "irrelevance_9000001",
        [],
        latency='"3"',
        input_token_count="5",
        output_token_count="[[-2.5]]",
    ),
]

_AGENT_COMPONENTS = {
    "models": ["m:1"],
    "tools": ["t1"],
    "frameworks": [None, "f"],
    "tool_categories": [None],
}
BATTLES = [
    *(
        make_battle(a, b, minutes=n)
        for n, (a, b) in enumerate(["ab", "bc", "ca", "cd", "de", "ed", "fa", "eg"])
    ),
    make_battle("ELO Ratings for x category:", "line\nbreak %0A: 1.5", "Tie"),
    make_battle(
        "é: 2",
        " padded ",
        "Both are bad",
        saved=True,
        prompt="BUDGETS",
        user_id=900,
        user_bio="Researcher",
    ),
    make_battle("alone", "alone", user_id=900, likes=5),
    make_battle(None, "a"),
    make_battle("a", "b", "Tied up"),
    make_battle(
        agent("p", ["Odd", None, "Odd"], **_AGENT_COMPONENTS),
        agent(
            "q",
            [None, "Odd", "Other"],
            models=["m:2"],
            tools=["t2"],
            tool_categories=[None],
        ),
    ),
]

MEMORY_OPS = [
    *(
        make_memory_op("add", mem_key=key, text="v")
        for key in (
            "b_a",
            "a",
            "a",
            "A",
            "a\n",
            "a_",
            None,
            "a_a_1",
            "c",
            "d",
            "e",
            "f",
            "g",
        )
    ),
    make_memory_op("replace", mem_key="b_a", text="🙂" * 300),
    make_memory_op("replace", mem_key="a", text="x" * 301),
    make_memory_op("search", text="A a_z\tb"),
    make_memory_op("search"),
    *(
        make_memory_op("add", "vector", text="v", embedding=vector)
        for vector in ([1, 0], [1, 0], [NAN, 1], [None, 1], [], None, [1])
    ),
    make_memory_op("add", "vector", text="x" * 301),
    make_memory_op("replace", "vector"),
    *(
        make_memory_op("search", "vector", embedding=vector)
        for vector in ([2, 1], [INF, 0], [], None)
    ),
    make_memory_op("add", "graph", mem_key="a"),
]

_CALLS = (
    "f('a, b', k=g(1, 2), other=\"q\")",
    "f('a')",
    "f('a')",
    "é.load(model='')",
    "x = h(model='m', n='1')",
    "f()",
    "broken(",
    *(f"task('shared', model='org/model-number-{n}')" for n in range(12)),
)
_VECTORS = ([1, 0], [3, 0], [0, 0], [NAN, 1], [None, 1], [], None, [1, 1, 1], [-1, 0.5])
API_DOCS = [
    *(
        {
            "api_id": next(_id_counter),
            "hub": hub,
            "record": json.dumps(
                {"api_call": call, "domain": "Odd", "api_name": "w " * 21}
            ),
        }
        for hub, call in product(("odd", "layerbay", "netdepot"), _CALLS)
    ),
    *(
        {
            "api_id": next(_id_counter),
            "hub": "tiny",
            "record": "a  b",
            "embedding": vector,
        }
        for vector in _VECTORS
    ),
    *(
        {"api_id": next(_id_counter), "hub": "odd", "record": record}
        for record in ("", "[1]", '{"domain": 1} x', '{"domain": 1, "domain": "Last"}')
    ),
]

_DATA_FLOW = [
    {"name": "a", "relation": "r", "parents": ["b", None]},
    None,
    {"name": None, "relation": None, "parents": None},
]
_REFERENCES = [
    {
        "code": "if a a a b",
        "tree": "(a (b) (c (d))) ) (e) ((f)",
        "flow": _DATA_FLOW * 2,
    },
    None,
    {"code": "", "tree": "(e)", "flow": _DATA_FLOW},
]
API_QUESTIONS = [
    *(
        {
            "question_id": 800_000_000 + n,
            "hub": hub,
            "text": "",
            "domain": "Odd",
            "refs": _REFERENCES,
        }
        for n, hub in enumerate(("odd", "layerbay", "netdepot", "empty"))
    ),
    *(
        {
            "question_id": next(_id_counter),
            "hub": "tiny",
            "text": "b a a",
            "embedding": vector,
        }
        for vector in _VECTORS
    ),
]
_REPLIES = (
    "api_call: f('a, b', k=g(1, 2), other=\"q\") api_provider: )",
    "api_call: xf('a')",
    "api_call f('a')",
    "api_call:f('a')",
    "api_call: f('a'",
    "f('a')",
    "api_call: é.load()",
    "api_call: x = h('m', n='1')",
    "api_call",
    None,
    "api_call: task('shared', 'org/model-number-11')",
    "api_call: task('org/model-number-3')",
)
_PROGRAMS = (
    "",
    "a",
    "z",
    "a a",
    "if a a a a b",
    "a // b 'c // d' /* e\n*/ \n \n it's /* open",
    '"a\\"//b"/**/#c//',
)
API_RESPONSES = [
    *(
        {
            "response_id": next(_id_counter),
            "model": "odd",
            "question_id": 800_000_000 + n,
            "text": text,
        }
        for n, text in product(range(4), _REPLIES)
    ),
    *(
        {
            "response_id": next(_id_counter),
            "model": f"odd-{n}",
            "question_id": 800_000_000,
            "code": code,
            "tree": "((c (d)) (e) ERRORERROR",
            "flow": _DATA_FLOW[:n],
        }
        for n, code in enumerate(_PROGRAMS)
    ),
]

_REPLY = {
    "questions": "1. What is é?!\r\n---\n\n2) x 22\nsame\nsame\nunanswered",
    "answers": [
        {"cot_answer": "a <ANSWER>: b <ANSWER>:  c ", "model_answer": ""},
        None,
        None,
        {"cot_answer": "", "error": ""},
        {"cot_answer": " ", "model_answer": "x", "error": "e"},
        None,
    ],
    "started_at": timestamp_at(2),
    "ended_at": timestamp_at(1),
}
SOURCE_DOCS = [
    {
        "doc_id": next(_id_counter),
        "path": "odd",
        "doctype": doctype,
        "content": content,
        "replies": [_REPLY, None, _REPLY],
        "sentence_vectors": [
            [1, 0],
            [0, 1],
            [0, 0],
            None,
            [1],
            [1, 0],
            [NAN, 0],
            [1, 0],
            [-1, 0],
        ],
    }
    for doctype, content in (
        ("txt", "🙂\n" * 600),
        ("txt", "One.  Two?\nThree! " * 90),
        ("txt", ""),
        ("txt", None),
        ("txt", " "),
        ("api", "x" * 600),
        ("json", '{"text": 5}'),
        ("json", '{"text": "a"} b'),
        ("json", '{"text": "a\\u00e9"}'),
        ("pdf", "x"),
    )
]

PAGES = [
    {"page_id": next(_id_counter), "url": url, "html": html}
    for url, html in (
        (
            "http://odd.example",
            '<P title="a>b">1 < 2 &amp;&nbsp;</P><SCRIPT>"</p><!--"</SCRIPT >x<!-- <b> -->y&#233;<br/> ',
        ),
        ("https://odd.example", "<style>p{}</style>"),
        ("https://odd.example", None),
        ("HTTP://odd.example", "x"),
        (None, "x"),
    )
]

EDGE_CASE_ROWS = {
    "model_registry": [
        *(model(f"odd/text-{n}") for n in range(len(PYTHON_VALUES))),
        *(
            model(f"odd/native-{n}", native=True, input_price=1.0, output_price=2.0)
            for n in range(len(PYTHON_VALUES))
        ),
    ],
    "toolkit_docs": [
        {"class_name": "OddKit", "line_no": n, "doc": doc}
        for n, doc in ((2, '{"name": "a"}'), (1, "broken"))
    ],
    "eval_cases": EVAL_CASES,
    "model_results": MODEL_RESULTS,
    "battles": BATTLES * 2,
    "memory_ops": MEMORY_OPS * 2,
    "api_docs": API_DOCS,
    "api_questions": API_QUESTIONS,
    "api_responses": API_RESPONSES * 2,
    "source_docs": SOURCE_DOCS,
    "pages": PAGES,
}
