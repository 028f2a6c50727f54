"""Reference implementation that extracts and parses the calls in a single reply, using only the standard library."""

import ast
import json
import re
import warnings
from xml.etree import ElementTree


def between(text, start_tag, end_tag):
    inner, found_end, _ = text.partition(start_tag)[2].partition(end_tag)
    return inner if found_end else None


def call_text(reply, syntax, tagged):
    if syntax == "native":
        return json.dumps(reply)
    if not isinstance(reply, str):
        return None
    text = reply.strip("`\n ")
    text = text if text.startswith("[") else f"[{text}"
    text = text if text.endswith("]") else f"{text}]"
    if tagged:
        if (text := between(text, "<TOOLCALL>", "</TOOLCALL>")) is None:
            return None
        text = text.strip()
    if syntax.endswith("xml"):
        inner = between(text, "<functions>", "</functions>")
        return None if inner is None else f"<functions>{inner}</functions>"
    if syntax == "json":
        if 0 <= text.find("[") < text.rfind("]"):
            text = text[text.find("[") : text.rfind("]") + 1]
        start_match = re.search(r"\[\s*\{", text)
        if end_match := start_match and re.compile(r"\}\s*\]").search(
            text, start_match.end()
        ):
            text = text[start_match.start() : end_match.end()]
    return text


def strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def is_json(text):
    try:
        strict_json(text)
    except ValueError:
        return False
    return True


def literal(source):
    """Evaluate a JSON-compatible Python literal, converting tuples to lists."""

    def tuples_to_lists(value):
        if isinstance(value, dict):
            return {
                tuples_to_lists(key): tuples_to_lists(item)
                for key, item in value.items()
            }
        assert value is None or isinstance(value, (str, int, float, list, tuple))
        return (
            list(map(tuples_to_lists, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return tuples_to_lists(ast.literal_eval(source))


class LiteralTransformer(ast.NodeTransformer):
    """Rewrites name, arithmetic, call and subscript nodes as constants."""

    def __init__(self, source):
        self.source = source

    def call(self, node):
        assert all(
            isinstance(child, (ast.Name, ast.Attribute, ast.Load))
            for child in ast.walk(node.func)
        )
        assert all(keyword.arg for keyword in node.keywords)
        return ast.unparse(node.func), {
            keyword.arg: literal(self.visit(keyword.value)) for keyword in node.keywords
        }

    def number(self, node):
        value = literal(self.visit(node))
        assert type(value) in (int, float)
        return value

    def visit_Name(self, node):
        return ast.Constant(node.id)

    def visit_Subscript(self, node):
        return ast.Constant(ast.get_source_segment(self.source, node))

    def visit_Call(self, node):
        return (
            ast.Constant(dict([self.call(node)]))
            if node.keywords
            else self.visit_Subscript(node)
        )

    def visit_UnaryOp(self, node):
        return ast.Constant(
            {ast.UAdd: 1, ast.USub: -1}[type(node.op)] * self.number(node.operand)
        )

    def visit_BinOp(self, node):
        left = self.number(node.left)
        right = self.number(node.right)
        if isinstance(node.op, ast.Div):
            return ast.Constant(left / right)
        return ast.Constant(
            {ast.Add: left + right, ast.Sub: left - right, ast.Mult: left * right}[
                type(node.op)
            ]
        )


def python_calls(text):
    body = ast.parse(text, mode="eval").body
    return map(
        LiteralTransformer(text).call,
        body.elts if type(body) in (ast.List, ast.Tuple) else [body],
    )


def native_calls(text):
    items = strict_json(text)
    assert isinstance(items, list)
    return [
        (name, strict_json(arguments))
        for item in items
        for name, arguments in [[*item.items()][0]]
    ]


def json_calls(text):
    items = strict_json(text) if is_json(text) and text.lstrip().startswith("[") else []
    return [
        (item["function"], item["parameters"])
        for item in items
        if isinstance(item, dict)
    ]


def parse_xml_calls(text, verbose):
    converters = {
        "integer": int,
        "float": float,
        "boolean": lambda raw: raw.lower() == "true",
        "null": lambda _: None,
    }
    converters |= dict.fromkeys(["array", "tuple", "object", "dict"], literal)
    for function in ElementTree.fromstring(text).findall("function"):
        path = (
            "params[1]/param"
            if verbose and function.find("params") is not None
            else "param"
        )
        params = function.findall(path)
        raw_values = {
            param: param.get("value", "") if verbose else (param.text or "").strip()
            for param in params
        }
        arguments = {
            param.attrib["name"]: converters.get(param.get("type"), str)(
                raw_values[param]
            )
            for param in raw_values
        }
        yield function.attrib["name"], arguments


def tagged_calls(text):
    for block in filter(
        is_json, re.findall(r"(?s)<tool_call>\n(.*?)\n</tool_call>", text)
    ):
        call = strict_json(block)
        assert isinstance(call["arguments"], dict)
        yield call["name"], call["arguments"]


def joined_calls(text):
    calls = (
        strict_json(text) if is_json(text) else list(map(strict_json, text.split(";")))
    )
    return [
        (call["name"], call["arguments"])
        for call in (calls if isinstance(calls, list) else [calls])
    ]


CALL_PARSERS = {
    "python": python_calls,
    "native": native_calls,
    "json": json_calls,
    "verbose_xml": lambda text: parse_xml_calls(text, True),
    "concise_xml": lambda text: parse_xml_calls(text, False),
    "tagged": tagged_calls,
    "joined": joined_calls,
}


def parse_reply_calls(reply, syntax, tagged=False):
    """Parse a reply into (status, calls), where calls is None unless the status is "ok"."""
    text = reply if syntax in ("tagged", "joined") else call_text(reply, syntax, tagged)
    parser = CALL_PARSERS[syntax]
    try:
        assert isinstance(text, str)
        with warnings.catch_warnings(action="ignore"):
            calls = list(parser(text))
        assert all(isinstance(name, str) for name, _ in calls)
    except Exception:
        return "failed", None
    return (
        ("ok", calls)
        if all(isinstance(arguments, dict) for _, arguments in calls)
        else ("wrong_format", None)
    )


def described(value):
    """Return a value's type name and its compact JSON serialization."""
    type_names = {
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        list: "list",
        dict: "dict",
    }
    text = json.dumps(
        json.loads(json.dumps(value)),
        ensure_ascii=False,
        sort_keys=True,
        separators=(",", ":"),
    )
    return (
        type_names.get(type(value), "null"),
        text.encode(errors="backslashreplace").decode(),
    )


def to_typed_calls(calls):
    """Convert each call's arguments to (name, type name, compact JSON) tuples."""
    return calls and [
        (name, [(param, *described(value)) for param, value in arguments.items()])
        for name, arguments in calls
    ]
