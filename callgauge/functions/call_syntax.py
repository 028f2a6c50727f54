"""Parse tool calls written in Python syntax, using the standard library. The input is never executed.

This is the only reply format that Spark cannot parse natively; see `reply_formats` for the others.
"""

import ast
import json
import operator
import re
import warnings
from typing import Any

Call = tuple[str, dict[str, Any]]

_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    LookupError,
    ArithmeticError,
    RecursionError,
    MemoryError,
)
# Text that has words but no parenthesis cannot be a call, nor an empty list unless the words are in a comment.
_PLAIN_TEXT_PATTERN = re.compile(r"[^(#\w]*+\w[^(#]*+")
_SCALAR_TYPES = (str, int, float, bool, type(None))
_ARITHMETIC_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
    ast.UAdd: operator.pos,
    ast.USub: operator.neg,
}


def _require_type(value: Any, *types: type) -> Any:
    if type(value) not in types:
        raise TypeError(f"unexpected {type(value).__name__}")
    return value


def _get_dotted_name(node: ast.expr) -> str:
    if isinstance(node, ast.Attribute):
        return f"{_get_dotted_name(node.value)}.{node.attr}"
    return _require_type(node, ast.Name).id


def _parse_call_node(node: ast.expr, source: str) -> Call:
    keywords = _require_type(node, ast.Call).keywords
    return _get_dotted_name(node.func), {
        _require_type(k.arg, str): _eval_node(k.value, source) for k in keywords
    }


def _eval_number(operand: ast.expr, source: str) -> int | float:
    return _require_type(_eval_node(operand, source), int, float)


def _eval_node(node: ast.expr | None, source: str) -> Any:
    # Fast path: nearly all values are constants, and a `match` class pattern is several times slower than this check.
    if type(node) is ast.Constant and type(node.value) in _SCALAR_TYPES:
        return node.value
    match node:
        case ast.Name(name):
            return name
        case ast.List(items) | ast.Tuple(items):
            return [_eval_node(item, source) for item in items]
        case ast.Dict(keys, values):
            return {
                _eval_node(k, source): _eval_node(v, source)
                for k, v in zip(keys, values)
            }
        case ast.UnaryOp(op, operand):
            return _ARITHMETIC_OPERATORS[type(op)](_eval_number(operand, source))
        case ast.BinOp(left, op, right):
            return _ARITHMETIC_OPERATORS[type(op)](
                _eval_number(left, source), _eval_number(right, source)
            )
        case ast.Call(keywords=[_, *_]):
            return dict([_parse_call_node(node, source)])
    return ast.get_source_segment(source, _require_type(node, ast.Call, ast.Subscript))


def parse_calls(text: str | None) -> list[Call] | None:
    """Parse a call, or a list or tuple of calls, into (name, keyword arguments) pairs. Return None for other text."""
    if text is None or _PLAIN_TEXT_PATTERN.fullmatch(text):
        return None
    try:
        with warnings.catch_warnings(action="ignore"):
            body = ast.parse(text, mode="eval").body
        return [
            _parse_call_node(node, text)
            for node in (
                body.elts if isinstance(body, (ast.List, ast.Tuple)) else [body]
            )
        ]
    except _PARSE_ERRORS:
        return None


def try_load_json(text: str | None) -> Any:
    """Parse a JSON string, returning None if it is missing or malformed."""
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        return json.loads(text, parse_constant=int)
    except _PARSE_ERRORS:
        return None
