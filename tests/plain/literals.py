"""Reference parsers that convert Java and JavaScript literals to Python values."""

import re

WHOLE = r"-?[0-9]+"
DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
SCIENTIFIC_PATTERN = DECIMAL + r"([eE][-+]?[0-9]+)?"
BOOLEANS = {"true": True, "false": False}


def _split_items(body):
    return [item.strip() for item in body.split(",")] if body.strip() else []


def java(text, tag, item_tag=None):
    """Parse a Java literal of type `tag`, returning the text unchanged if it does not match."""
    numeric_types = {
        "long": (WHOLE + "[lL]", int),
        "double": (SCIENTIFIC_PATTERN, float),
        "float": (SCIENTIFIC_PATTERN + "[fF]", float),
    }
    numeric_types |= dict.fromkeys(["byte", "short", "integer"], (WHOLE, int))
    if tag in numeric_types and re.fullmatch(numeric_types[tag][0], text):
        return numeric_types[tag][1](text.rstrip("lLfF"))
    if tag == "Array" and (matched := re.fullmatch(r"new \w+\[\]\{(.*)\}", text)):
        return [java(item, item_tag) for item in _split_items(matched[1])]
    if tag == "ArrayList" and (
        matched := re.fullmatch(
            r"new ArrayList<\w*>\((?:Arrays\.asList\((.*)\)\)|\)( \{\{.*\}\})?)", text
        )
    ):
        matched = _split_items(
            matched[1] or ",".join(re.findall(r"add\((.*?)\);", text))
        )
        return [
            item[1:-1] if item_tag in ("String", "char") else java(item, item_tag)
            for item in matched
        ]
    if tag == "HashMap" and re.fullmatch(r"new HashMap<.*?>\(\)( \{\{.*\}\})?", text):
        return {
            key: _parse_java_untyped(value)
            for key, value in re.findall(r'put\("(.*?)", (.*?)\);', text)
        }
    return BOOLEANS.get(text, text) if tag == "boolean" else text


def _parse_java_untyped(text):
    candidates = (
        java(text, tag) for tag in ("boolean", "integer", "long", "double", "float")
    )
    return next(
        (value for value in candidates if value != text),
        text[1:-1] if re.fullmatch('".*"', text) else text,
    )


def _strip_quotes(text):
    return (
        text[1:-1]
        if len(text) > 1 and text[0] == text[-1] and text[0] in "'\""
        else text
    )


def _parse_js_untyped(text):
    text = text.strip()
    if text.startswith("[") and text.endswith("]"):
        return [_parse_js_untyped(item) for item in _split_items(text[1:-1])]
    candidates = (
        javascript(text, tag) for tag in ("Boolean", "String", "integer", "float")
    )
    return next((value for value in candidates if value != text), text)


def javascript(text, tag, item_tag=None):
    """Parse a JavaScript literal of type `tag`, returning the text unchanged if it does not match."""
    numeric_types = {
        "integer": (WHOLE, int),
        "float": (DECIMAL, float),
        "Bigint": (WHOLE + "n", int),
    }
    if tag in numeric_types and re.fullmatch(numeric_types[tag][0], text):
        return numeric_types[tag][1](text.rstrip("n"))
    if tag == "array" and (
        matched := re.fullmatch(r"\[(.*)\]|new Array\((.*)\)", text.strip())
    ):
        body = matched[1] or matched[2] or ""
        if "[" in body and not re.sub(r"\[.*?\]", "", body).strip(", "):
            return [_parse_js_untyped(inner) for inner in re.findall(r"\[.*?\]", body)]
        return [javascript(item, item_tag) for item in _split_items(body)]
    if tag == "dict" and (matched := re.fullmatch(r"\{(\s*|.+:.*)\}", text.strip())):
        pairs = re.findall(r"([^,:]+):(.*?)(?:,(?=[^,:]+:)|$)", matched[1])
        return {
            _strip_quotes(key.strip()): _parse_js_untyped(_strip_quotes(value.strip()))
            for key, value in pairs
        }
    return {"Boolean": BOOLEANS.get(text, text), "String": _strip_quotes(text)}.get(
        tag, text
    )
