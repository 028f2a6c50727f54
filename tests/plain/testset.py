"""Plain-Python reference implementation of entry expansion, run plans and function doc rules."""

import json
import keyword
from itertools import product

from tests.support import group_by_key

PROMPT_FORMATS = [
    *(
        (*format_options, "plaintext", "classic")
        for format_options in product(
            ["python", "json", "verbose_xml", "concise_xml"],
            [True, False],
            ["python", "xml", "json"],
        )
    ),
    ("python", False, "json", "markdown", "classic"),
    ("python", False, "json", "plaintext", "experimental"),
]
BACKENDS = ("kv", "vector", "rec_sum")


def try_parse_json(text):
    """Parse JSON text, returning None if it is invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def get_path(value, *path, of=object):
    """Return the value at a nested key path, or None if it is missing or not an instance of `of`."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, of) else None


def items(text):
    """Parse a JSON array, returning an empty list for any other input."""
    return get_path(try_parse_json(text), of=list) or []


def entries(cases):
    """Expand each case into its entries, adding `entry_id`, `category`, `index`, `format` and `config`."""
    for case in cases:
        dataset = case["dataset"]
        categories = {
            "web_search": ["web_search_base", "web_search_no_snippet"],
            "memory": [f"memory_{backend}" for backend in BACKENDS],
            "memory_prereq": [f"memory_{backend}_prereq" for backend in BACKENDS],
        }.get(dataset, [dataset])
        for category in categories:
            entry_id = case["case_id"].replace(dataset, category, 1)
            yield case | {
                "entry_id": entry_id,
                "category": category,
                "index": case["line_no"],
                "format": None,
                "config": None,
            }
        for format_no, prompt_format in enumerate(
            PROMPT_FORMATS if case["format_pos"] is not None else []
        ):
            index = 26 * case["format_pos"] + format_no
            config = "ret_fmt={}&tool_call_tag={}&func_doc_fmt={}&prompt_fmt={}&style={}".format(
                *prompt_format
            )
            entry_id = f"format_sensitivity_{index}:{config}:{case['case_id']}"
            yield case | {
                "entry_id": entry_id,
                "category": "format_sensitivity",
                "index": index,
                "format": prompt_format,
                "config": config,
            }


def get_prerequisite_ids(entry, entries_by_category):
    """Return the IDs of the prerequisite entries that an entry depends on."""
    if entry["dataset"] not in ("memory", "memory_prereq") or entry["scenario"] is None:
        return []
    prerequisites = entries_by_category.get(
        entry["category"].removesuffix("_prereq") + "_prereq", []
    )
    ids = [
        e["entry_id"]
        for e in sorted(prerequisites, key=lambda e: (e["line_no"], e["case_id"]))
        if e["scenario"] == entry["scenario"]
    ]
    return (
        ids[: ids.index(entry["entry_id"])]
        if entry["dataset"] == "memory_prereq"
        else ids
    )


def get_tool_classes(entry):
    """Return the names of the tool classes that an entry uses."""
    backend = entry["category"].removeprefix("memory_").removesuffix("_prereq")
    return (
        [f"MemoryAPI_{backend}"]
        if entry["dataset"].startswith("memory")
        else entry["involved_classes"]
    )


def build_run_plan(data):
    """Yield the run plan rows for each model's pending entries, in priority order."""
    completed_keys = {(row["model"], row["entry_id"]) for row in data["model_results"]}
    all_entries = list(entries(data["eval_cases"]))
    priorities = (
        ("prereq", 0),
        ("web_search", 1),
        ("multi_turn", 3),
        ("memory", 4),
        ("", 2),
    )
    for model in data["model_registry"]:
        pending = [
            e
            for e in all_entries
            if (model["model"], e["entry_id"]) not in completed_keys
            and not (model["is_fc_model"] and e["format"])
        ]
        pending_by_category = group_by_key(pending, lambda e: e["category"])
        scheduled = [
            (
                next(
                    rank for substring, rank in priorities if substring in e["category"]
                ),
                e["category"],
                e["index"],
                e["entry_id"],
                e,
            )
            for e in pending
            if e["category"].replace("_prereq", "") in pending_by_category
        ]
        for position, (priority, category, _, entry_id, entry) in enumerate(
            sorted(scheduled), 1
        ):
            yield model[
                "model"
            ], entry_id, category, priority, position, get_prerequisite_ids(
                entry, pending_by_category
            )


_PYTHON_TYPES = {
    "boolean": bool,
    "array": list,
    "tuple": list,
    "string": str,
    "integer": int,
    "float": float,
    "dict": dict,
    "any": None,
}


def _lint_parameters(properties, required, prefix=""):
    for name, spec in properties.items():
        tag, violations = get_path(spec, "type", of=str), {
            "reserved": keyword.iskeyword(name)
        }
        if not (isinstance(spec, dict) and {"type", "description"} <= spec.keys()):
            violations["incomplete"] = True
        elif tag not in _PYTHON_TYPES:
            violations["bad_type"] = True
        else:
            type_mismatches = [
                tag != "any" and type(v) is not _PYTHON_TYPES[tag]
                for v in [spec.get("default"), *(get_path(spec, "enum", of=list) or [])]
            ]
            violations |= {
                "needs_items": _PYTHON_TYPES[tag] is list
                and get_path(spec, "items", "type", of=str) not in _PYTHON_TYPES,
                "needs_properties": tag == "dict"
                and "properties" not in spec
                and not get_path(spec, "additionalProperties", "type"),
                "stray_field": ("items" in spec and _PYTHON_TYPES[tag] is not list)
                or ("properties" in spec and tag != "dict"),
                "bad_enum": "enum" in spec
                and (not isinstance(spec["enum"], list) or any(type_mismatches[1:])),
                "bad_default": spec.get("default") is not None and type_mismatches[0],
                "required_with_default": not prefix
                and name in required
                and "default" in spec,
                "optional_without_default": not prefix
                and name not in required
                and "default" not in spec,
            }
            if tag == "dict":
                yield from _lint_parameters(
                    get_path(spec, "properties", of=dict) or {}, [], f"{prefix}{name}."
                )
        yield from (
            (prefix + name, rule)
            for rule, is_violated in violations.items()
            if is_violated
        )


def lint_function_doc(doc):
    """Return the set of (path, rule) violations in a function doc."""
    properties, required = get_path(doc, "parameters", "properties", of=dict), get_path(
        doc, "parameters", "required", of=list
    )
    if None in (properties, required) or set(doc) != {
        "name",
        "description",
        "parameters",
    }:
        return {("", "fields")}
    if set(doc["parameters"]) != {"type", "properties", "required"}:
        return {("", "fields")}
    required = [
        name if isinstance(name, str) else json.dumps(name, separators=(",", ":"))
        for name in required
    ]
    return {
        *_lint_parameters(properties, required),
        *((name, "unknown_required") for name in required if name not in properties),
    }


_SCHEMA_TYPES = {
    "integer": "integer byte short long Bigint",
    "number": "number float double",
    "boolean": "boolean bool",
    "array": "array list tuple ArrayList Array Queue Stack",
    "object": "dict object HashMap Hashtable",
}


def flatten_schema(properties, prefix=""):
    """Recursively yield (path, source type, target type, format, description) for each node of a properties object."""
    for name, spec in (get_path(properties, of=dict) or {}).items():
        if isinstance(spec, dict):
            source_type = get_path(spec, "type", of=str)
            target_type = next(
                (
                    schema_type
                    for schema_type, tags in _SCHEMA_TYPES.items()
                    if source_type in tags.split()
                ),
                "string",
            )
            needs_float_hint = source_type == "float" and name != "[]"
            description = (
                get_path(spec, "description", of=str) or ""
            ) + " This is a float type value." * needs_float_hint
            yield prefix + name, source_type, target_type, (
                "float" if needs_float_hint else None
            ), description
            if target_type in ("array", "object"):
                yield from flatten_schema(
                    spec.get("properties", {"[]": spec.get("items")}),
                    f"{prefix}{name}.",
                )


def apply_language_hints(dataset, doc, spec):
    """Return the function description, parameter type and parameter description with language hints applied."""
    language = {"simple_java": "Java", "simple_javascript": "JavaScript"}.get(dataset)
    syntax = {"Java": "Java 8 SDK", None: "Python 3"}.get(language, language)
    function_description = f"{get_path(doc, 'description', of=str) or ''} Note that the provided function is in {syntax} syntax."
    tag = get_path(spec, "type", of=str)
    param_description = get_path(spec, "description", of=str) or ""
    if language is None:
        return function_description, tag, param_description
    type_hint = (
        f"parameter can be of any type of {language} object"
        if tag == "any"
        else f"is {language} {tag or ''} type parameter"
    )
    param_description += f" This {type_hint} in string representation."
    is_list = (language, tag) in (
        ("Java", "Array"),
        ("Java", "ArrayList"),
        ("JavaScript", "array"),
    )
    if is_list and get_path(spec, "items", "type", of=str) is not None:
        param_description += f" The list elements are of type {spec['items']['type']}; they are not in string representation."
    return function_description, "string", param_description
