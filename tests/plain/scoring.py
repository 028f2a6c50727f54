"""Plain-Python reference implementation that scores model replies one at a time."""

import re
from collections import Counter
from functools import cached_property

from tests.plain import literals
from tests.plain.replies import parse_reply_calls
from tests.plain.testset import entries, items, try_parse_json, get_path

TAGS_BY_TYPE = {
    int: "integer byte short long Bigint",
    float: "float double",
    bool: "boolean Boolean",
    list: "list array tuple Array ArrayList Set Queue Stack",
    dict: "dict HashMap Hashtable",
}


def get_latest_results(result_rows):
    """Return the latest result row for each model and entry."""
    sorted_rows = sorted(
        result_rows, key=lambda row: (row["written_at"], row["write_id"])
    )
    return {(row["model"], row["entry_id"]): row for row in sorted_rows}


def matched(data, result_rows=None):
    """Join the latest results to their models and entries, excluding prerequisite entries."""
    models = {row["model"]: row for row in data["model_registry"]}
    scored_entries = {
        entry["entry_id"]: entry
        for entry in entries(data["eval_cases"])
        if "prereq" not in entry["category"]
    }
    latest_results = get_latest_results(
        data["model_results"] if result_rows is None else result_rows
    )
    return [
        MatchedResult(row, scored_entries[entry_id], models[model])
        for (model, entry_id), row in latest_results.items()
        if model in models and entry_id in scored_entries
    ]


def _type_for_tag(tag):
    return next(
        (
            python_type
            for python_type, tags in TAGS_BY_TYPE.items()
            if tag in tags.split()
        ),
        str,
    )


def _infer_type(values):
    return next((type(value) for value in values if value != ""), None)


def _normalize_string(value, ignored=" ,./-_*^"):
    return (
        "".join(c for c in value if c not in ignored).lower().replace("'", '"')
        if isinstance(value, str)
        else value
    )


def _to_option_lists(options):
    return {key: get_path(values, of=list) or [] for key, values in options.items()}


def _get_dict_error(given, option):
    if not (isinstance(given, dict) and isinstance(option, dict)):
        return "dict_key"
    option = _to_option_lists(option)
    if given.keys() - option.keys() or any(
        "" not in option[key] for key in option.keys() - given.keys()
    ):
        return "dict_key"
    return (
        "dict_value"
        if any(
            _normalize_string(value) not in map(_normalize_string, option[key])
            for key, value in given.items()
        )
        else None
    )


def _get_value_error(value, option, expected_type, item_type):
    """Compare a value with one accepted option and return the error type, or None if they match."""
    if expected_type is list:
        option = [] if option == "" else option
        if item_type is not dict:
            return (
                None
                if isinstance(option, list)
                and list(map(_normalize_string, value))
                == list(map(_normalize_string, option))
                else "list/tuple"
            )
        return (
            next(filter(None, map(_get_dict_error, value, option)), None)
            if isinstance(option, list) and len(value) == len(option)
            else "list_dict_count"
        )
    if expected_type is str:
        return (
            None if _normalize_string(value) == _normalize_string(option) else "string"
        )
    return (
        _get_dict_error(value, option)
        if expected_type is dict
        else None if value == option else "others"
    )


class MatchedResult:
    """A result row joined to its entry and model, with the checks that score it."""

    def __init__(self, result_row, entry, model):
        self.write = result_row
        self.entry = entry
        self.model = model
        self.key = (result_row["model"], result_row["entry_id"])
        self.category = entry["category"]
        self.value = try_parse_json(result_row["result"])
        requested_syntax, self.tagged = (entry["format"] or ("python", False))[:2]
        self.syntax = model.get("decoder") or (
            "native" if model["is_fc_model"] else requested_syntax
        )
        self.convert = {
            "simple_java": literals.java,
            "simple_javascript": literals.javascript,
        }.get(entry["dataset"])
        check_by_substring = {
            "multi_turn": "multi_turn",
            "web_search": "agentic",
            "memory": "agentic",
            "relevance": "relevance",
        }
        default_check = "parallel" if "parallel" in entry["dataset"] else "single"
        self.check = next(
            (
                check
                for substring, check in check_by_substring.items()
                if substring in self.category
            ),
            default_check,
        )
        self.single_turn = self.check not in ("multi_turn", "agentic")
        self.status, self.calls = (
            parse_reply_calls(self.value, self.syntax, self.tagged)
            if self.single_turn
            else (None, None)
        )

    @cached_property
    def answers(self):
        """The (expected name, accepted values, function doc) of each answer, or None for a malformed answer."""
        parsed_answers = []
        docs = items(self.entry["function_docs"])
        for answer in items(self.entry["accepted"]):
            name, options = (
                next(iter(answer.items()))
                if get_path(answer, of=dict)
                else (None, None)
            )
            doc = next(
                (
                    doc
                    for doc in docs
                    if isinstance(options, dict) and get_path(doc, "name") == name
                ),
                None,
            )
            expected_name = doc and (
                name.replace(".", "_") if self.model["underscore_to_dot"] else name
            )
            parsed_answers.append(
                doc and (expected_name, _to_option_lists(options), doc)
            )
        return parsed_answers

    def argument(self, value, spec, options):
        """Validate one argument and return (whether the parameter is a variable, error type)."""
        tag = get_path(spec, "type", of=str)
        item_tag = get_path(spec, "items", "type", of=str)
        expected_type = _type_for_tag(tag)
        item_type = _type_for_tag(item_tag)
        is_variable = _infer_type(options) not in (None, expected_type)
        if self.convert and not isinstance(value, str):
            return is_variable, (
                "type_error:java" if self.convert is literals.java else "type_error:js"
            )
        value = self.convert(value, tag, item_tag) if self.convert else value
        if type(value) not in (expected_type, _infer_type(options)) and (
            self.convert or (type(value), expected_type) != (int, float)
        ):
            return is_variable, "type_error:simple"
        if expected_type is type(value) is list and all(
            type(option) is list
            and {*map(type, value)} - {item_type, _infer_type(option)}
            for option in options
        ):
            return is_variable, "type_error:nested"
        candidates = [
            option
            for option in options
            if is_variable or expected_type is not dict or option != ""
        ] or [...]
        errors = [
            _get_value_error(
                value, option, None if is_variable else expected_type, item_type
            )
            for option in candidates
        ]
        return is_variable, f"value_error:{errors[-1]}" if all(errors) else None

    def arguments(self):
        """Yield (answer number, call number, parameter, variable flag, error type) for each checkable argument."""
        for answer_no, answer in enumerate(self.answers if self.calls else []):
            for call_no, (name, call_args) in enumerate(self.calls):
                properties = (
                    get_path(answer[2], "parameters", "properties", of=dict)
                    if answer and name == answer[0]
                    else {}
                )
                for param in (
                    (call_args.keys() & properties.keys() & answer[1].keys())
                    if properties
                    else ()
                ):
                    yield answer_no, call_no, param, *self.argument(
                        call_args[param], properties[param], answer[1][param]
                    )

    def _faults(self, call, answer):
        (name, call_args), (expected_name, options, doc) = call, answer
        properties = get_path(doc, "parameters", "properties", of=dict) or {}
        required = {
            name
            for name in get_path(doc, "parameters", "required", of=list) or []
            if isinstance(name, str)
        }
        yield name != expected_name and "wrong_func_name"
        yield required - set(call_args) and "missing_required"
        for param, value in call_args.items():
            is_known = param in properties and param in options
            yield (
                self.argument(value, properties[param], options[param])[1]
                if is_known
                else "unexpected_param"
            )
        yield any(
            "" not in options[param] for param in options.keys() - call_args.keys()
        ) and "missing_optional"

    def _unfit(self, answers):
        if not answers or not all(answers):
            return "bad_case"
        if self.status != "ok":
            return self.status.replace("failed", "decoder_failed")
        return "wrong_count" if len(self.calls) != len(answers) else None

    def single(self):
        """Check a reply that should contain exactly one call and return its error type as a 1-tuple."""
        return (
            self._unfit(self.answers[:1])
            or next(filter(None, self._faults(self.calls[0], self.answers[0])), None),
        )

    def parallel(self):
        """Match calls to answers greedily and return (error type, first unmatched answer index, in-order flag)."""
        if error := self._unfit(self.answers):
            return error, None, False
        unmatched_calls = list(self.calls)
        for answer_no, answer in enumerate(self.answers):
            match_index = next(
                (
                    i
                    for i, call in enumerate(unmatched_calls)
                    if not any(self._faults(call, answer))
                ),
                None,
            )
            if match_index is None:
                return "cannot_find_match", answer_no, False
            del unmatched_calls[match_index]
        return (
            None,
            None,
            not any(any(self._faults(*pair)) for pair in zip(self.calls, self.answers)),
        )

    def relevance(self):
        """Return the error type and whether the reply contains a call."""
        has_call = bool(self.calls)
        expects_call = "irrelevance" not in self.category
        return (
            None
            if has_call == expects_call
            else "decoder_success" if has_call else "decoder_failed"
        ), has_call

    def agentic(self):
        """Search the last chat message for an accepted answer and return (error type, message)."""
        if not (
            isinstance(self.value, list)
            and len(self.value) == 1
            and isinstance(self.value[0], list)
        ):
            return "inference_error", None
        message = [
            None,
            *(
                step
                for step in self.value[0]
                if not parse_reply_calls(step, self.syntax)[1]
            ),
        ][-1]
        if not get_path(message, of=str):
            return "no_last_message", None
        text, *answers = (
            _normalize_string(v, ",./-_*^()")
            for v in [message, *items(self.entry["accepted"])]
            if isinstance(v, str)
        )
        return (
            (
                None
                if any(
                    re.search(rf"\b{re.escape(answer)}\b", text) for answer in answers
                )
                else "answer_not_found"
            ),
            message,
        )

    @property
    def structure_error(self):
        """The error type of a malformed or incomplete conversation, or None if it is complete."""
        if not isinstance(self.value, list):
            return "inference_error"
        return (
            "force_terminated"
            if len(self.value) != len(self.entry["replay_log"] or [])
            else None
        )

    def logged(self, field, turn):
        """Return the ground-truth and model values of a log field for one turn."""
        logs = (self.entry["replay_log"] or [], self.write["inference_log"] or [])
        return [
            get_path(log[turn], field) or [] if turn < len(log) else [] for log in logs
        ]

    def turns(self, active=True):
        """Return the turns of a complete conversation that have ground-truth calls (or none, if `active` is false)."""
        num_turns = (
            len(self.value)
            if self.check == "multi_turn" and not self.structure_error
            else 0
        )
        return [
            turn
            for turn in range(num_turns)
            if bool(self.logged("calls", turn)[0]) == active
        ]

    def missing_outputs(self, turn):
        """Return (output, expected count, actual count) for each output the model is still missing at this turn."""
        actual_counts = Counter(
            output
            for turn_no in range(turn + 1)
            for output in self.logged("outputs", turn_no)[1]
        )
        expected_counts = Counter(
            output for output in self.logged("outputs", turn)[0] if output is not None
        )
        return [
            (output, expected_counts[output], actual_counts[output])
            for output in expected_counts - actual_counts
        ]

    def state_differences(self, turn):
        """Return (class, attribute, difference type) for each public attribute that differs from the ground truth."""
        expected_state, actual_state = (
            get_path(try_parse_json(state), of=dict)
            for state in self.logged("state", turn)
        )
        return [
            (
                class_name,
                attribute,
                "changed" if attribute in actual_attributes else "missing",
            )
            for class_name in (expected_state or {} if actual_state is not None else {})
            for actual_attributes in [get_path(actual_state, class_name, of=dict) or {}]
            for attribute, value in (
                get_path(expected_state, class_name, of=dict) or {}
            ).items()
            if not attribute.startswith("_")
            and actual_attributes.get(attribute, ...) != value
        ]

    def method_order(self, turn):
        """Return the number of methods expected through this turn and how many of them were called in order."""
        expected_methods, called_methods = (
            [
                call.split("(")[0]
                for turn_no in range(turn + 1)
                for call in self.logged("calls", turn_no)[log_index]
                if call is not None
            ]
            for log_index in (0, 1)
        )
        remaining = iter(called_methods)
        return len(expected_methods), sum(
            method in remaining for method in expected_methods
        )

    def multi_turn(self):
        """Return the first error type and the turn in which it occurred."""
        for turn in self.turns():
            checks = {
                "empty_turn_model_response": not self.logged("calls", turn)[1],
                "instance_state_mismatch": self.state_differences(turn),
                "execution_response_mismatch": self.missing_outputs(turn),
            }
            if error := next(filter(checks.get, checks), None):
                return error, turn
        return self.structure_error, None

    @cached_property
    def outcome(self):
        """The error type and details from the check that applies to this entry."""
        return getattr(self, self.check)()

    def measured(self, field):
        """Return the non-zero numeric values of a latency or token count field."""
        value = try_parse_json(self.write[field])
        is_nested = isinstance(value, list) and all(
            isinstance(turn, list) for turn in value
        )
        values = [number for turn in value for number in turn] if is_nested else [value]
        return [
            float(number)
            for number in values
            if type(number) in (int, float) and number
        ]


def score(replies):
    """Return the correct count, total count and accuracy."""
    correct_count = sum(reply.outcome[0] is None for reply in replies)
    return correct_count, len(replies), correct_count / len(replies)


def build_score_tree(category_scores, category_sizes):
    """Roll up one model's category scores into (accuracy, total count, completeness) for each node."""
    nodes = {}

    def add_node(name, children=(), weights=None):
        if not children:
            return nodes.setdefault(
                name,
                (
                    (category_scores[name][2], category_scores[name][1], True)
                    if name in category_scores
                    else (0.0, category_sizes[name], False)
                ),
            )
        accuracies, counts, complete_flags = zip(*map(add_node, children))
        weights = counts if weights == "count" else weights or [1] * len(counts)
        nodes[name] = (
            sum(a * w for a, w in zip(accuracies, weights)) / (sum(weights) or 1),
            sum(counts),
            all(complete_flags),
        )
        return nodes[name]

    add_node("simple", ["simple_python", "simple_java", "simple_javascript"])
    add_node("non_live", ["simple", "multiple", "parallel", "parallel_multiple"])
    add_node(
        "live",
        ["live_simple", "live_multiple", "live_parallel", "live_parallel_multiple"],
        "count",
    )
    add_node(
        "multi_turn",
        [
            f"multi_turn_{variant}"
            for variant in ("base", "miss_func", "miss_param", "long_context")
        ],
    )
    add_node("web_search", ["web_search_base", "web_search_no_snippet"])
    add_node("memory", ["memory_kv", "memory_vector", "memory_rec_sum"])
    add_node("agentic", ["web_search", "memory"])
    add_node("all_irrelevance", ["irrelevance", "live_irrelevance"])
    add_node(
        "overall",
        ["non_live", "live", "all_irrelevance", "multi_turn", "agentic"],
        [10, 10, 10, 30, 40],
    )
    add_node("live_relevance")
    return nodes
