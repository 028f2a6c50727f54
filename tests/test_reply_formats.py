"""Parity tests for the JVM-side decoders against the standard library's parsers. All replies are synthetic."""

import json
import math
import random
import struct
from xml.sax.saxutils import escape, quoteattr

import pytest
from pyspark.sql import functions as F

from callgauge.functions.exact_json import format_python_float
from callgauge.functions.json_values import ALLOW_DUPLICATE_KEYS
from callgauge.functions.reply_formats import (
    JOINED_DECODER,
    TAGGED_DECODER,
    python_decoder,
)
from callgauge.plans.decoding import SYNTAXES, decode_replies
from tests.plain.replies import parse_reply_calls, to_typed_calls
from tests.support import has_python_step, create_small_df

ARGUMENTS = [
    '{"b": 2.0, "a": 2, "b": 1E2, "": -0, "z": -0.0, "e": 1e-7, "f": 0.10, "g": 1e22, "h": 2e23, "i": 1e999}',
    f'{{"big": {"9" * 60}, "near": 0.{"3" * 50}, "nested": {{"z": [1.50, {{"y": 1, "x": null}}], "a": true}}}}',
    r'{"s": "1.0 \"2\" \\", "c": "\u001F\u007f\/\b", "u": "\u00e9\ud83d\ude00é", "l": "\uD800 \\ud800 \\u001F"}',
    *(
        "{}",
        " { } ",
        "null",
        '"text"',
        "[]",
        "1",
        "",
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": 1} x',
        '{"a": -}',
    ),
    *(
        '{"a": Infinity}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": "\n"}',
        '{"a": 1}{"b": 2}',
        r'{"a": "\ud8"}',
    ),
]

LITERALS = [
    *("[1, 2,]", "(1)", "(1,)", "()", "((1), (2, (3)))", "1, 2", "[]", "{}", "-5"),
    "{1: 2, None: 0, 2.5: (), 'k': True}",
    *(
        "[- 1, +2.5, 1_000, .5, 5., 1e3, 1E-2, 00, 0x1F, -0b11, 0o17, 0xe]",
        "['a' 'b', u'c' \"d\"]  # note",
        "'x'",
    ),
    *(
        r"['\x41\101\u00e9\U0001F600\n\t\\\'\q\0', r'\n\'']",
        "['''a'b''', \"\"\"\"c\"\"\", '', '#', '(', ',]']",
    ),
    *(
        "",
        "[",
        "(1]",
        "[1)",
        "(1,]",
        "[,]",
        "[1,,]",
        "[1 2]",
        "[01]",
        "[--1]",
        "[true]",
        "{1, 2}",
        "{(1, 2): 3}",
    ),
    *(
        "['a]",
        "[''']",
        r"['\x4']",
        "1), 'b': (2",
        "[1j]",
        "[x]",
        "[1+2]",
        "{'a' 1}",
        "[-'a']",
        "[-True]",
        "...",
    ),
    *("[b'x']", "[f'a']"),
]

XML_BODIES = [
    *("", "text", "<other/>", "<function/>", '<function name=""/>'),
    '<function name=" f "></function><function name="g"/>',
    '<other><function name="hidden"/></other>',
    '<function name="f">words<params/><param name="a" value="1">2</param></function>',
    '<function name="f"><params><param name="a" value=" x "/></params><params><param name="b"/></params></function>',
    '<function name="f"><param name="b">1</param><param name="a"/><param name="b" value="2">2</param></function>',
    '<function name="f"><param name="a" value="&#233;&lt;&quot;">x<![CDATA[<&>]]> &amp; &#x1F600;</param></function>',
    '<function name="f"><param name="a" value="null">null<b>inner</b>tail</param><param name="c">  </param></function>',
    '<!-- note --><function name="f" other="1">\n <params>\n  <param name="a" value="1\n2"/>\n </params>\n</function>',
    *(
        '<function name="f"><param/></function>',
        '<function name="f"><param>1</param></function>',
    ),
    *(
        '<function name="f">',
        '<function name="f"/></other>',
        "<function name=f/>",
        '<function name="f" name="g"/>',
    ),
    *("&nbsp;", "a & b", "a < b"),
    *(
        '<function name="f"/>\x01',
        '<function name="f"/><',
        '<function name="f"/><!-- open',
        '<function name="&x;"/>',
    ),
    '<function name="f"><param name="a">&bad;</param></function>',
    '<!DOCTYPE x [<!ENTITY e SYSTEM "file:///made/up">]><function name="&e;"/>',
]


@pytest.fixture
def compare(spark):
    """Provide a function that asserts Spark and the standard library decode identically and returns the statuses."""

    def assert_parity(replies, syntax, **decoders):
        spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
        rows = [("parallel", json.dumps(reply), syntax, False) for reply in replies]
        replies_df = create_small_df(
            spark, rows, "category string, result string, syntax string, tagged boolean"
        )
        decoded_df = decode_replies(
            replies_df.repartition(2), {syntax} & {*SYNTAXES}, decoders
        )
        decoded_df = decoded_df.select("result", "status", "calls")
        assert not has_python_step(decoded_df)
        actual = {row.result: (row.status, row.calls) for row in decoded_df.collect()}
        expected = {
            text: parse_reply_calls(json.loads(text), syntax) for text in actual
        }
        expected = {
            text: (status, to_typed_calls(calls))
            for text, (status, calls) in expected.items()
        }
        assert [
            (text, actual[text], expected[text])
            for text in actual
            if actual[text] != expected[text]
        ][:4] == []
        return {status for status, _ in actual.values()}

    return assert_parity


def random_value(rng, depth=3):
    def random_text():
        return "".join(
            rng.choices("ab1 .-e\"'\\/\n\t\x02é漢😀{}[](),:#&<u", k=rng.randrange(6))
        )

    generators = [
        random_text,
        lambda: rng.randint(-(10**20), 10**20) // 10 ** rng.randrange(21),
    ]
    generators.append(lambda: rng.choice([True, None]))
    generators.append(
        lambda: round(rng.uniform(-9, 9), rng.randrange(18))
        * 10.0 ** rng.randint(-8, 18)
    )
    if depth:
        generators.append(
            lambda: [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
        )
        generators.append(
            lambda: tuple(random_value(rng, depth - 1) for _ in range(rng.randrange(3)))
        )
        generators.append(
            lambda: {
                random_text(): random_value(rng, depth - 1)
                for _ in range(rng.randrange(4))
            }
        )
    return rng.choice(generators)()


def with_char_deletions(texts, rng):
    """Return the texts plus a copy of each with one random character deleted."""
    return [
        *texts,
        *(
            text[:pos] + text[pos + 1 :]
            for text in texts
            for pos in [rng.randrange(len(text))]
        ),
    ]


@pytest.fixture(scope="module")
def arguments():
    rng = random.Random(11)
    values = [{"z": random_value(rng), "a": random_value(rng)} for _ in range(400)]
    return ARGUMENTS + with_char_deletions(
        [json.dumps(value, ensure_ascii=rng.random() < 0.5) for value in values], rng
    )


def test_float_formatting_matches_python_repr(spark):
    rng = random.Random(4)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    numbers += [
        float(f"{digits}e{exponent}")
        for digits in (1, 2, 5, 15, 123456789)
        for exponent in range(-30, 31)
    ]
    numbers = [
        0.0,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        *filter(math.isfinite, numbers),
    ]
    df = create_small_df(spark, zip(numbers), "number double")
    assert [
        row[0] for row in df.select(format_python_float(F.col("number"))).collect()
    ] == list(map(repr, numbers))


def test_native_replies(compare, arguments):
    replies = [[{"f": text}] for text in arguments] + [
        [{"z": "{}", "a": 1}, {"y": '{"k": 1}'}],
        [{"z": 1, "a": "{}"}],
    ]
    replies += [[None], [[]], ['{"f": "{}"}'], None, 1]
    assert compare(replies, "native") == {"ok", "wrong_format", "failed"}


def test_json_replies(compare, arguments):
    extra_items = 'null, {"function": "é", "parameters": {}}'
    replies = [
        f'[{{"parameters": {text}, "function": "f"}}, {extra_items}]'
        for text in arguments
    ]
    replies.append(json.dumps(['{"function": "f", "parameters": {}}']))
    replies.append('[{"function": "f", "parameters": 1, "parameters": {}}]')
    replies += ['[{"function": "f"}]', '[{"function": null, "parameters": {}}]']
    assert compare(replies, "json") == {"ok", "wrong_format", "failed"}


@pytest.mark.parametrize("syntax", ["verbose_xml", "concise_xml"])
def test_xml_replies(compare, syntax):
    rng = random.Random(12)
    values = [
        ("array", text)
        for text in LITERALS
        + with_char_deletions([repr([random_value(rng)]) for _ in range(300)], rng)
    ]
    numbers = [
        "1",
        " -007 ",
        "+1_0",
        "-0",
        "1.5",
        "1e3",
        "1.",
        ".5",
        "-inf",
        "1d",
        "0x1",
        "1__0",
        "",
        "9" * 40,
        "True",
    ]
    values += [
        (param_type, text)
        for param_type in ("integer", "float", "boolean", "string")
        for text in numbers
    ]
    bodies = [
        f'<function name="f"><param name="a" type="{param_type}" value={quoteattr(text)}>{escape(text)}</param>'
        "</function>"
        for param_type, text in values
    ]
    replies = [
        f"<functions>{body}</functions>"
        for body in XML_BODIES + bodies + with_char_deletions(bodies[:150], rng)
    ]
    assert compare(replies, syntax) == {"ok", "failed"}


def test_deeply_nested_replies_do_not_crash_decoding(spark):
    depth = 50_000
    replies = {
        "native": [{"f": f'{{"a": {"[" * depth}{"]" * depth}}}'}],
        "json": f'[{{"function": "f", "parameters": {"[" * depth}{"]" * depth}}}]',
        "concise_xml": f"<functions>{'<a>' * depth}{'</a>' * depth}</functions>",
    }
    rows = [
        ("parallel", json.dumps(reply), syntax, False)
        for syntax, reply in replies.items()
    ]
    replies_df = create_small_df(
        spark, rows, "category string, result string, syntax string, tagged boolean"
    )
    assert {
        row.status
        for row in decode_replies(replies_df.repartition(1)).select("status").collect()
    } <= {"ok", "failed"}


def test_tagged_and_joined_replies(compare, arguments):
    calls = [f'{{"name":"f","arguments":{text}}}' for text in arguments[:200]]
    calls += [
        '{"name":"f"}',
        '{"name":1,"arguments":{}}',
        '{"name":"f","arguments":{"a":"x;y"}}',
    ]
    calls += ["5", "null", "[]", ""]
    groups = [[], *([call] for call in calls), *([calls[0], call] for call in calls)]
    blocks = [
        "\n".join(f"<tool_call>\n{call}\n</tool_call>" for call in group)
        for group in groups
    ]
    blocks += [f"Sure <tool_call> {blocks[1]}<tool_call>\n", None]
    assert compare(blocks, "tagged", tagged=TAGGED_DECODER) == {"ok", "failed"}
    texts = [
        text for group in groups for text in (";".join(group), f"[{','.join(group)}]")
    ]
    assert compare([*texts, None], "joined", joined=JOINED_DECODER) == {
        "ok",
        "wrong_format",
        "failed",
    }


def test_python_decoder_skips_other_syntaxes_and_handles_exceptions(spark):
    def parse_reply(text):
        assert text != "f(a=1)", "a reply in another syntax"
        name, number = text.split()
        return [
            (
                name if name != "nameless" else None,
                {"a": 1 / float(number)} if name != "listed" else [],
            )
        ]

    replies = ["f 4", "f 0", "f", "nameless 1", "listed 1", None]
    rows = [("parallel", json.dumps(reply), "own", False) for reply in replies]
    rows.append(("parallel", '"f(a=1)"', "python", False))
    replies_df = create_small_df(
        spark, rows, "category string, result string, syntax string, tagged boolean"
    )
    actual = (
        decode_replies(replies_df, ["python"], {"own": python_decoder(parse_reply)})
        .select("status", "calls")
        .collect()
    )
    assert [row.status for row in actual] == [
        "ok",
        "failed",
        "failed",
        "failed",
        "wrong_format",
        "failed",
        "ok",
    ]
    assert actual[0].calls == [("f", [("a", "float", "0.25")])]
