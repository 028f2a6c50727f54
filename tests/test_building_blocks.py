"""Tests for the utilities shared across jobs."""

import json
import random
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callgauge import cli
from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    equality_key,
    kind_of,
    parse_json_strict,
)
from callgauge.operators.ranking import exact_quantiles, with_ranks, with_running_total
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
)
from tests.support import assert_rows_equal, group_by_key, read_jsonl, create_small_df


@pytest.mark.parametrize("task_rows", [100_000, 10], ids=["windows", "ranges"])
def test_ranks_running_totals_and_quantiles(spark, limit_task_rows, task_rows):
    limit_task_rows(task_rows)
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", f"lone-{n}"]),
            n,
            rng.choice([0, rng.randrange(50)]),
        )
        for n in range(400)
    ]
    df = create_small_df(spark, rows, "key string, id int, size int")
    groups = group_by_key(rows, lambda row: row[0])
    assert_rows_equal(
        with_ranks(df, ["key"], by_size=[F.desc("size"), "id"], by_id=["id"]),
        [
            (*row, sorted(group_rows, key=lambda r: -r[2]).index(row) + 1, n)
            for group_rows in groups.values()
            for n, row in enumerate(group_rows, 1)
        ],
    )
    sizes_by_key = {
        key: [row[2] for row in group_rows] for key, group_rows in groups.items()
    }
    assert_rows_equal(
        with_running_total(df, F.col("size"), ["id"], ["key"]),
        [
            (*row, running_total, sum(sizes_by_key[key]))
            for key, group_rows in groups.items()
            for row, running_total in zip(group_rows, accumulate(sizes_by_key[key]))
        ],
    )
    counts_df = df.groupBy("key", F.col("size").alias("value")).count()
    assert_rows_equal(
        exact_quantiles(
            counts_df,
            ["key"],
            {"minimum": 0.0, "maximum": 1.0, "median": 0.5, "p95": 0.95},
        ),
        [
            (key, *np.quantile(values, [0, 1, 0.5, 0.95]))
            for key, values in sizes_by_key.items()
        ],
    )


def test_list_completed_versions_excludes_partial_writes(spark, out):
    completed_path = new_version_path(spark, out)
    spark.range(3).write.parquet(f"{completed_path}/table")
    failed_path = new_version_path(spark, out)
    spark.range(3).write.parquet(f"{failed_path}/earlier_table")
    with pytest.raises(PySparkException, match="stopped half-way"):
        spark.range(3).filter(F.raise_error("stopped half-way").isNull()).write.parquet(
            f"{failed_path}/table"
        )
    assert list_completed_versions(spark, out, "table") == {1: f"file:{completed_path}"}

    for _ in range(2):
        spark.range(3).write.parquet(f"{new_version_path(spark, out, 2)}/table")
    assert list(list_completed_versions(spark, out, "table")) == [1, 2]


def test_json_is_parsed_strictly_and_compared_like_python_values(spark):
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    # Synthetic inputs: valid JSON first, then deliberately malformed JSON.
    valid_json = [
        "1",
        "1.0",
        "true",
        "1e0",
        '"1"',
        '"true"',
        "0",
        "-0.0",
        "false",
        "null",
        '""',
        "0.00001",
        "1e-5",
        "1e22",
        "10000000000000000000000",
        "9007199254740993",
        "9007199254740992",
        '{"a": [1.50, true], "b": "1.0"}',
        '{"b":"1.0","a":0,"a":[1.5,1]}',
        '{"a": [1.5, 1], "b": "1"}',
        " [ ] ",
        "{}",
        '"\\u00e9\\""',
        '"é\\""',
    ]
    malformed_json = [
        "",
        "1 2",
        "1,2",
        "[1]]",
        '{"a": 1} x',
        '{"a": 1',
        "'a'",
        "NaN",
        "01",
        None,
    ]
    malformed_json.append('{"a":1},{"end of text":1}] junk')
    df = create_small_df(
        spark, [[text] for text in valid_json + malformed_json], "text string"
    )
    df = df.withColumn("value", parse_json_strict("text"))
    actual = {
        text: kind_and_key
        for text, *kind_and_key in df.select(
            "text", kind_of(F.col("value")), equality_key(F.col("value"))
        ).collect()
    }
    assert all(actual[text] == [None, None] for text in malformed_json)
    kind_by_type = {
        int: "integer",
        float: "float",
        bool: "boolean",
        str: "string",
        list: "list",
        dict: "dict",
    }
    for text in valid_json:
        assert actual[text][0] == kind_by_type.get(type(json.loads(text)), "null")
        assert [
            other for other in valid_json if actual[other][1] == actual[text][1]
        ] == [other for other in valid_json if json.loads(other) == json.loads(text)]


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cli_runs_job_with_options(spark, data, tmp_path, capsys):
    cli.main(
        [
            "battle_matrix",
            data.path,
            "--agents",
            "2",
            "--save",
            str(tmp_path / "matrix.jsonl"),
        ]
    )
    assert len(read_jsonl(tmp_path / "matrix.jsonl")) == 3 * 2 * 2
    assert "opponent" in capsys.readouterr().out
    args = cli.build_parser().parse_args(
        ["evaluate_results", "data", "--models", "a", "b", "--strict"]
    )
    assert (args.models, args.categories, args.strict) == (["a", "b"], None, True)
    assert all(
        name in cli.build_parser().format_help()
        for name in ("stratified_split", "stream_elo", "convert_set")
    )
