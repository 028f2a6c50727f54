"""JSON array and CSV readers return the same records regardless of input splits. All files are synthetic."""

import csv
import json
import random

import pytest

from callgauge.sources import records
from callgauge.sources.records import read_csv, read_json_array


@pytest.fixture
def split_at(spark):
    """Set Spark's maximum input split size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_edge_case_texts(count):
    rng = random.Random(count)
    fragments = [*'"\\{}[],:\n é😀', '"},{"', '\\"', "\\\\", "},\n{"]
    return [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 9, 400])))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("split_bytes", "chunk_bytes", "task_rows"),
    [(1 << 27, 1 << 20, 10**5), (4001, 23, 500)],
)
def test_read_json_array_preserves_item_positions(
    spark, tmp_path, split_at, limit_task_rows, split_bytes, chunk_bytes, task_rows
):
    texts = make_edge_case_texts(60)
    items = [
        {"n": n, "text": text, text: [{"deep": [n, {}]}, text]}
        for n, text in enumerate(texts)
    ]
    items += [1, None, texts[0], [], [1, [2, 3]], {}]
    compact = json.dumps(items, separators=(",", ":"), ensure_ascii=False).encode()
    files = {
        "compact.json": compact,
        "indented.json": ("\ufeff \n" + json.dumps(items, indent=2) + "\r\n").encode(),
        "empty.json": b" [ ] ",
        "notes.txt": b"not asked for",
    }
    # One part file ends right after the split delimiter, and two end inside a multi-byte character.
    char_offset = compact.index("😀".encode(), 5000)
    bounds = [
        0,
        compact.index(b"}") + 1,
        char_offset + 1,
        char_offset + 2,
        len(compact),
    ]
    files |= {
        f"parts.json/part-{n:05}": compact[start:end]
        for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
    }
    (tmp_path / "parts.json").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    split_at(split_bytes)
    limit_task_rows(task_rows)
    actual = (
        read_json_array(spark, str(tmp_path), ".json", chunk_bytes)
        .orderBy("file", "position")
        .collect()
    )
    assert [
        (row.file.rpartition("/")[2], row.position, json.loads(row.value))
        for row in actual
    ] == [
        (f"{name}.json", *item)
        for name in ("compact", "indented", "parts")
        for item in enumerate(items)
    ]


def test_single_line_json_is_split_across_tasks(spark, tmp_path, split_at):
    (tmp_path / "votes.json").write_text(json.dumps([{"n": n} for n in range(5000)]))
    split_at(8000)
    records.ensure_checkpoint_dir(spark)
    chunks = records._chunks(
        spark, str(tmp_path), records._JSON_ARRAY_SYNTAX, 1 << 20
    ).collect()
    assert (
        len({chunk.place.split for chunk in chunks}) == 8
        and max(len(chunk.text) for chunk in chunks) < 8100
    )


def test_json_array_without_objects_is_splittable(
    spark, tmp_path, split_at, monkeypatch
):
    items = [[n, f'a,,"b",{n}', []] for n in range(2000)]
    chunk_dfs = []
    original_chunks = records._chunks
    (tmp_path / "rows.json").write_text(json.dumps(items))
    split_at(16_000)
    monkeypatch.setattr(
        records,
        "_chunks",
        lambda *args: chunk_dfs.append(original_chunks(*args)) or chunk_dfs[0],
    )
    actual = read_json_array(spark, str(tmp_path)).collect()
    assert sorted((row.position, json.loads(row.value)) for row in actual) == list(
        enumerate(items)
    )
    assert chunk_dfs[0].select("place.split").distinct().count() == 4


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ('[{"a": 1}, {"a": 2}, {"a": "cut', "item 2"),
        ('[{"a": 1}, {"a": 2} {"a": 3}]', "item 1"),
        ('[{"a": 1},]', "item 1"),
        ('[{"a": 1}]}', "item 0"),
        ('{"a": [1]}', "item 0"),
        ("", "empty"),
    ],
)
def test_read_json_array_rejects_malformed_file(spark, tmp_path, content, message):
    (tmp_path / "broken.json").write_text(content)
    with pytest.raises(
        ValueError, match=f"broken.json is no well-formed JSON array.*{message}"
    ):
        read_json_array(spark, f"{tmp_path}/broken.json")


@pytest.mark.parametrize(
    ("split_bytes", "chunk_bytes"), [(1 << 27, 1 << 20), (1500, 17)]
)
def test_read_csv_preserves_row_positions(
    spark, tmp_path, split_at, split_bytes, chunk_bytes
):
    rows = [
        (n, text, None if n % 5 else "plain")
        for n, text in enumerate([*make_edge_case_texts(50), "one\r\ntwo", " x "])
    ]
    for name, line_ending, encoding in (
        ("unix", "\n", "utf-8"),
        ("windows", "\r\n", "utf-8-sig"),
    ):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("n", "text", "note"), *rows]
            )
    split_at(split_bytes)
    result_df = read_csv(
        spark, str(tmp_path), "n int, text string, note string", chunk_bytes
    ).orderBy("file", "position")
    assert (
        result_df.drop("file").collect()
        == [(position, *row) for position, row in enumerate(rows)] * 2
    )


def test_read_csv_distinguishes_empty_strings_from_nulls(spark, tmp_path):
    (tmp_path / "gaps.csv").write_text('"n","text"\n"",""\n\n1,')
    result_df = read_csv(spark, str(tmp_path), "n int, text string").drop("file")
    assert sorted(result_df.collect()) == [(0, None, ""), (2, 1, None)]


def test_read_csv_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("n,m\n1,2\nthree,4")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), "m int, n int")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), "n int, m int").collect()
