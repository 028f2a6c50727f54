"""Streaming jobs match the batch result regardless of arrival order, including after a mid-batch crash."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from callgauge.plans.arena import undo_pairs
from callgauge.sources.folders import list_completed_versions
from callgauge.streaming import live
from tests.odd_rows import make_battle, make_eval_case, model, make_memory_op, write
from tests.plain import ratings, scoring
from tests.plain.memory import ReferenceMemoryStores
from tests.support import assert_rows_equal, timestamp_at, group_by_key


@pytest.fixture
def replay(spark, data, make_data, out, monkeypatch):
    """Run a streaming job on three files: two in event-time order, then one with very late and duplicate rows.

    The job crashes just before its second write to `output_table` and is then restarted.
    """

    def run_with_restart(job, source_table, output_table, *static_tables):
        rows, rng = data[source_table], random.Random(7)
        late_indices = set(rng.sample(range(len(rows)), len(rows) // 20))
        on_time_rows = sorted(
            (row for n, row in enumerate(rows) if n not in late_indices),
            key=lambda row: row.get("ts") or row["written_at"],
        )
        middle = len(on_time_rows) // 2
        overlap = len(on_time_rows) // 200
        stream_data = make_data(**{name: data[name] for name in static_tables})
        stream_data.add_file(
            source_table,
            on_time_rows[: middle - overlap] + on_time_rows[middle : middle + overlap],
        )
        stream_data.add_file(source_table, on_time_rows[middle - overlap :])

        def fail_on_second_write(writer, path, write_parquet=DataFrameWriter.parquet):
            if path.endswith(output_table) and "/v0000000001-" in path:
                raise InterruptedError
            write_parquet(writer, path)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(DataFrameWriter, "parquet", fail_on_second_write)
            job(spark, stream_data.path, out, files_per_batch=1)
        assert list(list_completed_versions(spark, out, output_table)) == [0]
        stream_data.add_file(
            source_table, [rows[n] for n in late_indices] + rng.sample(rows, 50)
        )
        return job(spark, stream_data.path, out, files_per_batch=1)

    return run_with_restart


def test_category_accuracy(data, replay):
    groups = group_by_key(
        scoring.matched(data), lambda reply: (reply.key[0], reply.category)
    )
    result_df = replay(
        live.stream_category_accuracy,
        "model_results",
        "scores",
        "eval_cases",
        "model_registry",
    )
    assert_rows_equal(
        result_df, [(*key, *scoring.score(group)) for key, group in groups.items()]
    )


def test_shared_state_keys_stay_stable_as_test_set_grows(spark, make_data, out):
    data = make_data(
        eval_cases=[make_eval_case("irrelevance", n) for n in range(70)],
        model_registry=[model("m")],
    )
    data.add_file(
        "model_results",
        [write("m", f"irrelevance_{n}", "No tool fits.", 5) for n in range(70)],
    )
    assert_rows_equal(
        live.stream_category_accuracy(spark, data.path, out),
        [("m", "irrelevance", 70, 70, 1.0)],
    )

    # Seven reruns are newer than the existing results, and seven are older.
    data.add_file(
        "eval_cases", [make_eval_case("irrelevance", n) for n in range(70, 200)]
    )
    data.add_file(
        "model_results",
        [write("m", f"irrelevance_{n}", "f()", 9 if n < 7 else 1) for n in range(14)],
    )
    assert_rows_equal(
        live.stream_category_accuracy(spark, data.path, out),
        [("m", "irrelevance", 63, 70, 0.9)],
    )
    assert spark.read.format("statestore").load(f"{out}/scoring").count() == 3


def test_elo(data, replay):
    expected = [
        (
            category,
            agent,
            rating,
            Counter(player for game in games for player in game[:2])[agent],
        )
        for category, games in ratings.group_games_by_category(data["battles"]).items()
        for agent, rating in ratings.compute_elo(games).items()
    ]
    assert_rows_equal(
        replay(live.stream_elo, "battles", "ratings"), expected, tolerance=1e-12
    )


@pytest.mark.parametrize("reorder_steps", [3, 5000])
def test_memory_state(data, replay, out, reorder_steps):
    result_df = replay(
        partial(live.stream_memory_state, reorder_steps=reorder_steps),
        "memory_ops",
        "stores",
    )
    assert_rows_equal(result_df, ReferenceMemoryStores(data["memory_ops"]).contents)
    assert Path(out, "repairs").exists() == (reorder_steps == 3)


def test_memory_state_stays_bounded_for_hot_key(spark, make_data, out, limit_task_rows):
    limit_task_rows(150)
    rng = random.Random(3)
    ops = [
        make_memory_op(
            rng.choice(["add", "replace", "remove"]),
            minutes=minute,
            mem_key=f"k_{minute % 9}",
            text="kept",
        )
        for minute in rng.sample(range(250), 250)
    ]
    data = make_data(memory_ops=ops)
    assert_rows_equal(
        live.stream_memory_state(spark, data.path, out, reorder_steps=10),
        ReferenceMemoryStores(data["memory_ops"]).contents,
    )
    (state,) = (
        spark.read.load(f"{out}/progress", "statestore")
        .select("value.groupState.*")
        .collect()
    )
    assert (len(state.recent), state.ticket, state.is_waiting) == (10, 1, False)


def test_success_rate(data, replay):
    assert_rows_equal(
        replay(live.stream_success_rate, "agent_runs", "windows"),
        data.stated("stream_success_rate"),
    )


def make_synthetic_batch(day):
    """Return one row per source table for the given day, with a key and hour unique to that day."""
    model_name = f"model {day}"
    minutes = day * 24 * 60
    return {
        "model_results": write(model_name, "irrelevance_1", "No tool fits.", minutes),
        "battles": make_battle("a", "b", minutes=minutes),
        "memory_ops": make_memory_op(
            "add", minutes=minutes, model=model_name, mem_key="key", text="kept"
        ),
        "agent_runs": {"run_id": day, "ts": timestamp_at(minutes)},
    }


@pytest.mark.parametrize(
    ("job", "log", "archive"),
    [
        (live.stream_category_accuracy, "model_results", "verdicts"),
        (live.stream_elo, "battles", "games"),
        (live.stream_memory_state, "memory_ops", "operations"),
        (live.stream_success_rate, "agent_runs", "runs"),
    ],
)
def test_micro_batch_skips_unrelated_archive_partitions(
    spark, make_data, out, job, log, archive
):
    # The last row is days late, which triggers an archive read in the streams that use one for late data.
    first_day, *remaining_days = {"battles": (0, 2, 6, 4), "agent_runs": (4, 0)}.get(
        log, (0, 1)
    )
    data = make_data(
        eval_cases=[make_eval_case("irrelevance", 1)],
        model_registry=[model("model 0"), model("model 1")],
    )
    data.add_file(log, [make_synthetic_batch(first_day)[log]])
    job(spark, data.path, out)

    first_batch_files = {
        path: path.read_bytes() for path in Path(out, archive).rglob("part-*")
    }
    for day in remaining_days:
        # Nothing is finalized until a second day's vote arrives, so that batch still reads the first batch's files.
        for path, content in first_batch_files.items():
            path.write_bytes(
                content if (log, day) == ("battles", 2) else b"deliberately unreadable"
            )
        data.add_file(log, [make_synthetic_batch(day)[log]])
        result_df = job(spark, data.path, out)
    assert first_batch_files and result_df.count() == (12 if log == "agent_runs" else 2)
    if log == "battles":
        (games,) = ratings.group_games_by_category(data["battles"]).values()
        assert_rows_equal(
            result_df.select("agent", "rating"), ratings.compute_elo(games).items()
        )


def test_archive_append_limits_files_per_partition(spark, out):
    df = spark.range(2000, numPartitions=20)
    assert_rows_equal(
        live._append_to_archive(spark, df, out, hour=F.col("id") % 10),
        [(n, n % 10) for n in range(2000)],
    )
    assert len(list(Path(out).glob("hour=*/part-*"))) < 20


def test_window_state_stays_bounded_without_dropping_late_runs(spark, make_data, out):
    def make_run(run_id, minutes):
        return {
            "run_id": run_id,
            "ts": timestamp_at(minutes),
            "agent": f"agent {run_id % 3}",
            "is_success": run_id % 2 == 0,
        }

    data = make_data()
    for day in range(4):
        data.add_file(
            "agent_runs",
            [make_run(144 * day + step, 1440 * day + 10 * step) for step in range(144)],
        )
    # One run is days late and one is a duplicate. Two more fall on either side of the watermark, in the same windows.
    data.add_file(
        "agent_runs", [make_run(1001, 7), make_run(5, 50), make_run(1003, 5749 - 360)]
    )
    data.add_file("agent_runs", [make_run(1005, 5751 - 360)])
    assert_rows_equal(
        live.stream_success_rate(spark, data.path, out, files_per_batch=1),
        data.stated("stream_success_rate"),
    )

    for operator_id, state_rows_per_day in ((0, 288 * 4), (1, 144)):
        state_reader = spark.read.format("statestore").option("operatorId", operator_id)
        sizes = [
            state_reader.load(f"{out}/progress", batchId=batch_id).count()
            for batch_id in (2, 3, 5)
        ]
        assert (
            sizes[0] == sizes[1] < 1.5 * state_rows_per_day
            and 0 < sizes[2] < state_rows_per_day / 3
        )


def test_running_stream_publishes_results_as_files_arrive(spark, make_data, out):
    data = make_data(
        eval_cases=[make_eval_case("irrelevance", 1)], model_registry=[model("m")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.stream_category_accuracy, spark, data.path, out, every="1 second"
        )
        try:
            for minutes, reply, correct in ((1, "No tool fits.", 1), (2, "f()", 0)):
                data.add_file(
                    "model_results", [write("m", "irrelevance_1", reply, minutes)]
                )
                deadline = time.monotonic() + 180
                while [
                    row[2:4]
                    for row in live.live_category_accuracy(spark, out).collect()
                ] != [(correct, 1)]:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(1)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_error_feed(data, replay):
    assert_rows_equal(
        replay(live.stream_error_feed, "agent_runs", "feed"),
        data.stated("stream_error_feed"),
    )


def test_undo_pairs_merges_overlapping_out_of_order_batches(
    spark, data, make_data, out
):
    runs = data["agent_runs"]
    undo_pairs(spark, make_data(agent_runs=runs[len(runs) // 3 :]).path, out)
    assert_rows_equal(
        undo_pairs(spark, make_data(agent_runs=runs[: len(runs) // 2]).path, out),
        data.stated("undo_pairs"),
    )
