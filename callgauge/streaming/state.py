"""Stateful operators for the streaming jobs. Per-key state is bounded and kept in Spark's state store."""

import json
from collections import Counter, namedtuple
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from callgauge.operators.ranking import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from callgauge.plans.memory import ARCHIVE_LIMITS, STORE_KEY, apply_change

_ENTRIES_TYPE = "array<struct<entry: string, text: string, op_id: bigint>>"
_STORE_KEY_SCHEMA = "model string, scenario string, backend string, tier string"

# A snapshot of a store after all changes up to (`time`, `op_id`). `ticket` identifies the repair request it answers.
REPAIRS_SCHEMA = f"{_STORE_KEY_SCHEMA}, time bigint, op_id bigint, ticket bigint, next_slot int, entries {_ENTRIES_TYPE}"
STORE_CONTENTS_SCHEMA = f"{_STORE_KEY_SCHEMA}, entries {_ENTRIES_TYPE}"

_VERDICTS_STATE_SCHEMA = "verdicts string"
_STORE_STATE_SCHEMA = f"""
    ticket bigint, is_waiting boolean, horizon array<bigint>, cleared array<bigint>, next_slot int, entries {_ENTRIES_TYPE},
    recent array<struct<time: bigint, op_id: bigint, op: string, entry: string, key_fits: boolean, text: string>>"""

_Change = namedtuple("_Change", "time op_id op entry key_fits text")
_MIN_POSITION = (-(2**63), -(2**63))


def compute_score_deltas(verdicts: DataFrame, num_buckets: int) -> DataFrame:
    """Convert a stream of verdicts into `correct_count` and `total_count` deltas per model and category.

    For each entry, the state holds the latest verdict of each registered model, ordered by `time` and `write_id`. Older
    and duplicate verdicts are ignored, and a newer one retracts the verdict it replaces. The per-key overhead of calling
    Python far exceeds the cost of processing the verdicts, so entries are hashed into `num_buckets` buckets, each with
    its state serialized as a single JSON string.
    """

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_verdicts = {
            tuple(record[:3]): record[3:]
            for record in (json.loads(state.get[0]) if state.exists else ())
        }
        correct_deltas = Counter()
        total_deltas = Counter()
        for pdf in pdf_iter:
            columns = (
                pdf[name].tolist()
                for name in (
                    "model",
                    "category",
                    "entry_id",
                    "time",
                    "write_id",
                    "valid",
                )
            )
            for model, category, entry_id, *position, is_valid in zip(*columns):
                result_key = model, category, entry_id
                *previous_position, was_valid = latest_verdicts.get(
                    result_key, (*_MIN_POSITION, False)
                )
                if position > previous_position:
                    correct_deltas[model, category] += is_valid - was_valid
                    total_deltas[model, category] += result_key not in latest_verdicts
                    latest_verdicts[result_key] = (*position, is_valid)
        if total_deltas:
            state.update(
                (
                    json.dumps(
                        [
                            (*result_key, *verdict)
                            for result_key, verdict in latest_verdicts.items()
                        ]
                    ),
                )
            )
            delta_rows = [
                (*score_key, correct_deltas[score_key], total_deltas[score_key])
                for score_key in total_deltas
            ]
            yield pd.DataFrame(
                delta_rows,
                columns=["model", "category", "correct_count", "total_count"],
            )

    output_schema = (
        "model string, category string, correct_count bigint, total_count bigint"
    )
    bucketed_verdicts = verdicts.withColumn(
        "bucket", F.pmod(F.xxhash64("entry_id"), F.lit(num_buckets))
    )
    return bucketed_verdicts.groupBy("bucket").applyInPandasWithState(
        update_state,
        output_schema,
        _VERDICTS_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


class _MemoryStoreState:
    """State of one memory store: a snapshot up to `horizon`, plus a reorder buffer of the `recent` changes after it.

    While `is_waiting` is set, the snapshot is missing a change and the repair with the current `ticket` is pending.
    """

    def __init__(self, backend: str, tier: str, saved: tuple | None):
        self.kind = backend, tier
        initial_state = 0, False, _MIN_POSITION, _MIN_POSITION, 0, [], []
        (
            self.ticket,
            self.is_waiting,
            horizon,
            cleared,
            self.next_slot,
            entries,
            recent,
        ) = (
            saved or initial_state
        )
        self.horizon = tuple(horizon)
        self.cleared = tuple(cleared)
        self.entries = {record[0]: tuple(record) for record in entries}
        self.recent = {tuple(change[:2]): _Change(*change) for change in recent}

    def saved(self) -> tuple:
        entries = list(self.entries.values())
        recent = list(map(tuple, self.recent.values()))
        return (
            self.ticket,
            self.is_waiting,
            [*self.horizon],
            [*self.cleared],
            self.next_slot,
            entries,
            recent,
        )

    def take(self, change: _Change) -> None:
        position = change[:2]
        if position <= self.cleared:
            return
        if position <= self.horizon:
            self.ticket, self.is_waiting = self.ticket + 1, True
        elif change.op == "clear":
            (
                self.horizon,
                self.cleared,
                self.entries,
                self.next_slot,
                self.is_waiting,
            ) = (position, position, {}, 0, False)
        else:
            self.recent[position] = change

    def repair(self, ticket: int, next_slot: int, entries: list[dict]) -> None:
        if self.is_waiting and ticket == self.ticket:
            self.entries = {
                record["entry"]: (record["entry"], record["text"], int(record["op_id"]))
                for record in entries
            }
            self.next_slot, self.is_waiting = int(next_slot), False

    def settle(self, buffer_size: int, by_repair: bool = False) -> None:
        """Advance the horizon until at most `buffer_size` changes remain, compacting the rest now or via a repair."""
        changes = [
            change
            for position, change in sorted(self.recent.items())
            if position > self.horizon
        ]
        evicted = changes[: max(len(changes) - buffer_size, 0)]
        self.recent = {change[:2]: change for change in changes[len(evicted) :]}
        if evicted:
            self.horizon = evicted[-1][:2]
            if by_repair or self.is_waiting:
                self.ticket, self.is_waiting = self.ticket + 1, True
            else:
                self.entries, self.next_slot = self.after(evicted)

    def after(self, changes: list[_Change]) -> tuple[dict, int]:
        """Apply `changes` to a copy of the snapshot, and return the resulting entries and the next free slot."""
        entries = dict(self.entries)
        next_slot = self.next_slot
        for change in changes:
            _, next_slot = apply_change(*self.kind, change, entries, next_slot)
        return entries, next_slot


def apply_store_changes(
    changes: DataFrame, repairs: DataFrame, reorder_steps: int
) -> DataFrame:
    """Apply a stream of changes (see `memory.to_replay_steps`) and emit the `entries` of every affected store.

    Each store's state is a snapshot plus a buffer of its last `reorder_steps` changes, within which late changes are
    reordered and duplicates are removed. A store requests a repair, delivered through `repairs`, if a change is older
    than the buffer or a batch exceeds the per-task row limit. Its output row then has a `ticket` and the position up to
    which its history must be replayed.
    """
    max_buffered_changes = reorder_steps + int(
        changes.sparkSession.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        store = _MemoryStoreState(*key[2:], state.getOption)
        previous_ticket = store.ticket
        for pdf in pdf_iter:
            is_repair = pdf["op"].isna().to_numpy()
            for repair in zip(
                *(
                    pdf[name].to_numpy()[is_repair]
                    for name in ("ticket", "next_slot", "entries")
                )
            ):
                store.repair(*repair)
            columns = (
                pdf[name].to_numpy(object, na_value=None)[~is_repair]
                for name in _Change._fields
            )
            for change in map(_Change, *columns):
                store.take(change)
            if len(store.recent) > max_buffered_changes:
                store.settle(reorder_steps, by_repair=True)
        store.settle(reorder_steps)
        state.update(store.saved())

        entries, _ = store.after(list(store.recent.values()))
        output_entries = [
            dict(zip(("entry", "text", "op_id"), record)) for record in entries.values()
        ]
        ticket = (
            store.ticket
            if store.is_waiting and store.ticket > previous_ticket
            else None
        )
        columns = [*STORE_KEY, "entries", "time", "op_id", "ticket"]
        yield pd.DataFrame(
            [(*key, output_entries, *store.horizon, ticket)], columns=columns
        )

    # Text over the largest store limit is always rejected, so truncate it just past that limit to keep the state small.
    return (
        changes.select(*STORE_KEY, *_Change._fields)
        .withColumn("text", F.substring("text", 1, ARCHIVE_LIMITS[1] + 1))
        .unionByName(repairs, allowMissingColumns=True)
        .groupBy(*STORE_KEY)
        .applyInPandasWithState(
            update_state,
            f"{STORE_CONTENTS_SCHEMA}, time bigint, op_id bigint, ticket bigint",
            _STORE_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
