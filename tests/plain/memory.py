"""Dict-based reference implementation of the memory stores that applies operations sequentially."""

import math
import re
from collections import Counter, defaultdict

from tests.support import deduplicate_rows


def _tokenize(text):
    return re.findall(r"[^ \t\n\r\f\v_]+", (text or "").lower())


def _bm25_key_scores(search, held):
    tokenized_keys = [_tokenize(key) for key in held]
    for position, (mem_key, tokens) in enumerate(zip(held, tokenized_keys)):
        length_norm = 1.5 * (
            0.25
            + 0.75 * len(tokens) * len(tokenized_keys) / sum(map(len, tokenized_keys))
        )
        term_stats = [
            (sum(term in key for key in tokenized_keys), tokens.count(term))
            for term in _tokenize(search["text"])
        ]
        yield (
            position,
            (
                mem_key,
                sum(
                    (
                        math.log((len(tokenized_keys) + 1) / df)
                        * (1 + 2.5 * tf / (tf + length_norm))
                        for df, tf in term_stats
                        if df
                    ),
                    0.0,
                ),
            ),
        )


def _vector_scores(search, held):
    for slot, entry in held.items():
        query_vec, entry_vec = search["embedding"] or [], entry["embedding"] or []
        if (
            query_vec
            and len(query_vec) == len(entry_vec)
            and all(x is not None and math.isfinite(x) for x in query_vec + entry_vec)
        ):
            yield slot, (
                slot,
                entry["text"] or "",
                sum(x * y for x, y in zip(query_vec, entry_vec)),
            )


class ReferenceMemoryStores:
    """Replays operations, recording `outcomes` and search `hits` per backend and the final store `contents`."""

    def __init__(self, ops):
        self.held = defaultdict(dict)
        self.slots = Counter()
        self.outcomes = defaultdict(list)
        self.hits = defaultdict(list)
        for op in sorted(
            deduplicate_rows(ops, "op_id"), key=lambda op: (op["ts"], op["op_id"])
        ):
            store_key = (op["model"], op["scenario"], op["backend"], op["tier"])
            if op["backend"] in ("kv", "vector") and op["op"] in (
                "add",
                "replace",
                "remove",
                "clear",
            ):
                self.outcomes[op["backend"]].append(
                    (
                        op["op_id"],
                        *self._change(store_key, op),
                        len(self.held[store_key]),
                    )
                )
            elif op["op"] == "search":
                scored = (
                    _bm25_key_scores if op["backend"] == "kv" else _vector_scores
                )(op, self.held[store_key])
                top_hits = sorted(
                    scored, key=lambda hit: (-round(hit[1][-1], 9), hit[0])
                )[:5]
                self.hits[op["backend"]] += [
                    (op["op_id"], rank, *hit)
                    for rank, (_, hit) in enumerate(top_hits, 1)
                ]
        self.contents = [
            (*store_key, str(entry_key), op["text"] or "", op["op_id"])
            for store_key, entries in self.held.items()
            for entry_key, op in entries.items()
        ]

    def _change(self, store_key, op):
        entries = self.held[store_key]
        is_core = op["tier"] == "core"
        is_kv = op["backend"] == "kv"
        entry_key = op["mem_key"] or "" if is_kv else op["slot"]
        capacity_error = len(entries) == (7 if is_core else 50) and "full"
        length_error = len(op["text"] or "") > (300 if is_core else 2000) and "too_long"
        if op["op"] == "clear":
            self.held[store_key], self.slots[store_key] = {}, 0
            return "ok", None
        if op["op"] == "remove":
            return "ok" if entries.pop(entry_key, None) else "not_found", None
        if op["op"] == "replace":
            error = (entry_key not in entries and "not_found") or length_error
        elif is_kv:
            key_error = not re.fullmatch("[a-z]+(_[a-z0-9]+)*", entry_key) and "bad_key"
            error = (
                capacity_error
                or length_error
                or key_error
                or (entry_key in entries and "duplicate_key")
            )
        else:
            error = length_error or capacity_error
            entry_key = self.slots[store_key]
            self.slots[store_key] += not error
        if not error:
            entries[entry_key] = op
        return error or "ok", (
            entry_key if op["op"] == "add" and not is_kv and not error else None
        )
