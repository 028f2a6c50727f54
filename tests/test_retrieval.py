"""Tests for API catalog validation, retrieval, prompt building and call matching."""

import ast
import re
from pathlib import Path

import numpy as np
import pytest
from callgauge.plans import api_scoring, retrieval
from tests.plain.testset import try_parse_json, get_path
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_latest_version_dir,
    deduplicate_rows,
    read_jsonl,
    collect_dicts,
    write_jsonl,
)

REQUIRED_FIELDS = [
    "user_name",
    "api_name",
    "api_call",
    "api_version",
    "api_arguments",
    "functionality",
]


def extract_name_and_args(hub, call):
    name, _, rest = call.partition("(")
    try:
        parsed = ast.parse(source := f"f({rest}", mode="eval").body
    except SyntaxError:
        return name, []
    nodes = {
        "netdepot": [
            k.value for k in parsed.keywords if k.arg in ("repo_or_dir", "model")
        ],
        "layerbay": parsed.args
        + [k.value if k.arg == "model" else k for k in parsed.keywords],
    }.get(hub, parsed.args + [k.value for k in parsed.keywords])
    return name, [ast.get_source_segment(source, node).strip("'") for node in nodes]


def extract_candidate_call(hub, text):
    if text is None or "api_call" not in text:
        return None if hub == "netdepot" else text
    section = re.search(r"(?s)api_call(.*?)(api_call|api_provider|\Z)", text)[1]
    return section[
        section.index(":") + 2 if ":" in section else 0 : section.rfind(")") + 1
    ]


@pytest.fixture(scope="module")
def matches(data):
    apis = [
        (api["api_id"], api["hub"], try_parse_json(api["record"]))
        for api in data["api_docs"]
    ]
    calls = [
        (api_id, hub, *extract_name_and_args(hub, call), get_path(record, "domain"))
        for api_id, hub, record in sorted(apis)
        if (call := get_path(record, "api_call", of=str))
    ]
    questions = {
        question["question_id"]: question for question in data["api_questions"]
    }
    expected = []
    for response in deduplicate_rows(data["api_responses"], "response_id"):
        if question := questions.get(response["question_id"]):
            text = extract_candidate_call(question["hub"], response["text"])
            matching_apis = (
                (
                    api_id,
                    (
                        "correct"
                        if domain is not None and domain == question["domain"]
                        else "wrong_domain"
                    ),
                )
                for api_id, hub, name, args, domain in calls
                if hub == question["hub"] and args and all(arg in text for arg in args)
                if re.search(rf"(?<![A-Za-z0-9_.]){re.escape(name)}\(", text)
            )
            outcome = (
                (None, "unparsed")
                if text is None
                else next(matching_apis, (None, "hallucinated"))
            )
            expected.append(
                (
                    response["response_id"],
                    response["model"],
                    response["question_id"],
                    *outcome,
                    question["hub"],
                )
            )
    return expected


def test_ingest_validates_records_and_quarantines_invalid_ones(spark, data, out):
    expected = []
    for api in data["api_docs"]:
        record = get_path(try_parse_json(api["record"]), of=dict)
        missing = [name for name in REQUIRED_FIELDS if get_path(record, name) is None]
        too_long = [
            name
            for name in ("api_name", "functionality")
            if len((get_path(record, name, of=str) or "").split()) > 20
        ]
        fields = (
            get_path(record, name, of=str)
            for name in ("api_name", "api_call", "domain")
        )
        expected.append(
            (
                api["api_id"],
                api["hub"],
                record is not None,
                missing,
                too_long,
                not missing + too_long,
                *fields,
            )
        )
    assert_rows_equal(retrieval.ingest_api_store(spark, data.path, out), expected)
    assert {
        row["api_id"]
        for row in read_jsonl(get_latest_version_dir(out) / "quarantine.jsonl")
    } == {row[0] for row in expected if not row[5]}
    assert spark.read.parquet(
        f"{get_latest_version_dir(out)}/api_docs.parquet"
    ).count() == sum(row[5] for row in expected)


@pytest.mark.parametrize("job", ["bm25_top_apis", "cosine_top_apis"])
def test_top_k_retrieves_all_duplicate_docs(spark, make_data, job):
    duplicates = [
        {"api_id": n, "hub": "h", "record": "rare words", "embedding": [1.0, 0.0]}
        for n in range(100)
    ]
    other_docs = [
        {"api_id": n, "hub": "h", "record": f"other words {n}", "embedding": [1.0, n]}
        for n in range(100, 300)
    ]
    question = {
        "question_id": 1,
        "hub": "h",
        "text": "rare words",
        "embedding": [2.0, 0.0],
    }
    data = make_data(api_docs=duplicates + other_docs, api_questions=[question])
    api_ids = [
        row.api_id
        for row in getattr(retrieval, job)(spark, data.path, count=101)
        .orderBy("rank")
        .collect()
    ]
    assert api_ids[:100] == list(range(99, -1, -1)) and api_ids[100] >= 100


def test_bm25_searches_shards_only_for_questions_unresolved_by_rare_tokens(
    spark, make_data, monkeypatch
):
    texts = [
        "the name7",
        "group3 name8 the",
        "name1 name2",
        "the group4",
        "the " * 40 + "name9",
    ]
    data = make_data(
        api_docs=[
            {
                "api_id": n,
                "hub": "h",
                "record": f"name{n} group{n % 5}" + " the" * (n % 9),
            }
            for n in range(400)
        ],
        api_questions=[
            {"question_id": n, "hub": "h", "text": text} for n, text in enumerate(texts)
        ],
    )
    query_dfs = []
    original_search = retrieval.search_in_tiles
    monkeypatch.setattr(
        retrieval,
        "search_in_tiles",
        lambda *args: query_dfs.append(args[0].rows) or original_search(*args),
    )
    expected = [row for row in data.stated("bm25_top_apis") if row["rank"] == 1]
    assert_rows_equal(retrieval.bm25_top_apis(spark, data.path, count=1), expected)
    # For question 1, the rare token scores 4.3 on a long record, but the two common tokens could score 4.7 on another.
    assert {row.question_id for row in query_dfs[0].collect()} == {1, 3, 4}


def test_rare_token_join_minimizes_shuffled_data(spark, make_data, monkeypatch):
    data = make_data(
        api_docs=[
            {"api_id": n, "hub": "h", "record": f"name{n} group{n % 5}" + " the" * n}
            for n in range(100)
        ],
        api_questions=[{"question_id": 1, "hub": "h", "text": "group4"}],
    )
    calls = []
    original_join = retrieval._join_on_rare_tokens
    monkeypatch.setattr(
        retrieval,
        "_join_on_rare_tokens",
        lambda *args: calls.append(args) or original_join(*args),
    )
    assert_rows_equal(
        retrieval.bm25_top_apis(spark, data.path), data.stated("bm25_top_apis")
    )
    query_tokens_df, postings_df, top_k = calls[0]
    candidates_df = original_join(query_tokens_df, postings_df, top_k)
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(question_id#\d+L, api_id#", plan)) == 1
    assert {row.token for row in postings_df.collect()} == {"group4"}
    assert candidates_df.count() == top_k


def test_bm25_handles_nulls_empty_strings_and_duplicate_ids(spark, make_data):
    apis = [(n, "h", f"name{n} word") for n in (0, 1, 1, *range(2, 12))] + [
        (20, None, "name2"),
        (21, "h", None),
    ]
    questions = [
        (1, "h", "name1"),
        *[(2, "h", "name2")] * 2,
        (3, "h", "name3"),
        (4, "h", None),
        (5, None, "name2"),
    ]
    data = make_data(
        api_docs=[
            dict(zip(("api_id", "hub", "record"), row))
            for row in [*apis, (22, "h", "")]
        ],
        api_questions=[
            dict(zip(("question_id", "hub", "text"), row))
            for row in [*questions, (6, "h", "")]
        ],
    )
    actual = sorted(retrieval.bm25_top_apis(spark, data.path).collect())
    assert [row[:3] for row in actual] == [
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 2),
        (3, 1, 3),
        (6, 1, 22),
    ]
    assert actual[2].score == pytest.approx(2 * actual[3].score)


def shard_visits(spark, make_data, monkeypatch):
    """Run BM25 on a 12-topic, 24-shard catalog, verify the result, and return the shard probe count per question."""
    texts = [f"the topic{n} kind{n % 3}" for n in range(12)] + ["the", "unheard of"]
    catalog = (
        f"topic{n % 12} kind{n % 7} name{n}" + " the" * (n % 5) for n in range(1200)
    )
    data = make_data(
        api_docs=[
            {"api_id": n, "hub": "h", "record": record}
            for n, record in enumerate(catalog)
        ],
        api_questions=[
            {"question_id": n, "hub": "h", "text": text} for n, text in enumerate(texts)
        ],
    )
    probes = []
    original_search = retrieval._search_shards
    monkeypatch.setattr(retrieval, "_TILE_POSTINGS", 190)
    monkeypatch.setattr(
        retrieval,
        "_search_shards",
        lambda *args: probes.extend(collect_dicts(args[0])) or original_search(*args),
    )
    assert_rows_equal(
        retrieval.bm25_top_apis(spark, data.path), data.stated("bm25_top_apis")
    )
    return {
        question_id: len(rows)
        for question_id, rows in group_by_key(
            probes, lambda probe: probe["question_id"]
        ).items()
    }


def test_bm25_joins_on_top_tokens_when_cheaper_than_probing_shards(
    spark, make_data, monkeypatch
):
    # The join is cheaper for the 272 postings of a topic and a kind, but not for the 960 postings of "the".
    monkeypatch.setattr(retrieval, "_POSTINGS_PER_VISIT", 12)
    assert shard_visits(spark, make_data, monkeypatch) == {12: 24}


def test_bm25_prunes_shards_by_score_bound(spark, make_data, monkeypatch):
    monkeypatch.setattr(retrieval, "_POSTINGS_PER_VISIT", 0)
    probe_counts = shard_visits(spark, make_data, monkeypatch)
    assert (
        probe_counts.pop(12) == 24
        and len(probe_counts) == 12
        and max(probe_counts.values()) <= 3
    )


def test_shard_has_one_row_per_queried_token(spark, make_data, monkeypatch):
    data = make_data(
        api_docs=[
            {
                "api_id": n,
                "hub": "h",
                "record": f"name{n} group{n % 5}" + " the" * (n % 9),
            }
            for n in range(400)
        ],
        api_questions=[{"question_id": 1, "hub": "h", "text": "the group4"}],
    )
    shard_dfs = []
    original_search = retrieval.search_in_tiles
    monkeypatch.setattr(
        retrieval,
        "search_in_tiles",
        lambda *args: shard_dfs.append(args[1].rows) or original_search(*args),
    )
    assert_rows_equal(
        retrieval.bm25_top_apis(spark, data.path), data.stated("bm25_top_apis")
    )
    assert sorted(row.token for row in shard_dfs[0].collect()) == ["group4", "the"]


def test_bm25_fails_fast_on_malformed_question(spark, data, tmp_path):
    write_jsonl(tmp_path / "api_docs.json", data["api_docs"][:5])
    # Simulate a line truncated mid-write.
    (tmp_path / "api_questions.json").write_text('{"question_id": 1, "hub": "mod\n')
    with pytest.raises(Exception, match="FAILFAST|FAILED_READ_FILE"):
        retrieval.bm25_top_apis(spark, str(tmp_path), input_format="json").collect()


def test_approximate_search_has_high_recall(spark, data):
    exact = group_by_key(data.stated("cosine_top_apis"), lambda row: row["question_id"])
    actual = collect_dicts(retrieval.approx_top_apis(spark, data.path))
    question_embeddings, api_embeddings = (
        {row[key]: row["embedding"] for row in data[table]}
        for table, key in (("api_questions", "question_id"), ("api_docs", "api_id"))
    )
    for question_id, rows in group_by_key(
        sorted(actual, key=lambda row: (-round(row["score"], 9), -row["api_id"])),
        lambda row: row["question_id"],
    ).items():
        assert [row["rank"] for row in rows] == list(range(1, 6))[
            : len({row["api_id"] for row in rows})
        ]
        for row in rows:
            query_vec = question_embeddings[question_id]
            api_vec = api_embeddings[row["api_id"]]
            assert row["score"] == pytest.approx(
                np.dot(query_vec, api_vec)
                / np.linalg.norm(query_vec)
                / np.linalg.norm(api_vec)
            )
    hits = sum(
        row["score"]
        >= min(neighbor["score"] for neighbor in exact[row["question_id"]]) - 1e-9
        for row in actual
    )
    assert hits >= 0.9 * sum(map(len, exact.values()))


def test_retriever_hit_rate(spark, data):
    api_ids = {api["api_id"] for api in data["api_docs"]}
    expected = []
    for retriever in ("bm25", "cosine"):
        rank_lookup = {
            (row["question_id"], row["api_id"]): row["rank"]
            for row in data.stated(f"{retriever}_top_apis")
        }
        for hub, questions in group_by_key(
            (q for q in data["api_questions"] if q["api_id"] in api_ids),
            lambda q: q["hub"],
        ).items():
            ranks = [
                rank_lookup.get((question["question_id"], question["api_id"]))
                for question in questions
            ]
            hits = ranks.count(1), len(ranks) - ranks.count(None)
            expected.append(
                (
                    hub,
                    retriever,
                    len(ranks),
                    *hits,
                    hits[0] / len(ranks),
                    hits[1] / len(ranks),
                )
            )
    assert_rows_equal(retrieval.retriever_hit_rate(spark, data.path), expected)


def test_build_retrieval_prompts(spark, data, out):
    top_api_ids = {
        row["question_id"]: row["api_id"]
        for row in data.stated("bm25_top_apis")
        if row["rank"] == 1
    }
    texts = {
        question["question_id"]: question["text"]
        for question in data["api_questions"]
        if question["text"] is not None
    }
    doc_blocks = {
        api["api_id"]: f"\nAPI 0: {api['record']}" for api in data["api_docs"]
    }
    domains = {
        (api["hub"], get_path(try_parse_json(api["record"]), "domain", of=str))
        for api in data["api_docs"]
    }
    actual = collect_dicts(retrieval.build_retrieval_prompts(spark, data.path, out))
    assert_rows_equal(
        [(row["question_id"], row["api_id"]) for row in actual],
        [(question_id, top_api_ids.get(question_id)) for question_id in texts],
    )
    for row in actual:
        assert row["domains"] == sorted(
            domain
            for hub, domain in domains
            if hub == row["hub"] and domain is not None
        )
        assert row["docs_block"] == "\nHere are some reference docs:" + doc_blocks.get(
            row["api_id"], ""
        )
        assert row["prompt"].startswith(texts[row["question_id"]] + "\n") and row[
            "prompt"
        ].endswith(row["docs_block"])
        assert all(
            name in row["prompt"]
            for name in (row["hub"], *row["domains"], "<<<api_call>>>", "<<<code>>>")
        )
    assert_rows_equal(read_jsonl(get_latest_version_dir(out) / "prompts.jsonl"), actual)


def test_build_retrieval_prompts_with_custom_retriever_and_count(spark, data):
    cosine_prompts = collect_dicts(
        retrieval.build_retrieval_prompts(spark, data.path, retriever="cosine", count=2)
    )
    assert max(row["docs_block"].count("\nAPI ") for row in cosine_prompts) == 2
    assert {
        row["docs_block"]
        for row in collect_dicts(
            retrieval.build_retrieval_prompts(spark, data.path, count=0)
        )
    } == {""}
    with pytest.raises(ValueError, match="unknown retriever"):
        retrieval.build_retrieval_prompts(spark, data.path, retriever="guess")


@pytest.mark.parametrize(
    "task_rows", [100_000, 2], ids=["broadcast", "salted and shuffled"]
)
def test_match_api_calls(spark, data, matches, limit_task_rows, monkeypatch, task_rows):
    limit_task_rows(task_rows)
    monkeypatch.setattr(api_scoring, "_RESPONSES_PER_LANE", task_rows)
    assert_rows_equal(
        api_scoring.match_api_calls(spark, data.path), [row[:-1] for row in matches]
    )


def test_benchmark_from_jsonl_reports_unscorable_responses(
    spark, data, matches, tmp_path, out
):
    for table in ("api_docs", "api_questions", "api_responses"):
        write_jsonl(tmp_path / f"{table}.json", data[table])
    # Simulate a line truncated mid-write.
    with Path(tmp_path / "api_responses.json").open("a") as responses_file:
        responses_file.write('{"response_id": 1, "mod\n')
    expected = []
    for key, rows in group_by_key(matches, lambda row: (row[1], row[-1])).items():
        counts = [
            sum(row[4] == outcome for row in rows)
            for outcome in ("correct", "hallucinated")
        ]
        expected.append(
            (*key, len(rows), *counts, counts[0] / len(rows), counts[1] / len(rows))
        )
    assert_rows_equal(
        api_scoring.score_api_benchmark(spark, str(tmp_path), out, input_format="json"),
        expected,
    )
    assert {
        row["problem"]
        for row in read_jsonl(get_latest_version_dir(out) / "problems.jsonl")
    } == {"unparsed", "unknown_question", "broken_line"}
