"""Fixtures for the corpus tables and the edge-case documents that every corpus job must handle."""

import os
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from callgauge.llm.words import WHITESPACE, Words


@pytest.fixture(scope="session")
def corpus_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int, str | None]]:
    """Return the id and text of every document in the corpus."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def stated():
    """Return a function that runs a job's reference SQL on Arrow tables in DuckDB and fetches the result rows."""

    def run_reference_sql(job_name, **tables):
        with duckdb.connect() as connection:
            for name, table in tables.items():
                connection.register(name, table)
            return connection.sql(
                files("callgauge.llm").joinpath(f"{job_name}.sql").read_text()
            ).fetchall()

    return run_reference_sql


@pytest.fixture(scope="session")
def odd_docs() -> list[tuple[int | None, str | None]]:
    """Return synthetic edge-case documents: null, blank, very long, duplicated, null ids and unusual characters."""
    sentence = " ".join(f"word{i}" for i in range(30))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "x" * 200_000),
        (-5, " ".join(f"w{i * i % 30011}" for i in range(40_000))),
        (-6, sentence),
        (-6, sentence),
        (-7, sentence.upper()),
        (-8, "one text"),
        (-8, "another text under the same id"),
        (None, sentence),
        (None, None),
        (-9, "nul\x00byte É İ ß 𝒳 😀 a b c d e\x1cf g\x85h 漢字"),
        (-10, "la " * 500),
    ]


@pytest.fixture(scope="session")
def colliding_words() -> list[str]:
    """Return two words crafted to collide under the unsalted hash."""
    words = ["w29698", "+.9,z}>,"]
    assert len(set(Words([word.encode() for word in words], WHITESPACE).hashes)) == 1
    return words
