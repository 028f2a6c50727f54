"""Test token alignment against a reference that runs both tokenizers on full texts."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from callgauge.llm import alignment
from callgauge.llm.matrices import (
    IncidenceMatrix,
    lengths_to_offsets,
    pack_integers,
    unpack_integers,
)
from tests.support import assert_rows_equal, group_by_key, create_small_df

DOCS_SCHEMA = "doc_id long, text string"
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that tokenizes a text into A and B tokens, each as (id, start, end, group)."""
    byte_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{alignment.BYTE_LEVEL_FILE}"
    )
    byte_tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{alignment.PIECE_FILE}"
    )

    def piece_to_bytes(token_id):
        piece = sp_model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text):
        if not text:
            return [], []
        ids = byte_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, sp_model.encode(text)
        token_bytes = [
            bytes(map(CHAR_TO_BYTE.get, byte_tokenizer.id_to_token(a))) for a in ids[0]
        ], [*map(piece_to_bytes, ids[1])]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return [], []
        offsets = [list(accumulate(map(len, side), initial=0)) for side in token_bytes]
        shared_offsets = set(offsets[0]) & set(offsets[1])
        return [
            list(
                zip(
                    token_ids,
                    bounds,
                    bounds[1:],
                    accumulate(
                        (end in shared_offsets for end in bounds[1:]), initial=0
                    ),
                )
            )
            for token_ids, bounds in zip(ids, offsets)
        ]

    return tokenize


@pytest.fixture(scope="module")
def awkward(odd_docs):
    """Return the edge-case documents plus random mixes of whitespace, punctuation, special tokens and rare characters."""
    fragments = [
        *"   \n\t\r\xa0 　\x85\x1c'.,;aeé1漢😀Å",
        "'s",
        " the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rng = np.random.default_rng(5)
    random_texts = [
        "".join(rng.choice(fragments, rng.integers(1, 12))) for _ in range(1500)
    ]
    return odd_docs + list(
        enumerate([" ", "  ", "a ", " a", "one ▁ two", "▁", *random_texts])
    )


def get_aligned_token_ids(a_tokens, b_tokens):
    sides = [
        group_by_key(tokens, lambda token: token[3]) for tokens in (a_tokens, b_tokens)
    ]
    return [
        [[token[0] for token in side[group]] for side in sides] for group in sides[0]
    ]


def reference_alignment_report(docs, tokenize):
    tokens = [tokenize(text) for _, text in docs]
    groups = [get_aligned_token_ids(*doc_tokens) for doc_tokens in tokens]
    links = [Counter() for _ in groups]
    for doc_links, doc_groups in zip(links, groups):
        for a_ids, b_ids in doc_groups:
            for a, b in product(set(a_ids), set(b_ids)):
                doc_links[a, b] += a_ids.count(a) * b_ids.count(b)
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    report = []
    for (doc_id, _), (a_tokens, b_tokens), doc_groups, doc_links in zip(
        docs, tokens, groups, links
    ):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        n_best_links = sum(
            n_links
            for pair, n_links in doc_links.items()
            if counts[pair] == max_counts[pair[0]]
        )
        total = sum(n_links * counts[pair] for pair, n_links in doc_links.items())
        digest = serialized and sha256(serialized.encode()).hexdigest()
        report.append(
            (
                doc_id,
                len(a_tokens),
                len(b_tokens),
                len(doc_groups),
                doc_links.total(),
                n_best_links,
                total,
                digest,
            )
        )
    return [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ], report


def test_corpus_report_matches_reference(spark, corpus_dir, corpus, tokens_of):
    assert_rows_equal(
        alignment.tokenizer_agreement(spark, corpus_dir),
        reference_alignment_report(corpus, tokens_of)[1],
    )


def test_counts_edge_case_rows_in_small_blocks(spark, awkward, tokens_of):
    docs_df = create_small_df(spark, awkward, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["block", "pairs", "n_a"], F.lit("clash"))
    )
    for actual, expected in zip(
        alignment.count_links(docs_df, block_bytes=30_000),
        reference_alignment_report(awkward, tokens_of),
    ):
        assert_rows_equal(actual, expected)


def test_counts_billions_of_links_without_materializing_them(spark, tokens_of):
    docs = [(1, "bc" * 60_000), (2, "bcbcbcbc and more")]
    _, expected = reference_alignment_report(docs, tokens_of)
    assert max(row[4] for row in expected) > 2**31
    assert_rows_equal(
        alignment.count_links(create_small_df(spark, docs, DOCS_SCHEMA))[1], expected
    )


def test_overlaps_and_links_match_byte_ranges(spark, awkward, tokens_of):
    expected = []
    for doc_id, text in awkward:
        a_tokens, b_tokens = tokens_of(text)
        b_indices_by_group = group_by_key(
            range(len(b_tokens)), lambda b: b_tokens[b][3]
        )
        links = [
            (a, b)
            for a, token in enumerate(a_tokens)
            for b in b_indices_by_group[token[3]]
        ]
        overlap_sizes = [
            min(a_tokens[a][2], b_tokens[b][2]) - max(a_tokens[a][1], b_tokens[b][1])
            for a, b in links
        ]
        overlaps = [
            (*link, size) for link, size in zip(links, overlap_sizes) if size > 0
        ]
        expected.append((doc_id, a_tokens, b_tokens, overlaps, links))
    assert any(len(overlaps) < len(links) for *_, overlaps, links in expected)
    assert_rows_equal(
        alignment.align_tokens(
            create_small_df(spark, awkward, DOCS_SCHEMA), list_links=True
        ),
        expected,
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "▁")]])
def test_handles_input_without_tokens(spark, docs):
    pairs_df, report_df = alignment.count_links(
        create_small_df(spark, docs, DOCS_SCHEMA)
    )
    assert pairs_df.collect() == [] and report_df.collect() == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ] * len(docs)
    assert alignment.align_tokens(
        create_small_df(spark, docs, DOCS_SCHEMA)
    ).collect() == [(1, [], [], [])] * len(docs)


def test_texts_are_not_split_when_tokens_can_span_spaces():
    text_words, words = alignment._dictionary_encode_words(
        [b"a b", b"", b"a b", b"c "], at_spaces=False
    )
    assert (words.to_pylist(), text_words.starts.tolist()) == (
        [b" a b", b" c "],
        [0, 1, 1, 2, 3],
    )


@given(*[st.lists(st.lists(st.integers(0, 5), max_size=7), max_size=6)] * 2)
def test_sparse_products_match_dense_products(left, right):
    def to_dense(matrix, values=1):
        dense = np.zeros((matrix.height, matrix.width), int)
        np.add.at(dense, (matrix.rows, matrix.columns), values)
        return dense

    left, right = (
        IncidenceMatrix(
            lengths_to_offsets([*map(len, rows)]), np.array(sum(rows, []), int), 6
        )
        for rows in (left, right)
    )
    assert (
        to_dense(*left.times(right.transposed())) == to_dense(left) @ to_dense(right).T
    ).all()
    assert (left.add_up(np.arange(6)) == to_dense(left) @ np.arange(6)).all()
    assert [
        row for band in left.bands(3) for row in to_dense(band).tolist()
    ] == to_dense(left).tolist()


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_integers_round_trip(values):
    assert unpack_integers(pack_integers(np.array(values, np.int64))).tolist() == values
