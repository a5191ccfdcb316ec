"""Tests for tokenizer alignment, checked against a reference using tokenizers and sentencepiece."""

import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlake.llm import queries
from playlake.llm.byte_bpe import ByteBpe
from playlake.llm.sparse_rows import Csr
from playlake.llm.token_alignment import (
    align_documents,
    link_counts,
    token_links,
    tokenize_with_both,
)
from playlake.llm.token_ids import SentencePieceEncoder, resolve_vocabulary_path
from tests.llm.corpus import (
    documents,
    prose,
    make_invalid_utf8_df,
    with_clashing_columns,
)
from tests.support import get_explain_output, rows

FRAGMENTS = [
    *"aZ9.,é中😀 \t\n\x00\xa0▁",
    "  ",
    " the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
TEXTS = [
    "Unbelievably, 12345 naïve 😀 tokenizers",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa  b\n",
    "Unbelief",
]


@cache
def libraries():
    a_model = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
    )
    a_model.encode_special_tokens = True
    ranks = ByteBpe.load(resolve_vocabulary_path(None, "byte_bpe_50k.tiktoken")).ranks
    b_model = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, "piece_bpe_32k.model"))
    )
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b_model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(
            map(b_model.id_to_piece, range(b_model.get_piece_size()))
        )
    ]
    return a_model, {rank: token for token, rank in ranks.items()}, b_model, b_bytes


def plain_alignment(text: str | None):
    """Return both token ID lists, the byte overlap per token pair, and each group's positions."""
    a_model, a_bytes, b_model, b_bytes = libraries()
    a_ids = a_model.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_model.encode(text or "")
    sides = [a_bytes[i] for i in a_ids], [b_bytes[i] for i in b_ids]
    if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
        return [], [], {}, []
    byte_to_token = (
        [position for position, token in enumerate(side) for _ in token]
        for side in sides
    )
    ends = [
        {end: n for n, end in enumerate(accumulate(map(len, s), initial=0))}
        for s in sides
    ]
    spans = pairwise(sorted(ends[0].keys() & ends[1].keys()))
    groups = [
        [range(side[start], side[stop]) for side in ends] for start, stop in spans
    ]
    return a_ids, b_ids, Counter(zip(*byte_to_token)), groups


def highest_counts(counts: Counter) -> dict[int, int]:
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return max_counts


def reference_summaries(records) -> list[tuple]:
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in records]
    counts = Counter(
        (a_ids[i], b_ids[j]) for _, a_ids, b_ids, links, _ in aligned for i, j in links
    )
    max_counts, summaries = highest_counts(counts), []
    for doc_id, a_ids, b_ids, links, groups in aligned:
        num_best_links = sum(
            counts[a_ids[i], b_ids[j]] == max_counts[b_ids[j]] for i, j in links
        )
        total_count = sum(counts[a_ids[i], b_ids[j]] for i, j in links)
        serialized = ";".join(
            "|".join(
                ",".join(str(ids[i]) for i in side)
                for ids, side in zip((a_ids, b_ids), group)
            )
            for group in groups
        )
        sizes = map(len, (a_ids, b_ids, groups, links))
        num_group_links = sum(len(left) * len(right) for left, right in groups)
        summaries.append(
            (doc_id, *sizes, num_best_links, total_count, num_group_links, serialized)
        )
    return sorted(summaries, key=lambda row: row[0] or 0)


def test_query_matches_reference_alignment(spark, tables):
    records = rows(queries.read_table(spark, tables, "documents"), "doc_id", "text")
    assert rows(queries.tokenizer_alignment(spark, tables)) == [
        (
            *counts,
            serialized and sha256(serialized.encode()).hexdigest(),
            num_group_links,
        )
        for *counts, num_group_links, serialized in reference_summaries(records)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    records = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " "),
    ]
    records += [
        (5, "a▁b"),
        (6, prose(rng, 60_000)),
        (7, "<s> <|endoftext|>"),
        (8, "a" * 9001),
    ]
    records += [(9 + i, "".join(rng.choices(FRAGMENTS, k=8))) for i in range(200)]
    tokens = tokenize_with_both(
        with_clashing_columns(documents(spark, records, 3)), block_bytes=2000
    )
    summaries = rows(align_documents(tokens))
    assert summaries == reference_summaries(records)
    assert [row for row in summaries if row[0] in (1, 2, 5)] == [
        (doc_id, 0, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 5)
    ]


def test_handles_empty_input_null_text_and_invalid_utf8(spark):
    for docs, records in (
        (documents(spark, []), []),
        (documents(spark, [None]), [(0, None)]),
        (make_invalid_utf8_df(spark), [(1, "a�b")]),
    ):
        assert rows(align_documents(tokenize_with_both(docs))) == reference_summaries(
            records
        )


@pytest.fixture(scope="module")
def tokens(spark):
    return tokenize_with_both(documents(spark, TEXTS))


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_links_and_link_counts_match_reference(tokens, kind):
    expected = []
    for doc_id, (a_ids, b_ids, links, groups) in enumerate(map(plain_alignment, TEXTS)):
        if kind == "group":
            links = {pair: 1 for group in groups for pair in product(*group)}
        expected += [
            (doc_id, i, j, a_ids[i], b_ids[j], weight)
            for (i, j), weight in links.items()
        ]
    assert rows(token_links(tokens, kind)) == expected
    counts = Counter(link[3:5] for link in expected)
    max_counts = highest_counts(counts)
    assert rows(link_counts(tokens, kind)) == sorted(
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    )


def test_joining_counts_does_not_shuffle_bucketed_tokens(tokens):
    plan = get_explain_output(align_documents(tokens))
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(block") == 1
    )


def test_per_word_encoding_matches_sentencepiece():
    encoder = SentencePieceEncoder(
        resolve_vocabulary_path(None, "piece_bpe_32k.model").read_bytes()
    )

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts]).slice(1))
        expected = list(map(libraries()[2].encode, texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected

    check()


@pytest.mark.parametrize("shape", [(0, 3, 2), (4, 0, 3), (1, 1, 1), (30, 20, 25)])
def test_sparse_matmul_matches_dense(shape):
    def to_sparse(matrix: np.ndarray) -> Csr:
        col_indices, row_indices = np.nonzero(matrix.T)
        return Csr.of_terms(
            row_indices, col_indices, matrix[row_indices, col_indices], *matrix.shape
        )

    def to_dense(matrix: Csr) -> np.ndarray:
        dense = np.zeros((matrix.height, matrix.width), int)
        dense[matrix.rows, matrix.columns] = matrix.values
        return dense

    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-20, 5, size).clip(0) for size in (shape[:2], shape[1:])
    )
    assert np.array_equal(
        to_dense(to_sparse(left) @ to_sparse(right.T).transposed()), left @ right
    )
    blocks = [
        to_dense(block)
        for _, block in to_sparse(left).product_blocks(to_sparse(right), terms=7)
    ]
    assert np.array_equal(np.vstack(blocks), left @ right)
