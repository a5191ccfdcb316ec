"""Tests for sequence packing, checked by reassembling documents from their chunks."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from playlake.llm import queries
from playlake.llm.packing import (
    PackingConfig,
    DocumentChunk,
    balance_steps,
    fill_windows,
    pack_documents,
)
from playlake.llm.token_ids import TextEncoder
from tests.llm.corpus import (
    documents,
    prose,
    make_invalid_utf8_df,
    with_clashing_columns,
)
from tests.support import get_explain_output, rows

FRAGMENTS = [
    *"aZ9.,'é中😀 \t\n\r\x1c\x1f\x85\xa0 　",
    "'s",
    "  ",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def build_reference_encoder(
    name: str = "byte_bpe_50k.json", special_as_text: bool = False
):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = special_as_text
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(chunks) -> dict:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert [c.offset for c in sequence] == [
            0,
            *accumulate(c.length for c in sequence),
        ][:-1]
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_per_word_encoding_matches_reference_tokenizer(name, special_as_text):
    encoder = TextEncoder(read_tokenizer_definition(name), special_as_text)
    reference_encode = build_reference_encoder(name, special_as_text)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts]).slice(1))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
            map(reference_encode, texts)
        )

    check()


def test_query_packs_every_token_once_with_little_padding(spark, tables):
    packed_df = queries.packed_sequences(spark, tables)
    encode = build_reference_encoder()
    assert "Exchange" not in get_explain_output(packed_df)
    chunks = packed_df.collect()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in rows(
        queries.read_table(spark, tables, "documents"), "doc_id", "text"
    ):
        ids, doc_chunks = np.array([*encode(text), 0], "<u4"), chunks_by_doc[doc_id]
        assert [*(c.start for c in doc_chunks), len(ids)] == [
            0,
            *accumulate(c.length for c in doc_chunks),
        ]
        for chunk in doc_chunks:
            assert chunk.doc_tokens == len(ids)
            assert chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
    sizes = [
        (sum(c.length for c in seq), seq[0].tier)
        for seq in group_by_sequence(chunks).values()
    ]
    assert {tier for _, tier in sizes} == {128, 256, 512, 1024}
    assert all(size <= tier for size, tier in sizes)
    assert sum(1024 - size for size, tier in sizes if size < tier) < 0.01 * sum(
        s for s, _ in sizes
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 30_000)
    records = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, "tie"),
    ]
    docs = with_clashing_columns(documents(spark, records))
    encode = build_reference_encoder()
    chunks = pack_documents(docs, packing=PackingConfig(pool_bytes=1000)).collect()
    group_by_sequence(chunks)
    packed_tokens = Counter(
        (chunk.doc_id, chunk.start + position, token)
        for chunk in chunks
        for position, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist())
    )
    assert packed_tokens == Counter(
        (doc_id, *pair)
        for doc_id, text in records
        for pair in enumerate([*encode(text), 0])
    )
    sanitized_ids = np.frombuffer(
        pack_documents(make_invalid_utf8_df(spark)).first().ids, "<u4"
    )
    assert sanitized_ids.tolist() == [*encode("a\ufffdb"), 0]
    assert pack_documents(documents(spark, [])).collect() == []


def test_special_tokens_are_parsed_unless_special_as_text_is_set(spark):
    docs = documents(spark, ["a <|endoftext|> b"])
    ids = np.frombuffer(pack_documents(docs).first().ids, "<u4")
    assert ids.tolist() == [64, 220, 50256, 275, 0]
    assert pack_documents(docs, special_as_text=True).first().length == 10


def test_steps_do_not_span_segments(spark):
    docs = documents(spark, ["a few words"] * 40, partitions=1)
    chunks = pack_documents(docs, segment=expr("doc_id DIV 10")).collect()
    assert all(chunk.segment == chunk.doc_id // 10 for chunk in chunks)
    assert (
        len({(c.segment, c.step_id) for c in chunks})
        == len({c.step_id for c in chunks})
        == 4
    )


def test_long_windows_are_filled_from_shorter_tiers():
    assert fill_windows([22, 5, 3, 2, 3, 1], (4, 8)) == {
        4: [[DocumentChunk(3, 2, 0), DocumentChunk(1, 5, 0)]],
        8: [
            [DocumentChunk(8, 0, 0)],
            [DocumentChunk(8, 0, 8)],
            [DocumentChunk(6, 0, 16), DocumentChunk(2, 3, 0)],
            [DocumentChunk(5, 1, 0), DocumentChunk(3, 4, 0)],
        ],
    }
    assert fill_windows([7, 3], (4, 8)) == {
        4: [[DocumentChunk(2, 1, 1)]],
        8: [[DocumentChunk(7, 0, 0), DocumentChunk(1, 1, 0)]],
    }


@given(st.lists(st.integers(1, 40), max_size=30))
def test_fill_windows_matches_brute_force(lengths):
    chunks = (
        DocumentChunk(min(16, n - i), d, i)
        for d, n in enumerate(lengths)
        for i in range(0, n, 16)
    )
    pending, expected = set(chunks), []
    while pending:
        window, tier = [], min(
            size for size in (4, 8, 16) if size >= max(pending).length
        )
        while pending and (gap := tier - sum(chunk.length for chunk in window)):
            selected = max(
                (chunk for chunk in pending if chunk.length <= gap),
                default=min(pending),
            )
            pending.remove(selected)
            window.append(selected._replace(length=min(selected.length, gap)))
            if selected.length > gap:
                pending.add(
                    DocumentChunk(
                        selected.length - gap, selected.document, selected.start + gap
                    )
                )
        expected.append((tier, window))
    actual = fill_windows(lengths, (4, 8, 16))
    assert sorted(
        (tier, window) for tier in actual for window in actual[tier]
    ) == sorted(expected)


def test_steps_balance_tokens_and_attention_cost_across_ranks():
    lengths = np.random.default_rng(0).lognormal(5.5, 1, 5000).astype(int) + 1
    steps = balance_steps(fill_windows(lengths.tolist(), PackingConfig.tiers), 4)
    max_cost_sum = 0
    mean_cost_sum = 0
    full_steps = [(tier, step) for tier, step in steps if tier * len(step) == 4 * 1024]
    assert len(steps) - len(full_steps) <= len(PackingConfig.tiers)
    for tier, step in full_steps:
        assert Counter(rank for rank, _ in step) == dict.fromkeys(
            range(4), 1024 // tier
        )
        chunk_costs = [
            (rank, chunk.length**2) for rank, window in step for chunk in window
        ]
        rank_costs = [
            sum(cost for r, cost in chunk_costs if r == rank) for rank in range(4)
        ]
        max_cost_sum = max_cost_sum + max(rank_costs)
        mean_cost_sum = mean_cost_sum + sum(rank_costs) / 4
    assert max_cost_sum < 1.01 * mean_cost_sum


def test_rejects_non_divisible_tiers():
    with pytest.raises(ValueError):
        PackingConfig(tiers=(100, 256))
