"""Test byte-level BPE against tiktoken and a reference implementation, and with round trips."""

import random
from contextlib import closing
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries, word_cache
from playlake.llm.bpe_queries import TOKEN_ID_DTYPE, LONG_WORD_BYTES, MergeTable
from playlake.llm.byte_bpe import ByteBpe, BpeCodec, decode_ids, encode_texts
from playlake.session import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    make_invalid_utf8_df,
    with_clashing_columns,
)
from tests.support import get_explain_output, rows

FRAGMENTS = [
    *"aZ9.,'é中😀 \t\n\r\x00\x1c\x85\xa0　",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.load()


def build_tiktoken_encoder(bpe: ByteBpe):
    encoding_kwargs = {
        "pat_str": bpe.pattern,
        "mergeable_ranks": bpe.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    tokens = [word] if word in ranks else [bytes([byte]) for byte in word]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return [ranks[token] for token in tokens]


def test_query_matches_tiktoken_and_round_trips(spark, tables, bpe):
    result_df = queries.byte_bpe_round_trip(spark, tables)
    encode = build_tiktoken_encoder(bpe)
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, tables, "documents"), "doc_id", "text"
    ):
        ids = encode(text or "")
        digests = (
            sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(result_df) == expected
    plan = get_explain_output(result_df)
    assert "Exchange" not in plan and plan.count("token_ids(") == 1


@pytest.mark.parametrize(
    "pattern", [ByteBpe.pattern, r"(\p{L}+[.,] ?)|\p{N}{1,3}|[^\p{N}]"]
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(bpe, pattern):
    bpe = ByteBpe(bpe.ranks, pattern)
    codec = BpeCodec(bpe)
    reference_encode = build_tiktoken_encoder(bpe)

    @settings(deadline=None, max_examples=60)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=30
        )
    )
    def check_round_trip(texts):
        ids = codec.encode(pa.array(["cut off", *texts]).slice(1))
        assert ids.to_pylist() == list(map(reference_encode, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    with closing(codec):
        check_round_trip()


@pytest.mark.parametrize("seed", range(4))
def test_short_and_long_words_merge_by_rank_in_any_vocabulary(seed):
    """Ranks are shuffled, so a token may outrank its subtokens or be unreachable by merging."""
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + i for i, token in enumerate(rng.sample(tokens, 35))
    }
    lengths = [*range(1, 40), *range(LONG_WORD_BYTES - 1, LONG_WORD_BYTES + 9)]
    words = [bytes(rng.choices(b"aab", k=length)) for length in lengths] + [b"a" * 301]
    with closing(MergeTable(ranks)) as merge_table:
        encoded = merge_table.encode(pa.array(words, pa.large_binary())).to_pylist()
    expected = [reference_bpe_encode(word, ranks) for word in words]
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == expected


def test_leftmost_pair_merges_first_on_tie():
    with closing(BpeCodec(ByteBpe(SINGLE_BYTE_RANKS | {b"aa": 256}))) as codec:
        assert codec.encode(pa.array(["aaaaa"])).to_pylist() == [[256, 256, ord("a")]]


def test_encodes_correctly_when_word_cache_is_full(bpe, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 20)
    rng = random.Random(3)
    reference_encode = build_tiktoken_encoder(bpe)
    with closing(BpeCodec(bpe)) as codec:
        for text in (prose(rng, 60, vocabulary=80) for _ in range(5)):
            assert codec.encode(pa.array([text])).to_pylist() == [
                reference_encode(text)
            ]


def test_handles_edge_case_rows(spark, bpe):
    rng = random.Random(1)
    encode = build_tiktoken_encoder(bpe)
    long_word = "".join(rng.choices("etaoinshré中", k=20_000))
    long_texts = [
        prose(rng, 30_000),
        long_word,
        " " + "a" * 20_001,
        "-" * 5000 + " " * 5000 + "x",
    ]
    records = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        *enumerate(long_texts, 4),
    ]
    docs_df = with_clashing_columns(documents(spark, records))
    docs_df = docs_df.selectExpr("*", "0 AS ids", "0 AS decoded")
    result_df = decode_ids(encode_texts(docs_df, bpe), bpe)
    assert result_df.columns == docs_df.columns
    assert rows(result_df, "doc_id", "ids", "decoded", CONFLICTING_COLUMNS[0]) == [
        (
            doc_id,
            encode(text or ""),
            (text or "").encode(),
            f"own {CONFLICTING_COLUMNS[0]}",
        )
        for doc_id, text in sorted(records, key=lambda record: record[0] or 0)
    ]
    assert encode_texts(make_invalid_utf8_df(spark), bpe).first().ids == encode("a�b")
    assert decode_ids(encode_texts(documents(spark, []), bpe), bpe).collect() == []


def test_decodes_null_and_unknown_ids(spark, bpe):
    a_id = bpe.ranks[b"a"]
    records = [
        (0, None),
        (1, []),
        (2, [a_id, None, -5, a_id, 60_000, 1 << 40]),
        (3, [bpe.ranks[b"\xe4"]]),
    ]
    decoded_df = decode_ids(
        create_local_df(spark, records, "n int, ids array<bigint>").coalesce(1), bpe
    )
    expected = [b"", b"", "a��a��".encode(), b"\xe4"]
    assert rows(decoded_df, "n", "decoded") == list(enumerate(expected))


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})
