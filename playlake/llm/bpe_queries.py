"""BPE merging and decoding, implemented as queries on a task-local DuckDB connection."""

from collections import defaultdict
from functools import cached_property
from itertools import pairwise, product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.text import lengths_to_offsets, offsets_to_parent_indices
from playlake.llm.word_cache import buffers, pieces

TOKEN_ID_DTYPE = np.dtype("<i4")

# Merging is quadratic in word length, so longer words use the linear-time `_chain` instead.
LONG_WORD_BYTES = 128

# Batch sizes: approximate input bytes per merge query, and bytes per chunk of a long word.
_QUERY_BYTES = 300_000
_CHAIN_BYTES = 16_384

# Two tokens can merge if their concatenation is also a token, whose id is the rank of the merge.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token AS token, tail.token AS following, whole.token AS rank
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = left(whole.hex, cut)
JOIN vocabulary AS tail ON tail.hex = substr(whole.hex, cut + 1)
"""

# Each row holds a token, its position in a word, and the next token. Each iteration finds every
# word's lowest-ranked pair (leftmost on ties), drops its left row and puts the merged token in its
# right row. Words with no mergeable pair are marked `settled` and leave the recursion.
APPLY_MERGES_SQL = """
WITH RECURSIVE tokens(word, place, token, following, settled) AS (
    SELECT word, place, token, following, false FROM bytes
    UNION ALL
    SELECT word,
           IF(place > pair, place - 1, place),
           IF(place = pair + 1, merged, token),
           IF(place = pair - 1, merged, following),
           pair IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, min(rank::BIGINT << 32 | place) AS least,
               (least >> 32)::INTEGER AS merged, (least & 4294967295)::INTEGER AS pair
        FROM tokens JOIN merges USING (token, following)
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM pair
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, place
"""

DECODE_SQL = """
SELECT unhex(string_agg(coalesce(hex, $unknown), '' ORDER BY place)) AS bytes
FROM runs LEFT JOIN vocabulary USING (token)
GROUP BY run
ORDER BY run
"""


class MergeTable:
    """BPE merge ranks in DuckDB. Words and their packed `TOKEN_ID_DTYPE` ids are large binaries."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spellings = pa.array(list(ranks), pa.large_binary())
        self._ids = np.fromiter(ranks.values(), TOKEN_ID_DTYPE)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], TOKEN_ID_DTYPE
        )
        # A task has one core, and its queries are far too small to spill.
        self._duck = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocab_table = pa.table(
            {"token": self._ids, "hex": [token.hex() for token in ranks]}
        )
        self._duck.from_arrow(vocab_table).create("vocabulary")

    def close(self) -> None:
        self._duck.close()

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode non-empty words as token ids. A word in the vocabulary maps to a single token."""
        vocab_idx = pc.index_in(words, self._spellings).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        masks = vocab_idx >= 0, (vocab_idx < 0) & ~is_long, (vocab_idx < 0) & is_long
        known_idx, short_idx, long_idx = map(np.flatnonzero, masks)
        ids = [
            pieces(self._ids[vocab_idx[known_idx]], np.arange(len(known_idx) + 1)),
            self.contract(words.take(short_idx)),
            pa.array(
                map(self._chain, words.take(long_idx).to_pylist()), pa.large_binary()
            ),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([known_idx, short_idx, long_idx]))
        )

    def contract(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to each word until no adjacent pair can merge, and return the ids."""
        _, offsets = buffers(words)
        batch_starts = np.searchsorted(offsets, np.arange(0, offsets[-1], _QUERY_BYTES))
        batch_ranges = pairwise(np.unique([*batch_starts, len(words)]))
        ids = [
            self._contract_at_once(words[start:stop]) for start, stop in batch_ranges
        ]
        return pa.concat_arrays([pa.array([], pa.large_binary()), *ids])

    def spell(self, sequences: pa.Array) -> pa.Array:
        """Decode non-empty token id sequences to bytes. Unknown ids decode to U+FFFD."""
        ids, offsets = buffers(sequences, TOKEN_ID_DTYPE)
        columns = {
            "run": offsets_to_parent_indices(offsets),
            "place": np.arange(len(ids)),
            "token": ids,
        }
        self._duck.register("runs", pa.table(columns))
        decoded = self._duck.sql(DECODE_SQL, params={"unknown": "�".encode().hex()})
        return (
            decoded.to_arrow_table()["bytes"].cast(pa.large_binary()).combine_chunks()
        )

    def _contract_at_once(self, words: pa.Array) -> pa.Array:
        data, offsets = buffers(words)
        word_idx = offsets_to_parent_indices(offsets).astype(TOKEN_ID_DTYPE)
        token_ids = self._byte_ids[data]
        next_ids = np.roll(token_ids, -1)
        next_ids[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_idx]).astype(TOKEN_ID_DTYPE)
        columns = {
            "word": word_idx,
            "place": positions,
            "token": token_ids,
            "following": next_ids,
        }
        result = (
            self._with_merges.register("bytes", pa.table(columns))
            .sql(APPLY_MERGES_SQL)
            .fetchnumpy()
        )
        return pieces(result["token"], lengths_to_offsets(np.bincount(result["word"])))

    def _chain(self, word: bytes) -> bytes:
        """Encode a word in linear time, producing the same ids as `contract`.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
        stable, meaning that the pair's bytes encode back to that pair. Merges therefore only need
        to run on pairs that could be adjacent. At each offset, just one token then extends a chain
        of stable pairs from the start of the word.
        """
        last_token = [b""] * (len(word) + 1)
        tokens_by_end = defaultdict(tuple, {0: (b"",)})
        for chunk_start in range(0, len(word), _CHAIN_BYTES):
            offsets = range(chunk_start, min(chunk_start + _CHAIN_BYTES, len(word)))
            tokens_by_start, adjacent_groups = [
                self._tokens_at(word, offset) for offset in offsets
            ], set()
            for offset, tokens in zip(offsets, tokens_by_start):
                adjacent_groups.add((tokens_by_end.pop(offset), tokens))
                for token in tokens:
                    tokens_by_end[offset + len(token)] += (token,)
            stable_pairs = self._stable(
                list({pair for groups in adjacent_groups for pair in product(*groups)})
            )
            for offset, tokens in zip(offsets, tokens_by_start):
                for token in tokens:
                    if (last_token[offset], token) in stable_pairs:
                        last_token[offset + len(token)] = token
        ids, end = [], len(word)
        while end:
            ids.append(self._ranks[last_token[end]])
            end -= len(last_token[end])
        return np.array(ids[::-1], TOKEN_ID_DTYPE).tobytes()

    def _tokens_at(self, word: bytes, offset: int) -> tuple[bytes, ...]:
        end = offset + 1
        while end < len(word) and word[offset : end + 1] in self._beginnings:
            end += 1
        return self._beginnings[word[offset:end]]

    def _stable(self, pairs: list[tuple[bytes, bytes]]) -> set[tuple[bytes, bytes]]:
        """Return the pairs whose bytes encode back to that pair. The first token may be empty."""
        ids, offsets = buffers(
            self.contract(pa.array(map(b"".join, pairs), pa.large_binary())),
            TOKEN_ID_DTYPE,
        )
        return {
            pair
            for pair, (start, stop) in zip(pairs, pairwise(offsets))
            if ids[start:stop].tolist()
            == [self._ranks[token] for token in pair if token]
        }

    @cached_property
    def _with_merges(self) -> duckdb.DuckDBPyConnection:
        return self._duck.execute(MERGES_SQL)

    @cached_property
    def _beginnings(self) -> dict[bytes, tuple[bytes, ...]]:
        """A mapping from each token prefix to the tokens that the prefix starts with."""
        prefix_index = {b"": ()}
        for token in self._ranks:
            for prefix in (token[:end] for end in range(1, len(token) + 1)):
                prefix_index[prefix] = prefix_index[prefix[:-1]] + (
                    (prefix,) if prefix in self._ranks else ()
                )
        return prefix_index
