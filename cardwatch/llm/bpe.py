"""Byte-level BPE encoding and decoding with a given rank file.

Texts are pre-tokenized with a regex, and the distinct pieces in each batch are encoded together.
Pieces are bucketed by length into padded matrices. In each iteration, every row merges its
leftmost lowest-rank pair. Pair ranks are looked up in a hash table, and completed rows are
removed from the matrix.
"""

import base64
import heapq
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwatch.llm.arrays import lengths_to_offsets, list_array, concat_ranges
from cardwatch.llm.batches import with_arrow_columns
from cardwatch.llm.text import binary_array, raw_bytes

# Pre-tokenization pattern used by the common 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16, the version that tiktoken's tables use.
# The regex package recognizes them, so they are masked to match tiktoken's pre-tokenization.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = regex.sub(
    r"\s*([0-9A-F]+)\s*",
    lambda match: chr(int(match[1], 16)),
    f"[{_NEWER_CODE_POINTS}]",
)

# Matrix merging costs O(width^2) per row, so pieces longer than the widest bucket use a heap.
_WIDTHS = (0, 4, 6, 8, 11, 16, 32, 128, 1024)
_NO_RANK = np.iinfo(np.int32).max
_PADDING = -1


class PairTable:
    """A linear-probing hash table that maps token id pairs to merge ranks."""

    _EMPTY = np.iinfo(np.int64).max

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        keys = self._keys_of(left_ids, right_ids)
        order = np.argsort(self._homes(keys))
        # Insert in hash order: each key takes its home slot or the slot after the previous key.
        positions = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys[order]) - positions) + positions
        size = max(1 << self._bits, int(slots.max(initial=0)) + 2)
        self._keys = np.full(size, self._EMPTY)
        self._ranks = np.full(size, _NO_RANK, np.int32)
        self._keys[slots], self._ranks[slots] = keys[order], ranks[order]

    @staticmethod
    def _keys_of(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return (left_ids.astype(np.int64) << 32 | right_ids).ravel()

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, returning the int32 maximum if it has no merge."""
        keys = self._keys_of(left_ids, right_ids)
        slots = self._homes(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self._EMPTY)]
            slots[pending] += 1
        return self._ranks[slots].reshape(left_ids.shape)


class Tokenizer:
    """A byte-level BPE tokenizer with regex pre-tokenization. Token ids are the merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line, by default from ``$TOKENIZER_DIR``.

        Only the driver needs the file; tasks receive the lookup tables built from it.
        """
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = (
            line.split() for line in rank_file.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without special token handling."""
        needs_masking = pc.any(
            pc.match_substring_regex(texts, _NEWER_CHARACTER)
        ).as_py()
        pretokenize = self._split_masked if needs_masking else self._pattern.findall
        text_pieces = [pretokenize(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(text_pieces)), pa.large_string()
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(
            pieces.dictionary.view(pa.large_binary())
        )
        indices = pieces.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts[indices])[
            lengths_to_offsets(np.fromiter(map(len, text_pieces), np.int64))
        ]
        return list_array(
            ids[concat_ranges(starts[indices], counts[indices])], np.diff(text_offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes; null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_counts = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                row_offsets
            ]
        )
        data, byte_offsets = raw_bytes(tokens)
        is_decodable = pc.and_(ids.is_valid(), pa.array(unknown_counts == 0))
        return pc.if_else(
            is_decodable, binary_array(data, byte_offsets[row_offsets]), None
        )

    def _split_masked(self, text: str) -> list[str]:
        masked = regex.sub(_NEWER_CHARACTER, "\uffff", text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids stored at each piece's byte offset, plus per-piece starts and counts."""
        data, offsets = raw_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        # A piece found in the vocabulary becomes one token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        lengths = np.where(vocab_ids >= 0, 0, counts)
        for prev_width, width in pairwise(_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            matrix = np.full((len(bucket), width + 1), _PADDING, np.int32)
            matrix[np.arange(width + 1) < lengths[bucket, None]] = ids[
                concat_ranges(starts[bucket], lengths[bucket])
            ]
            merged = self._merge_rows(matrix)
            counts[bucket] = (merged != _PADDING).sum(axis=1)
            ids[concat_ranges(starts[bucket], counts[bucket])] = merged[
                merged != _PADDING
            ]
        for piece in np.flatnonzero(lengths > _WIDTHS[-1]):
            merged = self._merge_long(ids[offsets[piece] : offsets[piece + 1]].copy())
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        return ids, starts, counts

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges until none remain. Each row must end with at least one padding value."""
        result, rows = np.full_like(ids, _PADDING), np.arange(len(ids))
        ranks = self._pairs.ranks(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged != _NO_RANK
            result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            rows, ids, ranks, merge_pos, merged = (
                x[can_merge] for x in (rows, ids, ranks, merge_pos, merged)
            )

            prefix_mask = np.arange(ids.shape[1] - 1) < merge_pos[:, None]
            ids, ranks = (
                np.where(prefix_mask, x[:, :-1], x[:, 1:]) for x in (ids, ranks)
            )
            row_indices = np.arange(len(rows))
            ids[row_indices, merge_pos] = merged
            ranks[row_indices, merge_pos] = self._pairs.ranks(
                merged, ids[row_indices, merge_pos + 1]
            )
            # At position 0, the index wraps around to the padding, which never merges.
            ranks[row_indices, merge_pos - 1] = self._pairs.ranks(
                ids[row_indices, merge_pos - 1], merged
            )
        return result

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long piece using a min-heap and a circular doubly linked list."""
        ids = np.append(ids, _PADDING)
        positions = np.arange(len(ids))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        ranks = self._pairs.ranks(ids, ids[next_pos]).tolist()
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos], ranks[right_pos] = rank, _PADDING, _NO_RANK
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            changed = [int(prev_pos[pos]), pos]
            new_ranks = self._pairs.ranks(ids[changed], ids[next_pos[changed]]).tolist()
            for left_pos, new_rank in zip(changed, new_ranks, strict=True):
                ranks[left_pos] = new_rank
                if new_rank != _NO_RANK:
                    heapq.heappush(heap, (new_rank, left_pos))
        return ids[ids != _PADDING]


def encode(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column. Null or empty text produces an empty array."""
    return with_arrow_columns(
        documents_df,
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id. A sequence truncated
    in the middle of a character decodes to invalid UTF-8.
    """
    inputs = [col("token_ids").cast("array<long>")]
    return with_arrow_columns(
        df, lambda ids: {"decoded": tokenizer.decode(ids)}, "decoded binary", inputs
    )


def encode_and_decode(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, to check that encoding is lossless."""

    def round_trip(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    return with_arrow_columns(
        documents_df, round_trip, "token_ids array<int>, decoded binary"
    )
