"""Find and verify near-duplicates within tiles, which are small sets of candidate texts.

``seats`` is the tile membership table: each row assigns a text's ``id`` and ``signature`` to a
``tile``. A row also has a ``label``, the id of an already connected text (or its own); the LSH
``band`` on which the tile's texts match; and a ``rank``, which sets label precedence in the tile.
Pairs are generated only within a task: a tile outputs at most one row per member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from cardwatch.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    slice_by_budget,
)
from cardwatch.llm.batches import SLICE_BYTES
from cardwatch.llm.probminhash import SHINGLE_WORDS, Shingles
from cardwatch.llm.text import raw_bytes

TILE_MEMBER_COLUMNS = ("rank", "id", "tile", "band", "label", "signature")

_PAIR_BATCH_SIZE = 8_192
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are compared if their signatures match on all ``band_rows`` components of one of the
    ``bands``. The defaults miss one pair in 10,000 at a similarity of exactly 0.8, and fewer than
    one in a million at 0.85 or above. Block sizes only affect how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 25
    band_rows: int = 5
    block_texts: int = 256
    block_bytes: int = 2 << 20

    @property
    def components(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum matching components: four standard deviations below the mean at ``threshold``."""
        mean = self.components * self.threshold
        return math.floor(mean - 4 * math.sqrt(mean * (1 - self.threshold)))


def _collect_tile_members(seats: DataFrame, *extra_columns: str) -> DataFrame:
    members = sort_array(collect_list(struct(*TILE_MEMBER_COLUMNS, *extra_columns)))
    return seats.groupBy("tile").agg(members.alias("seats")).select("seats")


def _tile_slices(
    batches: Iterator[pa.RecordBatch], payload_field: str
) -> Iterator[pa.ListArray]:
    """Yield slices of tiles, bounded by pair count and the byte size of ``payload_field``."""
    for batch in batches:
        tiles = batch["seats"]
        sizes = tiles.value_lengths().to_numpy().astype(np.int64)
        payload_bytes = pc.binary_length(
            tiles.flatten().field(payload_field)
        ).to_numpy()
        costs = (
            np.diff(lengths_to_offsets(payload_bytes)[lengths_to_offsets(sizes)])
            + sizes**2
        )
        yield from (tiles[chunk] for chunk in slice_by_budget(costs, SLICE_BYTES))


def _find_candidate_pairs(tiles: pa.ListArray, matching: MatchConfig) -> np.ndarray:
    """Return member pairs with similar signatures as a (2, n) index array, most similar first.

    A pair that also matches on an earlier band is skipped, since that band's tile handles it.
    """
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    labels = members.field("label").to_numpy()
    bands = members.field("band").to_numpy()
    signatures = (
        raw_bytes(members.field("signature"))[0].view("<u2").reshape(len(members), -1)
    )
    next_indices = np.arange(1, len(members) + 1)
    pair_counts = np.repeat(lengths_to_offsets(sizes)[1:], sizes) - next_indices
    pairs = np.stack(
        [parent_row_indices(pair_counts), concat_ranges(next_indices, pair_counts)]
    )
    pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]

    match_counts = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, len(match_counts), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        matches = signatures[pairs[0, chunk]] == signatures[pairs[1, chunk]]
        first_band = (
            matches.reshape(len(matches), matching.bands, -1).all(axis=2).argmax(axis=1)
        )
        no_earlier_match = first_band >= bands[pairs[:, chunk]].min(axis=0)
        match_counts[chunk] = np.where(
            no_earlier_match, matches.sum(axis=1), -matching.components
        )
    candidates = np.flatnonzero(match_counts >= matching.least_agreement)
    return pairs[:, candidates[np.argsort(-match_counts[candidates], kind="stable")]]


def _verify_tile_batch(tiles: pa.ListArray, matching: MatchConfig) -> pa.RecordBatch:
    members = tiles.flatten()
    labels = members.field("label").to_numpy()
    shingles = Shingles.of(members.field("text"), matching.shingle_words)
    first_member_by_key = {}
    keys = zip(members.field("tile").to_pylist(), labels.tolist(), strict=True)
    parents = [
        first_member_by_key.setdefault(key, member) for member, key in enumerate(keys)
    ]

    def find_root(member: int) -> int:
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    for left, right in zip(
        *_find_candidate_pairs(tiles, matching).tolist(), strict=True
    ):
        left_root = find_root(left)
        right_root = find_root(right)
        if (
            left_root != right_root
            and shingles.similarity(left, right)
            >= matching.threshold - _ROUNDING_TOLERANCE
        ):
            parents[max(left_root, right_root)] = min(left_root, right_root)
    initial_roots = list(first_member_by_key.values())
    old_labels = labels[initial_roots]
    new_labels = labels[[find_root(member) for member in initial_roots]]
    return pa.record_batch(
        {
            "a": old_labels[old_labels != new_labels],
            "b": new_labels[old_labels != new_labels],
        }
    )


def promising_seats(seats: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the tile members that are in a candidate pair; only these need their text fetched."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _tile_slices(batches, "signature"):
            candidates = tiles.flatten().take(
                np.unique(_find_candidate_pairs(tiles, matching))
            )
            yield pa.RecordBatch.from_struct_array(candidates)

    return _collect_tile_members(seats).mapInArrow(
        filter_candidates, seats.select(*TILE_MEMBER_COLUMNS).schema
    )


def find_verified_edges(seats: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return per-tile edges from label ``a`` to the first label ``b`` in its near-duplicate cluster.

    ``seats`` must also have a ``text`` column. Pairs that are already connected are not compared.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _tile_slices(batches, "text"):
            yield _verify_tile_batch(tiles, matching)

    return _collect_tile_members(seats, "text").mapInArrow(verify, "a long, b long")
