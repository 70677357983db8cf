"""Cluster exact and near duplicates using ProbMinHash, LSH banding and exact verification.

1. Compute signatures without a shuffle. Link exact duplicates by digest and keep one of each.
2. Bucket together texts whose signatures match on a full band. A small bucket is a single tile.
3. Handle hot buckets, which come from a large group of near duplicates or a widely quoted passage.
   Link near duplicates to a representative text, the hub, in one linear pass. Prune texts that
   only quote the passage and provably have no match there. Split the rest into blocks and form a
   tile from each pair that could still add an edge. No bucket is capped or left to a single task.
4. Filter tiles by signature, then fetch and compare only the remaining candidate texts.
5. Compute the connected components of all edges to get the duplicate classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cardwatch.llm.batches import with_arrow_columns, sanitize_text, split_text_batches
from cardwatch.llm.probminhash import Shingles
from cardwatch.llm.text import binary_array
from cardwatch.llm.tiles import MatchConfig, promising_seats, find_verified_edges
from cardwatch.operators.graph import connected_components
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.sources.scratch import materialize

# Maximum number of ids (16 MB) to broadcast when filtering texts. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def _filtered(rows: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` with a single column of ids, which should be materialized."""
    right = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return rows.join(right, rows[key] == right[0], how)


def _compute_signatures(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each text's ``id``, ``digest``, ``signature`` and ``load`` (block capacity used)."""

    def compute_batch_signatures(batch: pa.Array) -> dict:
        signatures = Shingles.of(batch, matching.shingle_words).signatures(
            matching.components
        )
        offsets = np.arange(len(batch) + 1) * signatures.strides[0]
        return {"signature": binary_array(signatures.view(np.uint8).ravel(), offsets)}

    size_load = ceil(octet_length("text") / matching.block_bytes * matching.block_texts)
    load = least(greatest(size_load, lit(1)), lit(matching.block_texts))
    return with_arrow_columns(
        texts, compute_batch_signatures, "signature binary", [col("text")]
    ).select(
        "id", unhex(sha2("text", 256)).alias("digest"), "signature", load.alias("load")
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Near-duplicate search over ``texts``; ``distinct`` has one signature row per unique text."""

    texts: DataFrame
    distinct: DataFrame
    matching: MatchConfig

    def links(self) -> DataFrame:
        """Return enough verified ``a``-``b`` edges to connect near duplicates in each bucket."""
        members = materialize(self._bucket_members())
        is_hot = col("bucket_load") > self.matching.block_texts
        tile_members = members.where(~is_hot).selectExpr(
            "bucket AS tile", "band", "id", "id AS label"
        )
        if members.where(is_hot).isEmpty():
            return self._links_in_tiles(tile_members)
        hot_members = materialize(self._with_hubs(members.where(is_hot)))
        if hot_members.select("id").distinct().count() <= MAX_BROADCAST_IDS:
            return self._links_with_crowds(tile_members, hot_members)
        # Too many ids to broadcast, so fetch all candidate texts in a single shuffle of the corpus.
        candidate_search = replace(self, texts=materialize(self._texts_of(members)))
        return candidate_search._links_with_crowds(tile_members, hot_members)

    def _links_with_crowds(
        self, tile_members: DataFrame, hot_members: DataFrame
    ) -> DataFrame:
        hot_texts = materialize(self._texts_of(hot_members))
        hub_edges = materialize(self._links_to_hubs(hot_members, hot_texts))
        candidates = lookup(
            hot_members, materialize(self._loners(hot_texts)), "id", "left_anti"
        )
        return hub_edges.union(
            self._links_in_tiles(
                tile_members.union(self._blocked(candidates, hub_edges))
            )
        )

    def _bucket_members(self) -> DataFrame:
        """Return the members of each non-singleton bucket with its ``size`` and ``bucket_load``."""
        band_bytes = 2 * self.matching.band_rows
        bucket_keys = [
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.matching.bands)
        ]
        band_buckets = posexplode(array(*bucket_keys)).alias("band", "bucket")
        members = self.distinct.select("id", "load", band_buckets)
        agg_exprs = count("*").alias("size"), F.sum("load").alias("bucket_load")
        shared_buckets = members.groupBy("bucket").agg(*agg_exprs).where("size > 1")
        return skewed_lookup(members, shared_buckets, "bucket", "inner")

    def _texts_of(self, materialized: DataFrame) -> DataFrame:
        matched = _filtered(
            self.texts, "id", materialized.select("id").distinct(), "left_semi"
        )
        return matched.groupBy("id").agg(F.min("text").alias("text"))

    def _with_signatures(self, tile_members: DataFrame) -> DataFrame:
        return lookup(
            tile_members, self.distinct.select("id", "signature"), "id", "inner"
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(F.sum(load) / self.matching.block_texts)

    def _links_in_tiles(self, tile_members: DataFrame) -> DataFrame:
        with_signatures = self._with_signatures(tile_members.withColumn("rank", lit(0)))
        candidates = materialize(promising_seats(with_signatures, self.matching))
        with_texts = skewed_lookup(
            candidates, self._texts_of(candidates), "id", "inner"
        )
        return find_verified_edges(with_texts, self.matching)

    @staticmethod
    def _with_hubs(hot_members: DataFrame) -> DataFrame:
        """Add each bucket's ``hub``: its most representative member, by total bucket size."""
        member_stats = hot_members.groupBy("id").agg(
            F.sum("size").alias("company"), collect_set("bucket").alias("buckets")
        )
        hub = F.max(struct("company", "id"))["id"].alias("hub")
        hubs = (
            member_stats.withColumn("bucket", explode("buckets"))
            .groupBy("bucket")
            .agg(hub)
        )
        return skewed_lookup(hot_members, hubs, "bucket", "inner")

    def _links_to_hubs(self, hot_members: DataFrame, hot_texts: DataFrame) -> DataFrame:
        """Compare each text with its largest bucket's hub, returning at most one edge per text."""
        primary_hub = F.max(struct("size", "hub"))["hub"].alias("hub")
        hub_assignments = hot_members.groupBy("id").agg(
            primary_hub, F.max("load").alias("load")
        )
        block_counts = hub_assignments.groupBy("hub").agg(
            self._blocks(col("load")).alias("blocks")
        )
        tile = xxhash64("hub", pmod(xxhash64("id"), col("blocks")))
        tile_members = (
            skewed_lookup(hub_assignments, block_counts, "hub", "inner")
            .select(tile.alias("tile"), "hub", explode(array("id", "hub")).alias("id"))
            .distinct()
            .selectExpr(
                "tile", "0 AS band", "id", "id AS label", "int(id <> hub) AS rank"
            )
        )
        with_texts = lookup(
            self._with_signatures(tile_members), hot_texts, "id", "inner"
        )
        return find_verified_edges(with_texts, self.matching)

    def _loners(self, hot_texts: DataFrame) -> DataFrame:
        """Return the ids of texts that cannot have a near duplicate in ``hot_texts``.

        A text's similarity to any other is bounded above by the fraction of its weight on shingles
        that also occur in another text.
        """
        shingle_width = self.matching.shingle_words

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                shingles = Shingles.of(batch["text"], shingle_width)
                hashes, first_indices, doc_freqs = np.unique(
                    shingles.hashes.view(np.int64),
                    return_index=True,
                    return_counts=True,
                )
                ids = batch["id"].take(shingles.rows[first_indices])
                shares = shingles.shares()[first_indices]
                yield pa.record_batch(
                    {"hash": hashes, "texts": doc_freqs, "id": ids, "share": shares}
                )

        return (
            hot_texts.mapInArrow(
                count_shingles, "hash long, texts long, id long, share double"
            )
            .groupBy("hash")
            .agg(
                F.sum("texts").alias("texts"),
                *(F.min(x).alias(x) for x in ("id", "share")),
            )
            .where("texts = 1")
            .groupBy("id")
            .agg(F.sum("share").alias("unshared"))
            .where(col("unshared") > 1 - self.matching.threshold + 1e-6)
            .select("id")
        )

    def _blocked(self, hot_members: DataFrame, hub_edges: DataFrame) -> DataFrame:
        """Assign tiles so every pair in a bucket is compared, unless both are linked to its hub."""
        labelled = lookup(hot_members, hub_edges.toDF("id", "label"), "id").withColumns(
            {
                "label": coalesce("label", "id"),
                "settled": expr("hub = id OR hub <=> label"),
            }
        )
        block_counts = labelled.groupBy("bucket").agg(
            self._blocks(expr("if(settled, 0, load)")).alias("open_blocks"),
            self._blocks(expr("if(settled, load, 0)")).alias("settled_blocks"),
        )
        block_expr = """if(settled, open_blocks + pmod(xxhash64(id), settled_blocks),
                               pmod(xxhash64(id), open_blocks))"""
        last_partner_expr = "open_blocks - 1 + if(settled, 0, settled_blocks)"
        tile = xxhash64(
            "bucket", least("block", "partner"), greatest("block", "partner")
        )
        return (
            skewed_lookup(
                labelled, block_counts.where("open_blocks > 0"), "bucket", "inner"
            )
            .selectExpr(
                "*",
                f"{block_expr} AS block",
                f"explode(sequence(0, {last_partner_expr})) partner",
            )
            .where("partner <> block OR open_blocks + settled_blocks = 1")
            .select(tile.alias("tile"), "band", "id", "label")
        )


def _find_duplicates(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for documents that have a duplicate."""
    with_ids = documents.where(isnotnull("doc_id"))
    texts = with_ids.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    signatures = materialize(_compute_signatures(texts, matching))
    min_exprs = [F.min(name).alias(name) for name in ("id", "signature", "load")]
    distinct = materialize(
        signatures.groupBy("digest").agg(*min_exprs, count("*").alias("copies"))
    )

    duplicate_digests = distinct.where("copies > 1").select(
        "digest", col("id").alias("b")
    )
    exact_edges = lookup(signatures, duplicate_digests, "digest", "inner").select(
        col("id").alias("a"), "b"
    )
    edges = exact_edges.union(_NearDuplicateSearch(texts, distinct, matching).links())
    components = materialize(connected_components(edges))
    class_aggs = F.min("node").alias("class_id"), count("*").alias("class_size")
    classes = skewed_lookup(
        components, components.groupBy("component").agg(*class_aggs), "component"
    )
    return classes.select(col("node").alias("doc_id"), "class_id", "class_size")


def duplicate_classes(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's integer ``doc_id`` with its ``class_id``, ``class_size`` and ``kept`` flag.

    A class is a connected component of near duplicates. Its id is its smallest ``doc_id``, and that
    document is the one kept. Matching ignores case and spacing, so all null, empty and blank texts
    form one class. A text shorter than a shingle only matches texts with the same words. Rows that
    share a ``doc_id`` count as one document, compared using its lexicographically smallest text.
    Rows with a null ``doc_id`` are not compared; they are kept with a null ``class_id``.
    """
    classes = lookup(
        documents.select("doc_id"), _find_duplicates(documents, matching), "doc_id"
    )
    class_id = coalesce("class_id", "doc_id")
    return classes.select(
        "doc_id",
        class_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        class_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that :func:`duplicate_classes` keeps, with all their columns.

    Rows that share a ``doc_id`` are deduplicated to one with the lexicographically smallest text.
    """
    ids_to_drop = (
        _find_duplicates(documents, matching)
        .where("doc_id <> class_id")
        .select("doc_id")
    )
    deduplicated = _filtered(documents, "doc_id", materialize(ids_to_drop), "left_anti")
    id_counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    repeated_ids = materialize(id_counts.where("count > 1").select("doc_id"))
    if repeated_ids.isEmpty():
        return deduplicated
    versions = _filtered(deduplicated, "doc_id", repeated_ids, "left_semi").groupBy(
        "doc_id"
    )
    canonical_rows = versions.agg(
        min_by(struct("*"), sanitize_text()).alias("first")
    ).select("first.*")
    return _filtered(deduplicated, "doc_id", repeated_ids, "left_anti").union(
        canonical_rows
    )
