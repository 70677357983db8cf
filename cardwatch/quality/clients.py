"""Normalization, duplicate detection and blacklist screening for client records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    nullif,
    pmod,
    struct,
)

from cardwatch.functions.text import (
    fold_case,
    format_passport,
    format_phone,
    full_name,
    normalize_spaces,
)
from cardwatch.operators.bloom import (
    FILTER_COLUMNS,
    required_blocks,
    build_filter,
    with_membership,
)
from cardwatch.operators.graph import connected_components
from cardwatch.operators.joins import skewed_lookup
from cardwatch.operators.similarity import find_similar_pairs
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import Warehouse, overwrite
from cardwatch.tables import Table

BLACKLIST_FILTER = Table("blacklist_filter", FILTER_COLUMNS)


def _with_match_flag(
    df: DataFrame, key: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    flagged_keys = lookup_df.toDF(key).distinct().withColumn(flag_col, lit(True))
    return skewed_lookup(df, flagged_keys, key).fillna(False, [flag_col])


def normalize_client_records(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Normalize names, passports and phones, and flag exact and normalized blacklist matches."""
    normalized = clients.select(
        "client_id",
        nullif(normalize_spaces(full_name()), lit("")).alias("fio"),
        format_passport(col("passport_num")).alias("passport"),
        format_phone(col("phone")).alias("phone"),
        "passport_num",
    )
    flagged = _with_match_flag(
        normalized, "passport_num", blacklist.select("passport"), "listed_exact"
    )
    normalized_blacklist = blacklist.select(format_passport(col("passport")))
    return _with_match_flag(
        flagged, "passport", normalized_blacklist, "listed_normalized"
    ).drop("passport_num")


def _prepare_for_matching(clients: DataFrame) -> DataFrame:
    """Select clients that have a birth date (blocking key ``block``) and a name (``text``)."""
    return clients.select(
        col("date_of_birth").alias("block"),
        normalize_spaces(fold_case(full_name())).alias("text"),
        "client_id",
        "passport_num",
    ).where(isnotnull("block") & (col("text") != ""))


def find_likely_duplicates(
    clients: DataFrame, max_edits: int = 2, tile_size: int = 250
) -> DataFrame:
    """Find all client pairs with the same birth date and names within edit distance ``max_edits``.

    Each distinct name is matched once, however many clients share it. Clients with the same name
    are hashed into tiles of about ``tile_size``. Tile pairs are repartitioned before they are
    exploded, so no single task generates all pairs for a common name.
    """
    candidates = _prepare_for_matching(clients)
    name_key = ["block", "text"]
    name_counts = materialize(candidates.groupBy(name_key).count())
    exact_matches = name_counts.where(col("count") > 1).select(
        "block", "text", "text", lit(0)
    )
    name_pairs = find_similar_pairs(name_counts.drop("count"), max_edits).union(
        exact_matches
    )

    tile = pmod(F.hash("client_id"), ceil(col("count") / tile_size)).alias("tile")
    members = collect_list(struct("client_id", "passport_num")).alias("members")
    with_counts = skewed_lookup(candidates, name_counts, name_key, "inner")
    tiles = materialize(with_counts.groupBy(*name_key, tile).agg(members))
    left, right = (
        tiles.toDF("block", f"text_{x}", f"tile_{x}", f"members_{x}") for x in "ab"
    )
    tile_pairs = (
        name_pairs.join(left.drop("members_a"), ["block", "text_a"])
        .join(right.drop("members_b"), ["block", "text_b"])
        .where("edits > 0 OR tile_a <= tile_b")
        .join(left, left.columns[:3])
        .join(right, right.columns[:3])
    )
    # Set the partition count explicitly, or AQE would coalesce the small input into one task.
    num_partitions = int(clients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tile_pairs.repartition(
            num_partitions, "block", "text_a", "text_b", "tile_a", "tile_b"
        )
        .withColumn("a", explode("members_a"))
        .withColumn("b", explode("members_b"))
        .where("edits > 0 OR tile_a < tile_b OR a.client_id < b.client_id")
        .selectExpr(
            "least(a.client_id, b.client_id) AS client_a",
            "greatest(a.client_id, b.client_id) AS client_b",
            "edits",
            "coalesce(a.passport_num = b.passport_num, false) AS same_passport",
        )
    )


def resolve_passport_identities(clients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each ``passport`` linked to others by likely duplicates to a canonical ``person``.

    ``person`` is the smallest passport number in the connected component. Edges link passports to
    names and names to similar names, which avoids generating client pairs.
    """

    def build_name_node(column: str) -> Column:
        return concat_ws(" ", lit("name"), "block", column)

    passport_node = concat(lit("passport "), "passport_num")
    candidates = _prepare_for_matching(clients).where(isnotnull("passport_num"))
    name_pairs = materialize(
        find_similar_pairs(candidates.select("block", "text").distinct(), max_edits)
    )
    name_edges = name_pairs.select(
        build_name_node("text_a"), build_name_node("text_b")
    ).toDF("a", "b")
    passport_edges = candidates.select(
        build_name_node("text").alias("a"), passport_node.alias("b"), "passport_num"
    )
    # Prune names with a single passport and no similar names, since they cannot link passports.
    name_flags = passport_edges.groupBy("a").agg(
        (F.min("b") < F.max("b")).alias("several")
    )
    matched_names = name_edges.select(explode(array("a", "b")))
    linking_names = (
        name_flags.where("several").select("a").union(matched_names).distinct()
    )
    linking_edges = materialize(
        skewed_lookup(passport_edges, linking_names, "a", "left_semi")
    )
    components = connected_components(linking_edges.select("a", "b").union(name_edges))
    passports = linking_edges.select(col("b").alias("node"), "passport_num").distinct()
    members = passports.join(components, "node")
    identities = members.groupBy("component").agg(
        F.min("passport_num").alias("person"), count("*").alias("passports")
    )
    resolved = skewed_lookup(
        members, identities.where(col("passports") > 1), "component", "inner"
    )
    return materialize(resolved.select(col("passport_num").alias("passport"), "person"))


def store_blacklist_filter(warehouse: Warehouse, blacklist: DataFrame) -> None:
    """Store a Bloom filter of blacklisted passports that can be shared instead of the blacklist."""
    num_blocks = required_blocks(
        blacklist.select("passport").dropna().distinct().count()
    )
    warehouse.commit(
        overwrite(BLACKLIST_FILTER, build_filter(blacklist, "passport", num_blocks)),
        progress={BLACKLIST_FILTER.name: {"blocks": num_blocks}},
    )


def screen_clients(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Compute ``maybe_listed`` for each client's passport using only the stored Bloom filter."""
    if not warehouse.exists(BLACKLIST_FILTER):
        raise LookupError("the warehouse holds no blacklist filter")
    num_blocks = warehouse.progress(BLACKLIST_FILTER.name)["blocks"]
    client_passports = clients.select("client_id", "passport_num").dropna()
    bloom_filter = warehouse.read(BLACKLIST_FILTER)
    return with_membership(
        client_passports, "passport_num", bloom_filter, num_blocks, "maybe_listed"
    )
