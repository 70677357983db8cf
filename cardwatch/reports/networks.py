"""Graph-based fraud analysis of client-client and card-terminal links."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from cardwatch.operators.graph import (
    connected_components,
    propagate_scores,
    find_nearest_sources,
)
from cardwatch.operators.joins import lookup, skewed_lookup
from cardwatch.sources.scratch import materialize


def _with_blacklist_flag(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed``: true if the passport is on the blacklist, else null."""
    blacklisted = blacklist.select(col("passport").alias("passport_num")).distinct()
    return lookup(clients, blacklisted.withColumn("listed", lit(True)), "passport_num")


def _as_node(column: str) -> Column:
    """Build a node id, prefixed with the column name so that identifier types cannot collide."""
    return when(col(column) != "", concat(lit(f"{column} "), column))


def _shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return ``(client_id, node)`` pairs for passports and phones shared by multiple clients.

    Graph nodes are identifiers rather than clients. Each identifier is one node however many
    clients share it, and the many clients with no shared identifier are excluded.
    """
    nodes = explode(array(_as_node("passport_num"), _as_node("phone"))).alias("node")
    client_nodes = clients.select("client_id", nodes).dropna()
    shared_nodes = client_nodes.groupBy("node").count().where(col("count") > 1)
    return materialize(skewed_lookup(client_nodes, shared_nodes, "node", "left_semi"))


def _build_client_edges(client_nodes: DataFrame) -> DataFrame:
    """Build one edge per client between their shared identifiers; a single one gives a self-loop."""
    return client_nodes.groupBy("client_id").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )


def find_client_groups(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Assign every client to a connected component based on shared passports and phones."""
    edges = _build_client_edges(_shared_identifiers(clients))
    client_components = skewed_lookup(
        edges, connected_components(edges).withColumnRenamed("node", "a"), "a"
    )
    singleton_id = concat(lit("alone "), "client_id")
    members = materialize(
        _with_blacklist_flag(clients.select("client_id", "passport_num"), blacklist)
        .join(client_components, "client_id", "left")
        .withColumn("component", coalesce("component", "a", singleton_id))
        .drop("a", "b")
    )
    group_stats = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct(nullif("passport_num", lit(""))).alias("passport_count"),
        count("listed").alias("blocked_clients"),
    )
    with_group_stats = skewed_lookup(
        members.select("client_id", "component"), group_stats, "component"
    )
    return with_group_stats.drop("component")


def compute_distance_to_blocked(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find the nearest blacklisted client and distance in ``hops`` for each client linked to one."""
    client_nodes = _shared_identifiers(clients)
    blocked = (
        _with_blacklist_flag(clients, blacklist).where("listed").select("client_id")
    )
    blocked_nodes = client_nodes.join(blocked, "client_id")
    sources = blocked_nodes.groupBy("node").agg(F.min("client_id").alias("source"))
    nearest_sources = find_nearest_sources(
        _build_client_edges(client_nodes), materialize(sources)
    )
    paths = skewed_lookup(client_nodes, nearest_sources, "node", "inner").select(
        "client_id",
        (col("distance") + 1).cast("int").alias("hops"),
        col("source").alias("nearest_blocked"),
    )
    return (
        paths.union(blocked.select("client_id", lit(0), "client_id"))
        .groupBy("client_id")
        .agg(F.min(struct("hops", "nearest_blocked")).alias("shortest"))
        .select("client_id", "shortest.*")
    )


def _with_fraud_flag(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``is_fraud``: true where investigators confirmed it, else null."""
    return skewed_lookup(transactions, verdicts.where("is_fraud"), "transaction_id")


def find_compromised_terminals(
    transactions: DataFrame,
    verdicts: DataFrame,
    lookback: timedelta = timedelta(days=14),
    min_victims: int = 3,
) -> DataFrame:
    """Find terminals several cards used within ``lookback`` before their first confirmed fraud.

    ``lift`` is a terminal's share of such victim cards divided by the share across all terminals.
    """
    valid_rows = transactions.dropna(subset=["card_num", "transaction_date"])
    first_frauds = materialize(
        _with_fraud_flag(valid_rows, verdicts)
        .where("is_fraud")
        .groupBy("card_num")
        .agg(F.min("transaction_date").alias("fraud_time"))
    )
    time_to_fraud = col("fraud_time") - col("transaction_date")
    in_lookback = (time_to_fraud > lit(timedelta(0))) & (time_to_fraud <= lit(lookback))
    terminal_stats = materialize(
        skewed_lookup(valid_rows.where(isnotnull("terminal")), first_frauds, "card_num")
        .groupBy("terminal", "card_num")
        .agg(bool_or(in_lookback).alias("is_victim"))
        .groupBy("terminal")
        .agg(
            count("*").alias("card_count"), count_if("is_victim").alias("victim_count")
        )
    )
    overall_share = terminal_stats.select(
        F.sum("victim_count") / F.sum("card_count")
    ).scalar()
    return (
        terminal_stats.where(col("victim_count") >= min_victims)
        .withColumn("victim_share", col("victim_count") / col("card_count"))
        .withColumn("lift", try_divide("victim_share", overall_share))
    )


def propagate_risk(
    transactions: DataFrame,
    verdicts: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate ``risk`` scores from cards with confirmed fraud over the card-terminal graph."""
    confirmed_fraud = _with_fraud_flag(transactions, verdicts).where("is_fraud")
    seeds = confirmed_fraud.select("card_num", lit(1.0).alias("seed")).distinct()
    card_terminals = transactions.select("card_num", "terminal").dropna().distinct()
    edges = materialize(
        skewed_lookup(card_terminals, seeds, "card_num")
        .fillna(0.0)
        .toDF("a", "b", "seed")
    )
    scores = propagate_scores(edges, iterations, restart_prob)
    nodes = (
        scores["a"]
        .select(lit("card"), "*")
        .union(scores["b"].select(lit("terminal"), "*"))
    )
    return nodes.toDF("node_kind", "node_id", "degree", "risk")
