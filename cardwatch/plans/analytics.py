"""Analytics jobs for fraud investigation, ad hoc analysis and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.dataset import Dataset, open_warehouse
from cardwatch.reports import activity, backlog, casework, dashboards, networks
from cardwatch.rules.detection import diff_town_hits
from cardwatch.tables import CASE_VERDICTS


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's fraud events into cases, one per incident.

    A blocked passport can raise dozens of events. A case ends after more than 24 hours without one.
    """
    return casework.group_into_cases(Dataset(spark, data_dir).flagged)


def client_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients by total amount of successful flagged transactions.

    Helps investigators prioritize. A transaction counts once, even if several rules flag it.
    """
    return casework.rank_clients(Dataset(spark, data_dir).flagged)


def terminal_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terminals per city by share of flagged transactions.

    Helps identify tampered devices and negligent merchants. Terminals with fewer than 20
    transactions are excluded because the sample is too small.
    """
    return casework.rank_terminals(Dataset(spark, data_dir).flagged)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of up to ten flagged transactions per day and rule.

    Manually reviewing this stratified sample gives an unbiased estimate for all events.
    """
    return casework.draw_stratified_sample(Dataset(spark, data_dir).flagged)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and age of pending alerts per rule and day.

    Shows whether reviews keep up with alert volume. The first verdict permanently closes an alert.
    """
    dataset = Dataset(spark, data_dir)
    return backlog.compute_daily_backlog(
        backlog.compute_alert_lifetimes(dataset.flagged, dataset.read(CASE_VERDICTS))
    )


def fraud_exposure_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a cube of event counts, distinct persons and exposure by week, city and rule.

    Distinct counts are not additive, so dashboards need every subtotal precomputed.
    """
    cube = dashboards.build_exposure_cube(Dataset(spark, data_dir).flagged)
    return open_warehouse(spark, warehouse_dir).store(dashboards.EXPOSURE_CUBE, cube)


def fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's daily event rate and flag spikes against the previous seven days.

    A spike indicates an attack or a broken feed, and both need same-day investigation.
    """
    return dashboards.compute_daily_trend(Dataset(spark, data_dir).flagged)


def city_pair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize travel rule hits and their time gaps by city pair.

    Many long gaps suggest neighbouring cities; gaps of a few minutes suggest cloned cards.
    """
    dataset = Dataset(spark, data_dir)
    return dashboards.summarize_city_pairs(
        diff_town_hits(dataset.located_operations, sampler=dataset.sampler)
    )


def enrich_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all transactions enriched with account, client and point-in-time terminal attributes.

    The denormalized table saves analysts from joins that could drop or duplicate rows.
    """
    dataset = Dataset(spark, data_dir)
    enriched = activity.enrich(
        dataset.transactions, *dataset.master_data, dataset.snapshots
    )
    return open_warehouse(spark, warehouse_dir).store(
        activity.ENRICHED_TRANSACTIONS, enriched
    )


def card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all stored transactions by card, including late-arriving ones.

    Provides a complete batch baseline for auditing the streaming sessions.
    """
    return activity.merge_card_sessions(
        activity.build_card_session_fragments(Dataset(spark, data_dir).transactions)
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions with unusually high amounts for their card and type.

    Uses the median and median absolute deviation, as outliers would inflate a mean and be masked.
    """
    return activity.find_amount_outliers(Dataset(spark, data_dir).transactions)


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active cards per city and week, with totals.

    These are the denominators for fraud rates. Sketches make the totals cheap to compute, with an
    error of about one percent.
    """
    dataset = Dataset(spark, data_dir)
    return activity.active_cards(dataset.transactions, dataset.cities)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type and result.

    Provides a basis for spending limits without sorting the fact table.
    """
    return activity.estimate_amount_quantiles(Dataset(spark, data_dir).transactions)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for a large share of rejected transactions.

    These are under attack or malfunctioning. Counts are estimated from fixed-size sketches.
    """
    return activity.find_reject_heavy_hitters(Dataset(spark, data_dir).transactions)


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals where many cards were used shortly before their first confirmed fraud.

    Cards are skimmed at one terminal and misused at others; this looks for the point of compromise.
    """
    dataset = Dataset(spark, data_dir)
    return networks.find_compromised_terminals(dataset.transactions, dataset.verdicts)


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud through the card-terminal graph.

    Ranks cards with no reported fraud by their proximity to known fraud.
    """
    dataset = Dataset(spark, data_dir)
    return networks.propagate_risk(dataset.transactions, dataset.verdicts)


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked by shared passports or phone numbers.

    A small group is usually duplicate records of one person; a large one may be a fraud ring.
    """
    dataset = Dataset(spark, data_dir)
    return networks.find_client_groups(dataset.clients, dataset.blacklist)


def hops_to_blocked_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from a client to the nearest blocked client via shared phones or passports.

    Blocked clients tend to return with a new passport but the same phone number.
    """
    dataset = Dataset(spark, data_dir)
    return networks.compute_distance_to_blocked(dataset.clients, dataset.blacklist)
