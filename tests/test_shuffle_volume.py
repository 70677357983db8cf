"""Tests for the shuffle volume and partitioning of the jobs. All data is synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from cardwatch.loading.facts import deduplicate_transactions
from cardwatch.loading.upsert import upsert
from cardwatch.models import features as feature_steps
from cardwatch.models.discovery import propose_rules
from cardwatch.models.features import FEATURES, build_operation_features
from cardwatch.models.scoring import compute_threshold_curve
from cardwatch.operators import sizes
from cardwatch.operators.groups import MAX_GROUP_ROWS, aggregate_by_id, salted_lookup
from cardwatch.operators.sieve import key_hashes, split_by_key_hashes, sparse_lookup
from cardwatch.operators.timeline import with_previous
from cardwatch.plans import models, quality
from cardwatch.plans.dataset import Dataset
from cardwatch.reports import incremental, store
from cardwatch.session import create_small_df
from cardwatch.sources.inbox import Inbox
from cardwatch.sources.scratch import materialize
from cardwatch.streaming import activity, validity
from cardwatch.tables import CARD_TRANSACTIONS, FRAUD_REPORT, PASSPORT_BLACKLIST, Table
from tests.support import tiny_bank
from tests.support.frames import (
    at,
    march_date,
    collect_row_counts,
    collect_sorted_values,
)
from tests.support.tiny_bank import make_operation, make_rejected_operation

COUNT = 2000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def shuffled(configure, monkeypatch):
    """Return a function counting the rows with a given column shuffled by all writes so far."""
    configure({"spark.sql.adaptive.enabled": "false"})
    write_parquet = DataFrameWriter.parquet
    exchanges = []

    def record_exchanges(node) -> None:
        if node.nodeName() == "Exchange":
            count = node.metrics().apply("shuffleRecordsWritten").value()
            exchanges.append((list(node.schema().fieldNames()), count))
        for n in range(node.children().size()):
            record_exchanges(node.children().apply(n))

    def spy_parquet(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        record_exchanges(execution.executedPlan())
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda column: sum(
        count for columns, count in exchanges if column in columns
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Return 20 days of operations, plus a correction that moves the first one to a later day."""
    operations = [
        make_operation(str(n), f"{n % 20 + 1:02} 10:{n % 59:02}") for n in range(COUNT)
    ]
    correction = make_operation("0", "02 11:00")
    verdicts = [(1, "1", True, march_date(9))]
    data_dir = tmp_path_factory.mktemp("volume") / "bank"
    return Dataset(
        spark, tiny_bank.write(data_dir, *operations, correction, verdicts=verdicts)
    )


@pytest.mark.parametrize(
    ("limit", "most"), [("10MB", 500), ("2KB", 510), ("-1", COUNT)]
)
def test_key_hash_split_has_no_false_negatives_and_preserves_rows(
    spark, configure, limit, most
):
    configure({BROADCAST_THRESHOLD_KEY: limit})
    hashes_df = materialize(key_hashes(spark.range(0, COUNT, 4), ["id"]))
    candidate_ids, unmatched_ids = (
        collect_sorted_values(df, "id")
        for df in split_by_key_hashes(spark.range(COUNT), ["id"], hashes_df)
    )
    assert set(range(0, COUNT, 4)) <= set(candidate_ids) and len(candidate_ids) <= most
    assert sorted(candidate_ids + unmatched_ids) == list(range(COUNT))


def test_deduplication_shuffles_only_rows_with_duplicate_ids(data, shuffled):
    deduplicated_df = materialize(deduplicate_transactions(data.transactions))
    assert shuffled("transaction_id") == 2
    assert deduplicated_df.count() == COUNT
    assert collect_row_counts(
        deduplicated_df.where("conflicting"), "transaction_date"
    ) == {(at("02 11:00"),): 1}


def test_large_upsert_avoids_shuffling_unmatched_target_rows(
    spark, warehouse, configure, shuffled
):
    configure({BROADCAST_THRESHOLD_KEY: "1KB"})
    table = Table("balances", {"id": "bigint", "balance": "bigint"})
    warehouse.store(table, spark.range(COUNT).withColumn("balance", col("id")))
    source_df = spark.range(COUNT - 4, COUNT + 500).withColumn(
        "balance", expr("id + id % 2")
    )
    is_changed = col("old") != col("new")
    action = when(is_changed, "updated").otherwise("unchanged")
    merged_df = materialize(
        upsert(warehouse, table, source_df, "id", is_changed, action, [])
    )
    assert shuffled("balance") < 600
    action_counts = dict(merged_df.groupBy("merge_action").count().collect())
    assert action_counts == {
        "kept": COUNT - 4,
        "updated": 2,
        "unchanged": 2,
        "inserted": 500,
    }
    assert collect_row_counts(merged_df, "id", "balance") == collect_row_counts(
        warehouse.read(table)
    )


def test_only_hot_keys_are_partitioned_by_day(spark, configure):
    configure({MAX_GROUP_ROWS: "1000", "spark.sql.adaptive.enabled": "false"})
    days_per_key = {"quiet": 9, "busy": 30}
    events = [
        (key, at(f"{n + 1:02} 10:00"))
        for key, days in days_per_key.items()
        for n in range(days)
    ]
    df = create_small_df(spark, events, "key string, time timestamp_ntz")
    lagged_df = with_previous(df, "key", ["time"], ["time"], 1, timedelta(hours=1))
    row_counts = collect_row_counts(lagged_df.withColumn("task", spark_partition_id()))
    partitions_by_key = {
        key: {row[-1] for row in row_counts if row[0] == key} for key in days_per_key
    }
    assert len(partitions_by_key["quiet"]) == 1 < len(partitions_by_key["busy"])


def test_features_and_rules_share_one_shuffle(data, shuffled):
    features_df = build_operation_features(
        data.transactions, data.screened_holders, data.cities
    )
    assert materialize(features_df).count() == COUNT
    assert shuffled("transaction_id") == COUNT + 1 + 2
    assert shuffled("person") == 0


def test_threshold_curve_shuffles_features_only_for_labeled_operations(
    spark, data, configure, shuffled
):
    configure({BROADCAST_THRESHOLD_KEY: "200"})
    curve_df = materialize(models.score_threshold_curve(spark, data.folder))
    assert max(collect_sorted_values(curve_df, "alerts")) == COUNT * 7 // 20
    assert shuffled("log_amount") < 10


def test_features_are_reduced_to_conditions_before_verdict_join(
    data, configure, shuffled
):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    features_df = materialize(
        data.transactions.withColumns(dict.fromkeys(FEATURES, lit(0.0)))
    )
    assert propose_rules(features_df, data.verdicts, at("14 00:00")).isEmpty()
    assert shuffled("log_amount") == 0


def test_verdict_join_shuffles_only_labeled_operations(data, configure, shuffled):
    zero_columns = dict.fromkeys([*FEATURES, "score"], lit(0.0))
    scored_df = materialize(data.transactions.withColumns(zero_columns))
    verdicts_df = materialize(data.verdicts)
    configure({BROADCAST_THRESHOLD_KEY: "200"})
    assert propose_rules(scored_df, verdicts_df, at("14 00:00")).isEmpty()
    curve_df = materialize(compute_threshold_curve(scored_df, verdicts_df))
    assert collect_row_counts(curve_df, "alerts", "judged") == {(COUNT + 1, 1): 1}
    assert shuffled("transaction_id") < 10


@pytest.mark.parametrize("limit", ["10MB", "200", "-1"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_sparse_lookup_matches_left_join(spark, configure, limit, key_type):
    df = create_small_df(spark, [(key,) for key in (None, 1, *range(50))], "id bigint")
    dimension_rows = [(None, "a"), (1, "b"), (2, "c"), (2, "d"), (99, "e")]
    dimension_df = materialize(
        create_small_df(spark, dimension_rows, f"id {key_type}, note string")
    )
    configure({BROADCAST_THRESHOLD_KEY: limit})
    joined_df = sparse_lookup(df, dimension_df, "id")
    assert collect_row_counts(joined_df) == collect_row_counts(
        df.join(dimension_df, "id", "left")
    )


def test_key_hash_split_stays_selective_above_filter_capacity(spark, configure):
    configure({BROADCAST_THRESHOLD_KEY: "800"})
    hashes_df = materialize(key_hashes(spark.range(0, COUNT, 4), ["id"]))
    candidate_ids, unmatched_ids = (
        collect_sorted_values(df, "id")
        for df in split_by_key_hashes(spark.range(COUNT), ["id"], hashes_df)
    )
    assert set(range(0, COUNT, 4)) <= set(candidate_ids) and len(candidate_ids) <= 550
    assert sorted(candidate_ids + unmatched_ids) == list(range(COUNT))


def test_shuffle_by_terminal_excludes_holder_columns(data, configure, request):
    broadcast_result = collect_row_counts(data.flagged)
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    shuffled = request.getfixturevalue("shuffled")
    assert collect_row_counts(materialize(data.flagged)) == broadcast_result
    assert shuffled("invalid_passport") == COUNT + 1


@pytest.mark.parametrize("max_rows", ["100000", "500"])
def test_salted_lookup_partition_count_scales_with_input_size(
    spark, configure, monkeypatch, max_rows
):
    configure({BROADCAST_THRESHOLD_KEY: "-1", MAX_GROUP_ROWS: max_rows})
    df = materialize(spark.range(COUNT).withColumn("key", greatest("id", lit(600))))
    monkeypatch.setattr(sizes, "_MOST_BYTES_PER_TASK", sizes.input_bytes(df) // 5)
    joined_df = salted_lookup(df, spark.range(COUNT).toDF("key"), "key", "inner")
    partition_sizes = collect_row_counts(
        materialize(joined_df.withColumn("task", spark_partition_id())), "task"
    )
    assert partition_sizes.total() == COUNT and len(partition_sizes) == 10


def test_feature_partitions_are_sized_for_three_sorts(data, configure, monkeypatch):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(
        sizes, "_MOST_BYTES_PER_TASK", sizes.input_bytes(data.transactions) // 4
    )
    partition_counts = []

    def spy_materialize(df, **kwargs):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df, **kwargs)

    monkeypatch.setattr(feature_steps, "materialize", spy_materialize)
    build_operation_features(data.transactions, data.screened_holders, data.cities)
    assert partition_counts[0] >= 3 * 4


def test_bursts_keep_no_window_state_and_retain_only_recent_days(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), CARD_TRANSACTIONS)
    job = activity.RejectBursts(warehouse, min_rejects=2)
    for batch in [
        [
            make_operation("old", "01 10:00"),
            make_rejected_operation("02 23:45", 5),
            make_operation("new", "06 10:00"),
        ],
        [make_rejected_operation("03 00:00", 7, loaded=6)],
    ]:
        inbox.deliver(tiny_bank.transactions(spark, *batch))
        streaming_query = job.start(inbox.stream(), availableNow=True)
        streaming_query.awaitTermination()
        assert not any(
            progress.stateOperators for progress in streaming_query.recentProgress
        )
    assert collect_row_counts(job.bursts()) == {("home", at("02 23:45"), 2, 2, 12): 1}
    assert warehouse.days(activity.RECENT_OUTCOMES) == [
        march_date(2),
        march_date(3),
        march_date(6),
    ]


def test_integrity_audit_aggregates_foreign_keys_before_joining(spark, data):
    audit_df = quality.integrity_audit(spark, data.folder)
    assert collect_row_counts(audit_df) == {
        ("repeated_transaction_id", "0", 2): 1,
        ("shared_passport", "P-plain", 2): 1,
        ("unknown_client", "nobody", 1): 1,
    }

    def get_leftmost_node_names(node) -> list[str]:
        descendants = (
            []
            if node.children().isEmpty()
            else get_leftmost_node_names(node.children().head())
        )
        return [node.nodeName(), *descendants]

    check_plans = audit_df._jdf.queryExecution().optimizedPlan().children()
    for node_names in (get_leftmost_node_names(check_plans.apply(n)) for n in range(4)):
        assert node_names.index("Join") < node_names.index("Aggregate")


def test_hot_id_is_partially_aggregated_before_shuffle(spark, configure, shuffled):
    configure({MAX_GROUP_ROWS: "1000"})
    df = spark.range(COUNT, numPartitions=4).select(least("id", lit(100)).alias("id"))
    counts_df = materialize(aggregate_by_id(df, "id", F.count("*").alias("rows")))
    assert dict(counts_df.collect()) == dict.fromkeys(range(100), 1) | {
        100: COUNT - 100
    }
    assert shuffled("id") == 100 + 4


def test_incremental_update_does_not_shuffle_entire_day_for_late_row(
    spark, data, warehouse, configure, request
):
    holders_df = tiny_bank.holders(spark)
    cities_df = tiny_bank.cities(spark)
    incremental.update_events(warehouse, data.transactions, holders_df, cities_df)
    configure({BROADCAST_THRESHOLD_KEY: "200"})
    shuffled = request.getfixturevalue("shuffled")
    new_operations = [
        make_operation(card, "25 10:00", card)
        for card in ("plain", "expired", "blocked")
    ]
    new_operations.append(make_operation("late", "05 10:00", "expired", loaded=25))
    transactions_df = data.transactions.union(
        tiny_bank.transactions(spark, *new_operations)
    )
    incremental.update_events(warehouse, transactions_df, holders_df, cities_df)
    assert shuffled("transaction_id") < COUNT // 20
    changes_df = warehouse.read(incremental.EVENT_CHANGES).where("run_no = 2")
    assert collect_sorted_values(changes_df, "event_dt") == [
        at("05 10:00"),
        at("25 10:00"),
        at("25 10:00"),
    ]


def test_anomaly_score_partition_count_scales_with_input_size(spark, data, monkeypatch):
    bytes_per_task = sizes.input_bytes(data.transactions) // 10
    monkeypatch.setattr(sizes, "_MOST_BYTES_PER_TASK", bytes_per_task)
    scores_df = models.anomaly_scores(spark, data.folder).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = collect_row_counts(materialize(scores_df), "task")
    assert (
        partition_sizes.total() == COUNT and max(partition_sizes.values()) < COUNT // 6
    )


def test_backfill_compares_only_rows_with_duplicate_ids(
    spark, data, warehouse, shuffled
):
    received_ids = []

    def find_events(df, report_dt):
        received_ids.extend(collect_sorted_values(df, "transaction_id"))
        return create_small_df(spark, [], FRAUD_REPORT.ddl)

    store.backfill(
        warehouse,
        data.transactions,
        find_events,
        march_date(2),
        march_date(2),
        at("30 06:00"),
    )
    assert received_ids == sorted(map(str, [0, *range(1, COUNT, 20)]))
    assert shuffled("transaction_id") == 2


@pytest.mark.parametrize("limit", ["10MB", "200"])
def test_blacklist_join_receives_only_operations_of_blacklisted_holders(
    spark, data, warehouse, configure, monkeypatch, limit
):
    configure({BROADCAST_THRESHOLD_KEY: limit})
    covered_operations = validity.covered_operations
    input_counts = []

    def spy_covered_operations(operations, entries):
        input_counts.append((operations.count(), entries.count()))
        return covered_operations(operations, entries)

    monkeypatch.setattr(validity, "covered_operations", spy_covered_operations)
    edge_cases_df = tiny_bank.transactions(
        spark,
        *[make_operation("doubled", "06 10:00", "blocked")] * 2,
        make_operation(None, "03 10:00", "blocked"),
        make_operation("no time", None, "blocked"),
        make_operation("no card", "06 10:00", None),
        make_operation("no passport", "06 10:00", "paperless"),
    )
    unmatched_entries = [
        (None, march_date(1)),
        ("P-plain", None),
        ("P-stranger", march_date(1)),
    ]
    batches = [
        (data.transactions.union(edge_cases_df), 5, 6),
        (edge_cases_df.limit(0), 2, 9),
    ]
    job = validity.BlacklistMatches(warehouse, tiny_bank.holders(spark))
    for batch_id, (transactions_df, entry_day, load_day) in enumerate(batches):
        rows = [
            (*entry, march_date(load_day))
            for entry in [*unmatched_entries, ("P-blocked", march_date(entry_day))]
        ]
        blacklist_df = create_small_df(spark, rows * 2, PASSPORT_BLACKLIST.ddl)
        job.apply_batch(validity.union_feeds(transactions_df, blacklist_df), batch_id)
    alerts_df = warehouse.read(validity.BLACKLIST_ALERTS)
    assert collect_row_counts(
        alerts_df, "transaction_id", "alert_dt", "retroactive"
    ) == {
        ("doubled", march_date(6), False): 2,
        (None, march_date(9), True): 1,
    }
    assert warehouse.read(job.operations).count() == COUNT + 1 + 3
    assert input_counts == [(3, 1), (1, 2)]
