"""Tests for atomic warehouse commits and temporary workspace isolation."""

import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql.functions import expr

from cardwatch.plans import loading
from cardwatch.plans.loading_sql import TOTALS_PER_EVENT_DAY
from cardwatch.session import create_small_df
from cardwatch.sources.compaction import compact, count_files_per_day
from cardwatch.sources.folders import Folder
from cardwatch.sources.scratch import (
    materialize,
    require_shared_storage,
    temporary_workspace,
)
from cardwatch.sources.warehouse import (
    Warehouse,
    append,
    create,
    overwrite,
    overwrite_days,
    truncate,
)
from cardwatch.tables import TIMESTAMP, Table
from tests.support.frames import (
    at,
    march_date,
    collect_row_counts,
    collect_sorted_values,
)
from tests.support.sql import assert_matches_sql

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
OTHER_TABLE = Table("others", {"id": "bigint"})
PARTITIONED_TABLE = Table(
    "diary", {"time": TIMESTAMP, "note": "string"}, day_column="time"
)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder.uri)


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert not warehouse.exists(PARTITIONED_TABLE)
    warehouse.commit(create(PARTITIONED_TABLE))
    assert reopen_warehouse(warehouse).tables() == [PARTITIONED_TABLE]
    assert dict(warehouse.read(PARTITIONED_TABLE).dtypes) == PARTITIONED_TABLE.columns
    assert warehouse.read(PARTITIONED_TABLE).isEmpty()


def test_failed_write_rolls_back_entire_commit(spark, warehouse):
    warehouse.commit(append(NUMBERS_TABLE, spark.range(2)), progress={"job": 1})
    failing_df = spark.range(9).select(
        expr("if(id = 8, raise_error('lost'), id) AS id")
    )
    with pytest.raises(Exception, match="lost"):
        changes = overwrite(NUMBERS_TABLE, spark.range(5)), append(
            OTHER_TABLE, failing_df
        )
        warehouse.commit(*changes, progress={"job": 2})
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert collect_sorted_values(instance.read(NUMBERS_TABLE), "id") == [0, 1]
        assert instance.progress("job") == 1
        assert not instance.exists(OTHER_TABLE)


def test_overwrite_and_truncate_affect_only_target_batch(spark, warehouse):
    for batch, start in [("a", 0), ("b", 10), ("a", 20)]:
        warehouse.commit(overwrite(NUMBERS_TABLE, spark.range(start, start + 1), batch))
    assert collect_sorted_values(warehouse.read(NUMBERS_TABLE), "id") == [10, 20]
    assert collect_sorted_values(warehouse.read(NUMBERS_TABLE, batch="b"), "id") == [10]
    warehouse.commit(truncate(NUMBERS_TABLE, "b"))
    assert collect_sorted_values(warehouse.read(NUMBERS_TABLE), "id") == [20]


def test_reads_and_overwrites_only_selected_day_partitions(spark, warehouse):
    initial_rows = [
        (at("01 23:59"), "a"),
        (at("02 00:00"), "b"),
        (at("03 12:00"), "c"),
        (None, "d"),
    ]
    warehouse.commit(
        append(
            PARTITIONED_TABLE,
            create_small_df(spark, initial_rows, PARTITIONED_TABLE.ddl),
        )
    )
    assert collect_sorted_values(
        warehouse.read(PARTITIONED_TABLE, days=[march_date(1), None]), "note"
    ) == ["a", "d"]
    replacement_df = create_small_df(
        spark, [(at("02 08:00"), "new")], PARTITIONED_TABLE.ddl
    )
    warehouse.commit(
        overwrite_days(
            PARTITIONED_TABLE, replacement_df, [march_date(2), march_date(3)]
        )
    )
    assert collect_sorted_values(warehouse.read(PARTITIONED_TABLE), "note") == [
        "a",
        "d",
        "new",
    ]


def test_commit_has_one_entry_per_write_regardless_of_partition_count(
    spark, warehouse, tmp_path
):
    month_rows = [(at(f"{day:02d} 10:00"), "a") for day in range(1, 32)]
    for _ in range(3):
        warehouse.commit(
            append(
                PARTITIONED_TABLE,
                create_small_df(spark, month_rows, PARTITIONED_TABLE.ddl),
            )
        )
    commit = json.loads(max(tmp_path.glob("warehouse/_commits/*.json")).read_text())
    expected_day_ranges = [[march_date(1).toordinal(), march_date(31).toordinal()]]
    assert [days for *_, days in commit["writes"]["diary"]] == [expected_day_ranges] * 3


def test_compaction_merges_only_small_files_and_preserves_rows(
    spark, warehouse, tmp_path
):
    def append_rows(day: str, count: int) -> None:
        rows = [(at(f"{day} 10:00"), uuid4().hex) for _ in range(count)]
        warehouse.commit(
            append(
                PARTITIONED_TABLE,
                create_small_df(spark, [*rows, (None, None)], PARTITIONED_TABLE.ddl),
            )
        )

    for day, count in [
        ("01", 1),
        ("02", 2_000),
        ("02", 1),
        ("02", 1),
        *[("03", 450)] * 11,
    ]:
        append_rows(day, count)
    expected_rows = collect_row_counts(warehouse.read(PARTITIONED_TABLE))
    parts_before = set(warehouse.parts(PARTITIONED_TABLE))
    compact(warehouse, PARTITIONED_TABLE, small_bytes=20_000)
    warehouse.remove_own_leftovers()
    parts_after = set(warehouse.parts(PARTITIONED_TABLE))
    expected_file_counts = {
        None: 1,
        march_date(1): 1,
        march_date(2): 2,
        march_date(3): 2,
    }
    assert (
        dict(count_files_per_day(warehouse, PARTITIONED_TABLE).collect())
        == expected_file_counts
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == sum(expected_file_counts.values())
    assert len(parts_before & parts_after) == 2
    assert (
        collect_row_counts(reopen_warehouse(warehouse).read(PARTITIONED_TABLE))
        == expected_rows
    )
    compact(warehouse, PARTITIONED_TABLE, small_bytes=20_000)
    assert set(warehouse.parts(PARTITIONED_TABLE)) == parts_after


def test_compacted_fact_table_has_one_file_per_day(spark, odd_dir):
    daily_stats_df = materialize(loading.compact_fact_table(spark, odd_dir))
    assert_matches_sql(
        daily_stats_df.drop("files_before", "files_after"),
        odd_dir,
        TOTALS_PER_EVENT_DAY,
    )
    assert all(
        row.files_before >= row.loads and row.files_after == 1
        for row in daily_stats_df.collect()
    )


def test_folder_cannot_remove_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove("theirs")


def test_shared_storage_check_fails_when_executor_files_are_not_visible(
    spark, tmp_path, monkeypatch
):
    require_shared_storage(spark, str(tmp_path))
    monkeypatch.setattr(Folder, "names", lambda *_: ["_SUCCESS"])
    with pytest.raises(RuntimeError, match="must be shared"):
        require_shared_storage(spark, str(tmp_path))


def test_snapshot_stays_readable_until_unused_paths_are_expired(spark, warehouse):
    snapshot_df = warehouse.store(NUMBERS_TABLE, spark.range(1))
    warehouse.store(NUMBERS_TABLE, spark.range(5, 6))
    assert collect_sorted_values(snapshot_df, "id") == [0]
    first_commit_path, unused_data_path = warehouse.unused_paths()
    assert first_commit_path.endswith("01.json")
    assert {Path(file).parent.name for file in snapshot_df.inputFiles()} == {
        Path(unused_data_path).name
    }


def test_schema_mismatch_is_rejected_on_write_and_read(spark, warehouse):
    warehouse.commit(create(NUMBERS_TABLE))
    with pytest.raises(TypeError):
        warehouse.commit(
            append(NUMBERS_TABLE, spark.range(1).selectExpr("string(id) AS id"))
        )
    with pytest.raises(TypeError):
        warehouse.read(Table("numbers", {"id": "string"}))


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.commit(append(NUMBERS_TABLE, spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(create(OTHER_TABLE))
    assert reopen_warehouse(warehouse).tables() == [NUMBERS_TABLE]


def test_moved_warehouse_resolves_managed_and_external_files(
    spark, warehouse, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "history"))
    for _ in range(2):
        warehouse.adopt(NUMBERS_TABLE, str(tmp_path / "history"))
    warehouse.commit(append(NUMBERS_TABLE, spark.range(5, 6)))
    new_path = (tmp_path / "warehouse").rename(tmp_path / "new home")
    Warehouse(spark, str(new_path)).publish_views()
    assert collect_row_counts(spark.sql("SELECT * FROM numbers")) == Counter(
        [(0,), (5,)]
    )


def test_temporary_workspace_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with temporary_workspace(spark):
        temp_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert temp_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not temp_file.exists()
    assert outer_df.count() == 3
