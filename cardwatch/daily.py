"""End-to-end daily pipeline: load landing files into the warehouse and build the fraud report.

Every step is idempotent and ends with a commit, so to recover from any failure, rerun the job
with the same report time.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cardwatch.loading.blacklist import load_staged_entries
from cardwatch.loading.facts import load_staged_batches
from cardwatch.loading.holders import (
    HOLDER_TABLES,
    build_card_holders,
    with_block_dates,
)
from cardwatch.loading.staging import stage_files
from cardwatch.loading.terminals import get_current_cities, load_staged_snapshots
from cardwatch.reports.store import store_report, store_summary, read_summary
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS, Limits
from cardwatch.rules.detection import (
    to_report_events,
    flag_transactions,
    explode_rule_hits,
)
from cardwatch.session import run_concurrently
from cardwatch.sources.landing import Landing
from cardwatch.sources.warehouse import Warehouse
from cardwatch.tables import (
    BLOCKED_PASSPORTS,
    CLIENTS,
    TERMINAL_SNAPSHOTS,
    TRANSACTION_FACTS,
)

log = logging.getLogger(__name__)

_LOADERS = (load_staged_batches, load_staged_entries, load_staged_snapshots)


def _run_loaders(warehouse: Warehouse) -> None:
    run_concurrently(
        warehouse.spark, [partial(loader, warehouse) for loader in _LOADERS]
    )


def _generate_report(warehouse: Warehouse, report_dt: datetime, limits: Limits) -> None:
    holders_df = build_card_holders(*map(warehouse.read, HOLDER_TABLES))
    flagged_df = flag_transactions(
        warehouse.read(TRANSACTION_FACTS),
        with_block_dates(holders_df, warehouse.read(BLOCKED_PASSPORTS)),
        get_current_cities(warehouse.read(TERMINAL_SNAPSHOTS)),
        limits,
    )
    events_df = to_report_events(
        explode_rule_hits(flagged_df), warehouse.read(CLIENTS), report_dt
    )
    store_report(warehouse, events_df, report_dt)


def run_daily(
    landing: Landing,
    warehouse: Warehouse,
    report_dt: datetime,
    limits: Limits = DEFAULT_THRESHOLDS,
    after_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load pending files, build the report over all stored data, and return its summary.

    Rejected workbooks and failed batches are skipped without failing the run and are recorded in
    the ``refused_files`` and ``failed_batches`` tables. Any other failure is raised.
    ``after_step`` is called with the name of each completed step: ``stage``, ``load``, ``report``
    and ``summarize``.
    """
    missing_tables = [
        table.name for table in HOLDER_TABLES if not warehouse.exists(table)
    ]
    if missing_tables:
        raise LookupError(
            f"the warehouse has not been seeded with {', '.join(missing_tables)}"
        )
    steps = {
        "stage": partial(stage_files, landing, warehouse),
        "load": partial(_run_loaders, warehouse),
        "report": partial(_generate_report, warehouse, report_dt, limits),
        "summarize": partial(store_summary, warehouse, report_dt),
    }
    for name, step in steps.items():
        step()
        log.info("run of %s: finished step %s", report_dt, name)
        if after_step:
            after_step(name)
    return read_summary(warehouse, report_dt)
