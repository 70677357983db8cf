"""DuckDB SQL reference queries for :mod:`cardwatch.plans.reporting`."""

from cardwatch.plans.loading_sql import DEDUP_TRANSACTIONS, LOAD_TRANSACTION_FACTS
from cardwatch.plans.rules_sql import RULE_LOGIC_STEPS, RULE_STEPS

FRAUD_REPORT = f"WITH {RULE_STEPS} SELECT * FROM report"

FRAUD_DAILY_SUMMARY = f"""
SELECT event_dt::DATE AS event_date, event_type AS type_fraud, report_dt,
       count(*)::INT AS count_fraud_operation
FROM ({FRAUD_REPORT}) GROUP BY ALL ORDER BY ALL
"""

EXPORT_FRAUD_REPORT = f"SELECT event_dt::DATE AS event_date, * FROM ({FRAUD_REPORT})"

BACKFILL_REPORT_RANGE = f"""
SELECT * FROM ({FRAUD_REPORT})
WHERE event_dt::DATE NOT BETWEEN '2024-03-01' AND '2024-03-07'
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-04-05 06:00:00' AS report_dt)
FROM (
    WITH facts AS ({DEDUP_TRANSACTIONS}),
    entries AS (FROM passport_blacklist),
    snapshots AS (FROM terminal_snapshots),
    {RULE_LOGIC_STEPS}
    FROM report
)
WHERE event_dt::DATE BETWEEN '2024-03-01' AND '2024-03-07'
"""

_REPORT_UNTIL = f"""
WITH facts AS (FROM card_transactions WHERE load_dt <= '{{day}}'),
entries AS (FROM passport_blacklist WHERE load_dt <= '{{day}}'),
snapshots AS (FROM terminal_snapshots WHERE effective_from <= '{{day}}'),
{RULE_LOGIC_STEPS}
FROM report
"""

INCREMENTAL_FRAUD_REPORT = f"""
WITH runs AS (
    SELECT 1 AS run_no, * FROM ({_REPORT_UNTIL.format(day="2024-03-20")})
    UNION ALL SELECT 2, * FROM ({_REPORT_UNTIL.format(day="2024-03-26")})
    UNION ALL SELECT 3, * FROM ({FRAUD_REPORT})
)
SELECT run_no, event_dt, passport, event_type, sum(sign)::BIGINT AS count_change
FROM (
    SELECT *, 1 AS sign FROM runs
    UNION ALL
    SELECT * REPLACE (run_no + 1 AS run_no), -1 FROM runs WHERE runs.run_no < 3
)
GROUP BY ALL HAVING count_change <> 0
"""

_NIGHT_OF = f"""
WITH landed AS (
    SELECT file_name FROM (FROM transaction_lines UNION ALL BY NAME FROM workbook_files)
    GROUP BY file_name HAVING max(arrived_at) < TIMESTAMP '{{files_before}}'
),
facts AS (
    FROM card_transactions
    UNION ALL BY NAME FROM ({LOAD_TRANSACTION_FACTS}) SEMI JOIN landed USING (file_name)
),
entries AS (
    FROM passport_blacklist
    UNION ALL BY NAME FROM staged_blacklist SEMI JOIN landed USING (file_name)
),
snapshots AS (
    FROM terminal_snapshots
    UNION ALL BY NAME FROM staged_terminals SEMI JOIN landed USING (file_name)
),
{RULE_LOGIC_STEPS}
SELECT event_date, event_type AS type_fraud, TIMESTAMP '{{report_dt}}' AS report_dt,
       count(*)::INT AS count_fraud_operation
FROM events GROUP BY ALL
"""

DAILY_RUN = _NIGHT_OF.format(files_before="infinity", report_dt="2024-04-04 06:00:00")

DAILY_RUN_RESTART = f"""
FROM ({_NIGHT_OF.format(files_before="2024-04-01 06:00:00", report_dt="2024-04-01 06:00:00")})
UNION ALL FROM ({DAILY_RUN})
"""

_REPORT_OVER = f"""
WITH facts AS ({{facts}}),
entries AS (FROM passport_blacklist),
snapshots AS (FROM terminal_snapshots),
{RULE_LOGIC_STEPS}
FROM report
"""

PUBLISH_REPORT_TABLE = f"""
SELECT stage, report_dt, event_dt::DATE AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT passport) AS passport_count
FROM (
    SELECT unnest([1, 2, 3, 4, 5]) AS stage, * REPLACE (TIMESTAMP '2024-03-21 06:00' AS report_dt)
    FROM ({_REPORT_OVER.format(facts="FROM card_transactions WHERE load_dt <= '2024-03-20'")})
    UNION ALL SELECT 2, * FROM ({FRAUD_REPORT})
    UNION ALL SELECT unnest([3, 4, 5]), * FROM ({_REPORT_OVER.format(facts=DEDUP_TRANSACTIONS)})
)
GROUP BY ALL
"""
