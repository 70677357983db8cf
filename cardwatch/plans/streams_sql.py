"""DuckDB SQL batch queries that reproduce the final results of :mod:`cardwatch.plans.streams`."""

from cardwatch.plans.analytics_sql import SESSION_STEPS
from cardwatch.plans.loading_sql import LINE_STEPS, TERMINAL_VERSIONS
from cardwatch.plans.rules_sql import COVERED_STEPS, RULE_LOGIC_STEPS, RULE_STEPS

PUNCTUAL_STEPS = """
facts AS (FROM card_transactions WHERE load_dt - transaction_date::DATE <= 3),
entries AS (FROM passport_blacklist),
snapshots AS (FROM terminal_snapshots)
"""

STREAM_LOAD_TRANSACTIONS = f"""
WITH {LINE_STEPS} SELECT * EXCLUDE (arrived_at, verdict) FROM checked WHERE verdict = 'loaded'
"""

STREAM_TERMINAL_VERSIONS = TERMINAL_VERSIONS

STREAM_VALIDITY_ALERTS = f"""
WITH {RULE_STEPS}
SELECT event_date, event_type, count(*) AS alert_count,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amount,
       max(load_dt) AS last_load_dt
FROM events WHERE starts_with(event_type, 'invalid_') GROUP BY ALL
"""

STREAM_BLACKLIST_MATCHES = f"""
WITH {COVERED_STEPS}
SELECT transaction_id, passport, transaction_date AS event_dt,
       greatest(load_dt, known_on) AS alert_dt, alert_dt > load_dt AS retroactive
FROM covered
"""

STREAM_DIFF_TOWN = f"""
WITH {PUNCTUAL_STEPS}, {RULE_LOGIC_STEPS}
SELECT transaction_id, passport, transaction_date AS event_dt, city,
       transaction_date - to_microseconds(micros) AS prev_event_dt, prev_city
FROM fast_trips
"""

STREAM_AMOUNT_SELECTION = f"""
WITH {PUNCTUAL_STEPS}, {RULE_LOGIC_STEPS}
SELECT transaction_id, passport, transaction_date AS event_dt, amount, first_dt, first_amount
FROM fast_probes
"""

STREAM_REJECT_BURSTS = f"""
WITH {PUNCTUAL_STEPS}
SELECT terminal,
       time_bucket(INTERVAL 5 MINUTE, transaction_date) - to_minutes(back) AS window_start,
       count(*) AS operations, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amount) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(20, 2) AS reject_amount
FROM (SELECT *, unnest([0, 5, 10, 15]) AS back FROM facts)
WHERE terminal IS NOT NULL
GROUP BY ALL HAVING rejects >= 5 AND 2 * rejects > operations
"""

STREAM_CARD_SESSIONS = f"WITH {PUNCTUAL_STEPS}, {SESSION_STEPS} SELECT * FROM sessions"
