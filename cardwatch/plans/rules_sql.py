"""DuckDB SQL equivalents of the queries in :mod:`cardwatch.plans.rules`.

Constants ending in ``_STEPS`` are common table expressions (CTEs) shared by several queries.
"""

# CTEs that derive ``flagged`` and ``events`` from ``facts``, ``entries`` and ``snapshots``.
RULE_LOGIC_STEPS = """
holders AS (
    SELECT card_num, valid_to, client_id, passport_num AS passport, passport_valid_to, phone,
           concat_ws(' ', last_name, first_name, patronymic) AS fio,
           (SELECT min(entry_dt) FROM entries e WHERE e.passport = passport_num) AS blocked_on
    FROM cards JOIN accounts USING (account) JOIN bank_clients ON client = client_id
),
cities AS (
    SELECT terminal_id AS terminal, terminal_city AS city FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id ORDER BY effective_from DESC, terminal_city DESC
    ) = 1
),
located AS MATERIALIZED (
    SELECT *, transaction_date::DATE AS event_date,
           row_number() OVER (
               PARTITION BY passport
               ORDER BY transaction_date, transaction_id, amount, card_num, oper_type, oper_result,
                        terminal, load_dt
           ) AS place
    FROM facts LEFT JOIN holders USING (card_num) LEFT JOIN cities USING (terminal)
),
personal AS (FROM located WHERE passport IS NOT NULL AND transaction_date IS NOT NULL),
trips AS (
    SELECT b.*, a.city AS prev_city, a.card_num AS prev_card_num,
           epoch_us(b.transaction_date) - epoch_us(a.transaction_date) AS micros
    FROM personal a JOIN personal b ON a.passport = b.passport AND a.place + 1 = b.place
    WHERE a.city <> b.city
),
descents AS (
    SELECT a.passport, a.place, a.transaction_date, a.amount
    FROM personal a JOIN personal b ON a.passport = b.passport AND a.place + 1 = b.place
    WHERE a.oper_result = 'REJECT' AND a.amount > b.amount
),
probes AS (
    SELECT s.passport, s.place, s.transaction_id, s.transaction_date, s.amount, rejects,
           min(d.transaction_date) AS first_dt, max(d.amount) AS first_amount,
           epoch_us(s.transaction_date) - epoch_us(min(d.transaction_date)) AS micros
    FROM (
        SELECT *, place - unnest(generate_series(1, rejects)) AS earlier_place
        FROM (SELECT *, unnest([2, 3, 4, 5]) AS rejects FROM personal WHERE oper_result = 'SUCCESS')
    ) s
    JOIN descents d ON d.passport = s.passport AND d.place = earlier_place
    GROUP BY s.passport, s.place, s.transaction_id, s.transaction_date, s.amount, rejects
    HAVING count(*) = rejects
),
fast_trips AS (FROM trips WHERE micros < 3600e6),
fast_probes AS (FROM probes WHERE rejects = 3 AND micros < 1200e6),
flagged AS (
    SELECT l.*,
           coalesce(l.event_date > l.passport_valid_to OR l.event_date > l.blocked_on, false)
               AS invalid_passport,
           coalesce(l.event_date > l.valid_to, false) AS invalid_account,
           t.place IS NOT NULL AS diff_town,
           p.place IS NOT NULL AS amount_selection,
           invalid_passport OR invalid_account OR diff_town OR amount_selection AS any_rule
    FROM located l
    LEFT JOIN fast_trips t ON t.passport = l.passport AND t.place = l.place
    LEFT JOIN fast_probes p ON p.passport = l.passport AND p.place = l.place
),
events AS (
    SELECT *, 'invalid_or_blacklist_passport' AS event_type FROM flagged WHERE invalid_passport
    UNION ALL SELECT *, 'invalid_account' FROM flagged WHERE invalid_account
    UNION ALL SELECT *, 'diff_town' FROM flagged WHERE diff_town
    UNION ALL SELECT *, 'amount_selection' FROM flagged WHERE amount_selection
),
report AS (
    SELECT transaction_date AS event_dt, passport, fio, phone, event_type,
           TIMESTAMP '2024-04-04 06:00:00' AS report_dt
    FROM events
)
"""

RULE_STEPS = f"""
facts AS (FROM card_transactions),
entries AS (FROM passport_blacklist),
snapshots AS (FROM terminal_snapshots),
{RULE_LOGIC_STEPS}
"""

VERDICT_STEPS = """
verdicts AS (
    SELECT transaction_id, is_fraud FROM case_verdicts WHERE is_fraud IS NOT NULL
    QUALIFY case_id = max(case_id) OVER (PARTITION BY transaction_id)
)
"""

EVENT_TYPE_LIST = "['invalid_or_blacklist_passport', 'invalid_account', 'diff_town', 'amount_selection']"

RULE_INVALID_PASSPORT = f"""
WITH {RULE_STEPS} SELECT * FROM report WHERE event_type = 'invalid_or_blacklist_passport'
"""

RULE_INVALID_ACCOUNT = f"""
WITH {RULE_STEPS} SELECT * FROM report WHERE event_type = 'invalid_account'
"""

RULE_DIFF_TOWN = f"""
WITH {RULE_STEPS} SELECT * FROM report WHERE event_type = 'diff_town'
"""

RULE_AMOUNT_SELECTION = f"""
WITH {RULE_STEPS} SELECT * FROM report WHERE event_type = 'amount_selection'
"""

TRANSACTION_RULE_FLAGS = f"""
WITH {RULE_STEPS}
SELECT transaction_id, transaction_date, amount, card_num, client_id,
       invalid_passport, invalid_account, diff_town, amount_selection
FROM flagged
"""

RULE_DIFF_TOWN_ASOF = f"""
WITH {RULE_STEPS},
daily AS (
    SELECT terminal_id, effective_from, max(terminal_city) AS town FROM snapshots GROUP BY ALL
)
SELECT transaction_id, passport, transaction_date AS event_dt, town AS city,
       lag(transaction_date) OVER sequence AS prev_event_dt, lag(town) OVER sequence AS prev_city
FROM personal ASOF LEFT JOIN daily ON terminal = terminal_id AND event_date >= effective_from
WINDOW sequence AS (PARTITION BY passport ORDER BY place)
QUALIFY prev_city <> town AND prev_event_dt + INTERVAL 1 HOUR > transaction_date
"""

RULE_DIFF_TOWN_ANY_PAIR = f"""
WITH {RULE_STEPS}
SELECT a.transaction_id, a.passport, a.transaction_date AS event_dt, a.city,
       count(DISTINCT b.city)::INT AS other_cities, max(b.transaction_date) AS last_rival_dt
FROM personal a
JOIN (SELECT *, event_date + unnest([0, 1]) AS reach FROM personal) b
  ON a.passport = b.passport AND a.event_date = b.reach AND a.city <> b.city
 AND b.transaction_date <= a.transaction_date
 AND b.transaction_date > a.transaction_date - INTERVAL 1 HOUR
GROUP BY a.passport, a.place, a.transaction_id, a.transaction_date, a.city
"""

PROBING_RUNS = f"""
WITH {RULE_STEPS},
stepped AS (
    SELECT *,
           coalesce(lag(oper_result) OVER sequence = 'REJECT' AND lag(amount) OVER sequence > amount
                    AND lag(transaction_date) OVER sequence + INTERVAL 20 MINUTE > transaction_date,
                    false) AS follows
    FROM personal WINDOW sequence AS (PARTITION BY passport ORDER BY place)
),
numbered AS (
    SELECT *, oper_result = 'REJECT' AS rejected,
           count(*) FILTER (NOT follows) OVER (PARTITION BY passport ORDER BY place) AS run_no
    FROM stepped
)
SELECT passport, min(transaction_date) AS started_at,
       max(transaction_date) FILTER (rejected) AS ended_at,
       count(*) FILTER (rejected)::INT AS rejects, arg_min(amount, place) AS first_amount,
       arg_max(amount, place) FILTER (rejected) AS last_amount,
       any_value(amount) FILTER (oper_result = 'SUCCESS') AS success_amount
FROM numbered GROUP BY passport, run_no HAVING rejects >= 3
"""

CLIENT_VELOCITY = f"""
WITH {RULE_STEPS}
SELECT transaction_id, passport, transaction_date, count(*) OVER last_20m AS ops_20m,
       count(*) FILTER (oper_result = 'REJECT') OVER last_20m AS rejects_20m,
       count(DISTINCT terminal) OVER last_1h AS terminals_1h, count(*) OVER last_24h AS ops_24h,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS') OVER last_24h, 0)::DECIMAL(20, 2)
           AS success_amount_24h
FROM (SELECT *, epoch_us(transaction_date) AS micros FROM personal)
WINDOW last_20m AS (PARTITION BY passport ORDER BY micros RANGE 1199999999 PRECEDING),
       last_1h AS (PARTITION BY passport ORDER BY micros RANGE 3599999999 PRECEDING),
       last_24h AS (PARTITION BY passport ORDER BY micros RANGE 86399999999 PRECEDING)
"""

RULE_THRESHOLD_SWEEP = f"""
WITH {RULE_STEPS},
settings AS (
    SELECT 'diff_town' AS event_type, 0 AS rejects, unnest([10, 30, 60, 120, 240]) AS limit_minutes
    UNION ALL
    SELECT 'amount_selection', rejects, unnest([10, 20, 40, 60])
    FROM (SELECT unnest([2, 3, 4, 5]) AS rejects)
),
hits AS (
    SELECT 0 AS length, passport, micros FROM trips
    UNION ALL
    SELECT rejects, passport, micros FROM probes
)
SELECT event_type, rejects, limit_minutes, count(passport) AS event_count,
       count(DISTINCT passport) AS passport_count
FROM settings LEFT JOIN hits ON length = rejects AND micros < limit_minutes * 60e6
GROUP BY ALL
"""

RULE_VERDICT_QUALITY = f"""
WITH {RULE_STEPS}, {VERDICT_STEPS},
flagged_ids AS (
    SELECT transaction_id, count(DISTINCT event_type) AS rules,
           list_append(list(DISTINCT event_type), 'any') AS event_types
    FROM events WHERE transaction_id IS NOT NULL GROUP BY ALL
),
frauds AS (FROM verdicts SEMI JOIN card_transactions USING (transaction_id) WHERE is_fraud)
SELECT event_type, count(transaction_id) AS flagged, count(is_fraud) AS judged,
       count(*) FILTER (is_fraud) AS confirmed, count(*) FILTER (rules = 1) AS only_this,
       confirmed / nullif(judged, 0) AS precision_rate,
       confirmed / nullif((SELECT count(*) FROM frauds), 0) AS recall_rate
FROM (SELECT unnest(list_append({EVENT_TYPE_LIST}, 'any')) AS event_type)
LEFT JOIN (SELECT *, unnest(event_types) AS event_type FROM flagged_ids) USING (event_type)
LEFT JOIN verdicts USING (transaction_id)
GROUP BY event_type
"""

MISSED_FRAUD_LOSSES = f"""
WITH {RULE_STEPS}, {VERDICT_STEPS},
confirmed AS (
    SELECT date_trunc('week', min(event_date))::DATE AS week_start, NOT bool_or(any_rule) AS missed,
           max(amount) FILTER (oper_result = 'SUCCESS') AS loss
    FROM flagged JOIN verdicts USING (transaction_id)
    WHERE is_fraud AND event_date IS NOT NULL GROUP BY transaction_id
)
SELECT week_start, count(*) AS frauds, count(*) FILTER (missed) AS missed_frauds,
       coalesce(sum(loss), 0)::DECIMAL(20, 2) AS fraud_amount,
       coalesce(sum(loss) FILTER (missed), 0)::DECIMAL(20, 2) AS missed_amount
FROM confirmed GROUP BY week_start
"""

# Transactions made after the passport was blacklisted, with the earliest matching entry's load date.
COVERED_STEPS = f"""
{RULE_STEPS},
covered AS (
    SELECT * FROM (
        SELECT *, (SELECT min(e.load_dt) FROM entries e
                   WHERE e.passport = p.passport AND e.entry_dt < p.event_date) AS known_on
        FROM personal p
    ) WHERE known_on IS NOT NULL
)
"""

LATE_BLACKLIST_LOOKBACK = f"""
WITH {COVERED_STEPS}
SELECT passport, count(*) AS missed,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amount,
       min(transaction_date) AS first_missed, max(transaction_date) AS last_missed
FROM covered WHERE known_on > load_dt GROUP BY passport
"""

CARDS_TO_BLOCK = f"""
WITH {RULE_STEPS},
lapsing AS (SELECT *, least(blocked_on, passport_valid_to, valid_to) AS last_valid_day FROM holders)
SELECT card_num, client_id, last_valid_day,
       CASE last_valid_day WHEN blocked_on THEN 'blacklist' WHEN passport_valid_to THEN 'passport'
            ELSE 'account' END AS reason,
       if(last_valid_day < DATE '2024-03-28', 'block', 'renew') AS advice,
       count(*) FILTER (transaction_date::DATE > last_valid_day) AS used_after
FROM lapsing LEFT JOIN facts USING (card_num)
WHERE last_valid_day < DATE '2024-04-27'
GROUP BY ALL
"""
