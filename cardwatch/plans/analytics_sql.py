"""DuckDB SQL reference queries for the exact results of :mod:`cardwatch.plans.analytics`."""

from cardwatch.plans.rules_sql import EVENT_TYPE_LIST, RULE_STEPS, VERDICT_STEPS

FRAUD_CASES = f"""
WITH {RULE_STEPS},
marked AS (
    SELECT *, coalesce(transaction_date > lag(transaction_date) OVER history + INTERVAL 24 HOUR,
                       true) AS opens
    FROM events WHERE passport IS NOT NULL
    WINDOW history AS (PARTITION BY passport ORDER BY transaction_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passport ORDER BY transaction_date)::INT
              AS case_no
    FROM marked
)
SELECT passport, case_no, min(transaction_date) AS opened_at, max(transaction_date) AS closed_at,
       count(*) AS event_count,
       string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types
FROM numbered GROUP BY ALL
"""

CLIENT_FRAUD_RANKING = f"""
WITH {RULE_STEPS},
totals AS (
    SELECT client_id,
           coalesce(sum(amount) FILTER (any_rule AND oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2)
               AS exposure,
           count(*) FILTER (any_rule) AS flagged, count(*) AS operations
    FROM flagged GROUP BY client_id
),
hit AS (
    SELECT client_id, count(DISTINCT event_type)::INT AS rules_hit,
           max(transaction_date) AS last_event
    FROM events GROUP BY client_id
)
SELECT row_number() OVER (ORDER BY exposure DESC, flagged DESC, client_id)::INT AS place, *
FROM totals JOIN hit USING (client_id)
QUALIFY place <= 100
"""

TERMINAL_FRAUD_RANKING = f"""
WITH {RULE_STEPS},
totals AS (
    SELECT city, terminal, count(*) AS operations, count(*) FILTER (any_rule) AS hits
    FROM flagged WHERE city IS NOT NULL GROUP BY ALL HAVING operations >= 20 AND hits > 0
)
SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY hits / operations DESC, operations DESC, terminal
       )::INT AS place,
       terminal, operations, hits AS flagged, hits / operations AS flagged_share
FROM totals QUALIFY place <= 5
"""

REVIEW_SAMPLE = f"""
WITH {RULE_STEPS}
SELECT *, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 10) AS weight
FROM (SELECT DISTINCT event_date, event_type, transaction_id FROM events)
WHERE transaction_id IS NOT NULL
WINDOW stratum AS (PARTITION BY event_date, event_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256('review:' || transaction_id)) <= 10
"""

FRAUD_EXPOSURE_CUBE = f"""
WITH {RULE_STEPS}
SELECT grouping(week_start, city, event_type)::INT AS rolled_up, week_start, city, event_type,
       count(*) AS event_count, count(DISTINCT passport) AS passport_count,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amount
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM events)
GROUP BY CUBE (week_start, city, event_type) HAVING event_count > 0
"""

FRAUD_TREND = f"""
WITH {RULE_STEPS},
calendar AS (
    SELECT event_date, unnest({EVENT_TYPE_LIST}) AS event_type
    FROM (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS event_date
        FROM events
    )
),
counted AS (
    SELECT event_date, event_type, coalesce(hits, 0) AS event_count,
           coalesce(all_rows, 0) AS operations
    FROM calendar
    NATURAL LEFT JOIN (SELECT event_date, event_type, count(*) AS hits FROM events GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT event_date, count(*) AS all_rows FROM located GROUP BY ALL)
)
SELECT *, 1000 * event_count / nullif(operations, 0) AS per_thousand,
       if(count(*) OVER week = 7, sum(event_count) OVER week / 7, NULL) AS week_mean,
       week_mean IS NOT NULL AND event_count >= 5
           AND 14 * event_count > 3 * sum(event_count) OVER week AS spike
FROM counted
WINDOW week AS (
    PARTITION BY event_type ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
"""

CITY_PAIR_EVENTS = f"""
WITH {RULE_STEPS}
SELECT prev_city AS from_city, city AS to_city, count(*) AS event_count,
       count(DISTINCT passport) AS passport_count,
       count(*) FILTER (card_num = prev_card_num) AS same_card, min(gap) AS min_gap,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap
FROM (SELECT *, (micros // 1000000)::INT AS gap FROM fast_trips)
GROUP BY prev_city, city
"""

ENRICH_TRANSACTIONS = """
WITH daily AS (
    FROM terminal_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, effective_from ORDER BY terminal_city DESC, terminal_type DESC
    ) = 1
)
SELECT transaction_id, transaction_date, amount, t.card_num, terminal, c.account, client_id,
       passport_num, terminal_type, terminal_city, effective_from AS snapshot_dt
FROM card_transactions t
LEFT JOIN cards c ON c.card_num = t.card_num
LEFT JOIN accounts a ON a.account = c.account
LEFT JOIN bank_clients ON client_id = client
ASOF LEFT JOIN daily ON terminal = terminal_id AND transaction_date::DATE >= effective_from
"""

# CTEs that build ``sessions`` from the input relation ``facts``.
SESSION_STEPS = """
marked AS (
    SELECT *, coalesce(transaction_date > lag(transaction_date) OVER history + INTERVAL 20 MINUTE,
                       true) AS opens
    FROM facts WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW history AS (PARTITION BY card_num ORDER BY transaction_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY transaction_date)
              AS session_no
    FROM marked
),
sessions AS (
    SELECT card_num, min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
           count(*) AS operations, count(*) FILTER (oper_result = 'REJECT') AS rejects,
           coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2)
               AS success_amount
    FROM numbered GROUP BY card_num, session_no
)
"""

CARD_SESSIONS = (
    f"WITH facts AS (FROM card_transactions), {SESSION_STEPS} SELECT * FROM sessions"
)

AMOUNT_OUTLIERS = """
WITH spent AS (FROM card_transactions WHERE oper_result = 'SUCCESS' AND amount > 0),
medians AS (
    SELECT card_num, oper_type, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM spent GROUP BY card_num, oper_type HAVING count(*) >= 20
),
spreads AS (
    SELECT card_num, oper_type, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(10, 2)
               AS median_deviation
    FROM spent JOIN medians USING (card_num, oper_type) GROUP BY card_num, oper_type, median_amount
)
SELECT transaction_id, transaction_date, card_num, oper_type, amount, median_amount,
       median_deviation
FROM spent JOIN spreads USING (card_num, oper_type)
WHERE median_deviation > 0 AND amount > median_amount + 10 * median_deviation
"""

COMMON_POINTS_OF_PURCHASE = f"""
WITH {VERDICT_STEPS},
visits AS (
    SELECT *, min(transaction_date) FILTER (is_fraud) OVER (PARTITION BY card_num) AS fraud_time
    FROM card_transactions LEFT JOIN verdicts USING (transaction_id)
    WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL
),
terminals AS (
    SELECT terminal, count(DISTINCT card_num) AS card_count,
           count(DISTINCT card_num) FILTER (
               transaction_date < fraud_time AND transaction_date >= fraud_time - INTERVAL 336 HOUR
           ) AS victim_count
    FROM visits WHERE terminal IS NOT NULL GROUP BY terminal
)
SELECT *, victim_count / card_count AS victim_share,
       victim_share / (sum(victim_count) OVER () / sum(card_count) OVER ()) AS lift
FROM terminals QUALIFY victim_count >= 3
"""

RISK_PROPAGATION = f"""
WITH RECURSIVE {VERDICT_STEPS},
edges AS (
    SELECT DISTINCT 'card:' || card_num AS a, 'terminal:' || terminal AS b FROM card_transactions
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL
),
seeds AS (
    SELECT DISTINCT 'card:' || card_num AS b, 1::DOUBLE AS seed
    FROM card_transactions JOIN verdicts USING (transaction_id) WHERE is_fraud
),
arcs AS MATERIALIZED (
    SELECT a, b, coalesce(seed, 0) AS seed
    FROM (FROM edges UNION ALL SELECT b, a FROM edges) LEFT JOIN seeds USING (b)
),
scores(step, node, degree, risk) AS (
    SELECT 0, b, count(*), seed FROM arcs GROUP BY b, seed
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 * seed + 0.85 * avg(risk)
    FROM scores JOIN arcs ON a = node WHERE step < 10 GROUP BY step, b, seed
)
SELECT split_part(node, ':', 1) AS node_kind, node[strpos(node, ':') + 1:] AS node_id, degree, risk
FROM scores WHERE step = 10
"""

LINK_STEPS = """
links AS (
    SELECT a.client_id AS here, b.client_id AS there
    FROM bank_clients a JOIN bank_clients b USING (passport_num) WHERE passport_num <> ''
    UNION
    SELECT a.client_id, b.client_id
    FROM bank_clients a JOIN bank_clients b USING (phone) WHERE phone <> ''
),
blocked AS (
    SELECT client_id FROM bank_clients SEMI JOIN passport_blacklist ON passport = passport_num
)
"""

LINKED_CLIENT_GROUPS = f"""
WITH RECURSIVE {LINK_STEPS},
reached(client_id, other) AS (
    SELECT client_id, client_id FROM bank_clients
    UNION
    SELECT client_id, there FROM reached JOIN links ON here = other
)
SELECT client_id, group_id, count(*) OVER members AS group_size,
       count(DISTINCT nullif(passport_num, '')) OVER members AS passport_count,
       count(is_blocked) OVER members AS blocked_clients
FROM (SELECT client_id, min(other) AS group_id FROM reached GROUP BY client_id)
JOIN bank_clients USING (client_id)
LEFT JOIN (SELECT *, true AS is_blocked FROM blocked) USING (client_id)
WINDOW members AS (PARTITION BY group_id)
"""

HOPS_TO_BLOCKED_PASSPORT = f"""
WITH RECURSIVE {LINK_STEPS},
reached(client_id, hops, nearest_blocked) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM blocked
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_blocked)
    FROM reached JOIN links ON here = client_id
    WHERE there NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY there
)
SELECT * FROM reached
"""

REVIEW_BACKLOG = f"""
WITH {RULE_STEPS},
alerts AS (
    SELECT event_type, raised_on, if(decided_on < raised_on, raised_on, decided_on) AS settled_on
    FROM (
        SELECT event_type, transaction_id, min(load_dt) AS raised_on
        FROM events WHERE transaction_id IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN (
        SELECT transaction_id, min(decided_dt) AS decided_on
        FROM case_verdicts WHERE is_fraud IS NOT NULL GROUP BY ALL
    ) USING (transaction_id)
),
days AS (SELECT DISTINCT event_type, unnest([raised_on, settled_on]) AS queue_date FROM alerts),
aged AS (
    SELECT *, CASE WHEN raised_on <= queue_date AND coalesce(settled_on > queue_date, true)
                   THEN (queue_date - raised_on)::INT END AS age
    FROM days JOIN alerts USING (event_type) WHERE queue_date IS NOT NULL
)
SELECT event_type, queue_date, count(*) FILTER (raised_on = queue_date) AS raised,
       count(*) FILTER (settled_on = queue_date) AS settled, count(age) AS waiting,
       max(age) AS oldest_days, quantile_disc(age, 0.5) AS median_days
FROM aged GROUP BY ALL
"""
