"""DuckDB SQL reference queries for :mod:`cardwatch.plans.loading`.

Constants ending in ``_STEPS`` are common table expressions shared by several queries.
The queries cannot read workbooks directly, so they read workbook rows from two additional tables,
``staged_blacklist`` and ``staged_terminals``.
"""

from cardwatch.tables import OPERATION_COLUMNS

SEED_HOLDER_TABLES = """
WITH longest AS (
    SELECT 'cards' AS table_name, greatest(length(card_num), length(account)) AS size FROM cards
    UNION ALL
    SELECT 'accounts', greatest(length(account), length(client)) FROM accounts
    UNION ALL
    SELECT 'bank_clients',
           greatest(length(client_id), length(last_name), length(first_name), length(patronymic),
                    length(passport_num), length(phone))
    FROM bank_clients
)
SELECT table_name, count(*) FILTER (size <= 128) AS rows_loaded,
       count(*) FILTER (size > 128) AS rows_refused
FROM (VALUES ('cards'), ('accounts'), ('bank_clients')) AS names(table_name)
LEFT JOIN longest USING (table_name)
GROUP BY table_name
"""

HOLDER_CHAIN = """
SELECT client_id, a.account, c.card_num, passport_num, valid_to, count(load_dt) AS operations,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amount,
       max(transaction_date) AS last_used
FROM bank_clients
LEFT JOIN accounts a ON a.client = client_id
LEFT JOIN cards c ON c.account = a.account
LEFT JOIN card_transactions t ON t.card_num = c.card_num
GROUP BY ALL
"""

LINE_STEPS = """
fields AS (
    SELECT file_name, line_no, arrived_at, len(f) > 7 AS has_surplus,
           nullif(f[1], '') AS transaction_id, nullif(f[2], '') AS transaction_date,
           nullif(f[3], '') AS amount, nullif(f[4], '') AS card_num,
           nullif(f[5], '') AS oper_type, nullif(f[6], '') AS oper_result,
           nullif(f[7], '') AS terminal
    FROM (SELECT *, string_split(line_text, ';') AS f FROM transaction_lines)
    WHERE starts_with(file_name, 'transactions') AND line_no <> 1 AND line_text <> ''
),
parsed AS (
    SELECT *,
           try_strptime(trim(transaction_date, ' '), '%Y-%m-%d %H:%M:%S') AS moment,
           try_cast(replace(trim(amount, ' '), ',', '.') AS DECIMAL(18, 2)) AS money
    FROM fields
),
checked AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN has_surplus THEN 'too_many_fields'
                WHEN strftime(moment, '%Y-%m-%d %H:%M:%S')
                     IS DISTINCT FROM trim(transaction_date, ' ') OR year(moment) < 1
                    THEN 'bad_date'
                WHEN NOT regexp_full_match(trim(amount, ' '), '-?[0-9]+([.,][0-9]+)?')
                    THEN 'bad_amount'
                WHEN amount IS NOT NULL AND (money IS NULL OR abs(money) > 99999999.99)
                    THEN 'amount_overflow'
                WHEN greatest(length(card_num), length(oper_type), length(oper_result),
                              length(terminal)) > 32 THEN 'text_too_long'
                ELSE 'loaded' END AS verdict,
           left(transaction_id, 32) AS transaction_id, moment AS transaction_date,
           try_cast(money AS DECIMAL(10, 2)) AS amount, card_num, oper_type, oper_result, terminal
    FROM parsed
)
"""

STAGE_TRANSACTION_FILES = f"""
WITH {LINE_STEPS}
SELECT * EXCLUDE (arrived_at, has_surplus) FROM fields WHERE NOT has_surplus
"""

LOAD_TRANSACTION_FACTS = f"""
WITH {LINE_STEPS}
SELECT * EXCLUDE (arrived_at, verdict) FROM checked
QUALIFY bool_and(verdict = 'loaded') OVER (PARTITION BY file_name)
"""

LOAD_TRANSACTIONS_LENIENT = f"""
WITH {LINE_STEPS}
SELECT * EXCLUDE (arrived_at) FROM checked WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, verdict FROM checked WHERE verdict <> 'loaded'
"""

DEDUP_TRANSACTIONS = """
SELECT *, count(*) OVER same_id AS copies,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal))
           OVER same_id > 1 AS conflicting
FROM card_transactions
WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_dt DESC, transaction_date, amount, card_num, oper_type, oper_result, terminal
) = 1
UNION ALL
SELECT *, 1, false FROM card_transactions WHERE transaction_id IS NULL
"""

MERGE_TRANSACTIONS = f"""
WITH {LINE_STEPS},
stored AS (
    SELECT * EXCLUDE (load_dt, copies, conflicting) FROM ({DEDUP_TRANSACTIONS})
    WHERE transaction_id IS NOT NULL
),
sent AS (
    SELECT * EXCLUDE (file_name, line_no, arrived_at, verdict) FROM checked
    WHERE verdict = 'loaded' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN sent USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (transaction_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM sent EXCEPT FROM stored) SEMI JOIN stored USING (transaction_id)
"""

LOAD_PASSPORT_BLACKLIST = """
SELECT passport AS passport_num, entry_dt FROM passport_blacklist
QUALIFY row_number() OVER (PARTITION BY passport ORDER BY entry_dt NULLS LAST) = 1
"""

MERGE_PASSPORT_BLACKLIST = """
WITH sides AS (
    SELECT passport, entry_dt, true AS stored FROM passport_blacklist
    UNION ALL SELECT passport, entry_dt, false FROM staged_blacklist
)
SELECT passport AS passport_num, min(s.entry_dt) AS entry_dt,
       CASE WHEN NOT bool_or(stored) THEN 'inserted'
            WHEN min(s.entry_dt) IS DISTINCT FROM min(s.entry_dt) FILTER (stored) THEN 'backdated'
            ELSE 'kept' END AS merge_action
FROM sides s WHERE passport IS NOT NULL GROUP BY passport
"""

_LATEST_ROWS = """
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from AS last_seen
FROM ({rows}) WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY terminal_id
    ORDER BY effective_from DESC, terminal_city DESC, terminal_address DESC, terminal_type DESC
) = 1
"""

MERGE_CURRENT_TERMINALS = f"""
WITH both_sides AS (FROM terminal_snapshots UNION ALL BY NAME FROM staged_terminals)
SELECT n.*,
       CASE WHEN o.terminal_id IS NULL THEN 'inserted'
            WHEN [n.terminal_type, n.terminal_city, n.terminal_address] IS DISTINCT FROM
                 [o.terminal_type, o.terminal_city, o.terminal_address] THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM ({_LATEST_ROWS.format(rows="FROM both_sides")}) n
LEFT JOIN ({_LATEST_ROWS.format(rows="FROM terminal_snapshots")}) o ON o.terminal_id = n.terminal_id
"""

LOAD_TERMINAL_HISTORY = """
WITH followed AS (
    SELECT *, row_number() OVER history AS place, lead(terminal_address) OVER history AS successor
    FROM terminal_snapshots
    WINDOW history AS (
        PARTITION BY terminal_id
        ORDER BY effective_from, terminal_address, terminal_city, terminal_type
    )
),
judged AS (
    SELECT * EXCLUDE (successor),
           successor IS NOT NULL AND successor IS DISTINCT FROM terminal_address AS closed
    FROM followed
)
SELECT * EXCLUDE (place, closed), effective_from AS effective_to, 1 AS deleted_flg
FROM judged WHERE closed
UNION ALL
SELECT * EXCLUDE (place, closed), DATE '5999-12-31', 0
FROM judged WHERE NOT closed
QUALIFY place = min(place) OVER (PARTITION BY terminal_id, terminal_address)
"""

# One row per terminal and snapshot date since its first appearance, including dates it is absent.
TERMINAL_DAY_STEPS = """
listed AS (
    SELECT *, true AS present FROM terminal_snapshots WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, effective_from
        ORDER BY terminal_address DESC, terminal_city DESC, terminal_type DESC
    ) = 1
),
terminal_days AS (
    SELECT terminal_id, effective_from, terminal_type, terminal_city, terminal_address,
           coalesce(present, false) AS present
    FROM (SELECT terminal_id, min(effective_from) AS opened FROM listed GROUP BY ALL)
    JOIN (SELECT DISTINCT effective_from FROM listed) ON effective_from >= opened
    LEFT JOIN listed USING (terminal_id, effective_from)
),
turning_points AS (
    SELECT *, lag(present, 1, false) OVER days AS was_present,
           lag(terminal_type) OVER days AS old_type, lag(terminal_city) OVER days AS old_city,
           lag(terminal_address) OVER days AS old_address
    FROM terminal_days
    WINDOW days AS (PARTITION BY terminal_id ORDER BY effective_from)
    QUALIFY present <> was_present OR terminal_type IS DISTINCT FROM old_type
         OR terminal_city IS DISTINCT FROM old_city OR terminal_address IS DISTINCT FROM old_address
)
"""

TERMINAL_VERSIONS = f"""
WITH {TERMINAL_DAY_STEPS}
SELECT terminal_id, if(present, terminal_type, old_type) AS terminal_type,
       if(present, terminal_city, old_city) AS terminal_city,
       if(present, terminal_address, old_address) AS terminal_address, effective_from,
       lead(effective_from - 1, 1, DATE '5999-12-31')
           OVER (PARTITION BY terminal_id ORDER BY effective_from) AS effective_to,
       if(present, 0, 1) AS deleted_flg
FROM turning_points
"""

TERMINAL_CHANGES = f"""
WITH {TERMINAL_DAY_STEPS}
SELECT terminal_id, effective_from AS change_dt,
       CASE WHEN NOT was_present THEN 'added'
            WHEN NOT present THEN 'removed'
            WHEN terminal_city IS DISTINCT FROM old_city
              OR terminal_address IS DISTINCT FROM old_address THEN 'moved'
            ELSE 'retyped' END AS change_kind,
       old_type, old_city, old_address,
       terminal_type AS new_type, terminal_city AS new_city, terminal_address AS new_address
FROM turning_points
WHERE effective_from > (SELECT min(effective_from) FROM listed)
"""

_DELIVERY_STEPS = f"""
sent AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY file_name ORDER BY turn NULLS FIRST)::INT AS delivery_no
    FROM (
        SELECT *, NULL AS turn FROM transaction_lines
        UNION ALL SELECT *, arrived_at FROM redelivered_lines
    )
    WHERE starts_with(file_name, 'transactions')
),
headers AS (
    SELECT file_name, delivery_no, max(arrived_at) AS arrived_at,
           max(line_text) FILTER (line_no = 1) AS header,
           string_split(regexp_replace(header, '^\\x{{feff}}', ''), ';') AS h
    FROM sent GROUP BY ALL
),
fields AS (
    SELECT file_name, line_no, delivery_no, len(f) > len(h) AS has_surplus,
           {", ".join(f"nullif(f[list_position(h, '{name}')], '') AS {name}" for name in OPERATION_COLUMNS)}
    FROM (SELECT *, string_split(line_text, ';') AS f FROM sent)
    JOIN headers USING (file_name, delivery_no)
    WHERE line_no <> 1 AND line_text <> ''
),
{LINE_STEPS[LINE_STEPS.index("parsed AS") :].replace("arrived_at", "delivery_no")},
deliveries AS (
    SELECT file_name, delivery_no, arrived_at, count(line_no) AS data_lines,
           coalesce(sum(amount), 0) AS amount,
           list_sort([name FOR name IN h IF name IN {list(OPERATION_COLUMNS)}])
               IS NOT DISTINCT FROM {sorted(OPERATION_COLUMNS)}
               AND count(*) FILTER (verdict <> 'loaded') = 0 AS is_sound
    FROM headers LEFT JOIN checked USING (file_name, delivery_no)
    GROUP BY file_name, delivery_no, arrived_at, h
),
loaded AS (
    FROM deliveries WHERE is_sound AND data_lines > 0
    QUALIFY delivery_no = min(delivery_no) OVER (PARTITION BY file_name)
)
"""

LOAD_CORRECTED_BATCH = f"""
WITH {_DELIVERY_STEPS}
SELECT file_name, delivery_no, line_no, {", ".join(OPERATION_COLUMNS)}
FROM checked SEMI JOIN loaded USING (file_name, delivery_no)
"""

REUSED_FILE_NAMES = f"""
WITH {_DELIVERY_STEPS},
later AS (
    SELECT d.*, l.delivery_no AS loaded_no, d.amount - l.amount AS change
    FROM deliveries d JOIN loaded l ON d.file_name = l.file_name AND d.delivery_no > l.delivery_no
),
balances AS (
    SELECT d.file_name, d.delivery_no, sum(if(c.delivery_no = loaded_no, -1, 1)) AS excess
    FROM later d JOIN checked c
        ON c.file_name = d.file_name AND c.delivery_no IN (d.delivery_no, loaded_no)
    WHERE is_sound GROUP BY d.file_name, d.delivery_no, c.{", c.".join(OPERATION_COLUMNS)}
)
SELECT file_name, delivery_no, arrived_at, loaded_no, data_lines,
       CASE WHEN NOT is_sound THEN 'faulty' WHEN bool_and(excess = 0) THEN 'repeat'
            ELSE 'changed' END AS finding,
       sum(greatest(excess, 0)) FILTER (is_sound)::BIGINT AS rows_added,
       sum(greatest(-excess, 0)) FILTER (is_sound)::BIGINT AS rows_dropped,
       if(is_sound, change, NULL)::DECIMAL(20, 2) AS amount_change
FROM later LEFT JOIN balances USING (file_name, delivery_no)
GROUP BY file_name, delivery_no, arrived_at, loaded_no, data_lines, is_sound, change
"""

# The output of ``compact_fact_table``, excluding its file count columns.
TOTALS_PER_EVENT_DAY = """
SELECT transaction_date::DATE AS event_date, count(*) AS operations,
       count(DISTINCT load_dt)::INT AS loads, count(DISTINCT transaction_id) AS distinct_ids,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM card_transactions GROUP BY ALL
"""
