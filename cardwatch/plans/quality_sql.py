"""DuckDB SQL reference queries for the exact results of :mod:`cardwatch.plans.quality`."""

from cardwatch.plans.loading_sql import LINE_STEPS

LANDING_FILE_MANIFEST = r"""
WITH files AS (
    SELECT file_name, max(arrived_at) AS arrived_at, string_split(file_name, '_') AS pieces
    FROM (FROM transaction_lines UNION ALL BY NAME FROM workbook_files) GROUP BY file_name
),
named AS (
    SELECT file_name,
           CASE WHEN starts_with(file_name, 'transactions') THEN 'transactions'
                WHEN starts_with(file_name, 'terminals') THEN 'terminals'
                WHEN starts_with(file_name, 'passport_blacklist') THEN 'passport_blacklist'
                ELSE 'other' END AS feed,
           if(len(pieces) > 1, array_to_string(pieces[:-2], '_'), NULL) AS sender,
           if(len(pieces) > 1 AND regexp_full_match(pieces[-1], '[0-9]{8}\.[^.]*')
                  AND pieces[-1][5:8] <> '0000',
              try_strptime(pieces[-1][:8], '%d%m%Y')::DATE, NULL) AS file_date,
           arrived_at
    FROM files
)
SELECT *, (file_date - 1 - (SELECT max(e.file_date) FROM named e
                            WHERE e.sender = n.sender AND e.file_date < n.file_date))::INT
          AS days_missing
FROM named n
"""

FILE_LOAD_RECONCILIATION = f"""
WITH {LINE_STEPS},
totals AS (
    SELECT file_name, count(good) AS data_lines, count(*) FILTER (NOT good) AS bad_lines,
           coalesce(sum(amount) FILTER (good), 0)::DECIMAL(20, 2) AS good_amount,
           min(transaction_date) FILTER (good) AS first_time,
           max(transaction_date) FILTER (good) AS last_time,
           count(*) FILTER (
               good AND transaction_id IN (SELECT transaction_id FROM card_transactions)
           ) AS known_lines
    FROM (SELECT DISTINCT file_name FROM transaction_lines)
    LEFT JOIN (SELECT *, verdict = 'loaded' AS good FROM checked) USING (file_name)
    WHERE starts_with(file_name, 'transactions')
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN bad_lines > 0 THEN 'failed' ELSE 'loaded' END
           AS outcome,
       * EXCLUDE (file_name)
FROM totals
"""

REDELIVERED_FILES = """
WITH files AS (
    SELECT file_name, max(arrived_at) AS arrived_at,
           list(line_text ORDER BY line_text) FILTER (line_no <> 1 AND line_text <> '') AS content
    FROM transaction_lines WHERE starts_with(file_name, 'transactions') GROUP BY file_name
)
SELECT file_name, len(content) AS data_lines,
       first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
       original_file <> file_name AS is_repeat
FROM files WHERE len(content) > 0
"""

INTEGRITY_AUDIT = """
SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'unknown_card' AS check_name, card_num AS key_value, 1 AS threshold
    FROM card_transactions ANTI JOIN cards USING (card_num)
    UNION ALL
    SELECT 'unknown_terminal', terminal, 1
    FROM card_transactions ANTI JOIN terminal_snapshots ON terminal = terminal_id
    UNION ALL
    SELECT 'unknown_account', account, 1 FROM cards ANTI JOIN accounts USING (account)
    UNION ALL
    SELECT 'unknown_client', client, 1 FROM accounts ANTI JOIN bank_clients ON client = client_id
    UNION ALL
    SELECT 'repeated_transaction_id', transaction_id, 2
    FROM card_transactions WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT 'shared_passport', passport_num, 2 FROM bank_clients WHERE passport_num IS NOT NULL
)
GROUP BY check_name, key_value, threshold HAVING row_count >= threshold
"""

RECOVERABLE_LINKS = r"""
WITH known AS (
    SELECT 'card_num' AS column_name, card_num AS spelling FROM cards
    UNION SELECT 'terminal', terminal_id FROM terminal_snapshots
),
used AS (
    SELECT column_name, spelling, count(*) AS operations
    FROM card_transactions UNPIVOT (spelling FOR column_name IN (card_num, terminal))
    ANTI JOIN known USING (column_name, spelling) GROUP BY ALL
)
SELECT column_name, u.spelling AS written_as, min(k.spelling) AS known_as, operations
FROM (SELECT *, upper(regexp_replace(spelling, '[^\pL0-9]', '', 'g')) AS bare FROM used) u
JOIN (SELECT *, upper(regexp_replace(spelling, '[^\pL0-9]', '', 'g')) AS bare FROM known) k
USING (column_name, bare)
WHERE bare <> '' GROUP BY ALL HAVING count(*) = 1
"""

UNLISTED_TERMINAL_USE = """
WITH lists AS (
    SELECT DISTINCT terminal_id AS terminal, effective_from AS list_day FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL
)
SELECT terminal,
       CASE WHEN opened < list_day THEN 'removed' WHEN opened > list_day THEN 'not_yet_listed'
            ELSE 'never_listed' END AS situation,
       count(*) AS operations,
       coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amount,
       min(transaction_date) AS first_used, max(transaction_date) AS last_used
FROM card_transactions
ASOF JOIN (SELECT DISTINCT list_day FROM lists) ON transaction_date::DATE >= list_day
ANTI JOIN lists USING (terminal, list_day)
LEFT JOIN (SELECT terminal, min(list_day) AS opened FROM lists GROUP BY terminal) USING (terminal)
WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
"""

TRANSACTION_COLUMN_PROFILE = """
WITH counted AS (
    SELECT load_dt, column_name, cell, count(*) AS n
    FROM (SELECT load_dt, COLUMNS(* EXCLUDE (load_dt))::VARCHAR FROM card_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
    ))
    GROUP BY ALL
)
SELECT load_dt, column_name, sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       max(length(cell)) FILTER (column_name NOT IN ('transaction_date', 'amount'))::INT
           AS max_length
FROM counted GROUP BY load_dt, column_name
"""

LATE_ARRIVAL_REPORT = """
SELECT *, sum(operations) OVER (PARTITION BY event_date ORDER BY lag_days)
          / sum(operations) OVER (PARTITION BY event_date) AS share_complete
FROM (
    SELECT transaction_date::DATE AS event_date, (load_dt - event_date)::INT AS lag_days,
           count(*) AS operations, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
    FROM card_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
"""

NORMALIZE_CLIENTS = """
WITH digits AS (
    SELECT *, concat_ws(' ', last_name, first_name, patronymic) AS full_name,
           regexp_replace(passport_num, '[^0-9]', '', 'g') AS p,
           regexp_replace(phone, '[^0-9]', '', 'g') AS dialled,
           if(length(dialled) = 11 AND dialled[1] IN ('7', '8'), dialled[2:], dialled) AS t
    FROM bank_clients
)
SELECT client_id,
       nullif(trim(regexp_replace(full_name, ' +', ' ', 'g'), ' '), '') AS fio,
       if(length(p) = 10, p[:4] || ' ' || p[5:], NULL) AS passport,
       if(length(t) = 10, format('+7 {} {}-{}-{}', t[:3], t[4:6], t[7:8], t[9:]), NULL) AS phone,
       EXISTS (FROM passport_blacklist b WHERE b.passport = passport_num) AS listed_exact,
       EXISTS (FROM passport_blacklist b
               WHERE regexp_replace(b.passport, '[^0-9]', '', 'g') = p AND length(p) = 10)
           AS listed_normalized
FROM digits
"""
