"""DuckDB reference queries for the jobs' exact outputs, used by the tests to verify results."""

# The counts and the base rules of ``quality_verdicts``.
BASE_QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS three
    FROM texts
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT first + step) AS places
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Expected digests of the decoded text in ``token_round_trip``.
TEXT_DIGESTS = (
    "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
)
