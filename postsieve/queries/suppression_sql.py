"""DuckDB SQL equivalents of the suppression queries."""

from postsieve.queries.shared_sql import (
    IS_PERMANENT,
    IS_TRANSIENT,
    RECIPIENT_FACTS,
    normalize_address_sql,
    is_suppressed_sql,
    aggregate_by_address_sql,
    strip_whitespace_sql,
    utc_date_sql,
)

PENDING = f"SELECT * FROM ({aggregate_by_address_sql(IS_PERMANENT)}) p WHERE NOT {is_suppressed_sql('p.email_address')}"
POSITION = "row_number() OVER (ORDER BY last_seen DESC, email_address)"

SUPPRESSION_LIST_BY_CLASS = f"""
SELECT * FROM ({aggregate_by_address_sql(f"{IS_TRANSIENT} AND lower(bounce_subtype) = 'mailboxfull'")}) p
WHERE NOT {is_suppressed_sql("p.email_address")}
"""

SUPPRESSION_FLAGS = f"SELECT *, {is_suppressed_sql(normalize_address_sql('s.email_address'))} AS suppressed FROM send_list s"

CANDIDATE_LOOKUP = f"""
SELECT * FROM ({PENDING})
WHERE email_address <> '' AND email_address IN (SELECT lower({strip_whitespace_sql("s.email_address")}) FROM send_list s)
"""

PENDING_CANDIDATES = f"SELECT ({POSITION})::INTEGER AS position, * FROM ({PENDING}) QUALIFY position <= 100"

PERMANENT_ROLLUP = f"SELECT email_address, bounce_count, last_seen, bounce_subtype FROM ({aggregate_by_address_sql(IS_PERMANENT)})"

PENDING_BY_CLASS = f"""
WITH typed AS (SELECT * FROM ({RECIPIENT_FACTS}) WHERE bounce_type <> ''),
classed AS (
    SELECT email_address, lower(bounce_type) AS bounce_type, lower(bounce_subtype) AS bounce_subtype
    FROM typed WHERE bounce_subtype <> ''
    UNION SELECT email_address, lower(bounce_type), '' FROM typed
)
SELECT bounce_type, bounce_subtype, count(*) AS addresses,
       count(*) FILTER (NOT {is_suppressed_sql("classed.email_address")}) AS pending
FROM classed GROUP BY bounce_type, bounce_subtype
"""

SUPPRESSION_STATUS = f"""
SELECT (SELECT count(*) FROM ({PENDING})) AS pending, count(*) FILTER (status = 'success') AS successful,
       count(*) FILTER (status = 'error') AS failed
FROM suppression_ledger
"""

RECENT_SUBMISSIONS = """
SELECT (row_number() OVER (ORDER BY date_trunc('second', last_attempt_at) DESC, email_address))::INTEGER AS position, *
FROM suppression_ledger QUALIFY position <= 10
"""

SUPPRESSION_DRY_RUN = f"""
SELECT position, (position + 9) // 10 AS batch_no, email_address, 'Permanent' AS source_bounce_type, bounce_subtype,
       'BOUNCE' AS aws_reason, last_seen, bounce_count
FROM (SELECT {POSITION} AS position, * FROM ({PENDING}))
"""

LEDGER_UPSERT = """
WITH last_attempt AS (
    SELECT DISTINCT ON (email_address) * FROM submission_attempts ORDER BY email_address, attempt_seq DESC
),
first_success AS (
    SELECT DISTINCT ON (email_address) * FROM submission_attempts WHERE status = 'success'
    ORDER BY email_address, attempt_seq
)
SELECT * FROM suppression_ledger ANTI JOIN last_attempt USING (email_address)
UNION ALL
SELECT email_address, a.source_bounce_type, a.source_bounce_subtype, a.aws_reason, a.status, a.bounce_count,
       a.last_seen, coalesce(l.submitted_at, s.attempted_at), a.attempted_at, a.last_error, a.attempted_at
FROM last_attempt a
LEFT JOIN first_success s USING (email_address)
LEFT JOIN suppression_ledger l USING (email_address)
"""

SUBMISSION_ERROR_CAUSES = rf"""
WITH failures AS (
    SELECT DISTINCT *, EXISTS (
        SELECT * FROM submission_attempts later
        WHERE later.email_address = f.email_address AND later.status = 'success' AND later.attempt_seq > f.attempt_seq
    ) AS made_good
    FROM submission_attempts f WHERE status = 'error'
)
SELECT {utc_date_sql("attempted_at")} AS attempt_day,
       coalesce(nullif(regexp_extract(last_error, '\(([A-Za-z]+)\)', 1), ''), 'unknown') AS error_code,
       count(*) AS attempts, count(DISTINCT email_address) AS addresses, count(*) FILTER (made_good) AS recovered
FROM failures GROUP BY 1, 2
"""

SUPPRESSION_DELAY = f"""
WITH starts AS (
    SELECT lower(email_address) AS email_address, min(created_at) AS started_at
    FROM bounce_recipients WHERE {IS_PERMANENT} GROUP BY 1
),
delays AS (
    SELECT date_trunc('week', {utc_date_sql("started_at")})::DATE AS week_start,
           IF(submitted_at < started_at, 0, epoch_us(submitted_at) - epoch_us(started_at)) AS delay_us
    FROM starts LEFT JOIN suppression_ledger USING (email_address)
)
SELECT week_start, count(*) AS addresses, count(delay_us) AS submitted,
       count(*) FILTER (delay_us <= 24 * 3600e6) AS within_day,
       count(*) FILTER (delay_us <= 168 * 3600e6) AS within_week,
       median(delay_us) / 3600e6 AS median_hours
FROM delays GROUP BY week_start
"""
