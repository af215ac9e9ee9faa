"""DuckDB SQL equivalents of the report queries."""

from postsieve.queries import shared_sql
from postsieve.queries.shared_sql import (
    IS_PERMANENT,
    IS_TRANSIENT,
    NOW,
    SECTION_KEY,
    section_case_sql,
    normalize_address_sql,
    is_suppressed_sql,
    aggregate_by_address_sql,
)

_COUNTS = f"""count(*) AS total_count, count(*) FILTER ({IS_PERMANENT}) AS permanent_count,
              count(*) FILTER ({IS_TRANSIENT}) AS transient_count"""
_REASON = section_case_sql(
    "Permanent bounce observed",
    "Transient bounce reached 3-hit rule",
    "Transient bounce reached 2-hit watch threshold",
    "Single transient bounce",
)
_TITLE = section_case_sql(
    "Recommended removals - permanent",
    "Recommended removals - transient repeaters",
    "Recommended watch",
    "Recommended ignores",
)

RECIPIENT_FACTS = shared_sql.RECIPIENT_FACTS

ADDRESS_TRIAGE = f"""
SELECT *, {section_case_sql("remove now", "remove now", "watch", "ignore for now")} AS decision_bucket,
       {_REASON} AS decision_reason, {section_case_sql(0, 0, 1, 2)} AS decision_priority
FROM ({aggregate_by_address_sql("true", _COUNTS)})
"""

TRIAGE_BUCKET_ROWS = f"""
WITH triage AS (
    SELECT email_address, last_seen, permanent_count, transient_count, decision_bucket FROM ({ADDRESS_TRIAGE})
)
SELECT 'remove now' AS bucket_filter, * FROM triage WHERE decision_bucket = 'remove now'
UNION ALL SELECT 'watch', * FROM triage WHERE transient_count = 2
UNION ALL SELECT 'ignore for now', * FROM triage WHERE decision_bucket = 'ignore for now'
"""

TRIAGE_SUMMARY = f"""
WITH passing AS (
    SELECT bucket_filter, decision_bucket FROM ({TRIAGE_BUCKET_ROWS})
    UNION ALL SELECT 'all', decision_bucket FROM ({ADDRESS_TRIAGE})
)
SELECT bucket_filter, count(decision_bucket) AS total_addresses,
       count(*) FILTER (decision_bucket = 'remove now') AS remove_now,
       count(*) FILTER (decision_bucket = 'watch') AS watch,
       count(*) FILTER (decision_bucket = 'ignore for now') AS ignore_for_now
FROM (VALUES ('all'), ('remove now'), ('watch'), ('ignore for now')) filters(bucket_filter)
LEFT JOIN passing USING (bucket_filter)
GROUP BY bucket_filter
"""

_NUMBERED = f"""
SELECT {SECTION_KEY} AS section_key,
       row_number() OVER (PARTITION BY {SECTION_KEY} ORDER BY last_seen DESC, email_address) AS position, *
FROM ({ADDRESS_TRIAGE})
"""
_LISTED = f"{_NUMBERED} QUALIFY position <= 50"

TRIAGE_SECTIONS = f"SELECT * FROM ({_LISTED}) WHERE decision_bucket = 'remove now'"

TRANSIENT_REVIEW = f"""
SELECT * EXCLUDE (bounce_type) FROM ({aggregate_by_address_sql(IS_TRANSIENT, "count(*) AS transient_count")})
"""

TRIAGE_REPORT_CSV = f"""
SELECT {_TITLE} AS section, decision_bucket, decision_reason, email_address, total_count, permanent_count,
       transient_count, last_seen, coalesce(bounce_type, '') AS bounce_type,
       coalesce(bounce_subtype, '') AS bounce_subtype, coalesce(diagnostic_code, '') AS diagnostic_code,
       coalesce(last_subject, '') AS last_subject, coalesce(last_message_id, '') AS last_message_id,
       coalesce(last_ses_message_id, '') AS last_ses_message_id
FROM ({ADDRESS_TRIAGE})
"""

TRIAGE_REPORT_JSON = f"""
SELECT section_key, coalesce(position, 0)::INTEGER AS position, email_address, last_seen, total_count, decision_reason,
       total_addresses, remove_now, watch, ignore_for_now,
       (SELECT label FROM scan_state ORDER BY updated_at DESC, label LIMIT 1) AS last_scan_label,
       (SELECT last_uid FROM scan_state ORDER BY updated_at DESC, label LIMIT 1) AS last_scan_uid
FROM (VALUES ('remove-now-permanent'), ('remove-now-transient'), ('watch'), ('ignore')) sections(section_key)
LEFT JOIN ({_LISTED}) USING (section_key)
JOIN ({TRIAGE_SUMMARY}) ON bucket_filter = 'all'
"""

TRIAGE_REPORT_FULL = f"""
WITH scan AS (SELECT * FROM scan_state ORDER BY updated_at DESC, label LIMIT 1)
SELECT section_key, coalesce(position, 0) AS position, numbered.* EXCLUDE (section_key, position),
       total_addresses, remove_now, watch, ignore_for_now, (SELECT label FROM scan) AS last_scan_label,
       (SELECT last_uid FROM scan) AS last_scan_uid, (SELECT updated_at FROM scan) AS last_scan_at,
       {NOW} AS generated_at
FROM (VALUES ('remove-now-permanent'), ('remove-now-transient'), ('watch'), ('ignore')) sections(section_key)
LEFT JOIN ({_NUMBERED}) numbered USING (section_key)
JOIN ({TRIAGE_SUMMARY}) ON bucket_filter = 'all'
"""

SUPPRESSION_EXPORT = aggregate_by_address_sql("true")

SEND_LIST_SCRUB = f"""
WITH listed AS (
    SELECT list_name, {normalize_address_sql("email_address")} AS email_address, count(*) AS entries,
           min(added_at) AS first_added_at
    FROM send_list GROUP BY 1, 2
)
SELECT listed.*,
       CASE WHEN listed.email_address = '' THEN 'blank' WHEN {is_suppressed_sql("listed.email_address")} THEN 'suppressed'
            WHEN decision_bucket = 'remove now' THEN 'remove' WHEN decision_bucket = 'watch' THEN 'watch'
            ELSE 'send' END AS verdict,
       coalesce(total_count, 0) AS bounces
FROM listed LEFT JOIN ({ADDRESS_TRIAGE}) USING (email_address)
"""
