"""DuckDB SQL equivalents of the exact analytics queries, using plain window functions, self-joins and recursive CTEs."""

from postsieve.queries.reports_sql import ADDRESS_TRIAGE
from postsieve.queries.shared_sql import (
    IS_PERMANENT,
    IS_TRANSIENT,
    SECTION_KEY,
    WHITE_SPACE,
    extract_domain_sql,
    is_suppressed_sql,
    utc_date_sql,
)

_RECIPIENTS = f"""(
    SELECT * REPLACE (lower(email_address) AS email_address), {extract_domain_sql("lower(email_address)")} AS domain
    FROM bounce_recipients
)"""

REPORTED_INSTANT = r"""
IF(regexp_full_match(bounce_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
   try_cast(bounce_timestamp AS TIMESTAMPTZ), NULL)"""

DOMAIN_SCORECARD = f"""
SELECT {extract_domain_sql("email_address")} AS domain, count(*) AS addresses, sum(total_count)::BIGINT AS bounces,
       sum(permanent_count)::BIGINT AS permanent_bounces, sum(transient_count)::BIGINT AS transient_bounces,
       count(*) FILTER (decision_bucket = 'remove now') AS remove_now,
       count(*) FILTER (decision_bucket = 'watch') AS watch,
       count(*) FILTER ({is_suppressed_sql("t.email_address")}) AS suppressed,
       sum(permanent_count) / sum(total_count) AS permanent_share,
       first(email_address ORDER BY total_count DESC, email_address) AS top_address
FROM ({ADDRESS_TRIAGE}) t GROUP BY 1
"""

DOMAIN_SPIKES = f"""
WITH daily AS (
    SELECT domain, {utc_date_sql("created_at")} AS bounce_day, count(*) AS bounces,
           count(*) FILTER ({IS_TRANSIENT}) AS transient_bounces
    FROM {_RECIPIENTS} GROUP BY 1, 2
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(p.bounces), 0)::BIGINT FROM daily p
        WHERE p.domain = d.domain AND p.bounce_day BETWEEN d.bounce_day - 14 AND d.bounce_day - 1
    ) AS prior_bounces
    FROM daily d
)
SELECT * FROM compared
WHERE bounces >= 10 AND 14 * bounces > 3 * prior_bounces AND bounce_day >= (SELECT min(bounce_day) + 14 FROM daily)
"""

DOMAIN_TYPOS = f"""
WITH sizes AS (
    SELECT domain, count(DISTINCT email_address) AS addresses FROM {_RECIPIENTS} WHERE domain <> '' GROUP BY domain
),
places AS (
    SELECT s.domain AS a, s.addresses, l.domain AS b, l.addresses AS suggested_addresses,
           unnest(range(1, length(s.domain) + 2)) AS i
    FROM sizes s JOIN sizes l ON l.addresses >= 20 * s.addresses AND abs(length(s.domain) - length(l.domain)) <= 1
)
SELECT DISTINCT ON (a) a AS domain, addresses, b AS suggested_domain, suggested_addresses
FROM places
WHERE left(a, i - 1) = left(b, i - 1) AND (
    substr(a, i + 1) IN (substr(b, i), substr(b, i + 1)) OR substr(a, i) = substr(b, i + 1)
    OR substr(a, i) = substr(b, i + 1, 1) || substr(b, i, 1) || substr(b, i + 2)
)
ORDER BY a, suggested_addresses DESC, b
"""

MAIL_HOST_GROUPS = f"""
WITH RECURSIVE single_domain AS (
    SELECT event_id AS id, min(domain) AS domain FROM {_RECIPIENTS} GROUP BY event_id HAVING count(DISTINCT domain) = 1
),
payloads AS (SELECT id, IF(json_valid(raw_json), raw_json, NULL) -> '$.bounce.remoteMtaIp' AS ip FROM bounce_events),
ties AS (
    SELECT domain, ip ->> '$' AS server FROM single_domain JOIN payloads USING (id)
    WHERE domain <> '' AND json_type(ip) = 'VARCHAR' AND (ip ->> '$') <> ''
),
links AS (SELECT DISTINCT domain, server FROM ties),
neighbours AS (SELECT DISTINCT a.domain, b.domain AS other FROM links a JOIN links b USING (server)),
reach AS (
    SELECT domain, other FROM neighbours
    UNION SELECT r.domain, n.other FROM reach r JOIN neighbours n ON n.domain = r.other
),
grouped AS (SELECT domain, min(other) AS group_id FROM reach GROUP BY domain)
SELECT domain, count(DISTINCT server) AS servers, group_id, count(*) OVER (PARTITION BY group_id) AS group_domains,
       (sum(count(*)) OVER (PARTITION BY group_id))::BIGINT AS group_events
FROM ties JOIN grouped USING (domain) GROUP BY domain, group_id
"""

BOUNCE_VOLUME_ROLLUP = f"""
WITH dated AS (
    SELECT {utc_date_sql(f"coalesce({REPORTED_INSTANT}, e.created_at)")} AS d, date_trunc('month', d)::DATE AS m,
           coalesce(nullif(lower(bounce_type), ''), 'unknown') AS t,
           coalesce(nullif(lower(bounce_subtype), ''), 'unknown') AS s, event_id, email_address
    FROM {_RECIPIENTS} r JOIN bounce_events e ON e.id = r.event_id
)
SELECT CASE WHEN s IS NOT NULL THEN 'subtype' WHEN t IS NOT NULL THEN 'type' WHEN d IS NOT NULL THEN 'day'
            ELSE 'month' END AS grain,
       coalesce(d, m) AS bounce_day, coalesce(t, 'all') AS bounce_type, coalesce(s, 'all') AS bounce_subtype,
       count(*) AS bounces, count(DISTINCT event_id) AS events, count(DISTINCT email_address) AS addresses
FROM dated GROUP BY GROUPING SETS ((d, t, s), (d, t), (d), (m))
"""

DIAGNOSTIC_PATTERNS = rf"""
WITH worded AS (
    SELECT *, regexp_split_to_array(lower(coalesce(diagnostic_code, '')), '{WHITE_SPACE}+') AS words FROM {_RECIPIENTS}
),
patterned AS (
    SELECT *, coalesce(array_to_string([
        CASE WHEN contains(word, '@') THEN '<addr>' WHEN regexp_matches(word, '[0-9]') THEN '<n>'
             WHEN regexp_matches(word, '\.[a-z]') THEN '<host>' ELSE word END
        FOR word IN words IF word <> ''
    ], ' '), '') AS pattern
    FROM worded
),
top_statuses AS (
    SELECT DISTINCT ON (pattern) pattern, status AS top_status FROM patterned WHERE status IS NOT NULL
    GROUP BY pattern, status ORDER BY pattern, count(*) DESC, status
)
SELECT pattern, count(*) AS bounces, count(*) FILTER ({IS_PERMANENT}) AS permanent_bounces,
       count(DISTINCT email_address) AS addresses, top_status
FROM patterned LEFT JOIN top_statuses USING (pattern) GROUP BY pattern, top_status
"""

TRIAGE_HISTORY = f"""
WITH running AS (
    SELECT email_address, id, created_at, row_number() OVER so_far AS bounce_no,
           count(*) FILTER ({IS_PERMANENT}) OVER so_far AS permanent_count,
           count(*) FILTER ({IS_TRANSIENT}) OVER so_far AS transient_count
    FROM {_RECIPIENTS} WINDOW so_far AS (PARTITION BY email_address ORDER BY created_at, id)
),
entries AS (
    SELECT email_address, {SECTION_KEY} AS section, arg_min(id, bounce_no) AS recipient_id,
           min(bounce_no) AS bounce_no, min(created_at) AS valid_from
    FROM running GROUP BY 1, 2
)
SELECT *, lead(valid_from) OVER (PARTITION BY email_address ORDER BY bounce_no) AS valid_to FROM entries
"""

BOUNCE_EPISODES = f"""
WITH gaps AS (
    SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER in_turn) AS gap_us
    FROM {_RECIPIENTS} WINDOW in_turn AS (PARTITION BY email_address ORDER BY created_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap_us IS NULL OR gap_us > 72 * 3600e6) OVER in_turn AS episode_no
    FROM gaps WINDOW in_turn AS (PARTITION BY email_address ORDER BY created_at, id)
)
SELECT email_address, episode_no, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS bounces,
       count(*) FILTER ({IS_PERMANENT}) AS permanent_count, count(*) FILTER ({IS_TRANSIENT}) AS transient_count
FROM numbered GROUP BY email_address, episode_no
"""

BOUNCES_AFTER_SUPPRESSION = f"""
SELECT email_address, submitted_at, count(*) AS later_bounces, count(DISTINCT label) AS labels,
       max(e.created_at) AS last_bounce_at, first(label ORDER BY e.created_at DESC, e.id DESC) AS last_label
FROM {_RECIPIENTS} r JOIN bounce_events e ON e.id = r.event_id JOIN suppression_ledger l USING (email_address)
WHERE l.status = 'success' AND e.created_at > submitted_at
GROUP BY email_address, submitted_at
"""
