"""DuckDB SQL equivalents of the maintenance queries in ``upkeep``."""

from postsieve.queries.shared_sql import IS_TRANSIENT, NOW, strip_whitespace_sql

_CARRIED_IDENTIFIERS = """
SELECT * FROM (
    SELECT 'message_id' AS kind, message_id AS value, id AS event_id FROM bounce_events
    UNION ALL SELECT 'ses_message_id', ses_message_id, id FROM bounce_events
    UNION ALL SELECT 'sns_message_id', sns_message_id, id FROM bounce_events
    UNION ALL SELECT 'imap_uid', imap_uid::VARCHAR, id FROM bounce_events
) WHERE value <> ''
"""

STORE_COUNTS = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM scan_state) AS cursor_rows, (SELECT count(*) FROM bounce_events) AS event_rows,
           (SELECT count(*) FROM event_identifiers) AS identifier_rows,
           (SELECT count(*) FROM bounce_recipients) AS recipient_rows,
           (SELECT count(*) FROM suppression_ledger) AS ledger_rows
)
SELECT *, greatest(cursor_rows, event_rows, identifier_rows, recipient_rows, ledger_rows) = 0 AS is_empty,
       (SELECT count(DISTINCT lower(email_address)) FROM bounce_recipients) AS addresses,
       (SELECT count(DISTINCT lower(email_address)) FROM bounce_recipients WHERE {IS_TRANSIENT}) AS transient_addresses
FROM sizes
"""

STORE_INTEGRITY_AUDIT = f"""
WITH carried AS ({_CARRIED_IDENTIFIERS})
SELECT 'recipient_without_event' AS check_name, count(*) AS findings
FROM bounce_recipients WHERE event_id NOT IN (SELECT id FROM bounce_events)
UNION ALL SELECT 'identifier_without_event', count(*)
FROM event_identifiers WHERE event_id NOT IN (SELECT id FROM bounce_events)
UNION ALL SELECT 'identifier_shared', count(*)
FROM (SELECT kind, value FROM carried GROUP BY kind, value HAVING count(*) > 1)
UNION ALL SELECT 'identifier_unregistered', count(*)
FROM carried ANTI JOIN event_identifiers USING (kind, value, event_id)
UNION ALL SELECT 'event_without_recipient', count(*)
FROM bounce_events WHERE id NOT IN (SELECT event_id FROM bounce_recipients)
UNION ALL SELECT 'address_not_lower', count(*)
FROM bounce_recipients WHERE email_address <> lower(email_address)
UNION ALL SELECT 'recipient_repeated', count(*)
FROM (SELECT event_id FROM bounce_recipients GROUP BY event_id, lower(email_address) HAVING count(*) > 1)
UNION ALL SELECT 'ledger_without_bounce', count(*)
FROM suppression_ledger WHERE email_address NOT IN (SELECT lower(r.email_address) FROM bounce_recipients r)
"""

IDENTIFIER_BACKFILL = f"""
SELECT kind, value, min(event_id) AS event_id
FROM ({_CARRIED_IDENTIFIERS}) ANTI JOIN event_identifiers USING (kind, value)
GROUP BY kind, value
"""

LEGACY_IDENTIFIER_HOLDERS = f"""
WITH wanted AS (
    SELECT id AS legacy_id, unnest(['message_id', 'ses_message_id', 'imap_uid']) AS kind,
           unnest([message_id, ses_message_id, imap_uid::VARCHAR]) AS value
    FROM legacy_events
),
held AS (SELECT kind, value, event_id FROM event_identifiers UNION ALL {_CARRIED_IDENTIFIERS})
SELECT legacy_id, kind, value, min(event_id) AS event_id
FROM wanted JOIN held USING (kind, value) WHERE value <> ''
GROUP BY legacy_id, kind, value
"""

ADVANCE_CURSORS = f"""
WITH backlog AS (
    SELECT label, count(*) AS messages, max(uid) AS highest_uid
    FROM mailbox_messages LEFT JOIN scan_state USING (label) WHERE uid > coalesce(last_uid, 0) GROUP BY label
)
SELECT label, coalesce(s.last_uid, 0) AS previous_uid, coalesce(messages, 0) AS new_messages,
       coalesce(highest_uid, s.last_uid) AS last_uid, IF(messages > 0, {NOW}, s.updated_at) AS updated_at
FROM scan_state s FULL JOIN backlog USING (label)
"""

CURSOR_FROM_UID_LOG = f"""
WITH lines AS (SELECT label, {strip_whitespace_sql("line")} AS line FROM uid_log_lines),
migrated AS (
    SELECT label, max(try_cast(line AS BIGINT)) AS last_uid FROM lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+') AND label NOT IN (SELECT label FROM scan_state WHERE last_uid > 0)
    GROUP BY label HAVING last_uid IS NOT NULL
)
SELECT *, false AS migrated FROM scan_state ANTI JOIN migrated USING (label)
UNION ALL SELECT *, {NOW}, true FROM migrated
"""

LEGACY_EVENTS_UPGRADE = """
SELECT id, label, coalesce(source, 'imap') AS source, imap_uid, NULL::VARCHAR AS sns_message_id,
       * EXCLUDE (id, label, source, imap_uid)
FROM legacy_events
"""
