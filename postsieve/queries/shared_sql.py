"""DuckDB SQL fragments shared across queries."""

from postsieve.queries.dataset import RUN_TIME

NOW = f"TIMESTAMPTZ '{RUN_TIME.isoformat()}'"
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

IS_PERMANENT = "lower(bounce_type) = 'permanent'"
IS_TRANSIENT = "lower(bounce_type) = 'transient'"


def strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def normalize_address_sql(address: str) -> str:
    return f"lower(trim(regexp_replace(coalesce({address}, ''), '{WHITE_SPACE}+', ' ', 'g')))"


def extract_domain_sql(address: str) -> str:
    return f"regexp_extract({address}, '@([^@]*)$', 1)"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_suppressed_sql(address: str) -> str:
    return f"({address} IN (SELECT l.email_address FROM suppression_ledger l WHERE l.status = 'success'))"


def section_case_sql(
    permanent: object, repeated_transient: object, watch: object, ignore: object
) -> str:
    """Build a CASE expression that selects a value per triage section from permanent_count and transient_count."""
    return f"""CASE WHEN permanent_count > 0 THEN {permanent!r} WHEN transient_count >= 3 THEN {repeated_transient!r}
                    WHEN transient_count = 2 THEN {watch!r} ELSE {ignore!r} END"""


SECTION_KEY = section_case_sql(
    "remove-now-permanent", "remove-now-transient", "watch", "ignore"
)

RECIPIENT_FACTS = """
SELECT r.id AS recipient_id, r.event_id, lower(r.email_address) AS email_address,
       coalesce(e.bounce_timestamp, strftime(make_timestamp(epoch_us(e.created_at)), '%Y-%m-%d %H:%M:%S')) AS seen_at,
       r.bounce_type, r.bounce_subtype, r.diagnostic_code, e.label, e.source, e.subject, e.message_id, e.ses_message_id
FROM bounce_recipients r JOIN bounce_events e ON e.id = r.event_id
"""


def aggregate_by_address_sql(
    condition: str, count_exprs: str = "count(*) AS bounce_count"
) -> str:
    """Build a query that filters bounces by the condition and returns each address's counts and latest bounce."""
    return f"""
    WITH chosen AS (SELECT * FROM ({RECIPIENT_FACTS}) WHERE {condition}),
    tally AS (SELECT email_address, {count_exprs} FROM chosen GROUP BY email_address),
    newest AS (
        SELECT DISTINCT ON (email_address) * FROM chosen
        ORDER BY email_address, seen_at DESC, event_id DESC, recipient_id DESC
    )
    SELECT email_address, seen_at AS last_seen, tally.* EXCLUDE (email_address), bounce_type, bounce_subtype,
           diagnostic_code, subject AS last_subject, message_id AS last_message_id,
           ses_message_id AS last_ses_message_id
    FROM tally JOIN newest USING (email_address)
    """
