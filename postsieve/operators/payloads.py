"""Extract bounce payloads from text, unwrap their envelopes and parse their fields."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, transform, when

from postsieve.functions.text import normalize_whitespace, normalize_address
from postsieve.functions.variants import read_json
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Deduplicate by sorting on address and array index, then keeping entries whose address differs from the previous one.
# This retains each address's first entry and stays fast for payloads with very large recipient lists.
_SORTED_ENTRIES = """
    sort_array(transform(arrays_zip(entry_address, entry_details, entry_json), (e, place) -> struct(
        e.entry_address AS email_address, place AS place, e.entry_details.action AS action,
        e.entry_details.status AS status, e.entry_details.diagnosticCode AS diagnostic_code,
        e.entry_json AS recipient_json)))"""
_DEDUPED_ENTRIES = """
    filter(entries, (e, i) -> e.email_address NOT IN ('', coalesce(get(entries, i - 1).email_address, '')))"""


def extract_embedded_json(column: str) -> Column:
    """Extract the substring of ``column`` from the first '{' to the last '}'. Multiple objects yield invalid JSON."""
    start = f"instr({column}, '{{')"
    suffix_len = f"length(substring_index({column}, '}}', -1))"
    return expr(
        f"IF({start} > 0, substr({column}, {start}, length({column}) - {suffix_len} - {start} + 1), NULL)"
    )


def unwrap_envelope(document):
    """Return the ``Message`` string of an envelope, which is an object without a ``bounce`` key."""
    return document.unless_it_has("bounce")["Message"].string()


def parse_bounces(df: DataFrame, text: Column | str, envelopes: int = 0) -> DataFrame:
    """Parse a bounce payload from ``text``, unwrapping up to ``envelopes`` nested envelopes.

    Adds ``json_status``, ``is_bounce`` and the payload fields, which are null unless ``bounce`` is a non-empty
    object. ``listed_addresses`` holds the address of every recipient object, including blanks and duplicates.
    ``addresses`` holds the distinct non-blank addresses and ``recipient_count`` their count. ``recipients`` holds the
    first entry for each of those addresses with its delivery details, and is the most expensive column to compute.
    """
    parsed = read_json(
        df, text, _payload_fields, [unwrap_envelope] * envelopes
    ).withColumns(_normalized_fields())
    entries = parsed.selectExpr(
        "* EXCEPT (entry_address, entry_details, entry_json)",
        "array_compact(entry_address) AS listed_addresses",
        "array_except(entry_address, array('', NULL)) AS addresses",
        f"{_SORTED_ENTRIES} AS entries",
    )
    return entries.selectExpr(
        "* EXCEPT (entries)",
        "bigint(array_size(addresses)) AS recipient_count",
        f"{_DEDUPED_ENTRIES} AS recipients",
    )


def explode_addresses(bounces: DataFrame) -> DataFrame:
    """Explode to one row per parsed bounce and distinct ``email_address``. Use when delivery details are not needed."""
    return bounces.withColumn("email_address", explode("addresses"))


def _payload_fields(payload) -> dict:
    bounce = payload["bounce"]
    entries = bounce["bouncedRecipients"]
    return {
        "is_bounce": bounce.is_filled_object(),
        "ses_message_id": payload["mail"]["messageId"].text_or_empty(),
        "bounce_timestamp": bounce["timestamp"].text_or_empty(),
        "bounce_type": bounce["bounceType"].text(),
        "bounce_subtype": bounce["bounceSubType"].text(),
        "raw_json": payload.text(),
        "entry_address": entries.key_of_each("emailAddress"),
        "entry_details": entries.texts_of_each(["action", "status", "diagnosticCode"]),
        "entry_json": entries.text_of_each(),
    }


@cache
def _normalized_fields() -> dict[str, Column]:
    fields = {
        "ses_message_id": normalize_whitespace("ses_message_id"),
        "bounce_timestamp": normalize_whitespace("bounce_timestamp"),
        "raw_json": col("raw_json"),
        "entry_address": transform(
            "entry_address",
            lambda addr: when(addr.isNotNull(), normalize_address(addr)),
        ),
    }
    return {name: when(col("is_bounce"), value) for name, value in fields.items()}
