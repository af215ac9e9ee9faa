"""Expected results for queries that cannot be expressed in SQL, computed from the sequentially decoded feeds."""

import email
import json
from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.support.builders import to_text
from tests.support.sequential import (
    INVALID_JSON,
    Feeds,
    extract_bounce_fields,
    group_by,
    identifiers,
    is_permanent,
    typed_or_default,
    select_columns,
    recipients,
    get_expected_service_error,
    parse_strict_json,
    normalize_whitespace,
    url_verdict,
)


def mail_headers(feeds: Feeds):
    return select_columns(
        feeds.mail, "arrival_seq message_id email_date subject from_header"
    )


def mail_body_text(feeds: Feeds):
    return select_columns(feeds.mail, "arrival_seq readable body_text")


def mail_payloads(feeds: Feeds):
    rows = (row | {"ses_message_id": row.get("sent_mail")} for row in feeds.mail)
    return select_columns(
        rows,
        "arrival_seq status ses_message_id bounce_timestamp bounce_type bounce_subtype listed_recipients",
    )


def notification_envelopes(feeds: Feeds):
    return select_columns(
        feeds.requests,
        "arrival_seq body_status message_type sns_message_id topic_arn subject sent_at message",
    )


def signing_strings(feeds: Feeds):
    return select_columns(feeds.envelopes, "arrival_seq supported signing_string")


def cert_url_check(feeds: Feeds):
    rows = (row | {"verdict": url_verdict(row["cert_url"])} for row in feeds.envelopes)
    return select_columns(rows, "arrival_seq cert_url verdict")


def signature_audit(feeds: Feeds):
    return select_columns(feeds.envelopes, "arrival_seq digest verdict")


def notification_routes(feeds: Feeds):
    return select_columns(feeds.requests, "arrival_seq route")


def subscription_requests(feeds: Feeds):
    confirmations = (row for row in feeds.requests if row["route"] == "confirmation")
    for rows in group_by(confirmations, "label", "topic_arn").values():
        latest = max(rows, key=lambda row: row["arrival_seq"]) | {"requests": len(rows)}
        yield from select_columns(
            [latest],
            "label topic_arn requests arrival_seq received_at token subscribe_url",
        )


def unverified_bounce_targets(feeds: Feeds):
    unverified = (
        row
        for row in feeds.envelopes
        if (row["route"], row["content_route"]) == ("bad_signature", "accepted")
    )
    for (address,), rows in group_by(
        recipients(filter(is_permanent, unverified)), "email_address"
    ).items():
        seq, verdict = min((row["arrival_seq"], row["verdict"]) for row in rows)
        first = {"first_arrival_seq": seq, "first_verdict": verdict}
        yield {
            "email_address": address,
            "requests": len(rows),
            "suppressed": address in feeds.suppressed,
        } | first


def feed_events(feeds: Feeds):
    columns = """source arrival_seq label imap_uid sns_message_id message_id ses_message_id subject from_header
                 email_date bounce_timestamp raw_body raw_json created_at"""
    return select_columns(feeds.events, columns)


def feed_recipients(feeds: Feeds):
    columns = "source arrival_seq email_address bounce_type bounce_subtype action status diagnostic_code recipient_json"
    return select_columns(recipients(feeds.events), columns)


def feed_identifiers(feeds: Feeds):
    rows = (
        event | {"kind": kind, "value": value}
        for event in feeds.events
        for kind, value in identifiers(event)
    )
    return select_columns(rows, "source arrival_seq kind value")


def unseen_events(feeds: Feeds):
    unseen = (
        event for event in feeds.events if feeds.stored.isdisjoint(identifiers(event))
    )
    return select_columns(
        unseen,
        "source arrival_seq label imap_uid sns_message_id message_id ses_message_id",
    )


def dedupe_feeds(feeds: Feeds):
    return select_columns(
        feeds.judged(feeds.events), "source arrival_seq outcome duplicate_of"
    )


def duplicate_clusters(feeds: Feeds):
    clusters: list[tuple[set, list]] = []
    for event in feeds.events:
        event_keys = set(identifiers(event))
        overlapping = [cluster for cluster in clusters if cluster[0] & event_keys]
        clusters = [cluster for cluster in clusters if not cluster[0] & event_keys]
        clusters.append(
            (
                event_keys.union(*(keys for keys, _ in overlapping)),
                sum((rows for _, rows in overlapping), [event]),
            )
        )
    for _, members in clusters:
        totals = {
            "cluster_id": min(event["arrival_seq"] for event in members),
            "cluster_size": len(members),
            "sent_mails": len({event["ses_message_id"] for event in members} - {None}),
        }
        yield from (
            row | totals for row in select_columns(members, "source arrival_seq")
        )


def recipients_lost_to_dedupe(feeds: Feeds):
    ses_id_by_event = {
        event["id"]: event["ses_message_id"] for event in feeds.table("bounce_events")
    }
    stored_recipients = feeds.table("bounce_recipients")
    stored_keys = {
        (ses_id_by_event.get(row["event_id"]), row["email_address"].lower())
        for row in stored_recipients
    }
    for key, rows in group_by(
        recipients(feeds.judged(feeds.events)), "ses_message_id", "email_address"
    ).items():
        if (
            key[0]
            and key not in stored_keys
            and all(row["outcome"] != "accepted" for row in rows)
        ):
            yield {
                "ses_message_id": key[0],
                "email_address": key[1],
                "reports": len(rows),
                "first_arrival_seq": rows[0]["arrival_seq"],
                "any_permanent": any(map(is_permanent, rows)),
            }


def feed_reconciliation(feeds: Feeds):
    for (ses_message_id,), rows in group_by(
        (e for e in feeds.events if e["ses_message_id"]), "ses_message_id"
    ).items():
        imap_times, sns_times = (
            [row["created_at"] for row in rows if row["source"] == source]
            for source in ("imap", "sns")
        )
        yield {
            "ses_message_id": ses_message_id,
            "mail_reports": len(imap_times),
            "request_reports": len(sns_times),
            "coverage": (
                "both"
                if imap_times and sns_times
                else "mail_only" if imap_times else "request_only"
            ),
            "first_mail_at": min(imap_times, default=None),
            "first_request_at": min(sns_times, default=None),
            "mail_delay_us": (
                (min(imap_times) - min(sns_times)) // timedelta(microseconds=1)
                if imap_times and sns_times
                else None
            ),
        }


def mailbox_sync(feeds: Feeds):
    seen_keys = set(feeds.stored)
    for row in sorted(feeds.new_mail, key=lambda row: row["arrival_seq"]):
        event_keys = identifiers(
            row | {"imap_uid": row["uid"], "ses_message_id": row.get("sent_mail")}
        )
        outcome = (
            "duplicate_headers"
            if ("message_id", row.get("message_id")) in seen_keys
            else row["status"]
        )
        if outcome == "bounce":
            outcome = (
                "events" if seen_keys.isdisjoint(event_keys) else "duplicate_events"
            )
        if outcome == "events":
            seen_keys.update(event_keys)
        result = {
            "outcome": outcome,
            "recipient_count": len(row["entries"]) if outcome == "events" else 0,
        }
        yield from select_columns(
            [row | result], "arrival_seq label uid outcome recipient_count"
        )


def mailbox_sync_stats(feeds: Feeds):
    outcomes = (
        "events",
        "duplicate_headers",
        "duplicate_events",
        "non_json",
        "non_bounce",
        "unreadable",
    )
    for (label,), rows in group_by(mailbox_sync(feeds), "label").items():
        counts = {
            outcome: sum(row["outcome"] == outcome for row in rows)
            for outcome in outcomes
        }
        yield {
            "label": label,
            "scanned": len(rows),
            "recipients": sum(row["recipient_count"] for row in rows),
        } | counts


def _get_request_outcomes(feeds: Feeds):
    events_by_seq = {
        event["arrival_seq"]: event for event in feeds.judged(feeds.request_events)
    }
    for row in sorted(feeds.requests, key=lambda row: row["arrival_seq"]):
        if event := events_by_seq.get(row["arrival_seq"]):
            outcome = "inserted" if event["outcome"] == "accepted" else "duplicate"
            yield {"recipient_count": 0} | event | {
                "outcome": outcome,
                "http_status": 200,
            }
        else:
            status = {"confirmation": 200, "bad_signature": 403}.get(row["route"], 400)
            [rejected] = select_columns([row], "arrival_seq message_type")
            yield rejected | {
                "outcome": row["route"],
                "http_status": status,
                "recipient_count": 0,
            }


def notification_ingest(feeds: Feeds):
    columns = "arrival_seq outcome http_status event_id recipient_count bounce_type bounce_subtype"
    return select_columns(_get_request_outcomes(feeds), columns)


def notification_replies(feeds: Feeds):
    suppressed = set(feeds.suppressed)
    for row in _get_request_outcomes(feeds):
        [reply] = select_columns([row], "arrival_seq outcome http_status")
        addresses = (
            [*filter(None, row["addresses"])]
            if row["outcome"] == "inserted" and is_permanent(row)
            else []
        )
        if not addresses:
            yield reply | {
                "position": 0,
                "email_address": None,
                "result": None,
                "error": None,
            }
        for position, address in enumerate(addresses, start=1):
            error_code = (
                None if address in suppressed else get_expected_service_error(address)
            )
            result = (
                "skipped"
                if address in suppressed
                else "error" if error_code else "success"
            )
            if result == "success":
                suppressed.add(address)
            error = error_code and f"Call failed ({error_code}): {address}"
            yield reply | {
                "position": position,
                "email_address": address,
                "result": result,
                "error": error,
            }


def feed_metrics(feeds: Feeds):
    totals = Counter()
    suppressed = set(feeds.suppressed)
    for row in _get_request_outcomes(feeds):
        outcome = row["outcome"]
        message_type = row["message_type"] or "unknown"
        totals["envelopes", message_type, ""] += outcome != "bad_body"
        totals["signature_failures", message_type, ""] += outcome == "bad_signature"
        totals["events", outcome, ""] += outcome in ("inserted", "duplicate")
        for address in row.get("addresses", []):
            totals[
                "recipients",
                row["bounce_type"] or "Unknown",
                row["bounce_subtype"] or "Unknown",
            ] += 1
            if address and outcome == "inserted" and is_permanent(row):
                result = (
                    "skipped"
                    if address in suppressed
                    else "error" if get_expected_service_error(address) else "success"
                )
                totals["suppression_attempts", result, ""] += 1
                if result == "success":
                    suppressed.add(address)
    return [
        dict(zip(("metric", "tag", "subtag", "total"), (*key, total)))
        for key, total in totals.items()
        if total
    ]


def legacy_store_merge(feeds: Feeds):
    legacy_events = [
        row
        | extract_bounce_fields(parse_strict_json(row["raw_json"]))
        | {"arrival_seq": row["id"], "legacy_id": row["id"]}
        for row in feeds.table("legacy_events")
    ]
    classified = feeds.judged([row for row in legacy_events if "entries" in row])
    classified += [
        row | {"outcome": "non_bounce"} for row in legacy_events if "entries" not in row
    ]
    zero_counts = {"identifier_count": 0, "recipient_count": 0}
    rows = (
        zero_counts | row | {"outcome": row["outcome"].replace("accepted", "merged")}
        for row in classified
    )
    return select_columns(rows, "legacy_id outcome identifier_count recipient_count")


def recipients_rebuild(feeds: Feeds):
    columns = "email_address bounce_type bounce_subtype action status diagnostic_code"
    events = (
        {"event_id": e["id"]} | extract_bounce_fields(parse_strict_json(e["raw_json"]))
        for e in feeds.table("bounce_events")
    )
    derived = {
        (row["event_id"], row["email_address"]): row
        for row in recipients(e for e in events if "entries" in e)
    }
    rows_by_id_desc = sorted(
        feeds.table("bounce_recipients"), key=lambda row: -row["id"]
    )
    stored = {
        (row["event_id"], row["email_address"].lower()): row for row in rows_by_id_desc
    }
    for event_id, address in derived.keys() | stored.keys():
        new = derived.get((event_id, address))
        old = stored.get((event_id, address))
        if new and old:
            change = (
                "unchanged"
                if select_columns([new], columns) == select_columns([old], columns)
                else "corrected"
            )
        else:
            change = "added" if new else "unconfirmed"
        change_fields = {
            "event_id": event_id,
            "email_address": address,
            "stored_id": old and old["id"],
            "change": change,
        }
        yield select_columns([new or old], columns)[0] | change_fields


def _extract_embedded_bounces(text: str):
    while "{" in text:
        text = text[text.index("{") :]
        try:
            document, end = json.JSONDecoder(parse_constant=int).raw_decode(text)
        except ValueError:
            document, end = {}, 1
        while document and not extract_bounce_fields(document):
            document = typed_or_default(
                dict,
                parse_strict_json(typed_or_default(str, document.get("Message"), "")),
            )
        if document:
            yield extract_bounce_fields(document) | {"found_in": "json"}
        text = text[end:]


def _extract_dsn_failures(raw: bytes):
    reports = (
        part
        for part in email.message_from_bytes(raw).walk()
        if part.get_content_subtype() == "delivery-status"
    )
    for block in (block for report in reports for block in report.get_payload()):
        recipient, action, status = (
            normalize_whitespace(str(block.get(name, "")))
            for name in ("final-recipient", "action", "status")
        )
        if action.lower() == "failed":
            failure = {
                "found_in": "report",
                "email_address": recipient.partition(";")[2].strip().lower(),
            }
            yield failure | {
                "status": status,
                "bounce_type": "Permanent" if status[:1] == "5" else "Transient",
            }


def rejected_mail_salvage(feeds: Feeds):
    for row in (
        row for row in feeds.mail if row["status"] in ("non_json", "non_bounce")
    ):
        recovered = [
            *recipients(_extract_embedded_bounces(row["body_text"])),
            *_extract_dsn_failures(row["raw"]),
        ]
        deduplicated = (
            row | matches[0]
            for (address,), matches in group_by(recovered, "email_address").items()
            if address
        )
        yield from select_columns(
            deduplicated, "arrival_seq email_address found_in bounce_type status"
        )


def stream_mailbox_sync(feeds: Feeds):
    columns = (
        "event_id label imap_uid message_id ses_message_id subject bounce_timestamp"
    )
    return select_columns(
        feeds.accepted(feeds.mail_events), f"{columns} recipient_count identifier_count"
    )


def stream_notification_ingest(feeds: Feeds):
    inserted = feeds.accepted(feeds.request_events)
    empty_recipient = {"email_address": "", "bounce_type": None, "bounce_subtype": None}
    rows = recipients(inserted) + [
        event | empty_recipient for event in inserted if not event["entries"]
    ]
    columns = "event_id sns_message_id ses_message_id bounce_timestamp"
    return select_columns(
        rows, f"{columns} email_address bounce_type bounce_subtype diagnostic_code"
    )


def stream_both_feeds(feeds: Feeds):
    return select_columns(
        feeds.accepted(feeds.events),
        "source event_id label ses_message_id bounce_timestamp recipient_count",
    )


def stream_inline_suppression(feeds: Feeds):
    triggers = recipients(filter(is_permanent, feeds.accepted(feeds.request_events)))
    for (address,), rows in group_by(triggers, "email_address").items():
        skipped = address in feeds.suppressed
        error = None if skipped else get_expected_service_error(address)
        result = {
            "result": "skipped" if skipped else "error" if error else "success",
            "error": error,
        }
        yield {
            "email_address": address,
            "triggers": len(rows),
            "first_event_id": rows[0]["event_id"],
        } | result


def store_cutover(feeds: Feeds):
    inserted = feeds.accepted(feeds.request_events)
    triggered = {row["email_address"] for row in stream_inline_suppression(feeds)}
    new_row_counts = {
        "scan_state": 0,
        "bounce_events": len(inserted),
        "bounce_recipients": sum(event["recipient_count"] for event in inserted),
        "event_identifiers": sum(event["identifier_count"] for event in inserted),
        "suppression_ledger": len(
            triggered
            - {row["email_address"] for row in feeds.table("suppression_ledger")}
        ),
    }
    for name, count in new_row_counts.items():
        yield {
            "table_name": name,
            "imported_rows": len(feeds.table(name)),
            "final_rows": len(feeds.table(name)) + count,
        }


def stream_hourly_requests(feeds: Feeds):
    hourly = (
        row | {"hour": row["received_at"].replace(minute=0, second=0, microsecond=0)}
        for row in feeds.requests
    )
    for (hour, route), rows in group_by(hourly, "hour", "route").items():
        body_bytes = sum(len((row["body"] or "").encode()) for row in rows)
        yield {
            "hour_start": hour,
            "route": route,
            "requests": len(rows),
            "body_bytes": body_bytes,
        }


def stream_outage_recovery(
    feeds: Feeds, outage_start: datetime = datetime(2025, 5, 16, tzinfo=UTC)
):
    outage_seqs = (
        row["arrival_seq"]
        for row in feeds.requests
        if row["received_at"] >= outage_start
    )
    first_outage_seq = min(outage_seqs, default=None)
    results_by_seq = group_by(notification_replies(feeds), "arrival_seq")
    suppressed = set(feeds.suppressed)
    for reply in select_columns(
        notification_ingest(feeds), "arrival_seq outcome recipient_count"
    ):
        recipient_results = [
            row for row in results_by_seq[reply["arrival_seq"],] if row["position"]
        ]
        if first_outage_seq is None or reply["arrival_seq"] < first_outage_seq:
            suppressed |= {
                row["email_address"]
                for row in recipient_results
                if row["result"] == "success"
            }
            run_number = 1
        else:
            run_number = (
                2
                if suppressed.issuperset(
                    row["email_address"] for row in recipient_results
                )
                else 3
            )
        result_counts = Counter(row["result"] for row in recipient_results)
        counts = {
            "successes": result_counts["success"],
            "errors": result_counts["error"],
            "skipped": result_counts["skipped"],
        }
        yield reply | counts | {"answered_in": run_number}


def complaint_report(feeds: Feeds):
    notices = []
    for row in (
        row
        for row in feeds.mail + feeds.requests
        if row.get("route", row.get("status")) == "non_bounce"
    ):
        complaint, mail = (
            typed_or_default(dict, row["payload"].get(key), {})
            for key in ("complaint", "mail")
        )
        entries = [
            entry
            for entry in typed_or_default(
                list, complaint.get("complainedRecipients"), []
            )
            if isinstance(entry, dict)
        ]
        metadata = {
            "sent": normalize_whitespace(mail.get("messageId")),
            "feedback": to_text(complaint.get("complaintFeedbackType")),
        }
        addresses = {
            normalize_whitespace(entry.get("emailAddress")).lower() for entry in entries
        } - {""}
        notices += (row | metadata | {"address": address} for address in addresses)
    subscriptions = (
        row | {"address": normalize_whitespace(row["email_address"]).lower()}
        for row in feeds.table("send_list")
    )
    subscriptions_by_address = group_by(subscriptions, "address")
    for (address,), rows in group_by(notices, "address").items():
        yield {
            "email_address": address,
            "notices": len(rows),
            "complaints": len({row["sent"] or index for index, row in enumerate(rows)}),
            "first_received_at": min(row["received_at"] for row in rows),
            "last_received_at": max(row["received_at"] for row in rows),
            "feedback_type": max(
                rows, key=lambda row: (row["arrival_seq"], "route" in row)
            )["feedback"],
            "suppressed": address in feeds.suppressed,
            "lists": sorted(
                {row["list_name"] for row in subscriptions_by_address[address,]}
            ),
        }


def _erase_entries(value, listed: set[str], erased: list):
    if isinstance(value, list):
        return [_erase_entries(element, listed, erased) for element in value]
    if not isinstance(value, dict):
        return value
    if (
        normalize_whitespace(typed_or_default(str, value.get("emailAddress"))).lower()
        in listed
    ):
        erased.append(value)
        return {}
    return {key: _erase_entries(child, listed, erased) for key, child in value.items()}


def address_erasure(feeds: Feeds):
    dormant = (
        row for row in feeds.table("send_list") if row["list_name"].endswith("-dormant")
    )
    to_erase = {
        normalize_whitespace(row["email_address"]).lower() for row in dormant
    } - {""}
    recipients_by_event = group_by(feeds.table("bounce_recipients"), "event_id")
    for event in feeds.table("bounce_events"):
        document = parse_strict_json(event["raw_json"])
        erased_entries = []
        redacted = (
            None
            if document is INVALID_JSON
            else _erase_entries(document, to_erase, erased_entries)
        )
        match_counts = Counter(
            normalize_whitespace(row["email_address"]).lower() in to_erase
            for row in recipients_by_event[event["id"],]
        )
        yield {
            "event_id": event["id"],
            "entries_erased": len(erased_entries),
            "recipients_erased": match_counts[True],
            "recipients_left": match_counts[False],
            "raw_json": json.dumps(redacted) if erased_entries else event["raw_json"],
            "raw_body": (
                None if erased_entries or match_counts[True] else event["raw_body"]
            ),
        }
