"""DuckDB SQL for the mailbox scan. MIME decoding, strict JSON parsing and RSA are unsupported and tested separately."""

MAILBOX_INCREMENTAL_SCAN = """
SELECT arrival_seq, label, uid, octet_length(raw) AS raw_bytes, received_at
FROM mailbox_messages m
WHERE uid > coalesce((SELECT last_uid FROM scan_state s WHERE s.label = m.label), 0)
"""
