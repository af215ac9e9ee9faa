"""Render the nested triage report as plain text for a terminal."""

from collections.abc import Iterator

from pyspark.sql import Row


def format_report_lines(report: Row) -> Iterator[str]:
    """Yield the formatted lines for the single row returned by ``plans.reports.triage_report``."""
    yield f"Bounce triage of {report.store}"
    yield f"Made at {report.generated_at.astimezone():%Y-%m-%d %H:%M:%S %Z}"
    if scan := report.last_scan:
        yield f"Mailbox last read: {scan.label}, up to UID {scan.last_uid}"
    yield ", ".join(
        f"{name.replace('_', ' ')}: {count}"
        for name, count in report.summary.asDict().items()
    )
    for section in report.sections:
        yield from ("", f"== {section.title} ==", section.subtitle)
        yield from (
            map(_format_address_line, section.rows) if section.rows else ["  (none)"]
        )


def _format_address_line(row: Row) -> str:
    counts = f"{row.permanent_count} permanent and {row.transient_count} transient of {row.total_count}"
    line = f"  {row.email_address}: {counts}, last {row.last_seen or 'undated'} {row.diagnostic_code or ''}"
    # Addresses and diagnostics are untrusted input, so sanitize them to prevent terminal escape injection.
    return "".join(char if char.isprintable() else " " for char in line).rstrip()
