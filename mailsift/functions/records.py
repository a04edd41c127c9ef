"""File names and text formats for stored mail and triage decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.attachments import has_attachments
from mailsift.functions.binding import built_once
from mailsift.functions.bodies import cleaned_body
from mailsift.functions.clock import format_time, message_time
from mailsift.functions.text import null_to_empty, strip

# The headers of an archive file, and the divider that separates them from the body.
ARCHIVE_HEADERS = ("UID", "Date", "From", "Subject", "Attachments")
ARCHIVE_DIVIDER = "-" * 60

# The columns of a review CSV file.
REVIEW_FIELDS = ("logged_at", "uid", "date", "from", "subject", "reason", "detail")

# Decision log message templates by outcome; %s is the placeholder for the evidence.
LOG_MESSAGES = {
    "attachment": "除外: attachment (file=%s)",
    "keyword": "除外: keyword (hit=%s)",
    "pass": '通過: 案件メール (subject="%s")',
}
# Adds a template for mail rejected by a reviewer, which cannot appear in logs from earlier runs.
_ALL_LOG_MESSAGES = {**LOG_MESSAGES, "reviewer": "除外: reviewer (label=%s)"}


@built_once
def archive_file_name() -> Column:
    """Return a parsed message's archive file name: yyyyMMdd_HHmmss_UID<uid>.txt."""
    timestamp = F.translate(format_time(message_time()), " -:", "_")
    return F.concat(
        timestamp, F.lit("_UID"), F.col("uid").cast("string"), F.lit(".txt")
    )


@built_once
def archive_content() -> Column:
    """Return the content of a parsed message's archive file: headers, divider and cleaned body."""
    template = (
        "".join(f"{name}: %s\n" for name in ARCHIVE_HEADERS)
        + f"{ARCHIVE_DIVIDER}\n%s\n"
    )
    return F.format_string(
        template,
        F.col("uid"),
        format_time(message_time()),
        strip("sender"),
        strip("subject"),
        F.when(has_attachments(F.col("nodes")), "True").otherwise("False"),
        cleaned_body(),
    )


def review_file_name(sent_at: Column) -> Column:
    """Return the review file name for the message's sent date: excluded_yyyyMMdd.csv."""
    day = F.replace(sent_at.cast("date").cast("string"), F.lit("-"))
    return F.concat(F.lit("excluded_"), day, F.lit(".csv"))


def decision_evidence() -> Column:
    """Return the evidence for a triage decision: the file name, the keyword or the subject."""
    return F.coalesce("detail", null_to_empty("subject"))


def log_line(logged_at: Column, outcome: Column, evidence: Column) -> Column:
    """Format a decision as a line of the decision log."""
    templates = F.create_map(
        *(F.lit(x) for entry in _ALL_LOG_MESSAGES.items() for x in entry)
    )
    message = F.printf(templates[outcome], evidence)
    return F.format_string("[%s] %s", format_time(logged_at), message)


def format_dry_run_line() -> Column:
    """Format a parsed message as a line of dry-run output."""
    return F.format_string(
        "[DRY] %s UID=%s From=%s Subj=%s",
        format_time(F.col("sent_at")),
        "uid",
        "sender",
        "subject",
    )
