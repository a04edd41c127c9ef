"""Parse dates, addresses and message ids from mail headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.binding import let
from mailsift.functions.clock import OFFSET_MINUTES
from mailsift.functions.text import lower_case, null_to_empty

# RFC 5322 month names, and time zone names with their UTC offsets in hours.
_MONTHS = "JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC"
_ZONES = "UT:0,UTC:0,GMT:0,Z:0,EST:-5,EDT:-4,CST:-6,CDT:-5,MST:-7,MDT:-6,PST:-8,PDT:-7"

_COMMENT = r"(?s)\((?:[^()\\]++|\\.|\((?:[^()\\]++|\\.)*+\))*+\)?"
_DATE_TIME = (
    rf"\A\s*+(?:(?:MON|TUE|WED|THU|FRI|SAT|SUN)\s*+,?\s*+)?(\d\d?)\s*+({_MONTHS})\s*+(\d{{2,4}})"
    r"\s++(\d\d?)\s*+:\s*+(\d\d)(?:\s*+:\s*+(\d\d))?\s*+([+-]\d\d[0-5]\d|[A-Z]++)?[\s)]*+\z"
)


def parse_date_header(value: Column) -> Column:
    """Parse an RFC 5322 date into (sent_at, zoned); sent_at is null for a missing or invalid date.

    A time in a known zone is converted to office time. If the zone is -0000, missing or
    unrecognized, the offset is unknown and the time is left unconverted.
    """
    text = F.regexp_replace(F.upper(null_to_empty(value)), _COMMENT, " ")
    fields = F.regexp_replace(text, rf"(?s){_DATE_TIME}|\A.*", "$1,$2,$3,$4,$5,$6,$7")
    return let(
        F.transform(F.split(fields, ","), lambda f: F.when(f != "", f)),
        _date_from_fields,
    )


def _date_from_fields(fields: Column) -> Column:
    day, year, hour, minute, second = (fields[i].cast("int") for i in (0, 2, 3, 4, 5))
    month = F.find_in_set(fields[1], F.lit(_MONTHS.replace("|", ",")))
    year_digits = F.length(fields[2])
    century = (
        F.when(year_digits == 4, 0)
        .when((year_digits == 2) & (year < 50), 2000)
        .otherwise(1900)
    )
    local_time = F.try_make_timestamp_ntz(
        century + year, month, day, hour, minute, F.coalesce(second, F.lit(0))
    )
    offset = _offset_minutes(fields[6])
    office_time = F.timestamp_add(
        "MINUTE", F.coalesce(OFFSET_MINUTES - offset, F.lit(0)), local_time
    )
    sent_at = let(office_time, lambda ts: F.when(F.year(ts).between(1, 9999), ts))
    return F.struct(sent_at.alias("sent_at"), offset.isNotNull().alias("zoned"))


def _offset_minutes(zone: Column) -> Column:
    hhmm = F.when(zone.rlike(r"\d") & (zone != "-0000"), zone).cast("int")
    named_zone_offset = (
        F.try_element_at(F.str_to_map(F.lit(_ZONES)), zone).cast("int") * 60
    )
    return F.coalesce((hhmm / 100).cast("int") * 60 + hhmm % 100, named_zone_offset)


def sender_address(sender: Column | str) -> Column:
    """Return the lowercase address in the last angle brackets, falling back to the whole value."""
    sender = null_to_empty(sender)
    tail = F.substring_index(sender, "<", -1)
    bracketed_address = F.when(
        sender.contains("<") & tail.contains(">"), F.substring_index(tail, ">", 1)
    )
    return lower_case(F.trim(F.coalesce(bracketed_address, sender)))


def message_ids(value: Column | str) -> Column:
    """Extract a header's message ids in order: each substring from '<' through the next '>'."""
    candidates = F.regexp_extract_all(null_to_empty(value), F.lit("<[^>]*+>?"), 0)
    return F.filter(candidates, lambda candidate: candidate.endswith(">"))
