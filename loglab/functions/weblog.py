"""Column expressions for parsing access log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyyMMddHHmmss. Rejects year 0 and second 60, which Spark would otherwise accept.
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{12}[0-5][0-9]\z"
# Position and length of the year, month, day, hour, minute and second.
TIMESTAMP_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def parse_compact_time(stamp: Column) -> Column:
    """Parse a 14-digit timestamp string as TIMESTAMP_NTZ, or return null if it is invalid."""
    parts = (
        F.substring(stamp, start, length).cast("int")
        for start, length in TIMESTAMP_PARTS
    )
    return F.when(stamp.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))


def parse_compact_date(stamp: Column) -> Column:
    """Extract the date from a 14-digit timestamp string, or return null if the timestamp is invalid."""
    return parse_compact_time(stamp).cast("date")


def browser_family(user_agent: Column | str) -> Column:
    """The agent's text before its first slash, or all of it: `Opera Mini/9.8` is `Opera Mini`."""
    return F.substring_index(user_agent, "/", 1)


def extract_browser_major_version(user_agent: Column | str) -> Column:
    """Extract the digits immediately after the user agent's first slash, or '' if there are none."""
    return F.regexp_extract(user_agent, r"^[^/]*/([0-9]*)", 1)


def extract_network_prefix(ip_address: Column | str) -> Column:
    """Extract the part of an IP address before its last dot or colon, or '' if it has neither."""
    return F.regexp_extract(ip_address, r"(?s)^(.*)[.:]", 1)
