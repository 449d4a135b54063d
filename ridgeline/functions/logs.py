"""Access log and web log message parsing.

Two formats are handled:

* Common Log Format lines written by web servers
  (``host - - [dd/MMM/yyyy:HH:mm:ss -hhmm] "METHOD path PROTOCOL" status size``);
* web log messages on a topic: seven comma-separated fields
  ``seq,host,epoch_seconds,method,url,response,bytes`` whose first field is
  meaningless.

Everything is a built-in Spark expression, so parsing stays inside whole-stage
code generation, and a part that does not match gives null instead of an
error or an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of the Common Log Format parts. Group 1 is the extracted text.
HOST_PATTERN = r"^(\S+)\s"
TIME_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4})\]"
PATH_PATTERN = r"\"\S+\s+(\S+)\s+HTTP[^\"]*\""
STATUS_PATTERN = r"\"\s+([^\"\s]+)[^\"]*\z"
SIZE_PATTERN = r"\s(\d+)\z"

# Datetime pattern of the bracketed request time (English month abbreviations).
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ACCESS_FIELDS = ["host", "path", "status", "content_size", "time"]


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """The regex group when ``pattern`` matches, else null (never an empty miss).

    Every pattern here captures a non-empty group, so an empty extraction can
    only mean no match; one regex pass per field is enough.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def parse_log_time(text: Column) -> Column:
    """Instant of a ``dd/MMM/yyyy:HH:mm:ss -hhmm`` text; null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def parse_access_log(lines: DataFrame, value: str = "value", keep_value: bool = False) -> DataFrame:
    """Parse Common Log Format lines into host, path, status, size and UTC time.

    One row per input line, junk included. ``host`` is the leading run of
    non-space characters followed by white space; ``path`` the token after the
    method when a token starting ``HTTP`` follows it inside the quotes;
    ``status`` the token after the last quote, as an integer; ``content_size``
    the digits ending the line (``-`` gives null); ``time`` the bracketed
    request time with a minus-sign offset, as an instant.
    """
    v = F.col(value)
    cols = [
        extract_or_null(v, HOST_PATTERN).alias("host"),
        extract_or_null(v, PATH_PATTERN).alias("path"),
        extract_or_null(v, STATUS_PATTERN).try_cast("int").alias("status"),
        extract_or_null(v, SIZE_PATTERN).try_cast("int").alias("content_size"),
        parse_log_time(extract_or_null(v, TIME_PATTERN)).alias("time"),
    ]
    return lines.select(*([v] if keep_value else []), *cols)


# Names of the six web log message fields after the ignored first one.
MESSAGE_FIELDS = ["host", "time", "method", "url", "response", "bytes"]


def message_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text (invalid bytes are kept, never an error)."""
    return value.cast("string")


def split_log_message(value: Column) -> list[Column]:
    """Fields 1 to 6 of a comma-split message as text; field 0 is skipped.

    No quote handling: a comma inside a URL shifts the later fields. A field
    beyond the end of the message is null.
    """
    parts = F.split(value, ",", -1)
    return [F.get(parts, i + 1).alias(name) for i, name in enumerate(MESSAGE_FIELDS)]


def url_extension(url: Column) -> Column:
    """Second dot-separated piece of the URL, or the text ``None`` when absent.

    ``/a.tar.gz`` gives ``tar``, ``/v1.2/x`` gives ``2/x`` and ``/a.`` gives an
    empty string.
    """
    return F.coalesce(F.get(F.split(url, r"\.", -1), 1), F.lit("None"))


# Epoch seconds of the years 1 to 9999, the times that can be formatted.
EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def epoch_bucket(epoch_text: Column, pattern: str) -> Column:
    """Epoch-second text formatted in the session time zone; null when not an integer of the years 1 to 9999."""
    seconds = epoch_text.try_cast("bigint")
    return F.date_format(F.when(seconds.between(*EPOCH_SECONDS), F.timestamp_seconds(seconds)), pattern)


def response_is(response: Column, code: int) -> Column:
    """True when the response text reads as the integer ``code`` (junk never matches)."""
    return F.coalesce(response.try_cast("int") == F.lit(code), F.lit(False))


def stamp_ingest(now: Column | None = None) -> Column:
    """Ingest time in epoch seconds (the current time unless ``now`` is given)."""
    return F.unix_timestamp(now if now is not None else F.current_timestamp())
