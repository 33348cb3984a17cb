"""Parsing of ``yyyy-MM-dd HH:mm:ss LEVEL key=value ...`` log lines.

Everything is a JVM regular expression, so parsing stays inside generated
code. A key only matches where it starts the line or follows white space,
so ``status=`` never matches inside ``payment_status=``; the first
occurrence of a key wins, even when its value is empty or malformed.

Most lines hold few of the keys, so a line without a key is told by a plain text
search. A pattern begins with the key itself and looks back for the white space,
which lets the expression skip ahead instead of trying every character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_HEADER_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"
_HEADER_LEVEL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s+(\S+)"


def event_time(line: Column) -> Column:
    """Leading timestamp read as UTC; NULL when absent or impossible."""
    text = F.regexp_extract(line, _HEADER_TIME, 1)
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def log_level(line: Column) -> Column:
    """The word after the leading timestamp, case kept; '' when absent."""
    return F.regexp_extract(line, _HEADER_LEVEL, 1)


def raw_field(line: Column, key: str, taken: str = r"\S") -> Column:
    """Text of the first ``key=`` occurrence up to white space, or the characters of
    class ``taken`` it begins with; '' if missing."""
    name = f"{re.escape(key)}="
    value = F.regexp_extract(line, rf"{name}(?<!\S{name})({taken}*)", 1)
    return F.when(~F.contains(line, F.lit(f"{key}=")), "").otherwise(value)


def text_field(line: Column, key: str) -> Column:
    return raw_field(line, key)


def id_field(line: Column, key: str) -> Column:
    """Leading digits of the first value as bigint; NULL if none."""
    return raw_field(line, key, r"\d").try_cast("bigint")


def amount_field(line: Column, key: str) -> Column:
    """Leading digits and dots as ``decimal(10,2)``; NULL if unparsable."""
    return raw_field(line, key, "[0-9.]").try_cast("decimal(10,2)")


FIELD_PARSERS = {"text": text_field, "id": id_field, "amount": amount_field}
