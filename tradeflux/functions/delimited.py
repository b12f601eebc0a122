"""Splitting ``;``-delimited text lines into fields, inside the JVM.

Fields are separated by ``;``. A field that starts with ``"`` and ends with
``"`` right before a separator (or the end of the line) is quoted: the outer
quotes are removed and doubled inner quotes become one. Anything else is taken
literally, so a stray quote never swallows the rest of the line.

A line without ``"`` is split on ``;`` directly. Any other line is split by a
single regular expression run by ``regexp_extract_all``. Each match is one
field; a field may only start at the start of the line or right
after a separator (a look-behind, so an empty first field survives the engine's
step past empty matches). Possessive quantifiers keep matching linear in the
line length, so headings of thousands of characters are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'(?<=^|;)("(?:[^"]++|"")*+"(?=;|$)|[^;]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """``array<string>`` of the unquoted fields of a ``;``-delimited line.

    A line without any ``"`` has no quoted field, so its fields are exactly
    its ``;``-separated parts (empty ones kept); only the other lines pay for
    the regular expression and the unquoting.
    """
    quoted = F.transform(F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1), _unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ";", -1)).otherwise(quoted)


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^\ufeff", "")
