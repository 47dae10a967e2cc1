"""Parsing of the export's ``yyyy-MM-ddTHH:mm:ssZ`` times.

Times are UTC wall-clock values kept as ``timestamp_ntz``, so neither the
session time zone nor the JVM zone can move a revision across a cutoff.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape: a four-digit year from 0001, then two digits per field, a
# literal T between date and time and a literal Z at the very end. Seconds end at 59.
_SHAPE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z"
TIME_PATTERN = rf"^{_SHAPE}\z"


def parse_export_time(c: Column | str) -> Column:
    """Parse an export time to ``timestamp_ntz``; null unless it is a real time.

    The shape is checked first, then each field is handed to
    ``try_make_timestamp_ntz``, which gives null for month 13, 30 February,
    hour 24 and the like.
    """
    s = F.col(c) if isinstance(c, str) else c
    ok = s.rlike(TIME_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(16,6)")
    )
    return F.when(ok, parsed)


def parse_export_time_py(text: str) -> dt.datetime | None:
    """Driver-side twin of :func:`parse_export_time` for user-supplied cutoffs."""
    if not isinstance(text, str) or not re.fullmatch(_SHAPE, text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def cutoff_literal(cutoff: str | dt.datetime) -> Column:
    """A cutoff as a ``timestamp_ntz`` literal.

    Accepts export-style text or a naive ``datetime`` holding UTC wall time.
    Raises ``ValueError`` for anything that is not a real time.
    """
    if isinstance(cutoff, dt.datetime):
        value = cutoff.replace(tzinfo=None)
    else:
        value = parse_export_time_py(cutoff)
        if value is None:
            raise ValueError(f"cutoff must look like 2007-12-03T12:12:12Z, got {cutoff!r}")
    return F.lit(value.isoformat(" ", "seconds")).cast("timestamp_ntz")
