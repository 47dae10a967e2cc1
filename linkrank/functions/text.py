"""Tokenising and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove every carriage return, so CRLF text reads like LF text."""
    return F.replace(_col(c), F.lit("\r"), F.lit(""))


def space_tokens(c: Column | str) -> Column:
    """Split on runs of spaces, ignoring spaces at either end.

    Only the space character separates tokens; tabs and other white space stay
    inside a token. An empty or all-space string gives an empty array, never
    ``[""]``.
    """
    trimmed = F.btrim(_col(c), F.lit(" "))
    return F.when(trimmed == "", empty_strings()).otherwise(F.split(trimmed, " +"))


def list_tokens(line: Column | str) -> Column:
    """The values of a tagged list line: every token after the tag."""
    toks = space_tokens(line)
    return F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))


def article_links(c: Column | str = "main") -> Column:
    """A revision's usable links: its elements minus nulls and empty strings.

    A null list has no links. Order and repeats are kept.
    """
    return F.filter(F.coalesce(_col(c), empty_strings()), lambda x: x.isNotNull() & (x != ""))


def format_double(c: Column | str) -> Column:
    """Print a double the way the JVM does (``1.0``, ``0.41038262580449736``)."""
    return _col(c).cast("string")
