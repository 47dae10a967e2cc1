"""Column expressions shared by the jobs.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so the work stays inside the JVM and whole-stage code generation.
"""

from linkrank.functions.text import (
    article_links,
    format_double,
    list_tokens,
    space_tokens,
    strip_cr,
)
from linkrank.functions.time import (
    TIME_PATTERN,
    cutoff_literal,
    parse_export_time,
    parse_export_time_py,
)

__all__ = [
    "TIME_PATTERN",
    "article_links",
    "cutoff_literal",
    "format_double",
    "list_tokens",
    "parse_export_time",
    "parse_export_time_py",
    "space_tokens",
    "strip_cr",
]
