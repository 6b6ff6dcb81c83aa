"""Column expressions shared by the operators.  All are built from JVM-side Spark
functions, so they stay inside whole-stage code generation."""

from editscape.functions.ip import parse_ip, parse_network
from editscape.functions.numeric import share, size_pretty
from editscape.functions.text import mysql_unescape, wiki_name
from editscape.functions.time import revision_time, revision_year

__all__ = [
    "parse_ip",
    "parse_network",
    "share",
    "size_pretty",
    "mysql_unescape",
    "wiki_name",
    "revision_time",
    "revision_year",
]
