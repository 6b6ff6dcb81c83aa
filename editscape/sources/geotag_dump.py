"""Geotag SQL dumps: raw dump lines to typed ``geo_tags`` rows.

Only ``INSERT INTO `geo_tags` VALUES`` lines count.  Tuples and fields are cut
with regular expressions that respect single quotes and backslash escapes, so
commas, parentheses, ``),(`` and ``);`` inside names stay text.  Quoted values
are unescaped as MySQL does; bare ``NULL`` is NULL while the quoted text
``'NULL'`` stays a string.  Tuples that do not give eleven well-typed fields
are set aside with their edition, line and position instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscape.functions.text import drop_invalid_utf8, mysql_unescape

#: Start of the dump lines that hold geotag rows.
INSERT_PREFIX = "INSERT INTO `geo_tags` VALUES "
#: One parenthesised tuple; quoted strings may hold any character.
TUPLE_PATTERN = r"\(((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+)\)"
#: One field of a tuple after its comma: a quoted string or an unquoted token, which may be empty.
FIELD_PATTERN = r",('(?:[^'\\]++|\\.)*+'|[^,']*+)"
#: A whole tuple body made of comma-separated fields.
TUPLE_BODY_PATTERN = r"^(?:'(?:[^'\\]++|\\.)*+'|[^,']*+)(?:,(?:'(?:[^'\\]++|\\.)*+'|[^,']*+))*+$"
#: Field names of a geo_tags tuple, in dump order.
GEOTAG_FIELDS = [
    "gt_id", "gt_page_id", "gt_globe", "gt_primary", "gt_lat", "gt_lon",
    "gt_dim", "gt_type", "gt_name", "gt_country", "gt_region",
]

_INT = r"^[+-]?[0-9]+$"
_COORD = r"^[+-]?[0-9]{1,3}(\.[0-9]{1,8})?$"


def dump_text(dump: DataFrame) -> DataFrame:
    """wiki, line_no, text, removed: each dump line as UTF-8 with invalid bytes deleted."""
    decoded = dump.select("wiki", "line_no", "line", drop_invalid_utf8("line").alias("text"))
    return decoded.select(
        "wiki", "line_no", "text",
        (F.octet_length("line") - F.octet_length("text")).cast("int").alias("removed"),
    )


def geotag_tuples(dump: DataFrame) -> DataFrame:
    """wiki, line_no, position, raw, tokens for every tuple of every INSERT line."""
    inserts = dump.where(F.col("line").cast("string").startswith(INSERT_PREFIX))
    lines = dump_text(inserts)
    values = F.substr(F.col("text"), F.lit(len(INSERT_PREFIX) + 1))
    tuples = lines.select(
        "wiki", "line_no", F.posexplode(F.regexp_extract_all(values, F.lit(TUPLE_PATTERN), 1)).alias("pos", "raw")
    )
    tokens = F.when(
        F.col("raw").rlike(TUPLE_BODY_PATTERN), F.regexp_extract_all(F.concat(F.lit(","), "raw"), F.lit(FIELD_PATTERN), 1)
    )
    # Exploding a list of one cuts each tuple into fields once, however often the fields are used later.
    return tuples.select(
        "wiki", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "raw", F.explode(F.array(tokens)).alias("tokens")
    )


def _text_value(tok: Column) -> Column:
    quoted = tok.startswith("'")
    body = F.substring(tok, F.lit(2), F.length(tok) - 2)
    return F.when(tok == "NULL", F.lit(None).cast("string")).when(quoted, mysql_unescape(body)).otherwise(tok)


def _typed(tokens: Column) -> tuple[dict[str, Column], list[tuple[str, Column]]]:
    t = [tokens[i] for i in range(len(GEOTAG_FIELDS))]
    is_null = [x == "NULL" for x in t]
    values = {
        "gt_id": t[0].try_cast("bigint"),
        "gt_page_id": t[1].try_cast("bigint"),
        "gt_globe": _text_value(t[2]),
        "gt_primary": t[3] == "1",
        "gt_lat": F.when(~is_null[4], t[4].try_cast("decimal(11,8)")),
        "gt_lon": F.when(~is_null[5], t[5].try_cast("decimal(11,8)")),
        "gt_dim": F.when(~is_null[6], t[6].try_cast("int")),
        "gt_type": _text_value(t[7]),
        "gt_name": _text_value(t[8]),
        "gt_country": _text_value(t[9]),
        "gt_region": _text_value(t[10]),
    }
    checks = [
        ("gt_id", t[0].rlike(_INT) & values["gt_id"].isNotNull()),
        ("gt_page_id", t[1].rlike(_INT) & values["gt_page_id"].isNotNull()),
        ("gt_globe", ~is_null[2]),
        ("gt_primary", t[3].isin("0", "1")),
        ("gt_lat", is_null[4] | (t[4].rlike(_COORD) & values["gt_lat"].isNotNull())),
        ("gt_lon", is_null[5] | (t[5].rlike(_COORD) & values["gt_lon"].isNotNull())),
        ("gt_dim", is_null[6] | (t[6].rlike(_INT) & values["gt_dim"].isNotNull())),
    ]
    return values, checks


def classify_tuples(tuples: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a good tuple) and the typed fields to each tuple."""
    tokens = F.col("tokens")
    values, checks = _typed(tokens)
    reason = F.when(tokens.isNull() | (F.size(tokens) != len(GEOTAG_FIELDS)), F.lit("field_count"))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(name))
    typed = F.when(reason.isNull(), F.struct(*[values[f].alias(f) for f in GEOTAG_FIELDS]))
    return tuples.select("wiki", "line_no", "position", "raw", reason.alias("reason"), typed.alias("tag"))


def read_tuples(dump: DataFrame) -> DataFrame:
    """Every tuple of the dump with its typed fields or the reason why it has none.

    All readers of dump lines below also take the result of this, so that it can be stored and shared.
    """
    return dump if "reason" in dump.columns else classify_tuples(geotag_tuples(dump))


def parsed_geotags(dump: DataFrame) -> DataFrame:
    """Every well-typed tuple as a geo_tags row, repeats not yet collapsed (wiki first)."""
    return (
        read_tuples(dump)
        .where(F.col("reason").isNull())
        .select("wiki", "line_no", "position", *[F.col("tag." + f).alias(f) for f in GEOTAG_FIELDS])
    )


def load_geotags(dump: DataFrame) -> DataFrame:
    """Typed geo_tags rows per edition; identical repeated tuples give one row."""
    return parsed_geotags(dump).select("wiki", *GEOTAG_FIELDS).dropDuplicates()


def geotag_tuple_quarantine(dump: DataFrame) -> DataFrame:
    """wiki, line_no, position, reason, raw for tuples that are not eleven typed fields."""
    return (
        read_tuples(dump)
        .where(F.col("reason").isNotNull())
        .select("wiki", "line_no", "position", "reason", "raw")
    )
