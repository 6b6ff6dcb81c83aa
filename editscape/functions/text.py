"""Text helpers: edition storage names, MySQL string unescaping, invalid UTF-8 removal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wiki_name(code: Column | str) -> Column:
    """Storage name of an edition: code + 'wiki', every non-alphanumeric as '_'.

    ``zh-min-nan`` gives ``zh_min_nanwiki``.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.regexp_replace(F.concat(c, F.lit("wiki")), "[^A-Za-z0-9]", "_")


#: MySQL string escapes understood inside quoted dump values; a backslash before
#: any other character yields that character.
MYSQL_ESCAPES = {"0": "\u0000", "'": "'", "\\": "\\", "n": "\n", "r": "\r", "t": "\t", "Z": "\u001a"}


def mysql_unescape(quoted_body: Column) -> Column:
    """Decode MySQL backslash escapes in the body of a quoted string value.

    The body is cut into escape pairs and plain runs, each pair is mapped, and
    the pieces are joined again, so ``\\\\n`` stays a backslash followed by ``n``.
    Values without a backslash pass through untouched.
    """
    tokens = F.regexp_extract_all(quoted_body, F.lit(r"(?s)\\.|[^\\]+"), 0)

    def decode(tok: Column) -> Column:
        expr = F.when(~tok.startswith("\\"), tok)
        for esc, value in MYSQL_ESCAPES.items():
            expr = expr.when(tok == F.lit("\\" + esc), F.lit(value))
        return expr.otherwise(F.substring(tok, 2, 1))

    return F.when(
        F.instr(quoted_body, "\\") > 0, F.array_join(F.transform(tokens, decode), "")
    ).otherwise(quoted_body)


#: Well-formed UTF-8 byte sequences (Unicode Table 3-7), written over upper-case hex pairs.
UTF8_SEQUENCE_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)


def drop_invalid_utf8(raw: Column | str) -> Column:
    """Decode binary as UTF-8, deleting every byte that is not part of a valid sequence.

    Valid values are decoded directly.  For the rare invalid ones the bytes
    are scanned as hex pairs: each well-formed sequence is kept and any other
    single byte is dropped, so the kept bytes stay in order and a genuine
    U+FFFD in the input survives.
    """
    b = F.col(raw) if isinstance(raw, str) else raw
    kept = F.regexp_replace(F.hex(b), F.lit(f"({UTF8_SEQUENCE_HEX})|[0-9A-F]{{2}}"), F.lit("$1"))
    return F.when(F.is_valid_utf8(b), b.cast("string")).otherwise(F.unhex(kept).cast("string"))
