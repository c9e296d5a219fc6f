"""Column expressions for the text conventions of the title files.

The source files mark a missing value with the two characters backslash and
``N``; once loaded, a column can hold either SQL NULL or that literal text, and
the warehouse treats both as "not present".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters backslash and N that the title files use for a missing value.
NULL_TOKEN = "\\N"

# Members that stand for "unknown" in the warehouse dimensions.
UNKNOWN_CODE = "UNK"
UNKNOWN_GENRE = "Unknown"
UNKNOWN_YEAR = -1

# Separators of the two multi-valued text columns: genres and version types.
GENRE_SEPARATOR = ","
TYPES_SEPARATOR = "\u0002"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor the literal missing-value token."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(NULL_TOKEN))


def code_or_unknown(c: str | Column, unknown: str = UNKNOWN_CODE) -> Column:
    """The code itself when present, else the unknown member's code."""
    c = col(c)
    return F.when(present(c), c).otherwise(F.lit(unknown))


def split_list(c: str | Column, separator: str = GENRE_SEPARATOR) -> Column:
    """Split on every separator without trimming.

    Empty text gives an empty list and NULL gives NULL; empty pieces between
    separators are kept as tokens.
    """
    c = col(c)
    pattern = "\\Q" + separator + "\\E"
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(c, pattern, -1)
    )


def genre_tokens(c: str | Column) -> Column:
    """Distinct genre tokens of a genres value, or an empty list when absent."""
    c = col(c)
    return F.when(present(c), F.array_distinct(split_list(c))).otherwise(
        F.array().cast("array<string>")
    )


def is_localized(flag: str | Column) -> Column:
    """A version is localized when its original-title flag is not true."""
    return ~F.coalesce(col(flag), F.lit(False))


def unescape_field(c: str | Column) -> Column:
    """Decode the backslash escapes of a text-format field.

    Doubled backslashes become one backslash; backslash followed by t, n, r, b,
    f or v becomes that control character; every other backslash stays. The
    field is split on doubled backslashes first, so an escaped backslash never
    starts a second escape.
    """
    c = col(c)
    escapes = [
        ("\\t", "\t"),
        ("\\n", "\n"),
        ("\\r", "\r"),
        ("\\b", "\b"),
        ("\\f", "\f"),
        ("\\v", "\u000b"),
    ]

    def decode(piece: Column) -> Column:
        for escaped, plain in escapes:
            piece = F.replace(piece, F.lit(escaped), F.lit(plain))
        return piece

    decoded = F.array_join(F.transform(F.split(c, r"\\\\", -1), decode), "\\")
    return F.when(F.instr(c, "\\") > 0, decoded).otherwise(c)
