"""Text cleaning expressions for raw extracts.

Raw values arrive as the text a clerk or an export tool wrote: padded with ASCII and
Unicode white space, and with missing values written as one of many tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values read as missing before any trimming: the default missing-value list of the
# pandas CSV reader, which produced the files this job was first written for.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values that become missing once trimmed.
BLANK_AFTER_TRIM = ("", "nan")

# The characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text that begins and ends with a visible ASCII character has nothing to trim. Testing that costs
# much less than trimming by a list of characters.
TRIMMED = r"(?s)^[!-~](.*[!-~])?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; inner spacing is kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: str | Column) -> Column:
    """Missing tokens become NULL, then the value is trimmed and '' or 'nan' becomes NULL.

    Case and inner spacing are kept. The token test runs on the untrimmed text, so
    ' NA ' is kept as 'NA' while 'NA' itself is missing.
    """
    raw = _col(c)
    trimmed = trim_space(raw)
    return (
        F.when(raw.isin(*MISSING_TOKENS), None)
        .when(raw.rlike(TRIMMED), raw)
        .otherwise(F.when(~trimmed.isin(*BLANK_AFTER_TRIM), trimmed))
    )


def _sql_string(value: str) -> str:
    """A Spark SQL string literal for `value`, every character escaped as a code point."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in value) + "'"


def clean_text_named(name: str) -> Column:
    """`clean_text` of the column called `name`, built as one SQL expression."""
    col = f"`{name}`"
    tokens = ", ".join(_sql_string(t) for t in MISSING_TOKENS)
    trimmed = f"btrim({col}, {_sql_string(WHITESPACE)})"
    blanks = ", ".join(_sql_string(t) for t in BLANK_AFTER_TRIM)
    return F.expr(
        f"CASE WHEN {col} IN ({tokens}) THEN NULL WHEN {col} RLIKE {_sql_string(TRIMMED)} THEN {col} "
        f"WHEN NOT ({trimmed} IN ({blanks})) THEN {trimmed} END"
    )
