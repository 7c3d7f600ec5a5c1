"""Cell-level cleaning: null handling, whitespace trimming and numeric parsing.

These functions take column names and build their expressions as SQL strings. Every query applies
them to every column, and building literals one call at a time would cost more than a small query.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings treated as missing values in input files; matches the pandas CSV reader defaults.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the separators U+001C to U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# An ASCII decimal with optional sign, fraction, exponent and surrounding ASCII whitespace.
DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_WHITE_SPACE_SQL = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nullify_tokens(name: str) -> Column:
    """Replace values that exactly match a null token with null."""
    col_sql = quoted(name)
    return expr(f"IF({col_sql} IN ({_TOKENS_SQL}), NULL, {col_sql})")


def strip_whitespace(name: str, null_tokens: bool = False) -> Column:
    """Cast a column to string and trim surrounding whitespace; blank values become ``''``.

    With ``null_tokens``, exact null token matches become null. Padded tokens remain strings.
    """
    col_sql = f"CAST({quoted(name)} AS STRING)"
    # Trimming with a character list is slow, so skip it when both ends are visible ASCII.
    last_byte = f"substring(CAST({col_sql} AS BINARY), -1)"
    is_trimmed = f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    trimmed = f"IF({is_trimmed}, {col_sql}, btrim({col_sql}, '{_WHITE_SPACE_SQL}'))"
    return expr(
        f"IF({col_sql} IN ({_TOKENS_SQL}), NULL, {trimmed})" if null_tokens else trimmed
    )


def parse_number(name: str) -> Column:
    """Parse a string column as a double, returning null for invalid values.

    A cast alone would also accept ``20d``, ``0x1p4`` and ``Infinity``. Adding 0 turns -0 into 0.
    """
    col_sql = quoted(name)
    return expr(
        f"IF({col_sql} RLIKE r'{DECIMAL_PATTERN}', TRY_CAST({col_sql} AS DOUBLE) + 0D, NULL)"
    )


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in a numeric column."""
    col_sql = quoted(name)
    return expr(f"IF(isnan({col_sql}), NULL, {col_sql})")
