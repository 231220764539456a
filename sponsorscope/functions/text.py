"""Text cleaning helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
# Unicode category Zs, which excludes tabs and line breaks.
SPACE_SEPARATORS = (
    " \u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u202f\u205f\u3000"
)
WHITE_SPACE = ASCII_WHITE_SPACE + SPACE_SEPARATORS + "\u0085\u2028\u2029"


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def trim_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode spaces, including non-breaking ones, but keep tabs and line breaks.

    Trimming with a character list is slow, so ASCII text (nearly all input) takes a fast path.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Keep only the characters 0 to 9."""
    return F.regexp_replace(text, r"\D+", "")


def sql_string(value: str) -> str:
    """Quote text as a Spark SQL literal, safe from escape processing and variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
