"""Column functions for text normalisation and strict parsing.

All are built from Spark built-ins so they stay inside whole-stage codegen.
Sources deliver every value as text; these functions turn that text into
typed values without ever raising (ANSI mode is on in Spark 4), giving NULL
for anything that does not match the accepted shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StringType, \
    TimestampNTZType, TimestampType, _parse_datatype_string

SPACE = " "

# Accepted text shapes, up to the very end: $ would let a final line break pass.
TIMESTAMP_TEXT = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"
FRACTION_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
DECIMAL_TEXT = r"^-?\d+(\.\d+)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other white space stay."""
    return F.btrim(col_of(c), F.lit(SPACE))


def is_blank(c: Column | str) -> Column:
    """NULL, or text that is empty once U+0020 spaces are trimmed."""
    c = col_of(c)
    return c.isNull() | (trim_spaces(c.cast("string")) == F.lit(""))


def parse_timestamp(c: Column | str, fractions: bool = False) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' text (with 'T' or a space in the middle) as a
    timestamp; impossible dates and any other text give NULL.  With ``fractions``,
    a fraction of a second may follow, of which six digits count."""
    text = trim_spaces(c)
    return F.when(text.rlike(FRACTION_TEXT if fractions else TIMESTAMP_TEXT), text.try_cast(TimestampType()))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text (optional minus, digits, optional fraction) to a
    decimal rounded half up; anything else, or an overflow, gives NULL."""
    text = trim_spaces(c)
    return F.when(text.rlike(DECIMAL_TEXT),
                  text.try_cast(DecimalType(precision, scale)))


def parse_int(c: Column | str) -> Column:
    """An optional sign and digits only; '3.0' or 'two' give NULL."""
    text = trim_spaces(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(IntegerType()))


def parse_long(c: Column | str) -> Column:
    text = trim_spaces(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(LongType()))


def cast_value(c: Column | str, source: DataType, target: str | DataType, fractions: bool = False) -> Column:
    """Cast a column to a contract type, by strict parsing when it is text.
    ``fractions`` tells whether times may have fractions of a second."""
    target_type = _parse_datatype_string(target) if isinstance(target, str) else target
    c = col_of(c)
    if isinstance(source, StringType):
        if isinstance(target_type, TimestampType):
            return parse_timestamp(c, fractions)
        if isinstance(target_type, DecimalType):
            return parse_decimal(c, target_type.precision, target_type.scale)
        if isinstance(target_type, IntegerType):
            return parse_int(c)
        if isinstance(target_type, LongType):
            return parse_long(c)
    if isinstance(source, TimestampNTZType) and isinstance(target_type, TimestampType):
        return c.cast(TimestampType())
    return c.try_cast(target_type)


def surrogate_key(c: Column | str) -> Column:
    """SHA-256 of the UTF-8 bytes of the text, as 64 lower-case hex characters."""
    return F.sha2(col_of(c).cast("string"), 256)
