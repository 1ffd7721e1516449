"""Strict parsers for exported text. Each returns null for malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from touchledger.functions.numbers import MONEY

# Placeholders that export tools write for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_DIGITS_PATTERN = r"[0-9]+"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_FLOAT_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]{1,3})?"
_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def parse_integer(text: Column, signed: bool = False) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a leading minus only if ``signed``."""
    return F.when(
        _matches(text, f"-?{_DIGITS_PATTERN}" if signed else _DIGITS_PATTERN),
        text.try_cast("bigint"),
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount with up to two decimals and no currency symbol, digit grouping or exponent."""
    return F.when(_matches(text, _AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_float_text(text: Column, data_type: LongType | DecimalType) -> Column:
    """Parse a spreadsheet-style float. Amounts are rounded to cents; counts must be integral."""
    number = F.when(_matches(text, _FLOAT_PATTERN), text.try_cast("decimal(38,18)"))
    if isinstance(data_type, DecimalType):
        return number.try_cast(MONEY)
    return F.when(number % 1 == 0, number.try_cast(data_type))


def parse_event_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a TIMESTAMP_NTZ in ``time_format``, by default ISO with up to six fractional digits."""
    if time_format is None:
        return F.when(_matches(text, _TIME_PATTERN), text.try_cast("timestamp_ntz"))
    pattern = F.lit(time_format)
    return F.when(
        F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern)
    )


def parse_value(
    text: Column,
    data_type: DataType,
    signed: bool = False,
    time_format: str | None = None,
) -> Column:
    """Parse the text as ``data_type``."""
    match data_type:
        case LongType():
            return parse_integer(text, signed)
        case DecimalType():
            return parse_amount(text)
        case TimestampNTZType():
            return parse_event_time(text, time_format)
        case StringType():
            return text
    raise TypeError(f"exports cannot hold values of type {data_type.simpleString()}")


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping quotes. Return null if quoting is malformed.

    ``from_csv`` is unsuitable here because it silently repairs stray quotes.
    """
    padded = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(padded, F.lit(f",({_FIELD_PATTERN})"), 1)
    return F.when(_matches(padded, f"(?:,{_FIELD_PATTERN})++"), fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
