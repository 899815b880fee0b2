"""Parse integers from untrusted strings. These expressions never raise on invalid input.

Amounts have up to 256 bits and Spark decimals are limited to 38 digits, so exact values are stored
as *normalized integer strings*: no leading zeros or exponent, and a minus sign only if negative.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric string: digits with an optional sign, fraction, exponent and surrounding spaces.
NUMERIC_TEXT = r"\A *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d\d?)? *\z"
MAX_NUMERIC_LENGTH = 100

_NORMALIZED_INTEGER_PATTERN = r"\A(?:[1-9]\d*|0)\z"
_SIGNIFICANT_DIGITS_PATTERN = r"\A(?:(?:\+|(-))?0*+([1-9]\d*)0|[+-]?0*(0))\z"
_HEX_BELOW_2_63 = r"\A0x(?=.)0*+[0-7]?[0-9a-fA-F]{0,15}\z"
_HEX_BELOW_2_120 = r"\A0x(?=.)0*+[0-9a-fA-F]{0,30}\z"


def is_numeric(text: Column) -> Column:
    return (F.octet_length(text) <= MAX_NUMERIC_LENGTH) & text.rlike(NUMERIC_TEXT)


def is_digits(text: Column, max_length: int | None = None) -> Column:
    """Check whether ``text`` is non-empty and contains only ASCII digits."""
    return text.rlike(rf"\A[0-9]{{1,{max_length or ''}}}+\z")


def normalize_digits(digits: Column) -> Column:
    """Normalize an optionally signed digit string: '-007' becomes '-7'; '-0' and '' become '0'."""
    return F.regexp_replace(
        F.concat(digits, F.lit("0")), _SIGNIFICANT_DIGITS_PATTERN, "$1$2$3"
    )


def whole_number(text: Column) -> Column:
    """Truncate a numeric string toward zero to an exact, normalized integer string.

    Returns null for non-numeric input. The slow path deliberately uses only a few small functions:
    three of these expressions share one generated method, and the JVM does not JIT-compile methods
    larger than 8000 bytes.
    """
    cleaned = F.replace(F.trim(text), F.lit("E"), F.lit("e"))
    mantissa = F.substring_index(cleaned, "e", 1)
    exponent = F.substring_index(
        F.substring_index(F.concat(cleaned, F.lit("e0")), "e", 2), "e", -1
    )
    width = F.octet_length(F.substring_index(mantissa, ".", 1)) + exponent.cast("int")
    shifted = F.rpad(F.replace(mantissa, F.lit(".")), width, "0")
    return (
        F.when(F.octet_length(text) > MAX_NUMERIC_LENGTH, None)
        .when(text.rlike(_NORMALIZED_INTEGER_PATTERN), text)
        .when(text.rlike(NUMERIC_TEXT), normalize_digits(shifted))
    )


def lenient_long(text: Column) -> Column:
    """Parse a numeric string as BIGINT; return 0 if it is null, non-numeric or out of range."""
    return F.coalesce(whole_number(text).try_cast("bigint"), F.lit(0))


def digits_to_long(text: Column, max_length: int = 18) -> Column:
    """Parse up to ``max_length`` ASCII digits as BIGINT; return null for any other input."""
    return F.when(is_digits(text, max_length), text.try_cast("bigint"))


def hex_to_long(text: Column) -> Column:
    """Parse a ``0x`` hex string as BIGINT; return null if it is malformed or at least 2^63."""
    digits = F.when(text.rlike(_HEX_BELOW_2_63), F.substr(text, F.lit(3)))
    return F.conv(digits, 16, 10).cast("bigint")


def long_to_hex_word(number: Column) -> Column:
    """Encode a BIGINT as the 64-digit hex word used in contract calls and log topics."""
    return F.concat(F.lit("0x"), F.lpad(F.lower(F.hex(number)), 64, "0"))


def hex_to_digits(text: Column) -> Column:
    """Convert ``0x`` hex to a normalized integer string; null if malformed or at least 2^120."""
    digits = F.when(text.rlike(_HEX_BELOW_2_120), F.substr(text, F.lit(3)))
    padded = F.concat(F.lit("0" * 30), digits)
    high, low = (
        F.conv(F.substring(padded, start, 15), 16, 10).cast("decimal(19,0)")
        for start in (-30, -15)
    )
    return (high * 16**15 + low).cast("string")
