"""Sort, format and sum arbitrary-precision amounts stored as normalized integer strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import normalize_digits

ETHER_DECIMALS = 18
EXACT_DECIMAL = "decimal(38,0)"

# Parsed amounts have fewer than 200 digits. 25-digit limbs can sum 10^13 values without overflow.
_LIMB_DIGITS = 25
_LIMBS = 8
_DIGITS = "0123456789"
_LEADING_ZEROS_PATTERN = r"\A(?:-(?=[0.]*\z)|(-))?0*(?=\d)"


def abs_amount(amount: Column) -> Column:
    return F.replace(amount, F.lit("-"))


def is_positive(amount: Column) -> Column:
    """Check whether ``amount`` is positive: it starts with 1-9, which sort after '-' and '0'."""
    return amount >= "1"


def wei_to_ether(wei: Column) -> Column:
    """Return the DOUBLE nearest to ``wei`` / 10^18."""
    return F.concat(wei, F.lit(f"e-{ETHER_DECIMALS}")).cast("double")


def sort_key(amount: Column) -> Column:
    """Build a string key that sorts numerically: a three-digit sign/length prefix, then digits."""
    length = F.octet_length(amount)
    negative_key = F.concat(
        (500 - length).cast("string"), F.translate(amount, _DIGITS, _DIGITS[::-1])
    )
    positive_key = F.concat((500 + length).cast("string"), amount)
    return F.when(amount.startswith("-"), negative_key).otherwise(positive_key)


def cut_ether_text(wei: Column, decimals: int = ETHER_DECIMALS) -> Column:
    """Format wei as a fixed-point ether string, truncated to ``decimals`` places."""
    return _format_fixed_point(wei, _leading_digits(wei, decimals))


def format_ether(wei: Column, decimals: int) -> Column:
    """Format wei as an ether string with ``decimals`` places (1 to 17), rounded half to even."""
    truncated = _leading_digits(wei, decimals)
    n_dropped = ETHER_DECIMALS - decimals
    unit = 10**n_dropped
    tail = F.substring(abs_amount(wei), -(n_dropped + 1), n_dropped + 1).cast("bigint")
    is_odd = (tail % (2 * unit) >= unit).cast("int")
    rounds_up = tail % unit + is_odd > unit // 2
    return _format_fixed_point(
        wei, F.when(rounds_up, _increment_digits(truncated)).otherwise(truncated)
    )


def _integer_part_width(wei: Column) -> Column:
    """Return the integer part's width: at least one digit, plus a leading zero for a carry."""
    return F.greatest(F.octet_length(wei) - ETHER_DECIMALS, F.lit(1)) + 1


def _leading_digits(wei: Column, decimals: int) -> Column:
    padded = F.lpad(abs_amount(wei), _integer_part_width(wei) + ETHER_DECIMALS, "0")
    return F.left(padded, _integer_part_width(wei) + decimals)


def _increment_digits(digits: Column) -> Column:
    """Add one to a digit string that has a leading zero.

    The last non-nine digit is incremented and any trailing nines roll over to zero.
    """
    prefix, suffix = (
        F.regexp_extract(digits, r"\A(\d*)([0-8]9*)\z", group) for group in (1, 2)
    )
    return F.concat(prefix, F.translate(suffix, _DIGITS, "1234567890"))


def _format_fixed_point(wei: Column, digits: Column) -> Column:
    sign = F.when(wei.startswith("-"), "-").otherwise("")
    padded = F.concat(
        sign, F.overlay(digits, F.lit("."), _integer_part_width(wei) + 1, 0)
    )
    return F.regexp_replace(padded, _LEADING_ZEROS_PATTERN, "$1")


def sum_limbs(amount: Column, sign: Column | int = 1) -> Column:
    """Aggregate ``sign`` times a non-negative ``amount`` into one sum per 25-digit limb.

    These are built-in decimal sums, so Spark partially aggregates them before the shuffle.
    ``limbs_to_digits`` converts the resulting array, least significant limb first, to the exact
    total.
    """
    length = F.octet_length(amount)
    limb_sums = []
    for offset in range(0, _LIMBS * _LIMB_DIGITS, _LIMB_DIGITS):
        limb = F.when(
            length > offset, F.substring(amount, -(offset + _LIMB_DIGITS), _LIMB_DIGITS)
        )
        limb_sums.append(
            F.sum((limb.cast(f"decimal({_LIMB_DIGITS},0)") * sign).cast(EXACT_DECIMAL))
        )
    return F.array(*limb_sums)


def limbs_to_digits(limb_sums: Column) -> Column:
    """Convert a ``sum_limbs`` result to a normalized integer string; '0' for an empty sum."""
    limbs = F.array_compact(limb_sums)
    non_negative_total = _propagate_carries(limbs)
    # Spark's unary minus keeps only 34 digits of a decimal; subtraction preserves full precision.
    negative_total = F.concat(
        F.lit("-"), _propagate_carries(F.transform(limbs, lambda limb: 0 - limb))
    )
    single_limb = F.coalesce(F.get(limb_sums, 0).cast("string"), F.lit("0"))
    return F.when(F.get(limb_sums, 1).isNull(), single_limb).otherwise(
        normalize_digits(F.coalesce(non_negative_total, negative_total))
    )


def _propagate_carries(limbs: Column) -> Column:
    """Propagate carries from the least significant limb; return null if the total is negative."""
    base = F.lit(Decimal(10**_LIMB_DIGITS))

    def add_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc["carry"]
        remainder = F.pmod(total, base)
        digits = F.concat(
            F.lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["digits"]
        )
        carry = ((total - remainder) / base).cast("bigint")
        return F.struct(carry.alias("carry"), digits.alias("digits"))

    def finish(acc: Column) -> Column:
        return F.when(
            acc["carry"] >= 0, F.concat(acc["carry"].cast("string"), acc["digits"])
        )

    initial_value = F.struct(
        F.lit(0).cast("bigint").alias("carry"), F.lit("").alias("digits")
    )
    return F.aggregate(limbs, initial_value, add_limb, finish)
