"""Safe division, exact rounding and price validation."""

MAX_PRICE = 100_000_000


def indicator(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def only_if(condition: str, value: str) -> str:
    """Return the value if the condition is true, otherwise null, which aggregates ignore."""
    return f"if({condition}, {value}, NULL)"


def is_finite(value: str) -> str:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_zero(value: str) -> str:
    return f"if({is_finite(value)}, {value}, 0D)"


def ratio_or_null(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the denominator is zero."""
    return f"coalesce({ratio_or_null(numerator, denominator)}, 0D)"


def rounded_ratio(numerator: str, count: str, scale: int) -> str:
    """Return the exact quotient as a decimal rounded half away from zero, or 0 if the count is zero.

    Integer division avoids double rounding: decimal division would first round at its own
    scale. The numerator may have up to five decimal places.
    """
    dividend = f"CAST({numerator} AS decimal(28,5))"
    divisor = f"CAST({count} AS decimal(20,0))"
    unscaled = f"(abs({dividend}) * {2 * 10**scale} + {divisor}) div (nullif({divisor}, 0) * 2)"
    return f"(coalesce(if({dividend} < 0, -1, 1) * ({unscaled}), 0) * {10**-scale:.{scale}f}BD)"


def valid_price_or_null(price: str) -> str:
    """Cast an in-range price to a two-place decimal. Other prices become null so sums exclude them."""
    return only_if(
        f"{price} > 0 AND {price} < {MAX_PRICE}", f"CAST({price} AS decimal(11,2))"
    )
