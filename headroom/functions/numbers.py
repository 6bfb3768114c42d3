"""Numeric parsing of report strings, and arithmetic that returns null instead of raising."""

MICROS_PER_UNIT = 1_000_000

# Spark's built-in cast also accepts 'NaN', 'Infinity' and '1.5d', which would corrupt sums.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def number(text: str) -> str:
    """Parse the decimal number in `text` as a double, returning null for invalid input.

    Reports use '0' for all unset values, so that value bypasses the regex. Numbers that overflow
    a double also become null: modulo infinity preserves finite values and turns infinity into NaN.
    """
    finite = f"nanvl(try_cast({text} AS DOUBLE) % double('infinity'), NULL)"
    return f"CASE WHEN {text} = '0' THEN 0D WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {finite} END"


def parse_integer(text: str) -> str:
    """Parse `text` as a BIGINT, returning null for fractional or invalid input."""
    return f"try_cast({text} AS BIGINT)"


def micros(text: str) -> str:
    """Parse `text` like `number`, but over twice as fast on columns that mostly hold integers.

    Doubles add integers exactly up to 2^53, so sum in micros and apply `micros_to_units` last.
    Sums are then independent of row order, and refunds cancel to exactly zero.
    """
    return f"coalesce(CAST({parse_integer(text)} AS DOUBLE), {number(text)})"


def micros_to_units(amount_in_micros: str) -> str:
    return f"(({amount_in_micros}) / {MICROS_PER_UNIT})"


def first_nonzero(*values: str) -> str:
    """Return the first of `values` that is neither null nor 0, since both mean a target is unset."""
    return f"coalesce({', '.join(f'nullif({value}, 0D)' for value in values)})"


def ratio(dividend: str, divisor: str) -> str:
    """Return the quotient, or null if either operand is null or the divisor is 0."""
    return f"try_divide({dividend}, {divisor})"


def total(value: str, where: str | None = None) -> str:
    """Sum `value`, treating nulls and rows that don't match `where` as 0."""
    filtered_value = value if where is None else f"CASE WHEN {where} THEN {value} END"
    return f"coalesce(sum({filtered_value}), 0)"


def window_sum(value: str, in_window: str) -> str:
    """Sum `value`, treating rows outside the window as 0 and ignoring nulls.

    Unlike `total`, this returns null when every row is in the window and has a null value, so the
    report can distinguish unknown spend from zero spend.
    """
    return f"sum(if({in_window}, {value}, 0))"
