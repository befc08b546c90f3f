"""Formatting and parsing of dollar amounts."""

# Number of three-digit groups in the largest double.
_MAX_DIGIT_GROUPS = 103


def format_dollars(amount: str) -> str:
    """Format a finite double as ``$-1,234.50``, rounding its exact value half to even; otherwise return null."""
    magnitude = f"abs({amount})"
    large_amount_text = (
        f"concat(if({amount} < 0, '$-', '$'), {_format_large_double(magnitude)}, '.00')"
    )
    return f"coalesce({format_decimal_dollars(amount)}, if({magnitude} < double('inf'), {large_amount_text}, NULL))"


def format_decimal_dollars(amount: str) -> str:
    """Format like ``format_dollars``, but return null for magnitudes of 10^37 or more (the decimal limit).

    This expression supports whole-stage codegen. ``format_number`` prints only the digits needed
    to round-trip a double, so large amounts are converted to a decimal first.
    """
    amount = f"({amount})"
    fraction = f"CAST({amount} % 1 AS DECIMAL(9, 9))"
    decimal_amount = f"{_as_decimal(amount)} + {fraction}"
    high = _as_decimal(f"{amount} / {2**60}")
    low = _as_decimal(f"{amount} % {2**60}")
    return f"""concat('$', CASE
        WHEN abs({amount}) < 1e13 THEN format_number({amount}, 2)
        WHEN abs({amount}) < 1e18 THEN format_number({decimal_amount}, 2)
        WHEN abs({amount}) < 1e37 THEN format_number({high} * {2**60} + {low}, 2) END)"""


def strip_currency_formatting(text: str) -> str:
    """Remove all dollar signs and commas."""
    return f"replace(replace({text}, '$', ''), ',', '')"


def parse_leading_integer(text: str) -> str:
    """Parse the leading signed integer after any spaces, clamped to 64 bits. Return 0 if there is none."""
    digits = f"regexp_extract({text}, '^ *([+-]?[0-9]+)')"
    return f"""coalesce(try_cast({digits} AS BIGINT), CASE
        WHEN {digits} = '' THEN 0
        WHEN startswith({digits}, '-') THEN {-(2**63)}
        WHEN {text} IS NOT NULL THEN {2**63 - 1} END)"""


def whole_dollars(text: str) -> str:
    """Parse a formatted amount as whole dollars, e.g. ``$-12.99`` becomes -12."""
    return parse_leading_integer(strip_currency_formatting(text))


def truncate(amount: str) -> str:
    """Truncate a double of any magnitude toward zero."""
    return f"(({amount}) - nanvl(({amount}) % 1, 0))"


def _as_decimal(amount: str) -> str:
    return f"CAST(try_cast({amount} AS BIGINT) AS DECIMAL(19, 0))"


def _format_large_double(magnitude: str) -> str:
    """Format a double above 2^60 exactly by converting its leading bits to base 1000 and repeatedly doubling."""
    n_doublings = f"int(log2({magnitude})) - 60"
    leading_groups = f"transform(split(format_number(bigint({magnitude} / pow(2, {n_doublings})), 0), ','), g -> int(g))"
    padded_groups = f"concat(array_repeat(0, {_MAX_DIGIT_GROUPS}), {leading_groups})"
    doubled_groups = "transform(digits, (g, i) -> 2 * g % 1000 + if(get(digits, i + 1) >= 500, 1, 0))"
    product = f"aggregate(sequence(1, {n_doublings}), {padded_groups}, (digits, step) -> {doubled_groups})"
    return f"trim(LEADING '0,' FROM array_join(transform({product}, g -> lpad(string(g), 3, '0')), ','))"
