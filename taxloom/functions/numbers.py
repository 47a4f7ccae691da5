"""Parse numbers from string cells exactly, without failing on malformed input.

A cell is numeric if, ignoring surrounding spaces, it consists of an optional sign, ASCII digits
with at most one decimal point, and an optional exponent. Values are rounded to ten decimal places.
Spark's casts are more lenient (``NaN``, ``1d``, full-width digits), so every cast here is guarded.
A magnitude of 1e20 or more is oversized: the original text is kept, and validation rules evaluate
it as a double.

The functions take and return Spark SQL strings, so they can be used in both rules and lambdas.
"""

from taxloom.functions.sql_text import quoted

EXACT_TYPE = "decimal(31,10)"

_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_PLAIN_NUMBER_PATTERN = r"(?:0|-?+[1-9][0-9]{0,14}+)(?:\.[0-9]{1,10}+)?+"
_SHORT_INTEGER_PATTERN = r"[0-9]{1,18}+"

_UNDERFLOW_THRESHOLD = "1e-11"
_EXACT_TYPE_LIMIT = "1e21"
_OVERSIZED_THRESHOLD = "100000000000000000000"
_OVERFLOW_THRESHOLD = "9999999999999999.99995"
_AMOUNT_DIGITS = 16


def is_number(cell: str) -> str:
    """Check whether the cell is numeric; null for a null cell."""
    return _full_match(cell, _NUMBER_PATTERN)


def is_non_numeric(cell: str) -> str:
    """Check whether the cell is neither numeric nor blank."""
    return f"(not {is_number(cell)} and trim({cell}) != '')"


def is_whole(number: str) -> str:
    return f"({number} % 1 = 0)"


def all_plain_numbers(cells: str, count: int) -> str:
    """Check that all ``count`` cells in an array are null, or normalized and small enough to store.

    A single regex match per row lets most rows skip the much slower per-cell checks.
    """
    return _full_match(
        f"array_join({cells}, ',', '0') || ','",
        f"(?:{_PLAIN_NUMBER_PATTERN},){{{count}}}",
    )


def parse_decimal(cell: str) -> str:
    """Parse the cell as a decimal; null if it is not numeric or overflows the type."""
    magnitude = f"abs(try_cast({cell} as double))"
    return f"""if({is_number(cell)}, case
        when {magnitude} < {_UNDERFLOW_THRESHOLD} then 0
        when {magnitude} < {_EXACT_TYPE_LIMIT} then try_cast({cell} as {EXACT_TYPE})
    end, null)"""


def normalize_number(cell: str) -> str:
    """Normalize the cell to a string that numeric casts accept; null if it is not numeric.

    Most cells are already normalized, and strings are several times cheaper to shuffle and store
    than high-precision decimals, so amounts remain strings until they are written.
    """
    keep_as_is = f"{cell} is null or {_full_match(cell, _PLAIN_NUMBER_PATTERN)} or {is_oversized(cell)}"
    return f"if({keep_as_is}, {cell}, {format_decimal(parse_decimal(cell))})"


def format_decimal(number: str) -> str:
    """Format a decimal in its shortest plain notation, regardless of ANSI mode."""
    return f"format_number({number}, '0.##########')"


def is_non_zero(normalized_cell: str) -> str:
    """Check whether a normalized cell is non-zero.

    String comparison is enough: every form of zero sorts between the shortest and longest one.
    """
    return f"({normalized_cell} < '0' or {normalized_cell} > '0.0000000000')"


def parse_integer_key(cell: str, sql_type: str) -> str:
    """Parse the cell as ``sql_type`` if it is an in-range whole number, in any notation."""
    number = parse_decimal(cell)
    return f"""case
        when {_full_match(cell, _SHORT_INTEGER_PATTERN)} then try_cast({cell} as {sql_type})
        when {is_whole(number)} then try_cast({number} as {sql_type})
    end"""


def overflows_amount_type(cell: str) -> str:
    """Check whether the cell is a number too large to store as an amount; never null."""
    return _reaches_limit(cell, _OVERFLOW_THRESHOLD)


def is_oversized(cell: str) -> str:
    """Check whether the cell is a number too large to validate exactly; never null."""
    return _reaches_limit(cell, _OVERSIZED_THRESHOLD)


def build_bitmask(cells: str, condition: str) -> str:
    """Build a bitmask over up to 64 elements, with a bit set where ``cell`` meets the condition."""
    merge_lambda = f"(bits, cell) -> shiftleft(bits, 1) | if({condition}, 1L, 0L)"
    return f"aggregate(reverse({cells}), 0L, {merge_lambda})"


def _reaches_limit(cell: str, limit: str) -> str:
    is_long = f"octet_length({cell}) > {_AMOUNT_DIGITS}"
    may_be_large = f"{is_long} or contains({cell}, 'e') or contains({cell}, 'E')"
    is_large = f"coalesce(abs({parse_decimal(cell)}) >= {limit}, {is_number(cell)})"
    return f"if({may_be_large}, {is_large}, false)"


def _full_match(text: str, pattern: str) -> str:
    anchored_pattern = quoted(rf"^{pattern}\z")
    return f"rlike({text}, {anchored_pattern})"
