"""Column expressions for stored amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxloom.functions.sql_text import string_array_column
from taxloom.schema import AMOUNT_TYPE, AMOUNT_COLUMNS


def explode_amounts() -> Column:
    """Explode a filing's amounts into rows of ``place`` (0-based form position) and ``value``."""
    return F.expr(f"posexplode(array({', '.join(AMOUNT_COLUMNS)}))").alias(
        "place", "value"
    )


def amount_name(position: Column | str) -> Column:
    """Return the name of the amount column at a 0-based position on the form."""
    return F.get(string_array_column(AMOUNT_COLUMNS), position)


def amounts_digest() -> Column:
    """Return the SHA-256 digest of a row's 36 amounts as stored, distinguishing null from zero.

    Comparing digests lets a reconciliation shuffle 32 bytes per row instead of all the amounts.
    """
    stored_amounts = F.expr(
        f"cast(array({', '.join(AMOUNT_COLUMNS)}) as array<{AMOUNT_TYPE}>)"
    )
    return F.unhex(F.sha2(stored_amounts.cast("string"), 256))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def _as_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
