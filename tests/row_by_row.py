"""A load done the obvious way, one row at a time in plain Python, to compare the job with."""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from itertools import batched

from taxloom.schema import (
    AMOUNT_COLUMNS,
    CELL_COLUMNS,
    INCENTIVE_COLUMNS,
    SIGNED_AMOUNT_COLUMNS,
    ErrorCode,
    ValidationStatus,
)

_DECIMAL_CONTEXT = Context(prec=500, rounding=ROUND_HALF_UP)
_KEY_BITS = {"rfc_anon": 63, "ejercicio": 31}


def round_half_up(value: Decimal | None, places: int) -> Decimal | None:
    return (
        None
        if value is None
        else value.quantize(Decimal(10) ** -places, context=_DECIMAL_CONTEXT)
    )


def parse_decimal(cell: str | None) -> Decimal | None:
    if cell and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
    ):
        return round_half_up(Decimal(cell), 10)
    return None


def to_valid_key(value: Decimal | None, bits: int) -> int | None:
    fits = value is not None and value == int(value) and -(2**bits) <= value < 2**bits
    return int(value) if fits else None


def fits_amount(value: Decimal | None) -> bool:
    return value is None or round_half_up(value, 4).copy_abs() < 10**16


def codes_of(row: dict[str, Decimal | None], year: int) -> Iterator[str]:
    for key, bits in _KEY_BITS.items():
        if to_valid_key(row[key], bits) is None:
            yield ErrorCode.MISSING if row[key] is None else ErrorCode.WRONG_TYPE
    if to_valid_key(row["ejercicio"], 31) not in (None, year):
        yield ErrorCode.UNEXPECTED
    identities = {
        "totes_c_aa": (
            ErrorCode.INCENTIVE_GAP,
            [row[name] or 0 for name in INCENTIVE_COLUMNS],
        )
    }
    if None not in (row["it_aa"], row["td_aa"]):
        identities["upaptu_c_aa"] = (
            ErrorCode.PROFIT_GAP,
            [row["it_aa"], -row["td_aa"]],
        )
    for name in (name for name in AMOUNT_COLUMNS if row[name] is not None):
        if row[name] < 0 and name not in SIGNED_AMOUNT_COLUMNS:
            yield ErrorCode.NEGATIVE
        if name in identities and has_sum_mismatch(identities[name][1], row[name]):
            yield identities[name][0]


def has_sum_mismatch(terms: list[Decimal], total: Decimal) -> bool:
    """From 1e20 up, only a number's sign and rough size count."""
    if max(map(abs, [*terms, total])) >= 10**20:
        return not math.isclose(
            sum(map(float, terms)), total, rel_tol=1e-12, abs_tol=0.01
        )
    return abs(sum(terms) - total) > Decimal("0.01")


@dataclass
class ReferenceStaging:
    """Filings as key -> (status, amounts...), and errors as [run, key, code, is linked]."""

    filings: dict[tuple, tuple] = field(default_factory=dict)
    errors: list[list] = field(default_factory=list)
    rules: Callable[[dict, int], Iterator[str]] = codes_of

    def load(self, run: int, cells: list[dict], year: int, chunk_rows: int) -> None:
        for chunk in batched(cells, chunk_rows):
            rows = [
                {name: parse_decimal(row.get(name)) for name in CELL_COLUMNS}
                for row in chunk
            ]
            unused = {
                name: None
                for name in AMOUNT_COLUMNS
                if not any(row[name] for row in rows)
            }
            with localcontext(_DECIMAL_CONTEXT):
                for row in rows:
                    self._take(run, row | unused, year)

    def _take(self, run: int, row: dict[str, Decimal | None], year: int) -> None:
        key = tuple(to_valid_key(row[name], bits) for name, bits in _KEY_BITS.items())
        codes = list(self.rules(row, year))
        self.errors += [[run, key, code, False] for code in codes]
        if None in key or not all(fits_amount(row[name]) for name in AMOUNT_COLUMNS):
            self.errors.append(
                [
                    run,
                    key,
                    ErrorCode.REFUSED_INVALID if codes else ErrorCode.REFUSED,
                    False,
                ]
            )
        elif key not in self.filings:
            status = ValidationStatus.INVALID if codes else ValidationStatus.VALID
            self.filings[key] = (
                status,
                *(round_half_up(row[name], 4) for name in AMOUNT_COLUMNS),
            )
            for error in self.errors:
                error[3] |= bool(codes) and error[:2] == [run, key]
