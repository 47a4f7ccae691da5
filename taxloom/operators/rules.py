"""Declarative validation rules, and the rule set applied on every load.

Each condition is a SQL predicate over a row with integer keys and decimal amounts, so the same
rule applies to both incoming rows and stored filings.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from taxloom.schema import (
    AMOUNT_COLUMNS,
    INCENTIVE_COLUMNS,
    SIGNED_AMOUNT_COLUMNS,
    TOTAL_TYPE,
    ErrorCode,
    ErrorField,
)

TOLERANCE = Decimal("0.01")

_AMOUNT_NAME_PATTERN = re.compile(rf"\b(?:{'|'.join(AMOUNT_COLUMNS)})\b", re.IGNORECASE)
_DOUBLE_RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Rule:
    """A validation rule that a row violates when the SQL predicate ``broken`` is true.

    Violations are logged with the ``description`` followed by the values involved. If the rule
    expects a specific value in its column, these include the result of the SQL in ``computed``.
    """

    code: str
    field: str
    description: str
    broken: str
    computed: str | None = None

    @property
    def column(self) -> str:
        """The column that a violation is attributed to."""
        return self.field

    @property
    def amounts(self) -> list[str]:
        """The amount columns referenced by the condition."""
        return _find_referenced_amounts(self.broken)

    @property
    def valued_amounts(self) -> list[str]:
        """The amount columns whose values the rule needs even when they are non-negative."""
        is_sign_check = self.broken == non_negative(self.field).broken
        return _find_referenced_amounts(
            None if is_sign_check else self.broken, self.computed
        )

    def roughly_broken(self, double_exprs: Mapping[str, str]) -> str:
        """Return an approximate condition for amounts that overflow the decimal type.

        ``double_exprs`` maps each amount column to the SQL for its value as a double.
        """
        return _AMOUNT_NAME_PATTERN.sub(
            lambda match: double_exprs[match[0].lower()], self._on_doubles()
        )

    def _on_doubles(self) -> str:
        return self.broken


@dataclass(frozen=True, kw_only=True)
class CrossCheck(Rule):
    """A rule that a ``reported`` column must match a ``computed`` value within a tolerance.

    Its violations record the ``operands``, whereas other rules record the field's raw value.
    """

    reported: str
    operands: str

    @property
    def column(self) -> str:
        return self.reported

    @property
    def valued_amounts(self) -> list[str]:
        return _find_referenced_amounts(self.broken, self.computed, self.operands)

    def _on_doubles(self) -> str:
        rounding_tolerance = f"{_DOUBLE_RELATIVE_TOLERANCE} * abs({self.reported})"
        return f"{self.broken} and abs({self.computed} - {self.reported}) >= {rounding_tolerance}"


def required(column: str) -> Rule:
    return Rule(ErrorCode.MISSING, column, f"{column} is missing.", f"{column} is null")


def convertible(column: str, is_present_sql: str) -> Rule:
    """Require the cast that produced ``column`` to succeed when ``is_present_sql`` is true."""
    description = f"{column} is not a whole number that fits its type."
    return Rule(
        ErrorCode.WRONG_TYPE,
        column,
        description,
        f"{column} is null and {is_present_sql}",
    )


def expected_value(column: str, expected: str | int | Decimal) -> Rule:
    """Require ``column`` to equal ``expected``, which is a number or the name of another column."""
    description = f"{column} is not as expected."
    return Rule(
        ErrorCode.UNEXPECTED,
        column,
        description,
        f"{column} != {expected}",
        str(expected),
    )


def non_negative(column: str) -> Rule:
    return Rule(ErrorCode.NEGATIVE, column, f"{column} is below zero.", f"{column} < 0")


def difference(
    reported: str,
    minuend: str,
    subtrahend: str,
    *,
    code: str,
    field: str | None = None,
    tolerance: int | Decimal = TOLERANCE,
) -> CrossCheck:
    """Require ``reported`` to match ``minuend - subtrahend``, unless any of the three is null."""
    operands = (minuend, subtrahend, reported)
    computed = f"{minuend} - {subtrahend}"
    return CrossCheck(
        code=code,
        field=field or reported,
        description=f"{reported} is over {tolerance} from {computed}.",
        broken=f"abs({computed} - {reported}) > {tolerance}",
        computed=computed,
        reported=reported,
        operands=_format_operands_sql({name.upper(): name for name in operands}),
    )


def total(
    reported: str,
    addends: Sequence[str],
    *,
    code: str,
    field: str | None = None,
    tolerance: int | Decimal = TOLERANCE,
) -> CrossCheck:
    """Require a non-null ``reported`` to match the sum of ``addends``, treating nulls as 0."""
    computed = " + ".join(f"coalesce({addend}, 0)" for addend in addends)
    return CrossCheck(
        code=code,
        field=field or reported,
        description=f"{reported} is over {tolerance} from {' + '.join(addends)}.",
        broken=f"abs({computed} - {reported}) > {tolerance}",
        computed=computed,
        reported=reported,
        operands=_format_operands_sql(
            {"SumaInd": computed, reported.upper(): reported}
        ),
    )


def _find_referenced_amounts(*expressions: str | None) -> list[str]:
    referenced = {
        name.lower()
        for sql in expressions
        for name in _AMOUNT_NAME_PATTERN.findall(sql or "")
    }
    return [name for name in AMOUNT_COLUMNS if name in referenced]


def _format_operands_sql(operands: Mapping[str, str]) -> str:
    """Return SQL that formats the operands as a string such as ``A:1.5000,B:-2.0000``."""
    operand_exprs = [
        f"'{label}:' || cast(cast({value} as {TOTAL_TYPE}) as string)"
        for label, value in operands.items()
    ]
    return f"concat_ws(',', {', '.join(operand_exprs)})"


def _build_key_rules(key_col: str) -> list[Rule]:
    is_number_col = f"{key_col}_is_number"
    return [
        replace(required(key_col), broken=f"not {is_number_col}"),
        convertible(key_col, is_number_col),
    ]


def _build_amount_rules(amount_col: str) -> list[Rule]:
    sign_rules = (
        [] if amount_col in SIGNED_AMOUNT_COLUMNS else [non_negative(amount_col)]
    )
    return [
        *sign_rules,
        *(check for check in CROSS_CHECKS if check.reported == amount_col),
    ]


CROSS_CHECKS = (
    difference(
        "upaptu_c_aa",
        "it_aa",
        "td_aa",
        code=ErrorCode.PROFIT_GAP,
        field=ErrorField.PROFIT_GAP,
    ),
    total(
        "totes_c_aa",
        INCENTIVE_COLUMNS,
        code=ErrorCode.INCENTIVE_GAP,
        field=ErrorField.INCENTIVE_GAP,
    ),
)

# The order matters: a filing's first violation becomes its principal error.
AMOUNT_RULES = tuple(
    rule for amount_col in AMOUNT_COLUMNS for rule in _build_amount_rules(amount_col)
)
LOAD_RULES = (
    *_build_key_rules("rfc_anon"),
    *_build_key_rules("ejercicio"),
    expected_value("ejercicio", "expected_year"),
    *AMOUNT_RULES,
)
