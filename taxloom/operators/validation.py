"""Apply validation rules to rows, collecting every violation instead of stopping at the first."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxloom.functions.numbers import EXACT_TYPE, is_number, is_oversized, build_bitmask
from taxloom.functions.sql_text import quoted_array
from taxloom.operators.cleaning import key_cell, pack_cells, parse_cells
from taxloom.operators.joins import broadcast_if_small
from taxloom.operators.rules import LOAD_RULES, CrossCheck, Rule
from taxloom.schema import AMOUNT_COLUMNS, CELL_COLUMNS, KEY_COLUMNS, ValidationStatus

OPERAND_TYPE = "decimal(32,10)"

_RAW_AMOUNT_EXPRS = {
    name: f"get(amounts, {index})" for index, name in enumerate(AMOUNT_COLUMNS)
}


def join_cells_to_deliveries(
    cells: DataFrame, deliveries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the packed rows of the given deliveries, each with its delivery's ``expected_year``."""
    expected_years = broadcast_if_small(
        deliveries.select("delivery_id", "expected_year")
    )
    return pack_cells(cells, "delivery_id", "row_id", *extra_cols).join(
        expected_years, "delivery_id"
    )


def validate_cells(
    packed_df: DataFrame, rules: Sequence[Rule] = LOAD_RULES
) -> DataFrame:
    """Parse packed cells and validate their original, unrounded values."""
    return validate_rows(parse_cells(packed_df), rules)


def validate_rows(parsed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``violations`` array to parsed rows, in rule order.

    Each element holds the 0-based ``rule`` index, the raw value (``sent``), the ``expected`` value,
    the ``operands`` of a cross-check, the referenced ``amounts``, and whether any was ``oversized``.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    inputs_df = _prepare_rule_inputs(parsed_df, rules)
    violations_df = inputs_df.select(
        *parsed_df.columns, _build_violations_column(rules).alias("found")
    )
    # The generator blocks predicate pushdown, which would inline all the parsing into later filters.
    return violations_df.select(
        *parsed_df.columns, F.explode(F.array("found")).alias("violations")
    )


def breaks(*rules: Rule) -> Column:
    """Return whether a stored filing violates any of the rules. The result is never null."""
    return F.expr(" or ".join(f"({rule.broken})" for rule in rules)).eqNullSafe(True)


def is_valid() -> Column:
    """Return whether a validated row has no violations."""
    return F.size("violations") == 0


def derive_status(valid: Column) -> Column:
    return F.when(valid, ValidationStatus.VALID).otherwise(ValidationStatus.INVALID)


def _prepare_rule_inputs(parsed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the unrounded amounts, a bitmask of oversized amounts, and an is-number flag per key.

    High-precision decimals are expensive, so an amount used only in a sign check is left null
    unless it contains a minus sign.
    """
    required_amounts = {name for rule in rules for name in rule.valued_amounts}
    amount_exprs = {
        name: (
            expr
            if name in required_amounts
            else f"if(contains({expr}, '-'), {expr}, null)"
        )
        for name, expr in _RAW_AMOUNT_EXPRS.items()
    }
    return parsed_df.selectExpr(
        "*",
        f"if(plain, 0L, {build_bitmask('amounts', is_oversized('cell'))}) as oversized",
        *[
            f"{is_number(key_cell(key))} <=> true as {key}_is_number"
            for key in KEY_COLUMNS
        ],
        *[
            f"try_cast({expr} as {EXACT_TYPE}) as {name}"
            for name, expr in amount_exprs.items()
        ],
    )


def _build_violations_column(rules: Sequence[Rule]) -> Column:
    masks = [
        f"{sum(1 << AMOUNT_COLUMNS.index(name) for name in rule.amounts)}L"
        for rule in rules
    ]
    double_exprs = {name: f"double({expr})" for name, expr in _RAW_AMOUNT_EXPRS.items()}
    check_exprs = [
        f"if(if(oversized & {mask} = 0, {rule.broken}, {rule.roughly_broken(double_exprs)}), {index}, null)"
        for index, (rule, mask) in enumerate(zip(rules, masks, strict=True))
    ]

    def build_case_sql(expressions: list[str | None], sql_type: str) -> str:
        cases = [
            f"when {index} then {expr}"
            for index, expr in enumerate(expressions)
            if expr
        ]
        return f"try_cast(case place when -1 then null {' '.join(cases)} end as {sql_type})"

    rule_mask = f"get(array({', '.join(masks)}), place)"
    cell_indices = _index_array_sql((rule.column for rule in rules), CELL_COLUMNS)
    amount_indices = f"array({', '.join(_index_array_sql(rule.amounts, AMOUNT_COLUMNS) for rule in rules)})"
    amount_struct = f"struct(get({quoted_array(AMOUNT_COLUMNS)}, i) as name, get(amounts, i) as text)"
    operands = [
        rule.operands if isinstance(rule, CrossCheck) else None for rule in rules
    ]
    violations_sql = f"""transform(array_compact(array({", ".join(check_exprs)})), place -> struct(
        place as rule,
        get(key_cells || amount_cells, get({cell_indices}, place)) as sent,
        {build_case_sql([rule.computed for rule in rules], OPERAND_TYPE)} as expected,
        {build_case_sql(operands, "string")} as operands,
        filter(
            transform(get({amount_indices}, place), i -> {amount_struct}), amount -> amount.text is not null
        ) as amounts,
        oversized & {rule_mask} != 0 as oversized
    ))"""
    # Higher-order functions and their inputs are interpreted, so short-circuit valid rows with a
    # check that supports codegen.
    has_violation = (
        f"array_contains(array({', '.join(rule.broken for rule in rules)}), true)"
    )
    return F.expr(f"if(oversized != 0 or {has_violation}, {violations_sql}, array())")


def _index_array_sql(names: Iterable[str], columns: Sequence[str]) -> str:
    """Return SQL for an array of each name's 0-based index in ``columns``, or -1 if absent."""
    indices = [str(columns.index(name) if name in columns else -1) for name in names]
    return f"cast(array({', '.join(indices)}) as array<int>)"
