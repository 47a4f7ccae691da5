"""Spark SQL expressions that split a CSV line into fields.

A quote is an opening quote only at the start of a field, and ``""`` inside a quoted field is an
escaped quote. Text after the closing quote is appended to the field, and an unclosed quote ends at
the end of the line. Spark's CSV source handles the last two cases differently, and it applies a
single header to all files in a scan.
"""

from taxloom.functions.sql_text import quoted

_QUOTE = quoted('"')
_ESCAPED_QUOTE = quoted('""')
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = quoted(rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)')
_QUOTED_FIELD = quoted(rf'(?s)^"({_QUOTED_TEXT})"?+(.*)')
_SIMPLE_FIELDS = quoted(r'^(?:,(?:"[^",]*+"|[^",]*+))*+\z')


def split_fields(line: str) -> str:
    """Split the line into an array of unquoted fields."""
    slow_path = f"transform({_extract_raw_fields(line)}, field -> {_unquote('field')})"
    return f"if({_is_simple(line)}, split(replace({line}, {_QUOTE}), ','), {slow_path})"


def parse_header_names(line: str) -> str:
    """Parse a header into column names that are unquoted and lowercased, but not trimmed."""
    return split_fields(f"lower({line})")


def count_fields(line: str) -> str:
    """Count the fields in the line, which is much cheaper than splitting it."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    return (
        f"if({_is_simple(line)}, {comma_count} + 1, size({_extract_raw_fields(line)}))"
    )


def _is_simple(line: str) -> str:
    """Check that all commas are delimiters and all quotes enclose fields (the common case)."""
    return f"not contains({line}, {_QUOTE}) or rlike(',' || {line}, {_SIMPLE_FIELDS})"


def _extract_raw_fields(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, {_FIELD_AFTER_COMMA}, 1)"


def _unquote(field: str) -> str:
    unescaped = f"replace(regexp_extract({field}, {_QUOTED_FIELD}, 1), {_ESCAPED_QUOTE}, {_QUOTE})"
    suffix = f"regexp_extract({field}, {_QUOTED_FIELD}, 2)"
    return f"if(startswith({field}, {_QUOTE}), {unescaped} || {suffix}, {field})"
