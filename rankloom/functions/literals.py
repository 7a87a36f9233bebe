"""Format Python numbers as SQL literals. Parsing one string is far cheaper than a Py4J call per value."""

from __future__ import annotations

from collections.abc import Collection, Iterable


def scalar(value: float | str) -> str:
    """Format a number (as an exact double literal) or a SQL expression as a parenthesized operand."""
    return f"({value})" if isinstance(value, str) else f"({float(value)!r}D)"


def int_array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(str(int(value)) for value in values)})"


def is_in_sql(key: str, ids: Collection[int]) -> str:
    return (
        f"{key} IN ({', '.join(f'{int(value)}L' for value in ids)})" if ids else "false"
    )
