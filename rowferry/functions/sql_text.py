"""Helpers for safely building Spark SQL identifiers, literals and predicates."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, (int, Decimal)):
        return str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies variable substitution to ${...}, so escape that brace as well as quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    raise TypeError(f"No SQL literal for a {type(value).__name__}")


def is_in(value: str, constants: Iterable[object]) -> str:
    """Build an ``IN`` predicate over the constants; false if there are none."""
    in_list = ", ".join(map(literal, constants))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the named columns is null."""
    return any_of(f"{quoted(column)} IS NULL" for column in columns)


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def without_codegen(value: str) -> str:
    """Wrap an expression so that its projection is excluded from whole-stage code generation.

    Whole-stage codegen fuses a stage into one Java method, and the JVM does not JIT-compile methods
    larger than 8,000 bytes. A projection with many expressions exceeds that limit and runs about
    three times slower than with the small methods Spark generates for a standalone projection. The
    wrapper works even if it is never evaluated, so it is cheapest in a rarely taken branch.
    """
    return let("_same", value, "_same")
