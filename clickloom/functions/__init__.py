"""Scalar SQL expression helpers.

Each function takes and returns Spark SQL strings, so calls compose and the full
expression is sent to the JVM in one call. :func:`named_exprs` converts them to columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zero-based index of a row within its partition.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {(1 << 33) - 1})"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="SQL"`` arguments."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from ``name="SQL"`` arguments."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_column_no_pushdown(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Catalyst inlines a projected expression into every filter that it pushes down. It cannot
    push a filter past the generator that produces the value.
    """
    return rows.selectExpr("*", f"explode_outer(array({expression})) AS {name}")
