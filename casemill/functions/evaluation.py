"""Wrappers that control how Spark evaluates an expression without changing its value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive expression.

    Spark pushes filters through projections by inlining their expressions, but not through a
    generator. The result must be used as a top-level column of a ``select``.
    """
    return F.explode(F.array(expr))


def isolate_codegen(expr: Column) -> Column:
    """Use subexpression elimination to give a large expression its own generated method.

    A wide projection otherwise compiles to a single method, and the JVM does not JIT-compile
    methods over 8000 bytes. That halves the throughput of cleaning a full record.
    """
    return F.greatest(expr, expr)
