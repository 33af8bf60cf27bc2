"""Optimizer barriers that prevent redundant computation.

Predicate pushdown duplicates the expressions a filter references, and together with column pruning it gives
each use of a DataFrame a different plan. Neither optimization crosses a generator, so a pass-through
generator acts as a barrier at almost no cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from fieldlake.functions.names import quoted


def compute_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters and joins from re-evaluating them.

    Use this for expensive expressions such as timestamp parsing.
    """
    other_cols = [quoted(name) for name in df.columns if name not in exprs]
    return df.select(
        *other_cols,
        inline(array(struct(*(expr.alias(name) for name, expr in exprs.items())))),
    )


def shared(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, for reuse in several branches of one query.

    Every branch gets an identical subplan, so Spark runs its shuffles and their upstream scans only once.
    """
    return df.selectExpr("inline(array(struct(*)))")
