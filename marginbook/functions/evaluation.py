"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters don't recompute it.

    Spark inlines a projected expression into every filter that references it, so a string would be
    parsed once per predicate. Generator output is not inlined, so a single-row explode avoids this.
    """
    return explode(array(expr))
