"""Let-binding for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def computed_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions across conditional branches or across the
    elements processed by a higher-order function.
    """
    return transform(array(expr), func)[0]
