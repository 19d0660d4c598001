"""Double-precision vector arithmetic on fixed-length array columns.

Sums are unrolled because Spark generates code for plain arithmetic but interprets higher-order array functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    greatest,
    lit,
    sqrt,
    transform,
    when,
)


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two vectors, or null if either is null."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size)))


def vector_sum(vector: str, size: int, weight: str = "1") -> Column:
    """Compute the weighted sum of a group's vectors, with partial aggregation before the shuffle."""
    return expr(
        "array("
        + ", ".join(f"sum(double({vector}[{i}]) * {weight})" for i in range(size))
        + ")"
    )


def aggregate_elementwise(agg_func: str, vector: str, size: int) -> Column:
    """Apply the SQL aggregate function ``agg_func``, such as 'min', element-wise to a group's vectors."""
    return expr(
        "array("
        + ", ".join(f"{agg_func}(double({vector}[{i}]))" for i in range(size))
        + ")"
    )


def divide_vector(vector: str | Column, divisor: Column) -> Column:
    """Divide each element of ``vector`` by ``divisor``."""
    return transform(vector, lambda x: x.cast("double") / divisor)


def scale_vector(vector: Column, factor: float) -> Column:
    """Multiply each element of ``vector`` by ``factor``."""
    return transform(vector, lambda x: x.cast("double") * factor)


def l2_normalize(vector: str) -> Column:
    """Normalize ``vector`` to unit length. Return null for a null or zero vector.

    Dividing by the maximum absolute value first gives bit-identical results for scalar multiples of a vector.
    """

    def to_unit_length(scaled: Column) -> Column:
        return aggregate(
            scaled,
            lit(0.0),
            lambda acc, x: acc + x * x,
            lambda s: divide_vector(scaled, sqrt(s)),
        )

    return aggregate(
        vector,
        lit(0.0),
        lambda max_abs, x: greatest(max_abs, F.abs(x).cast("double")),
        lambda max_abs: when(
            max_abs > 0, to_unit_length(divide_vector(vector, max_abs))
        ),
    )


def fill_null_vector(vector: str, size: int) -> Column:
    """Replace a null ``vector`` with a zero vector."""
    return coalesce(vector, array_repeat(lit(0.0), size))
