"""Vector operations on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.expressions import ColumnOrName, column
from tablewright.functions.numeric import is_finite

MIN_SINE = 1e-6


def is_valid_vector(values: ColumnOrName) -> Column:
    """Check whether an array is non-empty and contains only finite numbers."""
    return (F.size(values) > 0) & F.forall(values, is_finite)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def angle(
    a_dot_b: ColumnOrName, a_dot_a: ColumnOrName, b_dot_b: ColumnOrName
) -> Column:
    """Compute the angle between two vectors from their dot products. Return 0 if either is a zero vector."""
    cosine = F.try_divide(a_dot_b, F.sqrt(a_dot_a) * F.sqrt(b_dot_b))
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def slerp_weight(fraction: ColumnOrName, theta: ColumnOrName) -> Column:
    """Compute an endpoint's weight for spherical linear interpolation (Shoemake, 1985).

    ``fraction`` is 1 at that endpoint and 0 at the other. Falls back to linear interpolation when
    the angle ``theta`` between the endpoints is close to 0 or pi.
    """
    fraction, theta = column(fraction), column(theta)
    return F.when(
        F.sin(theta) >= MIN_SINE, F.sin(fraction * theta) / F.sin(theta)
    ).otherwise(fraction)
