"""Tail probabilities for hypothesis tests, from the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, the beta function's precision loss exceeds a corrected normal approximation's error.
NORMAL_APPROX_DOF = 1e5


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(sum(double_args).isNotNull(), result.cast("double"))


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_two_sided(t: Column, degrees: Column) -> Column:
    """Return P(|T| >= |t|) for Student's t-distribution. The degrees of freedom may be fractional."""
    p_beta = _call_special_function(
        "Beta", "regularizedBeta", degrees / (degrees + t * t), degrees / 2, F.lit(0.5)
    )
    p_normal = normal_two_sided(
        t * (1 - 0.25 / degrees) / F.sqrt(1 + t * t / degrees / 2)
    )
    return F.when(degrees > NORMAL_APPROX_DOF, p_normal).otherwise(p_beta)


def chi_square_upper_tail(statistic: Column, degrees: Column) -> Column:
    """Return P(X >= statistic) for a chi-square distributed X."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", degrees / 2, statistic / 2
    )
