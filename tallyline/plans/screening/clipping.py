"""Compute each client's baseline mean and standard deviation with iterative sigma clipping.

Bounds are checked in integer arithmetic, so an amount exactly on a bound is always retained.
Groups of up to `max_collected_rows` receipts are collected into a single array. Larger groups stay
distributed and require one aggregation per iteration. Both paths pass the same sums to `Moments`.
"""

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit_or_credit
from tallyline.operators.groups import transform_by_group_size
from tallyline.operators.joins import fits_broadcast, look_up
from tallyline.plans.screening.amounts import GROUP_KEYS, MAX_COLLECTED_ROWS
from tallyline.shipping import ship_package
from tallyline.storage import materialize

# Amounts are scaled to integers, which have up to 28 digits.
_AMOUNT_SCALE_FACTOR = 10**6
_INTEGER_TYPE = "decimal(38,0)"

# No Spark type holds their squares exactly, so amounts are split into four digits in this radix
# and the sums are computed per digit position.
_RADIX = 10**7
_N_DIGITS = 4


class Moments(NamedTuple):
    """The count, sum and sum of squares of a collection of integers."""

    n: int
    total: int
    squares: int

    def within(self, max_deviations: Fraction) -> tuple[int, int]:
        """Return inclusive integer bounds for `max_deviations` standard deviations from the mean."""
        scaled_margin = math.isqrt(
            math.floor(max_deviations**2 * self._scaled_variance())
        )
        return (
            -((scaled_margin - self.total) // self.n),
            (self.total + scaled_margin) // self.n,
        )

    def in_money(self) -> tuple[float, float]:
        """Return the mean and population standard deviation in currency units."""
        divisor = self.n * _AMOUNT_SCALE_FACTOR
        return self.total / divisor, math.sqrt(self._scaled_variance() / divisor**2)

    def _scaled_variance(self) -> int:
        return self.n * self.squares - self.total**2


def compute_clipped_baselines(
    receipts: DataFrame,
    max_deviations: float,
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Compute each group's mean and standard deviation after sigma clipping at `max_deviations`."""
    if max_deviations < 1:
        raise ValueError("a limit below one standard deviation can remove every amount")
    ship_package(receipts.sparkSession)
    limit = Fraction(str(max_deviations))
    scaled_amount = (
        (F.col("amount") * _AMOUNT_SCALE_FACTOR).cast(_INTEGER_TYPE).alias("units")
    )
    return transform_by_group_size(
        receipts.where(is_debit_or_credit()).select(*GROUP_KEYS, scaled_amount),
        GROUP_KEYS,
        max_collected_rows,
        small=partial(_clip_in_memory, limit=limit),
        large=partial(_clip_distributed, limit=limit),
    )


def _sigma_clip(values: list[int], limit: Fraction) -> tuple:
    inliers, iterations = sorted(values), 0
    while True:
        moments = Moments(
            len(inliers), sum(inliers), sum(value * value for value in inliers)
        )
        low, high = moments.within(limit)
        if low <= inliers[0] and inliers[-1] <= high:
            return (
                len(inliers),
                len(values) - len(inliers),
                iterations,
                *moments.in_money(),
            )
        inliers, iterations = (
            inliers[bisect_left(inliers, low) : bisect_right(inliers, high)],
            iterations + 1,
        )


def _clip_in_memory(amounts: DataFrame, limit: Fraction) -> DataFrame:
    @F.pandas_udf(
        "n_kept long, n_removed long, rounds int, mean_amount double, std_amount double"
    )
    def clip_groups(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip([*map(int, values)], limit) for values in groups]
        )

    units_str = F.col("units").cast("string")
    collected = amounts.groupBy(*GROUP_KEYS).agg(F.collect_list(units_str).alias("all"))
    return collected.withColumn("baseline", clip_groups("all")).select(
        *GROUP_KEYS, "baseline.*"
    )


def _clip_distributed(amounts: DataFrame, limit: Fraction) -> DataFrame:
    """Sigma-clip large groups by narrowing their bounds, as inliers always form a single range."""

    @F.pandas_udf("low string, high string, mean_amount double, std_amount double")
    def compute_bounds_and_stats(
        counts: pd.Series, totals: pd.Series, squares: pd.Series
    ) -> pd.DataFrame:
        moments = map(
            Moments,
            map(int, counts),
            map(_digits_to_int, totals),
            map(_digits_to_int, squares),
        )
        return pd.DataFrame(
            [(*map(str, m.within(limit)), *m.in_money()) for m in moments]
        )

    digits = [F.col(f"digit_{n}") for n in range(_N_DIGITS)]
    square_digits = [
        sum(
            digits[n] * digits[position - n]
            for n in range(_N_DIGITS)
            if 0 <= position - n < _N_DIGITS
        )
        for position in range(2 * _N_DIGITS - 1)
    ]
    digit_exprs = {
        f"digit_{n}": F.expr(f"units % {_RADIX ** (n + 1)} div {_RADIX**n}")
        for n in range(_N_DIGITS)
    }
    amounts = materialize(amounts.withColumns(digit_exprs))
    min_max_aggs = F.min("units").alias("low"), F.max("units").alias("high")
    next_low = F.col("next.low").cast(_INTEGER_TYPE)
    next_high = F.col("next.high").cast(_INTEGER_TYPE)

    initial_bounds = amounts.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n_receipts"), *min_max_aggs
    )
    active_bounds = materialize(initial_bounds)
    converged_dfs = []
    can_broadcast = fits_broadcast(active_bounds)
    while not active_bounds.isEmpty():
        group_stats = materialize(
            look_up(amounts, active_bounds, GROUP_KEYS, known_small=can_broadcast)
            .where("units between low and high")
            .groupBy(*GROUP_KEYS, "n_receipts")
            .agg(
                F.count("*").alias("n_kept"),
                _sum_digits(digits).alias("total"),
                _sum_digits(square_digits).alias("squares"),
                *min_max_aggs,
            )
            .withColumn("next", compute_bounds_and_stats("n_kept", "total", "squares"))
        )
        has_converged = (next_low <= F.col("low")) & (F.col("high") <= next_high)
        converged_dfs.append(
            group_stats.where(has_converged).withColumn(
                "rounds", F.lit(len(converged_dfs))
            )
        )
        narrowed = group_stats.where(~has_converged).withColumns(
            {"low": F.greatest(next_low, "low"), "high": F.least(next_high, "high")}
        )
        active_bounds = narrowed.select(*active_bounds.columns)

    n_removed = (F.col("n_receipts") - F.col("n_kept")).alias("n_removed")
    return reduce(DataFrame.union, converged_dfs).select(
        *GROUP_KEYS,
        "n_kept",
        n_removed,
        "rounds",
        "next.mean_amount",
        "next.std_amount",
    )


def _sum_digits(digits: list[Column]) -> Column:
    """Build an aggregate that returns the exact sum of each digit column as an array of strings."""
    return F.array(
        *(F.sum(digit.cast(_INTEGER_TYPE)).cast("string") for digit in digits)
    )


def _digits_to_int(digits: list[str]) -> int:
    return sum(int(digit) * _RADIX**position for position, digit in enumerate(digits))
