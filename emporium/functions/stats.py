"""Binning and density expressions shared by profiles and diagnostics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_edges(lo: Column, width: Column, k: Column) -> tuple[Column, Column]:
    """Lower and upper edge of 1-based bin ``k``: ``lo + (k-1)w`` and ``lo + k w``."""
    return lo + (k - 1) * width, lo + k * width


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal bins from ``lo`` to ``hi``.

    Bin ``k`` holds ``lo + (k-1)w <= v < lo + k w``; ``v = hi`` falls in the
    last bin; when ``lo = hi`` everything is bin 1. The estimate from the
    division is corrected against the edges themselves, so a value on an
    edge lands where the edge comparison puts it despite rounding.
    """
    width = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((value - lo) / width) + 1, F.lit(1)), F.lit(bins)).cast("int")
    low, high = bin_edges(lo, width, guess)
    fixed = (
        F.when((value < low) & (guess > 1), guess - 1)
        .when((value >= high) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return F.when(hi == lo, F.lit(1)).otherwise(fixed).cast("int")


def gaussian_kernel(u: Column) -> Column:
    """Standard normal density at ``u``."""
    return F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
