"""Robust local regression."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _local_fits(x: np.ndarray, y: np.ndarray, robust: np.ndarray, at: np.ndarray, near: int) -> np.ndarray:
    """The weighted line through the ``near`` nearest points of each place, taken at that place."""
    fits = []
    for place in at:
        distance = np.abs(x - place)
        reach = np.partition(distance, near - 1)[near - 1]
        weight = robust * (np.clip(1 - (distance / reach) ** 3, 0, 1) ** 3 if reach > 0 else distance == 0)
        total = weight.sum()
        if total == 0:
            fits.append(np.nan)
            continue
        mean_x, mean_y = weight @ x / total, weight @ y / total
        spread = weight @ (x - mean_x) ** 2
        slope = weight @ ((x - mean_x) * (y - mean_y)) / spread if spread > 1e-12 * total else 0.0
        fits.append(mean_y + slope * (place - mean_x))
    return np.array(fits)


def lowess(df: DataFrame, by: str, x: str, y: str, name: str, share: float = 2 / 3, passes: int = 3) -> DataFrame:
    """``(by, x, name)``: a local linear trend of ``y`` at every distinct ``x`` of each group.

    Each fit takes the nearest ``share`` of the group's points with tricube weights.  Then, ``passes`` times, points
    far off the trend are weighed down (bisquare, at six times the median absolute residual) and all is fitted again.
    Rows with a null are left out.  Meant for summaries: a group is fitted in one task, in quadratic time.
    """
    schema = df.select(by, x, F.col(y).alias(name)).schema

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        px, py = group[x].to_numpy(), group[y].to_numpy()
        at, own = np.unique(px, return_inverse=True)
        near = math.ceil(round(share * len(px), 9))
        robust = np.ones(len(px))
        trend = _local_fits(px, py, robust, at, near)
        for _ in range(passes):
            off = np.abs(py - trend[own])
            scale = 6 * np.median(off)
            if not scale > 0:
                break
            robust = np.clip(1 - (off / scale) ** 2, 0, 1) ** 2
            trend = _local_fits(px, py, robust, at, near)
        return pd.DataFrame({by: group[by].iloc[0], x: at, name: trend})

    return df.select(by, x, y).na.drop(subset=[x, y]).groupBy(by).applyInPandas(fit, schema)
