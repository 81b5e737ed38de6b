"""Lasting shifts in an asset's daily flows: series divided into stretches of steady level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablelens.operators.anomalies import METRICS

SHORTEST = 7


def best_division(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the stretches begin in the division of least cost.

    The cost is the sum of squared differences from each stretch's mean, plus for each stretch the logarithm of the series' length
    times half the mean squared difference between neighbours. Of equal costs, the fewest stretches win, then the earliest starts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    # Numbers around 0 and of size 1 keep the sums exact enough to tell equal costs.
    values = values - values.mean()
    values = values / (np.abs(values).max() or 1.0)
    each = np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    slack = 1e-12 * n
    # From each row on, the least cost of the rest, its number of stretches and where the next one begins.
    best: list[tuple[float, int, int] | None] = [None] * n + [(0.0, 0, n)]
    for i in range(n - shortest, -1, -1):
        ends = np.array([j for j in range(i + shortest, n + 1) if best[j]])
        total = sums[ends] - sums[i]
        costs = np.maximum(squares[ends] - squares[i] - total**2 / (ends - i), 0) + each + [best[j][0] for j in ends]
        # A stretch to the end has no next start, which counts as later than any.
        least = [int(j) for j in ends[costs <= costs.min() + slack]]
        end = min(least, key=lambda j: (best[j][1], j))
        best[i] = (float(costs[ends == end][0]), best[end][1] + 1, end)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def _stretches(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("block_date")
    values, dates = series["value"].to_numpy(np.float64), series["block_date"].to_numpy()
    starts = best_division(values)
    ends = [*starts[1:], len(values)]
    levels = pd.Series([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
    return pd.DataFrame({"asset_name": series["asset_name"].iloc[0], "metric": series["metric"].iloc[0], "start_date": dates[starts],
                         "end_date": dates[[b - 1 for b in ends]], "day_count": np.subtract(ends, starts), "level": levels, "level_change": levels.diff()})


def flow_level_shifts(flows: DataFrame) -> DataFrame:
    """The stretches of steady level in each asset's daily volume and net issuance, see :func:`best_division`.

    ``flows`` is the daily flows mart; NULL amounts count as 0, and dates without a row aren't filled. A stretch has at least seven rows;
    a series of fewer than 14 is one stretch. ``level_change`` is NULL for the first. A task handles one series, a row for each day.
    """
    value = lambda metric: F.struct(F.lit(metric).alias("metric"), F.coalesce(F.col(metric).cast("double"), F.lit(0.0)).alias("value"))
    series = flows.select("asset_name", "block_date", F.inline(F.array(*map(value, METRICS))))
    found = series.groupBy("asset_name", "metric").applyInPandas(
        _stretches, "asset_name string, metric string, start_date date, end_date date, day_count bigint, level double, level_change double")
    return found.withColumn("level_change", F.nanvl("level_change", F.lit(None).cast("double")))
