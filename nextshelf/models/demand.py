"""Weekly order forecasts for each area's most ordered products.

A single area-product series is too sparse to estimate seasonality. Seasonality and trend are therefore estimated
from the total volume across products and areas, and each series is forecast as its recent share of that volume.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, floor, lit, posexplode

from nextshelf.functions.dates import DateLike, days_until
from nextshelf.plans.refresh.prepare import purchases
from nextshelf.plans.refresh.views import rank_top_products
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize

WEEKS_PER_YEAR = 52

# Length of the trailing window for the baseline level, and half-width of the seasonal smoothing window.
LEVEL_WEEKS = 13
SMOOTHING_WEEKS = 3

# Half-life of the exponential decay that weights each week in a series' share.
SHARE_HALF_LIFE_WEEKS = 26


def volume_history(weekly_orders: DataFrame) -> np.ndarray:
    """Sum `orders` across all series by `age` in weeks, latest first, filling missing weeks with zero."""
    volumes = dict(weekly_orders.groupBy("age").sum("orders").collect())
    return np.array(
        [volumes.get(age, 0) for age in range(max(volumes, default=-1) + 1)], float
    )


def volume_forecast(history: np.ndarray, weeks: int) -> list[float]:
    """Forecast the next `weeks` of a weekly `history` (latest first) as its level times a seasonal index.

    The index is the ratio of the forecast weeks to the level preceding them, pooled over prior years. It is
    weighted by the fraction of those baseline weeks that had orders, so seasonality phases in as the history
    grows past a year, and an empty week reduces the weight only proportionally.
    """
    level = history[:LEVEL_WEEKS].mean() if len(history) else 0.0
    yearly_lags = range(WEEKS_PER_YEAR, len(history), WEEKS_PER_YEAR)
    baseline_windows = [history[age : age + LEVEL_WEEKS] for age in yearly_lags]
    seasonal_weight = min(
        1.0, sum(map(np.count_nonzero, baseline_windows)) / LEVEL_WEEKS
    )

    def compute_seasonal_index(week: int) -> float:
        ages = (age - 1 - week % WEEKS_PER_YEAR for age in yearly_lags)
        prior_volume = sum(
            history[max(0, age - SMOOTHING_WEEKS) : age + SMOOTHING_WEEKS + 1].mean()
            for age in ages
        )
        return prior_volume / (sum(map(np.mean, baseline_windows)) or 1.0)

    return [
        float(
            level
            * (seasonal_weight * compute_seasonal_index(week) + 1 - seasonal_weight)
        )
        for week in range(weeks)
    ]


def forecast_orders(order_lines: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Forecast orders of each area's ten most ordered products for `weeks` weeks from `first_week`.

    `order_lines` must contain only lines ordered before `first_week`.
    """
    age = floor((days_until("order_ts", first_week) - 1) / 7).alias("age")
    weekly_orders = materialize(
        order_lines.groupBy("area_id", "product_id", age).agg(
            count_distinct("order_id").alias("orders")
        )
    )
    history = volume_history(weekly_orders)
    weighted_volume = (
        float(history @ 0.5 ** (np.arange(len(history)) / SHARE_HALF_LIFE_WEEKS)) or 1.0
    )

    weight = F.pow(0.5, col("age") / SHARE_HALF_LIFE_WEEKS)
    series = weekly_orders.groupBy("area_id", "product_id").agg(
        F.sum("orders").alias("training_orders"),
        (F.sum(weight * col("orders")) / weighted_volume).alias("share"),
    )
    return (
        materialize(rank_top_products(series, ["training_orders"]))
        .select(
            "*",
            posexplode(lit(volume_forecast(history, weeks))).alias("week", "volume"),
        )
        .select(
            "area_id",
            "product_id",
            date_add(lit(first_week), 7 * col("week")).alias("week_start"),
            "training_orders",
            (col("share") * col("volume")).alias("forecast_orders"),
        )
    )


def top_ten_demand_forecast(
    spark: SparkSession,
    source: str,
    first_week: DateLike = "2024-09-30",
    weeks: int = 13,
) -> DataFrame:
    """Forecast weekly orders of each area's ten most ordered products for inventory planning.

    Only orders before `first_week` are used, both for training and for selecting each area's top ten products.

    Returns one row per area, product and week, with the number of training orders and the forecast.
    """
    start_date = date.fromisoformat(str(first_week))
    return forecast_orders(
        purchases(read_sales(spark, source), end=start_date), start_date, weeks
    )
