"""Two-way (store and date) fixed effects estimate of the chain-wide impact of a competitor opening.

The model is ``log(sales) = store effect + date effect + coefficient * competitor_open``. Store
effects are removed by demeaning each store's series. Regressing ``competitor_open`` on the date
effects gives a linear system with one unknown per date, solved by conjugate gradients: each
iteration is one Spark pass over the stores, and only vectors with one value per date are collected
to the driver. The residual of ``competitor_open`` gives the coefficient (Frisch-Waugh-Lovell theorem).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expm1,
    inline,
    lit,
    log,
    month,
    struct,
    unix_date,
    year,
)

from storepanel.functions.numeric import indicator
from storepanel.functions.retail import competitor_is_open
from storepanel.operators.panel import filter_open_days
from storepanel.session import session_settings
from storepanel.sources.scratch import materialize

# Convergence tolerance for the solver's relative residual.
SOLVER_TOLERANCE = 1e-11

# The coefficient is not identified if the fixed effects explain all but this fraction of the
# variation in the treatment indicator.
MIN_RESIDUAL_VARIATION = 1e-10

# Maximum store-days per Arrow batch sent to a Python worker. Each row holds a store's full series.
POINTS_PER_BATCH = 100_000


def competitor_effect_two_way(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Fit the model and return one row with sample sizes, ``coefficient`` and the implied ``effect_pct``.

    Both estimates are null when the treatment is collinear with the store and date effects, for
    example when no competitor opens or all open at the same time.
    """
    series = materialize(_demean_by_store(days, stores))
    date_sums = (
        series.select(inline("points"))
        .groupBy("day")
        .agg(
            count("*").alias("stores"),
            F.sum("x").alias("x"),
            F.sum("y").alias("y"),
            F.sum(col("x") * col("x")).alias("xx"),
            F.sum(col("x") * col("y")).alias("xy"),
        )
        .toArrow()
        .sort_by("day")
    )
    day, store_count, x, y, xx, xy = (column.to_numpy() for column in date_sums.columns)

    stores_per_batch = POINTS_PER_BATCH // max(len(day), 1) or 1
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(stores_per_batch)}
    with session_settings(series.sparkSession, arrow_conf):
        date_effects = _conjugate_gradients(
            lambda effects: store_count * effects
            - _sum_of_store_means(series, day, effects),
            target=x,
            diagonal=store_count,
            scale=xx.sum(),
        )
    residual_variation = xx.sum() - x @ date_effects
    is_identified = residual_variation > MIN_RESIDUAL_VARIATION * max(xx.sum(), 1.0)
    estimate = (
        float((xy.sum() - y @ date_effects) / residual_variation)
        if is_identified
        else None
    )
    coefficient = lit(estimate).cast("double")
    return series.agg(
        lit(int(store_count.sum())).cast("long").alias("observations"),
        count("*").alias("store_count"),
        lit(len(day)).cast("long").alias("date_count"),
        coefficient.alias("coefficient"),
        (expm1(coefficient) * 100).alias("effect_pct"),
    )


def _demean_by_store(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's daily series of demeaned ``competitor_open`` (x) and log sales (y)."""
    competitor_open = indicator(
        competitor_is_open(year("date"), month("date"), use_open_month=True)
    )
    store_window = Window.partitionBy("store")
    return (
        filter_open_days(days)
        .filter(col("sales") > 0)
        .groupBy("store", "date")
        .agg(log(avg("sales")).alias("log_sales"))
        .join(stores, "store")
        .select(
            "store",
            unix_date("date").alias("day"),
            (competitor_open - avg(competitor_open).over(store_window)).alias("x"),
            (col("log_sales") - avg("log_sales").over(store_window)).alias("y"),
        )
        .groupBy("store")
        .agg(collect_list(struct("day", "x", "y")).alias("points"))
    )


def _sum_of_store_means(
    series: DataFrame, day: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Average ``effects`` over each store's dates, then sum the means of the stores observed on each date."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(day))
        for batch in batches:
            store_indices = batch["days"].value_parent_indices().to_numpy()
            date_indices = np.searchsorted(day, batch["days"].flatten().to_numpy())
            store_means = np.bincount(
                store_indices, effects[date_indices]
            ) / np.bincount(store_indices)
            totals += np.bincount(date_indices, store_means[store_indices], len(day))
        yield pa.record_batch({"day": day, "total": totals})

    date_totals = (
        series.select(col("points.day").alias("days"))
        .mapInArrow(sum_partition, "day int, total double")
        .groupBy("day")
        .agg(F.sum("total").alias("total"))
    )
    return date_totals.toArrow().sort_by("day")["total"].to_numpy()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    scale: float,
) -> np.ndarray:
    """Solve ``matvec(solution) = target`` for a positive semi-definite matrix.

    ``diagonal`` is the Jacobi preconditioner. Stores share most of their dates, so the matrix is
    nearly diagonal and a few iterations suffice. The tolerance is relative to ``scale``, a sum of
    squares.
    """
    solution = np.zeros(len(target))
    residual = target.copy()
    direction = residual / diagonal
    sq_norm = residual @ direction
    for _ in range(10 * len(target) + 1):
        if sq_norm <= SOLVER_TOLERANCE**2 * scale:
            return solution
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("The date effects did not converge")
