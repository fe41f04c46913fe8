"""Interpretable per-store baseline model of daily sales.

Log sales are modelled as a piecewise-linear trend plus weekly and yearly seasonality plus
promotion, holiday and competitor effects (following Taylor and Letham, "Forecasting at Scale",
2018). Fitting returns a DataFrame with one row of coefficients per store; prediction joins to that
DataFrame and uses only column expressions.
"""

import datetime
import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat_ws,
    cos,
    exp,
    explode,
    expm1,
    get,
    greatest,
    hypot,
    inline,
    isnull,
    least,
    lit,
    log1p,
    signum,
    sin,
    stddev_pop,
    struct,
    unix_date,
    weekday,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from storepanel.forecasting.baseline_fit import (
    MIN_DAYS_FOR_TREND,
    MODEL_SCHEMA,
    BACKTEST_MODEL_SCHEMA,
    make_store_fitter,
)
from storepanel.forecasting.features import (
    EVENTS,
    calendar_events,
    day_events,
    store_calendars,
    unless_closed,
)
from storepanel.forecasting.regression import DAYS_PER_YEAR
from storepanel.functions.numeric import constant_array
from storepanel.operators.panel import join_by_store
from storepanel.sources.scratch import materialize

# Out-of-sample errors exceed in-sample errors, so prediction intervals are widened by this factor.
OUT_OF_SAMPLE_FACTOR = 1.08


class ModelConfig(NamedTuple):
    """Model hyperparameters: the number of trend changepoints and of yearly harmonics."""

    changepoints: int = 3
    yearly_terms: int = 10


def fit(
    training_df: DataFrame,
    stores: DataFrame,
    configs: Sequence[ModelConfig] = (ModelConfig(),),
) -> DataFrame:
    """Fit one model per store and config on the output of :func:`features.training_days`."""
    return fill_with_chain_average(
        materialize(fit_store_models(training_df, stores, configs))
    )


def fit_store_models(
    training_df: DataFrame,
    stores: DataFrame,
    configs: Sequence[ModelConfig] = (ModelConfig(),),
    chosen: DataFrame | None = None,
    cutoffs: Sequence[datetime.date] = (),
) -> DataFrame:
    """Fit each store in ``stores`` on its own history, returning one saveable model per config.

    If ``chosen`` maps stores to one of the ``configs``, each store is fitted with only its mapped
    config, or with the default if it is unmapped. Stores with a short history get no yearly
    seasonality or trend. Stores with no history have ``trained_days`` 0 and null coefficients.

    If ``cutoffs`` is given, a single pass fits models on the data up to and including each cutoff,
    identified by a ``cutoff`` column.
    """
    key_cols = list(ModelConfig._fields)
    input_cols = ["store", "log_sales", "spread", *(f"is_{event}" for event in EVENTS)]
    input_df = training_df.select(*input_cols, unix_date("date").alias("day"))
    model_specs = store_calendars(stores)
    if chosen is None:
        param_grid = F.array(*(struct(*map(lit, config)) for config in configs))
        model_specs = model_specs.select("*", inline(param_grid).alias(*key_cols))
    else:
        configs = [*configs, ModelConfig()]
        model_specs = model_specs.join(
            chosen.select("store", *key_cols), "store", "left"
        )
        model_specs = model_specs.fillna(ModelConfig()._asdict())
        input_df = input_df.join(model_specs.select("store", *key_cols), "store")

    if cutoffs:
        model_specs = model_specs.withColumn("cutoff", explode(lit(list(cutoffs))))
        key_cols.append("cutoff")

    fitter = make_store_fitter(configs, cutoffs)
    schema = from_arrow_schema(BACKTEST_MODEL_SCHEMA if cutoffs else MODEL_SCHEMA)
    return (
        model_specs.join(
            input_df.groupBy("store").applyInArrow(fitter, schema),
            ["store", *key_cols],
            "left",
        )
        .fillna({"trained_days": 0})
        .withMetadata(
            "yearly", {"terms": max(config.yearly_terms for config in configs)}
        )
    )


def fill_with_chain_average(models: DataFrame, by_setting: bool = True) -> DataFrame:
    """Impute missing parameters in materialized :func:`fit_store_models` output with chain means.

    Means are taken over models with the same config, or over all models if ``by_setting`` is false.
    """
    yearly_metadata = models.schema["yearly"].metadata
    array_lengths = {
        "weekly": 7,
        "yearly": 2 * yearly_metadata["terms"],
        "events": len(EVENTS),
    }
    elementwise_means = [
        F.expr(
            f"array({', '.join(f'avg({name}[{i}])' for i in range(length))}) AS {name}"
        )
        for name, length in array_lengths.items()
    ]
    group_key = concat_ws("/", *(ModelConfig._fields if by_setting else ()))
    chain_averages = (
        models.where(col("trained_days") > 0)
        .groupBy(group_key)
        .agg(*elementwise_means, avg("level"), avg("noise"), stddev_pop("level"))
    )

    imputed_cols = {name: col(name) for name in (*array_lengths, "level", "noise")}
    for key, *arrays, level, noise, level_stddev in chain_averages.collect():
        level_uncertainty = when(isnull("level"), level_stddev).otherwise(0.0)
        fill_values = [constant_array(array, "double") for array in arrays]
        fill_values += [lit(level), hypot(lit(noise or 0.0), level_uncertainty)]
        for name, value in zip(imputed_cols, fill_values):
            imputed_cols[name] = coalesce(
                imputed_cols[name], when(group_key == key, value)
            )
    return models.withColumns(imputed_cols).withMetadata("yearly", yearly_metadata)


def predict(daily_df: DataFrame, models: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Forecast each row with every model for its store, dropping stores that have no model.

    Adds the config columns, ``forecast``, a prediction interval with the given coverage
    (``forecast_lower`` to ``forecast_upper``), and four components in sales units that sum to the
    forecast:

    - ``trend``: sales on an average day of the week, excluding seasonality and events;
    - ``weekly``: the day-of-week effect at the store's latest level;
    - ``yearly``: the yearly seasonal effect on top of the previous two;
    - ``event_effect``: promotion, holiday and competitor effects on top of the previous three.
    """
    joined_df = join_by_store(daily_df, models).withColumns(
        day_events() | calendar_events()
    )
    joined_df = joined_df.withColumns(
        _log_components(models.schema["yearly"].metadata["terms"])
    )
    log_trend = col("_trend")
    log_seasonal = log_trend + col("_weekly") + col("_yearly")
    log_forecast = log_seasonal + col("_events")
    weekly_effect = exp("level") * expm1("_weekly")
    z_score = NormalDist().inv_cdf(0.5 + coverage / 2)
    margin = col("noise") * (z_score * OUT_OF_SAMPLE_FACTOR)
    forecast_exprs = {
        "trend": expm1(log_trend),
        "weekly": weekly_effect,
        "yearly": exp(log_seasonal) - exp(log_trend) - weekly_effect,
        "event_effect": exp(log_forecast) - exp(log_seasonal),
        "forecast": _log_to_sales(log_forecast),
        "forecast_lower": _log_to_sales(log_forecast - margin),
        "forecast_upper": _log_to_sales(log_forecast + margin),
    }
    forecast_cols = [
        unless_closed(expr).alias(name) for name, expr in forecast_exprs.items()
    ]
    return joined_df.select(*daily_df.columns, *ModelConfig._fields, *forecast_cols)


def summarize_effects(models: DataFrame) -> DataFrame:
    """Return each fitted model's sales level, and its yearly growth and event effects in percent.

    Growth is null if the history is too short to fit a trend. An event's effect is null unless the
    store has trading days both with and without that event.
    """
    has_trend = col("trained_days") >= MIN_DAYS_FOR_TREND
    log_effects = {"yearly_growth": when(has_trend, col("slope"))}
    for index, event in enumerate(EVENTS):
        is_estimable = (get("days_with", index) > 0) & (get("days_without", index) > 0)
        log_effects[event] = when(is_estimable, get("events", index))
    return models.where(col("trained_days") > 0).select(
        "store",
        "trained_days",
        _log_to_sales(col("level")).alias("level"),
        *(
            (expm1(value) * 100).alias(f"{name}_pct")
            for name, value in log_effects.items()
        ),
    )


def _log_to_sales(log_sales: Column) -> Column:
    return greatest(expm1(log_sales), lit(0.0))


def _log_components(yearly_terms: int) -> dict[str, Column]:
    """Build the four log-scale components, mirroring the design matrix in ``baseline_fit``.

    The many harmonics are unrolled so they benefit from codegen. The few changepoints use
    higher-order functions: unrolling them too would exceed the JVM's JIT method size limit.
    """
    day = unix_date("date")
    years = greatest((day - col("last_day")) / DAYS_PER_YEAR, -col("span"))
    hinge_terms = zip_with(
        "bends", "knots", lambda delta, knot: delta * least(years - knot, lit(0))
    )
    growth = aggregate(hinge_terms, col("slope") * years, lambda acc, x: acc + x)
    # Extrapolate growth past the last training day without compounding, so it always stays finite.
    extrapolated_growth = signum("slope") * log1p(F.abs("slope") * years)
    growth = when(years > 0, extrapolated_growth).otherwise(growth)
    harmonics = [
        trig_fn(day * (2 * math.pi * order / DAYS_PER_YEAR))
        for order in range(1, yearly_terms + 1)
        for trig_fn in (sin, cos)
    ]
    return {
        "_trend": col("level") + zeroifnull(growth),
        "_weekly": get("weekly", weekday("date")),
        "_yearly": _dot_product("yearly", harmonics),
        "_events": _dot_product("events", [col(f"is_{event}") for event in EVENTS]),
    }


def _dot_product(coefficients_col: str, terms: list[Column]) -> Column:
    """Return the dot product of a coefficient array and ``terms``, or 0 if the array is null."""
    products = (get(coefficients_col, index) * term for index, term in enumerate(terms))
    return zeroifnull(sum(products, lit(0.0)))
