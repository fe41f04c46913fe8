"""Executor-side fitting of a single store's baseline model."""

import datetime
import itertools
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from storepanel.forecasting.features import EVENTS
from storepanel.forecasting.regression import (
    DAYS_PER_YEAR,
    median,
    robust_ridges,
    weekday_terms,
    yearly_terms,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ridge penalties per coefficient group, in units of one day's sample weight.
PENALTIES = {
    "level": 0.0,
    "slope": 1.0,
    "bends": 1.0,
    "weekly": 0.1,
    "yearly": 30.0,
    "events": 1.0,
}

# Minimum number of trading days required to estimate each model component.
MIN_DAYS_FOR_NOISE = 30
MIN_DAYS_FOR_TREND = 120
MIN_DAYS_FOR_YEARLY = 280

# Limit changepoints to this leading fraction of the history so the final slope has enough data.
CHANGEPOINT_RANGE = 0.8

FLOAT_LIST_TYPE = pa.list_(pa.float64())
MODEL_SCHEMA = pa.schema(
    {
        "store": pa.int64(),
        "changepoints": pa.int32(),
        "yearly_terms": pa.int32(),
        "trained_days": pa.int32(),
        "last_day": pa.int32(),
        "span": pa.float64(),
        "knots": FLOAT_LIST_TYPE,
        "level": pa.float64(),
        "slope": pa.float64(),
        "bends": FLOAT_LIST_TYPE,
        "weekly": FLOAT_LIST_TYPE,
        "yearly": FLOAT_LIST_TYPE,
        "events": FLOAT_LIST_TYPE,
        "days_with": pa.list_(pa.int32()),
        "days_without": pa.list_(pa.int32()),
        "noise": pa.float64(),
    }
)
BACKTEST_MODEL_SCHEMA = MODEL_SCHEMA.append(pa.field("cutoff", pa.date32()))


def make_store_fitter(
    settings: Sequence[tuple[int, int]], cutoffs: Sequence[datetime.date] = ()
) -> Callable[[pa.Table], pa.Table]:
    """Return an ``applyInArrow`` function that fits one model per config in ``settings``.

    If a store's rows have ``changepoints`` and ``yearly_terms`` columns, only that config is fitted.
    Harmonics used only by other configs get zero coefficients, so all models are scored the same
    way. If ``cutoffs`` is given, models are fitted on the data up to and including each cutoff and
    identified by a ``cutoff`` column.
    """
    configs = [tuple(config) for config in settings]
    design = _DesignMatrix(configs)
    cutoff_days = np.array(cutoffs, "datetime64[D]").astype(int)
    event_cols = [f"is_{event}" for event in EVENTS]

    def fit_store(table: pa.Table) -> pa.Table:
        [first_row] = table[:1].to_pylist()
        store_configs = (
            [(first_row["changepoints"], first_row["yearly_terms"])]
            if "changepoints" in first_row
            else configs
        )
        columns = [
            table[name].to_numpy()
            for name in ("log_sales", "spread", "day", *event_cols)
        ]
        # Sort so that floating-point sums, and hence the model, do not depend on shuffle order.
        sort_order = np.lexsort(columns[2:][::-1])
        log_sales, spread, day, *events = (column[sort_order] for column in columns)
        inputs = (
            day,
            log_sales,
            spread,
            np.column_stack(events),
            yearly_terms(day, design.terms),
        )
        train_sizes = dict(zip(cutoffs, day.searchsorted(cutoff_days, "right"))) or {
            None: len(day)
        }
        models = [
            {"store": first_row["store"], "cutoff": cutoff} | model
            for cutoff, train_size in train_sizes.items()
            if train_size
            for model in design.fit(
                store_configs, *(array[:train_size] for array in inputs)
            )
        ]
        return pa.Table.from_pylist(
            models, BACKTEST_MODEL_SCHEMA if cutoffs else MODEL_SCHEMA
        )

    return fit_store


class _DesignMatrix:
    """Combined design matrix for several configs, so their fits share most of the computation."""

    def __init__(self, settings: Sequence[tuple[int, int]]):
        self.terms = max(n_harmonics for _, n_harmonics in settings)
        knot_counts = sorted({n_knots for n_knots, _ in settings})
        self.knots = np.concatenate(
            [np.linspace(0, CHANGEPOINT_RANGE, n + 1)[1:] - 1 for n in knot_counts]
        )
        self.own_knots = {
            n_knots: np.repeat(knot_counts, knot_counts) == n_knots
            for n_knots in knot_counts
        }
        widths = [1, 1, len(self.knots), 7, 2 * self.terms, len(EVENTS)]
        self.penalty = np.repeat(list(PENALTIES.values()), widths)
        bounds = itertools.pairwise(itertools.accumulate(widths, initial=0))
        self.parts = dict(zip(PENALTIES, itertools.starmap(slice, bounds)))
        self.columns = {config: np.ones(sum(widths), bool) for config in settings}
        for (n_knots, n_harmonics), column_mask in self.columns.items():
            column_mask[self.parts["bends"]] = self.own_knots[n_knots]
            column_mask[self.parts["yearly"]][2 * n_harmonics :] = False

    def fit(
        self,
        settings: Sequence[tuple[int, int]],
        day: np.ndarray,
        log_sales: np.ndarray,
        spread: np.ndarray,
        events: np.ndarray,
        harmonics: np.ndarray,
    ) -> Iterator[dict]:
        """Yield one fitted model per config in ``settings``.

        Time is measured in years relative to the last day, so ``level`` is the trend's final value.
        """
        trained_days = np.count_nonzero(np.diff(day)) + 1
        years = (day - day[-1])[:, None] / DAYS_PER_YEAR
        span = -years[0, 0]
        knots = span * self.knots
        terms = {"level": 1.0, "weekly": weekday_terms(day), "events": events}
        if trained_days >= MIN_DAYS_FOR_TREND:
            terms |= {"slope": years, "bends": np.minimum(years - knots, 0)}
        if trained_days >= MIN_DAYS_FOR_YEARLY:
            terms["yearly"] = harmonics
        design = np.zeros((len(day), len(self.penalty)))
        for name, term in terms.items():
            design[:, self.parts[name]] = term

        # Convert the records' coefficient of variation to a log-scale standard deviation.
        within_day_std = np.sqrt(np.log1p(median(spread) ** 2))
        can_estimate_noise = trained_days >= MIN_DAYS_FOR_NOISE
        event_counts = events.sum(axis=0)
        common_fields = {
            "trained_days": trained_days,
            "last_day": day[-1],
            "span": span,
            "days_with": event_counts.tolist(),
            "days_without": (len(day) - event_counts).tolist(),
        }
        fits = robust_ridges(
            design, log_sales, self.penalty, map(self.columns.get, settings)
        )
        for (n_knots, n_harmonics), (coefficients, residual_std) in zip(settings, fits):
            model = {
                name: coefficients[col_slice] for name, col_slice in self.parts.items()
            }
            yield common_fields | model | {
                "changepoints": n_knots,
                "yearly_terms": n_harmonics,
                "level": model["level"][0],
                "slope": model["slope"][0],
                "knots": knots[self.own_knots[n_knots]],
                "bends": model["bends"][self.own_knots[n_knots]],
                "noise": (
                    np.hypot(residual_std, within_day_std)
                    if can_estimate_noise
                    else None
                ),
            }
