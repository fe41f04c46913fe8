"""Business rules over the standard columns of daily records and store attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    datediff,
    extract,
    isnotnull,
    lit,
    lower,
    make_date,
    split,
    struct,
    substring,
    transform,
    trim,
    weekofyear,
    when,
)

from storepanel.functions import ColumnOrName
from storepanel.functions.dates import month_index
from storepanel.functions.numeric import nan_to_null

# A store with no recorded distance is assumed to have no competitor within 200 km.
NO_COMPETITOR_METRES = 200_000.0

# Exclusive upper bounds, in metres, of the "near" and "middle" competitor distance bands.
NEAR_BAND_METRES = 1_000
MIDDLE_BAND_METRES = 5_000

# state_holiday codes that indicate a holiday: public holiday, spring feast and year end.
STATE_HOLIDAYS = ("a", "b", "c")

# Three-letter English month abbreviations, used to parse promo_interval.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def is_flag_set(flag_col: str) -> Column:
    """Return true if the flag is exactly 1; invalid values such as 2 or -1 count as unset."""
    return col(flag_col) == 1


def is_state_holiday() -> Column:
    """Return true for any type of state holiday."""
    return col("state_holiday").isin(*STATE_HOLIDAYS)


def competitor_opening_month(use_open_month: bool) -> Column:
    """Return the recorded opening month if it is valid and ``use_open_month`` is set, else 1."""
    if not use_open_month:
        return lit(1)
    month = col("competition_open_since_month")
    return when(month.between(1, 12), month).otherwise(1)


def competitor_opening_date(use_open_month: bool = False) -> Column:
    """Return the first day of the competitor's opening month, or null without a valid year."""
    year = col("competition_open_since_year")
    valid_year = when(year.between(1, 9999), year)
    return make_date(valid_year, competitor_opening_month(use_open_month), lit(1))


def days_to_competitor(date: ColumnOrName = "date") -> Column:
    """Return the days since 1 January of the competitor's opening year; negative before then."""
    return datediff(date, competitor_opening_date())


def competitor_is_open(
    year: ColumnOrName, month: ColumnOrName, use_open_month: bool = False
) -> Column:
    """Return true in or after the competitor's opening month; null if its year is unknown."""
    opening_index = month_index(
        "competition_open_since_year", competitor_opening_month(use_open_month)
    )
    return month_index(year, month) >= opening_index


def filled_distance(default_metres: float = NO_COMPETITOR_METRES) -> Column:
    """Return the competitor distance, replacing null and NaN with ``default_metres``."""
    return coalesce(nan_to_null("competition_distance"), lit(float(default_metres)))


def distance_band() -> Column:
    """Bucket the competitor distance into ``near``, ``middle``, ``far`` or ``unknown``."""
    distance = nan_to_null("competition_distance")
    return (
        when(distance.isNull(), "unknown")
        .when(distance < NEAR_BAND_METRES, "near")
        .when(distance < MIDDLE_BAND_METRES, "middle")
        .otherwise("far")
    )


def promo2_schedule() -> Column:
    """Parse a store's recurring promotion into a ``(year, week, months)`` struct; null if none.

    Evaluate this on the stores table so that ``promo_interval`` is parsed only once per store.
    """
    month_names = lit(list(MONTH_NAMES))
    months = transform(
        split("promo_interval", ","),
        lambda name: array_position(
            month_names, lower(substring(trim(name), 1, 3))
        ).cast("int"),
    )
    year = col("promo2_since_year")
    week = col("promo2_since_week")
    has_schedule = (
        is_flag_set("promo2")
        & year.isNotNull()
        & week.isNotNull()
        & isnotnull("promo_interval")
    )
    return when(
        has_schedule,
        struct(year.alias("year"), week.alias("week"), months.alias("months")),
    )


def promo2_is_running(schedule: Column, date: ColumnOrName = "date") -> Column:
    """Return true in a :func:`promo2_schedule` month from its starting ISO week on; never null."""
    iso_year = extract(lit("YEAROFWEEK"), date)
    has_started = (iso_year > schedule["year"]) | (
        (iso_year == schedule["year"]) & (weekofyear(date) >= schedule["week"])
    )
    return coalesce(
        array_contains(schedule["months"], F.month(date)) & has_started, lit(False)
    )
