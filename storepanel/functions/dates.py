"""Date and calendar column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, date_sub, weekday

from storepanel.functions import ColumnOrName, as_column


def year_and_month(date: ColumnOrName = "date") -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def year_month_label(
    year: ColumnOrName = "year", month: ColumnOrName = "month"
) -> Column:
    """Format a chart label such as ``2014-1``. It is unpadded, so sort by year and month."""
    return concat_ws("-", year, month)


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month number, defined even for years outside the valid date range."""
    return as_column(year).cast("long") * 12 + as_column(month)


def iso_weekday(date: ColumnOrName = "date") -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def week_start(date: ColumnOrName = "date") -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
