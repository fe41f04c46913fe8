"""Required columns and Spark types for each input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from storepanel.functions.numeric import nan_to_null

DAY_FLAG_TYPES = {
    "open": "int",
    "promo": "int",
    "state_holiday": "string",
    "school_holiday": "int",
}

DAY_VALUE_TYPES = {"sales": "bigint", "customers": "bigint", **DAY_FLAG_TYPES}

STORE_ATTRIBUTE_TYPES = {
    "store_type": "string",
    "assortment": "string",
    "competition_distance": "double",
    "competition_open_since_month": "int",
    "competition_open_since_year": "int",
}

PROMO2_ATTRIBUTE_TYPES = {
    "promo2": "int",
    "promo2_since_week": "int",
    "promo2_since_year": "int",
    "promo_interval": "string",
}

STORE_DAYS_SCHEMA = {
    "record_id": "bigint",
    "store": "bigint",
    "date": "date",
    **DAY_VALUE_TYPES,
}

STORES_SCHEMA = {"store": "bigint", **STORE_ATTRIBUTE_TYPES, **PROMO2_ATTRIBUTE_TYPES}

FILE_ARCHIVE_SCHEMA = {"file_id": "bigint", "file_name": "string", "content": "string"}

INPUT_SCHEMAS = {
    "store_days": STORE_DAYS_SCHEMA,
    "stores": STORES_SCHEMA,
    "day_reports": {
        "report_id": "bigint",
        "sent_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **STORE_DAYS_SCHEMA,
        "remark": "string",
    },
    "store_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "store": "bigint",
        **STORE_ATTRIBUTE_TYPES,
    },
    "planned_days": {
        "plan_id": "bigint",
        "store": "bigint",
        "date": "date",
        **DAY_FLAG_TYPES,
    },
    "sales_estimates": {
        "store": "bigint",
        "date": "date",
        "issuer": "string",
        "issued_on": "date",
        "estimate": "double",
    },
    "sales_files": FILE_ARCHIVE_SCHEMA,
    "store_files": FILE_ARCHIVE_SCHEMA,
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}

# Maps each expected type to the source types that are cast to it instead of being rejected.
_CASTABLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, input_name: str) -> DataFrame:
    """Validate ``df`` against the input's schema, select and cast its columns, and convert NaN to null."""
    expected_types = INPUT_SCHEMAS[input_name]
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in {dtype, *_CASTABLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
    if df.dtypes != list(expected_types.items()):
        df = df.select(
            *(col(column).cast(dtype) for column, dtype in expected_types.items())
        )
    double_columns = {
        column: nan_to_null(column)
        for column, dtype in expected_types.items()
        if dtype == "double"
    }
    return df.withColumns(double_columns) if double_columns else df


def align_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select the columns of ``schema`` in order, filling any that ``df`` lacks with typed nulls."""
    missing_columns = {
        column: lit(None).cast(dtype) for column, dtype in schema.items()
    }
    for column in df.columns:
        missing_columns.pop(column, None)
    return df.withColumns(missing_columns).select(*schema)
