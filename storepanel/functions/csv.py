"""Column expressions for splitting CSV lines and strictly parsing their values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from storepanel.functions.numeric import is_finite

# Strings that represent a missing value.
MISSING_MARKERS = ("", "NA", "NaN")

# Matches one field and its trailing comma: either quoted (with "" escapes) or unquoted.
FIELD_PATTERN = r'( *"(?:[^"]++|"")*+" *|[^,]*),'

# Valid formats for each data type. Integers may have been exported as floats ("12.0").
INTEGER_PATTERN = r"^-?[0-9]+(\.0)?\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Quoted commas are not delimiters."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and surrounding spaces, and unescape doubled quotes."""
    trimmed = trim(field)
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.like('"%"'), trim(unquoted)).otherwise(trimmed)


def is_missing(text: Column) -> Column:
    """Return true if the field is null or one of ``MISSING_MARKERS``."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if missing, malformed or out of range."""
    if data_type == "string":
        return when(~is_missing(text), text)
    if data_type == "date":
        return when(text.rlike(ISO_DATE_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast(data_type)
        return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )
