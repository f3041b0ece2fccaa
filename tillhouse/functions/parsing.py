"""Clean the feed's string fields and parse them as numbers and dates.

Invalid input yields null instead of raising, regardless of ANSI mode. Each function takes column names and
builds a single SQL expression, which keeps 50-column projections fast to construct.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.feed import FIELD_TYPES, SALE_FIELDS

# Validate against the feed's format first, because Spark's casts also accept tabs, exponents and ISO dates.
# Surrounding spaces are allowed; \z is used because $ would accept a trailing newline.
INTEGER_FORMAT = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_FORMAT = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
DATE_FORMAT = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def cleaned(column: str, default: str | None = None) -> Column:
    """Trim surrounding spaces (U+0020 only). Null or blank values become `default`, or null if none is given."""
    trimmed = expr(f"nullif(trim({column}), '')")
    return trimmed if default is None else coalesce(trimmed, lit(default))


def parse_as(column: str, sql_type: str) -> Column:
    """Parse a string column as an integer, decimal or month/day/year date; null if malformed or on overflow.

    Decimals are rounded half away from zero before their precision is checked.
    """
    if sql_type == "date":
        year = f"right(trim({column}), 4)"
        month_and_day = f"substring_index(trim({column}), '/', 2)"
        pattern = DATE_FORMAT
        value_sql = f"concat({year}, '-', replace({month_and_day}, '/', '-'))"
    else:
        pattern = DECIMAL_FORMAT if sql_type.startswith("decimal") else INTEGER_FORMAT
        value_sql = column
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({value_sql} AS {sql_type}) END"
    )


def parse_field(field: str, default: str | None = None) -> Column:
    """Parse a feed field to its target type. `default` fills missing values in string fields only."""
    return (
        parse_as(field, FIELD_TYPES[field])
        if field in FIELD_TYPES
        else cleaned(field, default)
    )


def is_loadable() -> Column:
    """Return a predicate for rows that can be loaded as sales. The sale fields must already be parsed."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in SALE_FIELDS))
