"""Extract dimension members and sales from staged rows, before surrogate ids are assigned.

Instead of a foreign key, each row carries the values used to look up its parent (`match_columns`). Each member
also carries `batch_id`, the first delivery it appears in. Every function reads only the fields it needs and
aggregates before shuffling; parsing is deferred until after aggregation wherever the key allows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    expr,
    inline,
    lit,
    month,
    quarter,
    struct,
    year,
)

from tillhouse.feed import STORE_FIELDS, SUPPLIER_FIELDS
from tillhouse.functions.keys import date_key, store_key, supplier_key
from tillhouse.functions.parsing import cleaned, parse_field
from tillhouse.model import LOOKUPS, TABLES
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.frames import literal_frame, project_without_pushdown
from tillhouse.quality.validation import has_typed_sale_fields, with_sale_values

BATCH_ID = "batch_id"
_STORE_LOCATION_FIELDS = ("store_city", "store_state", "store_country")
_HASH_KEYED_DIMENSIONS = {
    "stores": (STORE_FIELDS, store_key),
    "suppliers": (SUPPLIER_FIELDS, supplier_key),
}


def _get_batch_id(staged: DataFrame) -> Column:
    """Return the batch id column, or a constant 0 if there is none, so that all rows count as one delivery."""
    return (
        col(BATCH_ID) if BATCH_ID in staged.columns else lit(0).cast("bigint")
    ).alias(BATCH_ID)


def _get_first_batch_per_key(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(F.min(BATCH_ID).alias(BATCH_ID))


def _place(city_col: str, state_col: str | None, country_col: str) -> list[Column]:
    return [
        cleaned(city_col).alias("city_name"),
        (cleaned(state_col, default="") if state_col else lit("")).alias(
            "state_province"
        ),
        cleaned(country_col).alias("country_name"),
    ]


def drop_redelivered_rows(df: DataFrame) -> DataFrame:
    """Deduplicate `df`, keeping each row's earliest batch id if that column is present."""
    return (
        _get_first_batch_per_key(df, *df.drop(BATCH_ID).columns)
        if BATCH_ID in df.columns
        else df.distinct()
    )


def extract_lookup_labels(staged: DataFrame, lookups: Sequence[str]) -> DataFrame:
    """Unpivot the non-blank source fields of `lookups` into (`lookup_name`, `label`) rows."""
    stack_args = [
        f"'{name}', trim({field})" for name in lookups for field in LOOKUPS[name].fields
    ]
    stack_expr = expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (lookup_name, label)"
    )
    return staged.select(stack_expr, _get_batch_id(staged)).filter("label != ''")


def labels(staged: DataFrame, lookups: Sequence[str]) -> DataFrame:
    """Extract the distinct labels of `lookups` in one scan. Default members are included even if the feed is empty."""
    label_rows = extract_lookup_labels(staged, lookups)
    if defaults := [
        (name, LOOKUPS[name].default) for name in lookups if LOOKUPS[name].default
    ]:
        first_batch = (
            staged.select(F.min(BATCH_ID)).scalar()
            if BATCH_ID in staged.columns
            else _get_batch_id(staged)
        )
        default_rows = literal_frame(
            staged.sparkSession, "lookup_name string, label string", defaults
        )
        label_rows = label_rows.unionByName(
            default_rows.withColumn(BATCH_ID, first_batch)
        )
    return _get_first_batch_per_key(label_rows, "lookup_name", "label")


def cities(staged: DataFrame) -> DataFrame:
    """Extract store and supplier cities. Name and country are required; supplier cities have no state."""
    store_location = _place(*_STORE_LOCATION_FIELDS)
    supplier_location = _place("supplier_city", None, "supplier_country")
    locations = staged.select(
        inline(array(struct(*store_location), struct(*supplier_location))),
        _get_batch_id(staged),
    )
    valid_locations = locations.filter(
        "city_name IS NOT NULL AND country_name IS NOT NULL"
    )
    return _get_first_batch_per_key(
        valid_locations, "city_name", "state_province", "country_name"
    )


def dates(staged: DataFrame) -> DataFrame:
    """Return a date dimension row for each parseable sale date. The id is the date as yyyymmdd."""
    if has_typed_sale_fields(staged):
        parsed_dates = staged.select(
            col("_sale_date").alias("full_date"), _get_batch_id(staged)
        )
    else:
        raw_dates = _get_first_batch_per_key(
            staged.select("sale_date", _get_batch_id(staged)), "sale_date"
        )
        parsed_dates = project_without_pushdown(
            raw_dates, [BATCH_ID], {"full_date": parse_field("sale_date")}
        )
    valid_dates = parsed_dates.filter("full_date IS NOT NULL")
    return _get_first_batch_per_key(valid_dates, "full_date").withColumns(
        {"date_id": date_key("full_date")} | build_calendar_columns()
    )


def build_calendar_columns() -> dict[str, Column]:
    """Return the date dimension columns derived from `full_date`."""
    extractors = {
        "year": year,
        "quarter": quarter,
        "month": month,
        "day_of_month": dayofmonth,
    }
    return {name: extract("full_date") for name, extract in extractors.items()}


def natural_key(role: str, is_typed: bool = False) -> Column:
    """Return a staged row's natural key for `role`: a business id (null if unparseable) or a hash.

    Set `is_typed` if the rows already have parsed sale fields alongside the raw strings.
    """
    if role in _HASH_KEYED_DIMENSIONS:
        return _HASH_KEYED_DIMENSIONS[role][1]()
    field = TABLES[role].attributes[1].field
    return col(f"_{field}") if is_typed else parse_field(field)


def extract_entities(
    staged: DataFrame, role: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Extract one member of `role` per natural key, with all attributes from the key's first row, loadable or not.

    `columns` restricts the attributes returned, and therefore the source fields read.
    """
    table = TABLES[role]
    (key_col,) = table.natural_key
    attributes = [
        attr for attr in table.attributes[2:] if columns is None or attr.name in columns
    ]
    source_fields = [attr.field for attr in attributes if attr.field]
    value_exprs = [
        parse_field(attr.field, attr.default).alias(attr.parent or attr.name)
        for attr in attributes
        if attr.field
    ]
    if any(attr.parent == "cities" for attr in attributes):
        source_fields += _STORE_LOCATION_FIELDS
        value_exprs += _place(*_STORE_LOCATION_FIELDS)

    order_cols = [BATCH_ID, "row_id"] if BATCH_ID in staged.columns else ["row_id"]
    if role in _HASH_KEYED_DIMENSIONS:
        # Rows with equal fields have equal keys, so deduplicate first to avoid hashing every row.
        hashed_fields, hash_key_fn = _HASH_KEYED_DIMENSIONS[role]
        trimmed = staged.selectExpr(
            *order_cols, *(f"trim({field}) AS {field}" for field in hashed_fields)
        )
        deduplicated = trimmed.groupBy(*order_cols[:-1], *hashed_fields).agg(
            expr("min(row_id) AS row_id")
        )
        keyed = deduplicated.withColumns(
            {key_col: hash_key_fn(), BATCH_ID: _get_batch_id(staged)}
        )
    else:
        id_exprs = {
            key_col: natural_key(role, has_typed_sale_fields(staged)),
            BATCH_ID: _get_batch_id(staged),
        }
        keyed = project_without_pushdown(
            staged, ["row_id", *source_fields], id_exprs
        ).filter(f"{key_col} IS NOT NULL")
    return first_row_per_key(keyed, [key_col], order_cols).select(
        key_col, *value_exprs, BATCH_ID
    )


def members(staged: DataFrame, role: str) -> DataFrame:
    """Extract the candidate members of any non-lookup dimension."""
    if role == "cities":
        return cities(staged)
    return dates(staged) if role == "dates" else extract_entities(staged, role)


def extract_sales_and_rejects(staged: DataFrame) -> DataFrame:
    """Map each row to a sale with the natural keys of its six dimensions if `is_sale`, or otherwise to its `reject`.

    The total is taken from the feed, since it may be discounted. Zero and negative quantities are valid sales.
    """
    return with_sale_values(staged).select(
        col("row_id").alias("source_row_id"),
        date_key("_sale_date").alias("date_id"),
        col("_sale_customer_id").alias("source_customer_id"),
        col("_sale_seller_id").alias("source_seller_id"),
        col("_sale_product_id").alias("source_product_id"),
        store_key().alias("store_key"),
        supplier_key().alias("supplier_key"),
        col("_sale_quantity").alias("quantity"),
        col("_sale_total_price").alias("total_price"),
        parse_field("product_price").alias("unit_price"),
        *_place(*_STORE_LOCATION_FIELDS),
        _get_batch_id(staged),
        "is_sale",
        "reject",
    )


def sales(staged: DataFrame) -> DataFrame:
    """Extract one sale per loadable row."""
    return extract_sales_and_rejects(staged).filter("is_sale").drop("is_sale", "reject")
