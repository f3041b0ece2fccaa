"""Schema of the denormalised source feed: one record per sale line, with 50 string fields."""

# Fields in file order. Files are read by position, so the order is part of the format.
FIELDS = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

TEXT_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)

# Target SQL type of each non-string field.
FIELD_TYPES = {
    "customer_age": "int",
    "product_price": "decimal(14,2)",
    "sale_date": "date",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "decimal(14,2)",
    "product_weight": "decimal(10,3)",
    "product_rating": "decimal(4,2)",
    "product_reviews": "int",
    "product_release_date": "date",
    "product_expiry_date": "date",
}

# The per-file line number and the stock level are staged but not loaded into any warehouse table.
LOADED_FIELDS = tuple(
    field for field in FIELDS if field not in ("id", "product_quantity")
)


def _fields_with_prefix(*prefixes: str) -> tuple[str, ...]:
    return tuple(field for field in FIELDS if field.startswith(prefixes))


# A row can be loaded as a sale only if all of these fields parse.
SALE_FIELDS = _fields_with_prefix("sale_")

STORE_FIELDS = _fields_with_prefix("store_")
SUPPLIER_FIELDS = _fields_with_prefix("supplier_")

# Entities that have a business key in the feed, and their attribute fields.
BUSINESS_IDS = {
    "customer": "sale_customer_id",
    "seller": "sale_seller_id",
    "product": "sale_product_id",
}
ENTITY_FIELDS = {
    "customer": _fields_with_prefix("customer_"),
    "seller": _fields_with_prefix("seller_"),
    "product": tuple(
        field
        for field in _fields_with_prefix("product_", "pet_")
        if field not in ("product_price", "product_quantity")
    ),
}
