"""Declarative definition of the warehouse model.

Each table is declared once: its columns and types, the source feed field of each column, defaults, the natural
key, required columns and foreign keys. Loading, constraint checks and denormalization are all driven by these
declarations.

Code refers to a table by its *role* ("customers", "brand", ...). A *layout* maps each role to a physical table.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from tillhouse.feed import FIELD_TYPES

# Defaults for missing values in required columns.
UNKNOWN = "Unknown"
UNKNOWN_PRODUCT = "Unknown product"
UNKNOWN_STORE = "(unknown store)"
UNNAMED_SUPPLIER = "(unnamed supplier)"


@dataclass(frozen=True)
class Attribute:
    """A column definition. `field` is its source feed field, and `parent` is the role it references."""

    name: str
    type: str = "string"
    field: str | None = None
    required: bool = False
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    attributes: tuple[Attribute, ...]
    natural_key: tuple[str, ...]

    @property
    def id(self) -> str:
        return self.attributes[0].name

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{attribute.name} {attribute.type}" for attribute in self.attributes
        )

    @property
    def required(self) -> list[str]:
        return [attribute.name for attribute in self.attributes if attribute.required]

    @property
    def references(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.parent]


@dataclass(frozen=True)
class Lookup:
    """A lookup dimension. `separate` holds the name, id column and label column of its standalone table."""

    fields: tuple[str, ...]
    separate: tuple[str, str, str]
    default: str | None = None


LOOKUPS = {
    "country": Lookup(
        ("customer_country", "seller_country", "store_country", "supplier_country"),
        ("d_countries", "country_id", "country_name"),
    ),
    "pet_type": Lookup(
        ("customer_pet_type",), ("d_pet_types", "pet_type_id", "type_name")
    ),
    "pet_breed": Lookup(
        ("customer_pet_breed",), ("d_pet_breeds", "pet_breed_id", "breed_name")
    ),
    "category": Lookup(
        ("product_category",),
        ("d_product_categories", "category_id", "category_name"),
        UNKNOWN,
    ),
    "brand": Lookup(
        ("product_brand",), ("d_brands", "brand_id", "brand_name"), UNKNOWN
    ),
    "material": Lookup(
        ("product_material",), ("d_materials", "material_id", "material_name"), UNKNOWN
    ),
    "size": Lookup(("product_size",), ("d_sizes", "size_id", "size_label"), UNKNOWN),
    "color": Lookup(
        ("product_color",), ("d_colors", "color_id", "color_name"), UNKNOWN
    ),
    "pet_segment": Lookup(
        ("pet_category",),
        ("d_product_pet_segments", "segment_id", "segment_name"),
        UNKNOWN,
    ),
}
PET_LOOKUPS = ("pet_type", "pet_breed")
PRODUCT_LOOKUPS = ("category", "brand", "material", "size", "color", "pet_segment")


def _id(name: str) -> Attribute:
    return Attribute(name, "bigint")


def _feed_attribute(
    name: str, field: str, required: bool = False, default: str | None = None
) -> Attribute:
    return Attribute(
        name,
        FIELD_TYPES.get(field, "string"),
        field,
        required or default is not None,
        default,
    )


def _foreign_key(name: str, parent: str, required: bool = True) -> Attribute:
    return Attribute(name, "bigint", required=required, parent=parent)


def _lookup_foreign_key(lookup: str) -> Attribute:
    """Build a foreign key to a single-field lookup. It is required if the lookup has a default member."""
    (field,), default = LOOKUPS[lookup].fields, LOOKUPS[lookup].default
    return Attribute(
        f"{lookup}_id", "bigint", field, default is not None, default, lookup
    )


CITIES = Table(
    "d_cities",
    (
        _id("city_id"),
        Attribute("city_name", required=True),
        Attribute("state_province", required=True, default=""),
        _foreign_key("country_id", "country"),
    ),
    natural_key=("city_name", "state_province", "country_id"),
)

DATES = Table(
    "d_date",
    (
        _id("date_id"),
        _feed_attribute("full_date", "sale_date", required=True),
        *(
            Attribute(part, "int", required=True)
            for part in ("year", "quarter", "month", "day_of_month")
        ),
    ),
    natural_key=("full_date",),
)

CUSTOMERS = Table(
    "d_customers",
    (
        _id("customer_id"),
        _feed_attribute("source_customer_id", "sale_customer_id", required=True),
        _feed_attribute("first_name", "customer_first_name"),
        _feed_attribute("last_name", "customer_last_name"),
        _feed_attribute("age", "customer_age"),
        _feed_attribute("email", "customer_email"),
        _feed_attribute("postal_code", "customer_postal_code"),
        _feed_attribute("pet_name", "customer_pet_name"),
        _feed_attribute("country_name", "customer_country"),
        *map(_lookup_foreign_key, PET_LOOKUPS),
    ),
    natural_key=("source_customer_id",),
)

SELLERS = Table(
    "d_sellers",
    (
        _id("seller_id"),
        _feed_attribute("source_seller_id", "sale_seller_id", required=True),
        _feed_attribute("first_name", "seller_first_name"),
        _feed_attribute("last_name", "seller_last_name"),
        _feed_attribute("email", "seller_email"),
        _feed_attribute("postal_code", "seller_postal_code"),
        _feed_attribute("country_name", "seller_country"),
    ),
    natural_key=("source_seller_id",),
)

PRODUCTS = Table(
    "d_products",
    (
        _id("product_id"),
        _feed_attribute("source_product_id", "sale_product_id", required=True),
        _feed_attribute("product_name", "product_name", default=UNKNOWN_PRODUCT),
        _feed_attribute("description", "product_description"),
        _feed_attribute("weight_kg", "product_weight"),
        _feed_attribute("rating", "product_rating"),
        _feed_attribute("reviews_count", "product_reviews"),
        _feed_attribute("release_date", "product_release_date"),
        _feed_attribute("expiry_date", "product_expiry_date"),
        *map(_lookup_foreign_key, PRODUCT_LOOKUPS),
    ),
    natural_key=("source_product_id",),
)

STORES = Table(
    "d_stores",
    (
        _id("store_id"),
        Attribute("store_key", required=True),
        _feed_attribute("store_name", "store_name", default=UNKNOWN_STORE),
        _feed_attribute("location_line", "store_location"),
        _feed_attribute("phone", "store_phone"),
        _feed_attribute("email", "store_email"),
        _foreign_key("city_id", "cities", required=False),
    ),
    natural_key=("store_key",),
)

SUPPLIERS = Table(
    "d_suppliers",
    (
        _id("supplier_id"),
        Attribute("supplier_key", required=True),
        _feed_attribute("supplier_name", "supplier_name", default=UNNAMED_SUPPLIER),
        _feed_attribute("contact", "supplier_contact"),
        _feed_attribute("email", "supplier_email"),
        _feed_attribute("phone", "supplier_phone"),
        _feed_attribute("address_line", "supplier_address"),
        _feed_attribute("city_name", "supplier_city"),
        _feed_attribute("country_name", "supplier_country"),
    ),
    natural_key=("supplier_key",),
)

SALES = Table(
    "f_sales",
    (
        _id("sales_fact_id"),
        _foreign_key("date_id", "dates"),
        _foreign_key("customer_id", "customers"),
        _foreign_key("seller_id", "sellers"),
        _foreign_key("product_id", "products"),
        _foreign_key("store_id", "stores"),
        _foreign_key("supplier_id", "suppliers"),
        _feed_attribute("quantity", "sale_quantity", required=True),
        _feed_attribute("total_price", "sale_total_price", required=True),
        _feed_attribute("unit_price", "product_price"),
        Attribute("source_row_id", "bigint", required=True),
    ),
    natural_key=("source_row_id",),
)

# In dependency order: parents come before the tables that reference them.
TABLES = {
    "cities": CITIES,
    "dates": DATES,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "stores": STORES,
    "suppliers": SUPPLIERS,
    "sales": SALES,
}
ROLES = (*LOOKUPS, *TABLES)
DIMENSIONS = tuple(role for role in ROLES if role != "sales")
# Dimensions whose attributes are included in each feed row.
ENTITIES = ("customers", "sellers", "products", "stores", "suppliers")


def id_column(role: str) -> str:
    """Return the foreign key column name that other tables use to reference `role`."""
    return f"{role}_id" if role in LOOKUPS else TABLES[role].id


def get_parent_roles(role: str) -> list[str]:
    return (
        []
        if role in LOOKUPS
        else [foreign_key.parent for foreign_key in TABLES[role].references]
    )


def match_columns(role: str) -> list[str]:
    """Return the join keys that match a feed row to its member of `role`. These never include generated ids."""
    if role in LOOKUPS:
        return ["country_name" if role == "country" else role]
    if role == "cities":
        return ["city_name", "state_province", "country_name"]
    if role == "dates":
        return ["date_id"]
    return list(TABLES[role].natural_key)


def with_parents(roles: Iterable[str]) -> list[str]:
    """Return `roles` and their transitive dependencies in load order."""
    required_roles = set(roles)
    if unknown := required_roles.difference(ROLES):
        raise ValueError(f"unknown tables {sorted(unknown)}; choose from {list(ROLES)}")
    for role in reversed(TABLES):
        if role in required_roles:
            required_roles.update(get_parent_roles(role))
    return [role for role in ROLES if role in required_roles]


@dataclass(frozen=True)
class Layout:
    """A mapping from roles to physical tables. The last column of a lookup table is its label."""

    by_role: Mapping[str, Table]
    shares_lookups: bool

    def tables(self, roles: Iterable[str] = ROLES) -> list[Table]:
        return list(dict.fromkeys(self.by_role[role] for role in roles))

    def roles_of(self, table: Table) -> list[str]:
        return [
            role for role, role_table in self.by_role.items() if role_table == table
        ]


def _build_lookup_table(lookup: Lookup) -> Table:
    name, id_column, label_column = lookup.separate
    return Table(
        name, (_id(id_column), Attribute(label_column, required=True)), (label_column,)
    )


# Seventeen tables. This is the layout created when loading into an empty directory.
SEPARATE_LOOKUPS = Layout(
    {
        **{name: _build_lookup_table(lookup) for name, lookup in LOOKUPS.items()},
        **TABLES,
    },
    shares_lookups=False,
)

_ALL_LOOKUPS = Table(
    "wh_lookups",
    (_id("member_id"), Attribute("lookup_name"), Attribute("label", required=True)),
    natural_key=("lookup_name", "label"),
)

# Nine tables with the `wh_` prefix. All lookups share one table and one id range.
SHARED_LOOKUPS = Layout(
    {
        **dict.fromkeys(LOOKUPS, _ALL_LOOKUPS),
        **{role: replace(table, name=f"wh_{role}") for role, table in TABLES.items()},
    },
    shares_lookups=True,
)
