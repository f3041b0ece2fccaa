"""Deterministic keys derived from column values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, md5, sha2, unhex

from tillhouse.feed import STORE_FIELDS, SUPPLIER_FIELDS

# Persisted key format: lower-case hex MD5 of the trimmed fields, joined by the record separator U+001E.
KEY_SEPARATOR = "\x1e"
# Nulls in these fields are omitted along with their separator. Other nulls are hashed as empty strings.
SKIPPED_WHEN_NULL = ("store_name", "store_location")

# These sentinel bytes never occur in valid UTF-8.
PACKED_SEPARATOR, PACKED_NULL = b"\xff", b"\xfe"


def _attribute_hash(fields: Sequence[str]) -> Column:
    exprs = [
        f"trim({name})" if name in SKIPPED_WHEN_NULL else f"nvl(trim({name}), '')"
        for name in fields
    ]
    return md5(concat_ws(KEY_SEPARATOR, *map(expr, exprs)))


def store_key() -> Column:
    """Return the store hash key for a raw row.

    Null and empty names hash differently, and a name with a null location collides with the same value as a
    location with a null name. Existing warehouses depend on both; `store_key_anomalies` reports these cases.
    """
    return _attribute_hash(STORE_FIELDS)


def supplier_key() -> Column:
    """Return the supplier hash key for a raw row. Null, empty and space-only values hash identically."""
    return _attribute_hash(SUPPLIER_FIELDS)


def date_key(column: str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return expr(f"year({column}) * 10000L + month({column}) * 100 + day({column})")


def date_from_key(column: str) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    return expr(
        f"make_date(int({column} DIV 10000), int({column} DIV 100 % 100), int({column} % 100))"
    )


def pack_columns(*exprs: str) -> Column:
    """Pack string columns or SQL expressions into one binary value that is cheaper to copy and compare.

    The encoding preserves field boundaries and distinguishes nulls from empty strings.
    """
    separator, null_marker = (
        f"string(X'{marker.hex()}')" for marker in (PACKED_SEPARATOR, PACKED_NULL)
    )
    return expr(
        f"binary(array_join(array({', '.join(exprs)}), {separator}, {null_marker}))"
    )


def fingerprint(*exprs: str) -> Column:
    """Return a SHA-256 digest to use as a compact grouping key for wide string columns."""
    return unhex(sha2(pack_columns(*exprs), 256))
