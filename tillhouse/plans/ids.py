"""High-water marks for surrogate id allocation.

New ids must exceed all stored ids, and should also exceed any orphaned foreign key: a new member reusing that id
would inherit another member's sales. A small high-water mark table tracks both, so loads don't scan the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import Table
from tillhouse.operators.frames import union_all
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse

HIGH_WATER_MARKS = "id_marks"
HIGH_WATER_MARKS_SCHEMA = "table_name string, highest_id bigint"
# Pseudo table name for the high-water mark of the source row ids in a copied fact table.
SOURCE_ROWS = "source_rows"

# Generated ids never reach this limit, so foreign keys beyond it are ignored to avoid exhausting the id space.
_ID_LIMIT = 2**62


def ids_in_use(
    warehouse: Warehouse, tables: Sequence[Table], also_in: Sequence[Table] = ()
) -> DataFrame:
    """Return a high-water mark for each of `tables`, covering its ids and foreign keys to it in `tables` and `also_in`.

    If `tables` includes the fact table, the same scan returns its maximum `source_row_id` under `SOURCE_ROWS`.
    """
    fact = warehouse.layout.by_role["sales"]
    row_max_dfs = []
    for table in dict.fromkeys([*tables, *also_in]):
        id_exprs = {
            target.name: [table.id] if target == table else [] for target in tables
        }
        for reference in table.references:
            target = warehouse.layout.by_role[reference.parent]
            # Date ids are derived from the date itself, so the date dimension has no ids to reserve.
            if target in tables and reference.parent != "dates":
                id_exprs[target.name].append(
                    f"if({reference.name} < {_ID_LIMIT}, {reference.name}, 0)"
                )
        if any(id_exprs.values()):
            columns = [
                f"array_max(array({', '.join(['0L', *exprs])})) AS {name}"
                for name, exprs in id_exprs.items()
            ]
            source_row_expr = "source_row_id" if table == fact else "bigint(NULL)"
            row_max_dfs.append(
                warehouse.read(table).selectExpr(
                    *columns, f"{source_row_expr} AS {SOURCE_ROWS}"
                )
            )
    names = [table.name for table in tables] + ([SOURCE_ROWS] if fact in tables else [])
    max_ids = union_all(row_max_dfs).selectExpr(
        *(f"nvl(max({name}), 0) AS {name}" for name in names)
    )
    return max_ids.unpivot([], None, "table_name", "highest_id")


def highest_ids(
    store: TableStore, tables: Sequence[Table], without_load: str
) -> dict[str, int]:
    """Return the highest id in use by table name, defaulting to 0."""
    max_ids = {table.name: 0 for table in tables}
    if store.holds(HIGH_WATER_MARKS):
        high_water_marks = store.read(
            HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA, without_load
        ).filter("highest_id > 0")
        max_ids.update(
            high_water_marks.groupBy("table_name").agg(F.max("highest_id")).collect()
        )
    return max_ids
