"""Write a modified warehouse. Stored rows are immutable, so a repair publishes a copy."""

import uuid
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from tillhouse.operators.concurrency import side_by_side
from tillhouse.plans.ids import HIGH_WATER_MARKS, ids_in_use
from tillhouse.quality.constraints import Check
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse

_LOAD_PREFIX = "copy-"


def publish_copy(
    store: TableStore,
    warehouse: Warehouse,
    checks: Iterable[Check],
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write all of `warehouse` and any `extra_tables`, and publish them if the written data passes `checks`.

    `store` must be empty, or its existing tables would remain visible to readers.
    """
    if existing_tables := store.table_names():
        raise FileExistsError(
            f"{store.root} holds {', '.join(existing_tables)} already; a copy needs a new folder"
        )
    for unfinished_load in store.unfinished_loads():
        if unfinished_load.startswith(_LOAD_PREFIX):
            store.abandon(unfinished_load)
    load_name = _LOAD_PREFIX + uuid.uuid4().hex
    tables = warehouse.layout.tables()
    table_dfs = {table.name: warehouse.read(table) for table in tables} | dict(
        extra_tables or {}
    )
    store.begin(load_name)
    with side_by_side(store.spark) as submit:
        for name, df in table_dfs.items():
            submit(store.commit, load_name, name, df)

    written = Warehouse(
        warehouse.layout,
        cache(lambda table: store.read_part(load_name, table.name, table.schema)),
    )
    with side_by_side(store.spark) as submit:
        submit(store.commit, load_name, HIGH_WATER_MARKS, ids_in_use(written, tables))
        check_futures = [submit(check.verdict, written) for check in checks]
    for future in check_futures:
        future.result().require()
    store.publish(load_name, [HIGH_WATER_MARKS, *table_dfs])
