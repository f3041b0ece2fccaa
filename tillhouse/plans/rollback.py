"""Roll back a bad batch from a loaded warehouse."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.model import ENTITIES, Table, id_column, match_columns, get_parent_roles
from tillhouse.operators.id_sets import summarize_ids
from tillhouse.operators.joins import filter_new_records
from tillhouse.plans import extract
from tillhouse.plans.copies import publish_copy
from tillhouse.plans.extract import BATCH_ID
from tillhouse.plans.load import WarehouseLoad
from tillhouse.quality.constraints import CHECKS
from tillhouse.quality.validation import REJECTS, get_unresolved_rejects
from tillhouse.sources.inputs import SCHEMAS, STAGING, read_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse, read_published_warehouse
from tillhouse.sources.workspace import ScratchSpace, resolve_output_folder

_FEED_BATCHES_SCHEMA = SCHEMAS["feed_batches"]
_NAME_COLUMNS = dict(
    zip(
        ENTITIES,
        ("last_name", "last_name", "product_name", "store_name", "supplier_name"),
    )
)


def _get_first_row_ids(staged: DataFrame, role: str) -> DataFrame:
    """Return the lowest `row_id` for each natural key of `role`."""
    (key,) = match_columns(role)
    return (
        staged.groupBy(extract.natural_key(role).alias(key))
        .agg(F.min("row_id").alias("row_id"))
        .dropna()
    )


def roll_back_delivery(
    source: TableStore, target: TableStore, batch_id: int | None
) -> None:
    """Publish a copy of the `source` warehouse to `target` with batch `batch_id` rolled back.

    The batch's staged rows, sales and rejects are removed. A member whose first source row is removed is restated
    from its next row, or deleted if it has none. Remaining rows keep their ids, as do all labels, cities and dates.
    """
    stored = read_published_warehouse(source)
    staged = source.read(STAGING, _FEED_BATCHES_SCHEMA)
    is_rolled_back = col(BATCH_ID).eqNullSafe(batch_id)
    remaining = staged.filter(~is_rolled_back)

    def restate_dimension(role: str) -> DataFrame:
        (key,), table = match_columns(role), stored.layout.by_role[role]
        affected_keys = scratch.table(
            _get_first_row_ids(staged, role)
            .join(rolled_back_ids, "row_id", "left_semi")
            .select(key)
        )
        source_rows = remaining.join(
            affected_keys, extract.natural_key(role) == col(key), "left_semi"
        )
        members = extract.extract_entities(source_rows.drop(BATCH_ID), role)
        for parent in (role, *get_parent_roles(role)):
            dimension = (
                stored.resolved(parent) if parent == "cities" else stored[parent]
            )
            ids = dimension.groupBy(*match_columns(parent)).agg(
                F.min(id_column(parent)).alias(id_column(parent))
            )
            members = members.join(ids, match_columns(parent), "left")
        return (
            stored[role]
            .join(affected_keys, key, "left_anti")
            .select(table.columns)
            .union(members.select(table.columns))
        )

    @cache
    def read_after_rollback(table: Table) -> DataFrame:
        role = stored.layout.roles_of(table)[0]
        if role == "sales":
            return stored[role].join(
                rolled_back_ids, expr("source_row_id = row_id"), "left_anti"
            )
        return restate_dimension(role) if role in ENTITIES else stored.read(table)

    with ScratchSpace(source.spark) as scratch:
        rolled_back_ids = scratch.table(staged.filter(is_rolled_back).select("row_id"))
        auxiliary_tables = {
            STAGING: remaining,
            REJECTS: get_unresolved_rejects(source).join(
                rolled_back_ids, "row_id", "left_anti"
            ),
        }
        publish_copy(
            target,
            Warehouse(stored.layout, read_after_rollback),
            CHECKS,
            auxiliary_tables,
        )


def find_rolled_back_rows(before: TableStore, after: TableStore) -> DataFrame:
    """Return the sales and members in `before` that are missing from `after` or have a different first source row."""
    old_warehouse = read_published_warehouse(before)
    new_warehouse = read_published_warehouse(after)
    changes = old_warehouse["sales"].join(
        new_warehouse["sales"], "sales_fact_id", "left_anti"
    )
    changes = changes.selectExpr(
        "'sale' AS entity",
        "string(source_row_id) AS natural_key",
        "'removed' AS action",
    )
    for role, name_column in _NAME_COLUMNS.items():
        (key,) = match_columns(role)
        old_members = (
            old_warehouse[role]
            .select(key)
            .join(
                _get_first_row_ids(before.read(STAGING, _FEED_BATCHES_SCHEMA), role),
                key,
            )
        )
        new_members = new_warehouse[role].join(
            _get_first_row_ids(after.read(STAGING, _FEED_BATCHES_SCHEMA), role), key
        )
        new_members = new_members.selectExpr(
            key,
            "'restated' AS action",
            "row_id AS first_row_id",
            f"{name_column} AS name",
        )
        changed_members = (
            old_members.join(new_members, key, "left")
            .filter("NOT row_id <=> first_row_id")
            .selectExpr(
                f"'{role.removesuffix('s')}' AS entity",
                f"string({key}) AS natural_key",
                "nvl(action, 'removed') AS action",
                "first_row_id",
                "name",
            )
        )
        changes = changes.unionByName(changed_members, allowMissingColumns=True)
    return changes


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Load all batches, roll one back, and return the sales and members that were `removed` or `restated`.

    `batch_id` defaults to the second batch, if there is one. Under `out_dir`, the full warehouse is written to `loaded`
    and the rolled-back copy to `without-<batch_id>-of-<digest>`. A rerun reuses both and writes nothing.
    """
    output_dir = resolve_output_folder(spark, out_dir, "rollback")
    incoming = read_input(spark, data_dir, "feed_batches")
    source = TableStore(spark, f"{output_dir}/loaded")
    digest = summarize_ids(incoming, "row_id").digest
    unstaged = filter_new_records(
        incoming.dropDuplicates(["row_id"]),
        source.read(STAGING, _FEED_BATCHES_SCHEMA),
        ["row_id"],
    )
    source.append(f"deliveries-{digest}", STAGING, unstaged)
    WarehouseLoad(
        source, source.read(STAGING, _FEED_BATCHES_SCHEMA).drop(BATCH_ID)
    ).run()

    if batch_id is None:
        second_batch = (
            incoming.select(BATCH_ID).distinct().orderBy(BATCH_ID).offset(1).first()
        )
        batch_id = second_batch[BATCH_ID] if second_batch else None
    target = TableStore(spark, f"{output_dir}/without-{batch_id}-of-{digest}")
    if not target.has_finished_loads():
        roll_back_delivery(source, target, batch_id)
    return find_rolled_back_rows(source, target)
