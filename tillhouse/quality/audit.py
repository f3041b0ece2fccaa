"""The audit step of write-audit-publish: validate a committed load before publishing it.

Ids and natural keys must be unique among the new rows, required columns must be non-null, and foreign keys must
resolve to a new or stored row. Violations involving only stored rows are ignored; the constraint checks report those.

Every rule reduces to "exactly one row has this key", so the audit needs one scan per table, one aggregation and no
join. Numeric keys are packed into 64-bit bitmaps, so even a skewed key referenced by a third of the sales is a
single bit after partial aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tillhouse.model import ROLES, Table
from tillhouse.operators.frames import union_all
from tillhouse.quality.verdict import Verdict
from tillhouse.sources.warehouse import Warehouse

# Each (role, constraint kind) pair has its own numbered key namespace, stored in the `space` column.
_CONSTRAINT_KINDS = ("id", "natural key", "required value")
_ID_NAMESPACES = {
    role: index * len(_CONSTRAINT_KINDS) for index, role in enumerate(ROLES)
}


@dataclass(frozen=True)
class AuditResult:
    """Whether a load may be published, and the maximum id the audit found in each table."""

    verdict: Verdict
    highest_ids: dict[str, int]


def audit_load(
    added: Warehouse, stored: Warehouse, tables: Sequence[Table]
) -> AuditResult:
    """Audit the rows that a load has `added` to `tables`. Collects one row per namespace to the driver."""
    parent_tables = stored.layout.tables(
        reference.parent for table in tables for reference in table.references
    )
    keys_df = union_all(_extract_constraint_keys(added, table) for table in tables)
    for table in filter(stored.holds, parent_tables):
        ids_df = stored.read(table).selectExpr(
            _id_namespace_expr(stored, table), table.id, "NULL", "true", "false"
        )
        keys_df = keys_df.union(ids_df)

    bit_mask = "shiftleft(1L, int(nvl(number, 0) & 63))"
    namespace_stats = (
        keys_df.filter("space IS NOT NULL AND (number IS NOT NULL OR text IS NOT NULL)")
        .groupBy("space", expr("shiftright(number, 6) AS block"), "text")
        .agg(
            expr(f"bit_or(if(holds, {bit_mask}, 0)) AS held"),
            expr(f"bit_or(if(new, {bit_mask}, 0)) AS needed"),
            expr("count_if(holds) AS holders"),
            expr("max(if(holds, number, NULL)) AS highest"),
        )
        .selectExpr(
            "space",
            "highest",
            "bit_count(needed & ~held) AS missing",
            "if(needed = 0, 0, holders - bit_count(held)) AS repeated",
            "nvl(text, concat('from ', block * 64, ' to ', block * 64 + 63)) AS keys",
        )
        .groupBy("space")
        .agg(
            expr("max(highest) AS highest"),
            expr("sum(missing) AS missing"),
            expr("sum(repeated) AS repeated"),
            expr("min(if(missing + repeated > 0, keys, NULL)) AS example"),
        )
        .collect()
    )

    violations = []
    highest_ids = {table.name: 0 for table in tables}
    for stats in sorted(namespace_stats):
        role = ROLES[stats.space // len(_CONSTRAINT_KINDS)]
        kind = _CONSTRAINT_KINDS[stats.space % len(_CONSTRAINT_KINDS)]
        table_name = added.layout.by_role[role].name
        if kind == "id":
            highest_ids[table_name] = max(highest_ids[table_name], stats.highest or 0)
        if stats.missing or stats.repeated:
            violations.append(
                Row(
                    role=role,
                    subject=kind,
                    missing=stats.missing,
                    repeated=stats.repeated,
                    example=stats.example,
                )
            )
    return AuditResult(Verdict("audit of the load", tuple(violations)), highest_ids)


def _id_namespace_expr(warehouse: Warehouse, table: Table) -> str:
    roles = warehouse.layout.roles_of(table)
    if len(roles) == 1:
        return str(_ID_NAMESPACES[roles[0]])
    cases = " ".join(f"WHEN '{role}' THEN {_ID_NAMESPACES[role]}" for role in roles)
    return f"CASE lookup_name {cases} END"


def _extract_constraint_keys(added: Warehouse, table: Table) -> DataFrame:
    """Return one row per key (`number` or `text`) that a new row defines (`holds` is true) or references."""
    column_types = {attribute.name: attribute.type for attribute in table.attributes}
    namespace = _id_namespace_expr(added, table)
    key_columns = ", ".join(table.natural_key)
    key_as_text = (
        f"string({key_columns})"
        if key_columns in column_types
        else f"to_json(struct({key_columns}))"
    )
    natural_key = (
        f"{key_columns}, NULL"
        if column_types.get(key_columns) == "bigint"
        else f"NULL, {key_as_text}"
    )
    null_cases = " ".join(
        f"WHEN {column} IS NULL THEN '{column}'"
        for column in (table.id, *table.required)
    )
    key_exprs = [
        f"{namespace}, {table.id}, NULL, true",
        f"{namespace} + 1, {natural_key}, true",
        # No row defines a column name as a key, so a null in a required column surfaces as a broken reference.
        f"{namespace} + 2, NULL, CASE {null_cases} END, false",
        *(
            f"{_ID_NAMESPACES[reference.parent]}, {reference.name}, NULL, false"
            for reference in table.references
        ),
    ]
    stack_expr = f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (space, number, text, holds)"
    return added.read(table).selectExpr(stack_expr, "true AS new")
