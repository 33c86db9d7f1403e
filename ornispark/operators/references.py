"""Deleting model rows while honouring the references that point at them.

Parquet tables have no foreign keys, so the model's referential actions are
declared here as data and carried out as joins: a delete cascades to
referencing rows, sets referencing columns to null, or is refused when a
restricting row refers to a doomed row (the blockers are returned instead).
Every step is a semi- or anti-join on the key; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASCADE, SET_NULL, RESTRICT = "cascade", "set_null", "restrict"


@dataclass(frozen=True)
class Reference:
    child: str
    child_col: str
    parent: str
    parent_col: str
    on_delete: str


@dataclass
class DeleteResult:
    tables: dict[str, DataFrame]
    summary: DataFrame
    blockers: DataFrame | None = None
    deleted: dict[str, DataFrame] = field(default_factory=dict)


def _doomed_children(tables, refs, keys, table, doomed_keys, above):
    """Cascade plan: (table, doomed rows) pairs reached from `table`'s doomed keys.

    `above` holds the (table, doomed rows) pairs that led here. Where references form a loop,
    it is followed until it reaches no further row.
    """
    out = []
    for r in refs:
        if r.parent != table or r.on_delete != CASCADE:
            continue
        parents = doomed_keys.select(F.col(r.parent_col).alias("_k")).distinct()
        child = tables[r.child]
        doomed = child.join(parents, child[r.child_col] == parents["_k"], "left_semi")
        earlier = [rows for name, rows in above if name == r.child]
        if earlier:
            for rows in earlier:
                doomed = doomed.join(rows.select(keys[r.child]), keys[r.child], "left_anti")
            doomed = doomed.checkpoint()
            if doomed.isEmpty():
                continue
        out.append((r.child, r.child_col, doomed))
        out.extend(_doomed_children(tables, refs, keys, r.child, doomed, [*above, (r.child, doomed)]))
    return out


def delete_with_references(tables: dict[str, DataFrame], keys: dict[str, str], refs: list[Reference],
                           table: str, doomed: DataFrame) -> DeleteResult:
    """Deletes the rows of `table` whose key is in `doomed`, honouring every declared reference.

    `keys` names each table's primary-key column. If any restricting reference
    points at a row to be deleted (directly or through a cascade), nothing
    changes and the blocking rows are returned.
    """
    key = keys[table]
    ids = doomed.select(F.col(key)).distinct()
    targets = tables[table].join(ids, key, "left_semi")
    plan = [(table, key, targets)] + _doomed_children(tables, refs, keys, table, targets, [(table, targets)])
    blockers = None
    for t, _, rows in plan:
        for r in refs:
            if r.parent != t or r.on_delete != RESTRICT:
                continue
            parent_keys = rows.select(F.col(r.parent_col).alias("_k")).distinct()
            child = tables[r.child]
            b = child.join(parent_keys, child[r.child_col] == parent_keys["_k"], "left_semi").select(
                F.lit(r.child).alias("table_name"), F.lit(r.child_col).alias("column_name"),
                F.col(r.child_col).cast("string").alias("value"))
            blockers = b if blockers is None else blockers.unionByName(b)
    if blockers is not None and not blockers.isEmpty():
        summary = blockers.groupBy("table_name").agg(F.count("*").alias("row_count")).select(
            "table_name", F.lit(RESTRICT).alias("action"), "row_count")
        return DeleteResult(tables=tables, summary=summary, blockers=blockers)
    gone: dict[str, DataFrame] = {}
    for t, _, rows in plan:
        gone[t] = rows if t not in gone else gone[t].unionByName(rows)
    new = dict(tables)
    parts = []
    for t, rows in gone.items():
        ids_t = rows.select(F.col(keys[t])).distinct()
        new[t] = tables[t].join(ids_t, keys[t], "left_anti")
        parts.append(ids_t.agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), F.lit("deleted" if t == table else CASCADE).alias("action"), "row_count"))
    for r in refs:
        if r.on_delete != SET_NULL or r.parent not in gone:
            continue
        hit = gone[r.parent].select(F.col(r.parent_col).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        child = new[r.child]
        joined = child.join(hit, child[r.child_col] == hit["_k"], "left")
        parts.append(joined.agg(F.count("_hit").alias("row_count")).select(
            F.lit(r.child).alias("table_name"), F.lit(SET_NULL).alias("action"), "row_count"))
        new[r.child] = joined.withColumn(r.child_col, F.when(F.col("_hit").isNull(), F.col(r.child_col))).drop(
            "_k", "_hit")
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return DeleteResult(tables=new, summary=summary, deleted=gone)
