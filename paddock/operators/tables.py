"""Table operators over Parquet: overwrite, keyed upsert, column upsert,
partition replace, partition append and the upsert change report.

Parquet has no ``MERGE``; these operators build the same outcomes from joins
and dynamic partition overwrite:

* the batch is staged once (written and read back), so every later step
  re-reads files instead of recomputing the batch;
* only partitions the batch touches are read, and an upsert rewrites only those
  where a stored row changes; other new rows are appended. The partition is
  a function of the match key (see :mod:`paddock.lake`), so a key can only
  live in a partition the batch touches. Only the partition values - a short
  list - reach the driver, and the keys of changed rows if these are few;
* the merged rows of those partitions are written in one job with dynamic
  partition overwrite, leaving every other partition's files untouched.

Keys compare NULL-safely, so a NULL key value is one value, as in grouping.
The writes are not transactional: they assume one writer per table. A crash
during a commit leaves a marker, and the next catch-up run then replays the raw
deliveries (see :func:`paddock.plans.history.catch_up`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.config import folder_names
from paddock.lake import Lakehouse, TableSpec


@dataclass
class WriteOutcome:
    """What a write did: rows in the batch, and the change report if asked for."""
    batch_rows: int
    report: DataFrame | None = None
    created: bool = False


def _key_match(left: DataFrame, right: DataFrame, keys):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def within_partitions(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """The rows with their storage partition, each partition's in one task.

    Grouped within it, rows need no further shuffle until they are stored. It comes
    before any sort, so a task that reads millions of compressed rows need not sort them all.
    """
    return rows.withColumn(spec.partition_col, spec.partition_expr()).repartition(spec.partition_col)


def touched_partitions(spec: TableSpec, batch: DataFrame) -> list:
    """Partition values the batch writes to (a short list, by construction)."""
    expr = spec.partition_expr().alias("_p")
    return [r["_p"] for r in batch.select(expr).distinct().collect()]


def batch_metrics(spec: TableSpec, only: Column | None = None) -> dict:
    """Row count and touched partitions, measured while a batch is staged.

    With ``only``, just the rows meeting that condition are measured.
    """
    keep = F.lit(True) if only is None else only
    part = spec.partition_expr()
    m = {"rows": F.count(F.when(keep, 1))}
    if part is not None:
        m["parts"] = F.collect_set(F.when(keep, part))
        m["null_parts"] = F.count(F.when(keep & part.isNull(), 1))
    return m


def stage_batch(lake: Lakehouse, spec: TableSpec, batch: DataFrame, label: str,
                extra: dict | None = None, only: Column | None = None
                ) -> tuple[DataFrame, dict]:
    """Stage a batch in the table's column order, with its row count and partitions.

    Helper columns whose names start with ``_`` are kept for the caller.
    """
    metrics = {**batch_metrics(spec, only), **(extra or {})}
    cols = list(spec.columns) + [c for c in batch.columns if c.startswith("_")]
    return lake.stage_observed(batch.select(*cols), label, metrics)


def _parts(spec: TableSpec, values: dict, src: DataFrame) -> list:
    if "parts" in values and values["parts"] is not None:
        parts = list(values["parts"])
        if values.get("null_parts"):
            parts.append(None)
        return parts
    return touched_partitions(spec, src)


def change_report(target: DataFrame, batch: DataFrame, keys, by: str) -> DataFrame:
    """Per ``by`` value of the batch: keys already stored and keys new to the table."""
    k = batch.select(*keys, by).alias("b")
    t = target.select(*keys).withColumn("_stored", F.lit(True)).alias("t")
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}")) for c in keys]
    joined = k.join(t, cond, "left")
    return (joined.groupBy(F.col(f"b.{by}").alias(by))
            .agg(F.count(F.when(F.col("_stored"), 1)).alias("updated"),
                 F.count(F.when(F.col("_stored").isNull(), 1)).alias("inserted")))


def upsert(lake: Lakehouse, spec: TableSpec, batch: DataFrame, keys,
           report_by: str | None = None, staged: tuple[DataFrame, dict] | None = None,
           keep_report: Callable[[DataFrame], None] | None = None, together: bool = False) -> WriteOutcome:
    """Matched rows take every batch column, new keys are inserted, other rows stay.

    The batch must hold one row per key (callers reduce it first). With
    ``report_by``, the change report (updated and inserted keys per value of
    that column) is measured against the table, and handed to ``keep_report``,
    before the write. ``staged`` passes a batch already staged by :func:`stage_batch`;
    ``together`` says that its files hold the rows of one partition each.
    """
    keys = list(keys)
    src, values = staged if staged is not None else stage_batch(
        lake, spec, batch, f"{spec.name}-upsert")
    src = src.select(*spec.columns)
    rows = int(values["rows"])
    if rows == 0:
        return WriteOutcome(0, None)
    if not lake.exists(spec):
        report = None
        if report_by:
            report = lake.stage(
                src.groupBy(report_by).agg(F.lit(0).cast("bigint").alias("updated"),
                                           F.count(F.lit(1)).alias("inserted")),
                f"{spec.name}-report")
            if keep_report:
                keep_report(report)
        lake.overwrite(spec, src, together)
        return WriteOutcome(rows, report, created=True)
    found = []
    for parts, few in _few_at_once(spec, src, _parts(spec, values, src), rows):
        target = lake.read_partitions(spec, parts).select(*spec.columns)
        sent = _in_partitions(spec, src, parts).select(*keys)
        sent = F.broadcast(sent) if few else sent
        found.append(lake.stage(target.join(sent, _key_match(target, sent, keys), "left_semi"), f"{spec.name}-matched"))
    matched = reduce(DataFrame.unionByName, found)
    report = None
    if report_by:
        report = lake.stage(change_report(matched, src, keys, report_by), f"{spec.name}-report")
        if keep_report:
            keep_report(report)
    _merge(lake, spec, src, matched, keys)
    return WriteOutcome(rows, report)


#: So many keys at most are sent to every task; and files are merged if partitions have more than so many on average.
FEW_KEYS, MOST_FILES = 500_000, 8


def _merge(lake: Lakehouse, spec: TableSpec, src: DataFrame, matched: DataFrame, keys) -> None:
    """Store a batch, given the stored rows with its keys (``matched``).

    Rows stored as they are delivered stay. The partitions where others change are copied
    file by file without these, so their other rows are not shuffled, unless most of them change.
    """
    batch = src.select(*spec.columns, F.struct(*spec.columns).alias("_row"))
    stored = matched.select(*keys, F.struct(*spec.columns).alias("_stored"))
    compared = batch.join(stored, _key_match(batch, stored, keys), "left").select(
        *[batch[c] for c in spec.columns], F.col("_stored").isNull().alias("_new"),
        (F.col("_stored").isNotNull() & ~F.col("_stored").eqNullSafe(F.col("_row"))).alias("_changed"))
    compared, seen = lake.stage_observed(compared, f"{spec.name}-compared", batch_metrics(spec, F.col("_changed")))
    news = compared.where("_new").select(*spec.columns)
    if seen["rows"]:
        changes = compared.where("_changed")
        changed = _parts(spec, seen, changes)
        for parts, few in _few_at_once(spec, changes, changed, seen["rows"]):
            target = lake.read_partitions(spec, parts).select(*spec.columns)
            replaced = _in_partitions(spec, changes, parts).select(*keys)
            replaced = F.broadcast(replaced) if few else replaced
            kept = target.join(replaced, _key_match(target, replaced, keys), "left_anti")
            incoming = _in_partitions(spec, compared.where("_new OR _changed").select(*spec.columns), parts)
            together = few and _has_few_files(lake, spec, target)
            if together:
                incoming = incoming.repartition(spec.partition_expr())
            lake.write_partitions(spec, kept.unionByName(incoming), together)
        news = _in_partitions(spec, news, changed, inside=False)
    if not news.isEmpty():
        lake.append(spec, news)


def remake_keys(lake: Lakehouse, spec: TableSpec, changed: DataFrame, keys, parts: list,
                remade: Callable[[DataFrame, list], DataFrame]) -> None:
    """Replace the stored rows that have the keys of ``changed``, which lie in the partitions ``parts``.

    ``remade`` gets some of the keys and their partitions, and returns the rows to store
    for them. Stored rows with other keys are copied file by file.
    """
    for some, few in _few_at_once(spec, changed, parts, changed.count()):
        sent = _in_partitions(spec, changed, some).select(*keys)
        sent = F.broadcast(sent) if few else sent
        target = lake.read_partitions(spec, some).select(*spec.columns)
        kept = target.join(sent, _key_match(target, sent, keys), "left_anti")
        incoming = lake.stage(remade(sent, some).select(*spec.columns), f"{spec.name}-remade")
        together = few and _has_few_files(lake, spec, target)
        if together:
            incoming = incoming.repartition(spec.partition_expr())
        lake.settle_partitions(spec, kept.unionByName(incoming), some, together)


def _few_at_once(spec: TableSpec, rows: DataFrame, parts: list, count: int) -> list[tuple[list, bool]]:
    """The partitions that ``rows`` lie in, in groups whose keys can be sent to every task.

    A key lies in one partition only, so each group is matched by itself, and stored rows
    need no shuffle however large the batch is. A partition with too many keys is a
    group of its own, marked False: there the batch is as large as what is stored.
    """
    if count <= FEW_KEYS:
        return [(parts, True)]
    groups, size = [], FEW_KEYS
    counted = rows.groupBy(spec.partition_expr().alias("part")).count().orderBy("part").collect()
    for part, number in counted:
        if size + number > FEW_KEYS:
            groups.append(([], number <= FEW_KEYS))
            size = 0
        groups[-1][0].append(part)
        size += number
    return groups


def _has_few_files(lake: Lakehouse, spec: TableSpec, stored: DataFrame) -> bool:
    """Whether stored rows can be written again file by file without ending in ever more files."""
    return len(stored.inputFiles()) <= MOST_FILES * len(folder_names(lake.spark, lake.path(spec)))


def _in_partitions(spec: TableSpec, rows: DataFrame, values: list, inside: bool = True) -> DataFrame:
    """The rows that belong to the listed partitions, or those that do not."""
    part = spec.partition_expr()
    known = F.when(part.isNull(), F.lit(None in values)).otherwise(part.isin([v for v in values if v is not None]))
    return rows.where(known if inside else ~known)


def upsert_columns(lake: Lakehouse, spec: TableSpec, batch: DataFrame, keys, update_cols,
                   now: _dt.datetime, created_col: str = "created_date",
                   updated_col: str = "updated_date", together: bool = False) -> WriteOutcome:
    """Merge that updates only ``update_cols`` on a match.

    A matched row takes the batch's ``update_cols`` and gets ``updated_col`` =
    ``now``; its other columns and ``created_col`` stay. A new key is inserted
    with ``created_col`` = ``now`` and ``updated_col`` NULL. Stored rows are
    never deleted; a small batch goes to where they lie. ``together`` says that
    the batch's rows of a partition lie together.
    """
    keys = list(keys)
    data_cols = [c for c in spec.columns if c not in (created_col, updated_col)]
    src, values = lake.stage_observed(batch.select(*data_cols), f"{spec.name}-merge",
                                      batch_metrics(spec))
    rows = int(values["rows"])
    ts = F.lit(now).cast("timestamp")

    def created(new: DataFrame) -> DataFrame:
        return new.withColumn(created_col, ts).withColumn(updated_col, F.lit(None).cast("timestamp"))

    if not lake.exists(spec):
        lake.overwrite(spec, created(src), together)
        return WriteOutcome(rows, created=True)
    if rows == 0:
        return WriteOutcome(0)
    target = lake.read_partitions(spec, _parts(spec, values, src)).select(*spec.columns)
    if target.isEmpty():
        lake.write_partitions(spec, created(src), together)
        return WriteOutcome(rows)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = src.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    few = rows <= FEW_KEYS
    j = t.join(F.broadcast(s), cond, "left") if few else t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    out = []
    for c in spec.columns:
        if c == created_col:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(ts)
        elif c == updated_col:
            expr = F.when(in_t & in_s, ts).otherwise(F.col(f"t.{c}"))
        elif c in update_cols:
            expr = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(expr.alias(c))
    merged = j.select(*out)
    if few:
        sent = F.broadcast(src.select(*keys))
        known = lake.stage(target.join(sent, _key_match(target, sent, keys), "left_semi").select(*keys),
                           f"{spec.name}-known")
        new = created(src.join(known, _key_match(src, known, keys), "left_anti"))
        merged = merged.unionByName(new.repartition(spec.partition_expr()))
    lake.write_partitions(spec, merged, few and _has_few_files(lake, spec, target))
    return WriteOutcome(rows)


def replace_partitions(lake: Lakehouse, spec: TableSpec, batch: DataFrame,
                       unit: str = "race_id") -> WriteOutcome:
    """Each ``unit`` value in the batch is replaced whole by the batch's rows.

    Stored rows of a touched unit that the batch lacks are dropped; units the
    batch does not touch keep their rows and their files.
    """
    src, values = stage_batch(lake, spec, batch, f"{spec.name}-replace")
    rows = int(values["rows"])
    if rows == 0:
        return WriteOutcome(0)
    if not lake.exists(spec):
        lake.overwrite(spec, src)
        return WriteOutcome(rows, created=True)
    parts = _parts(spec, values, src)
    target = lake.read_partitions(spec, parts).select(*spec.columns)
    units = src.select(unit).distinct()
    kept = target.join(units, _key_match(target, units, [unit]), "left_anti")
    lake.write_partitions(spec, kept.unionByName(src))
    return WriteOutcome(rows)


def append_partitions(lake: Lakehouse, spec: TableSpec, batch: DataFrame,
                      unit: str = "race_id") -> WriteOutcome:
    """Append the batch's rows of ``unit`` values not stored yet; create on first use.

    Rows of units already stored are ignored, so a correction to an old unit
    never lands.
    """
    src, values = stage_batch(lake, spec, batch, f"{spec.name}-append")
    if not lake.exists(spec):
        lake.overwrite(spec, src)
        return WriteOutcome(int(values["rows"]), created=True)
    parts = _parts(spec, values, src)
    stored = lake.read_partitions(spec, parts).select(unit).distinct()
    new = src.join(stored, _key_match(src, stored, [unit]), "left_anti")
    new, counted = lake.stage_observed(new, f"{spec.name}-append-new",
                                       {"rows": F.count(F.lit(1))})
    rows = int(counted["rows"])
    if rows:
        lake.append(spec, new)
    return WriteOutcome(rows)


def upsert_newest(lake: Lakehouse, spec: TableSpec, batch: DataFrame, keys,
                  order_cols) -> WriteOutcome:
    """Keyed merge where the row with the greatest ``order_cols`` wins.

    Stored and incoming rows of the touched partitions are pooled and one row
    per key is kept: the greatest by ``order_cols`` and then by the remaining
    columns. The outcome does not depend on arrival order, and applying the
    same batch twice changes nothing, so a replayed micro-batch is harmless.
    """
    keys = list(keys)
    src, values = stage_batch(lake, spec, batch, f"{spec.name}-newest")
    rows = int(values["rows"])
    if rows == 0:
        return WriteOutcome(0)
    pool = src.select(*spec.columns)
    if lake.exists(spec):
        pool = lake.read_partitions(spec, _parts(spec, values, src)).select(*spec.columns) \
            .unionByName(pool)
    rest = [c for c in spec.columns if c not in keys and c not in order_cols]
    best = F.max(F.struct(*order_cols, *rest)).alias("_r")
    merged = pool.groupBy(*keys).agg(best).select(*keys, "_r.*").select(*spec.columns)
    if lake.exists(spec):
        lake.write_partitions(spec, merged)
    else:
        lake.overwrite(spec, merged)
    return WriteOutcome(rows)
