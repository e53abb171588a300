"""Table store: named Parquet tables under one root folder, with staged, validated writes.

Each table is a folder of versions. A version is a folder written by one Spark job and becomes
visible only when a commit marker is added after its checks pass, so readers see the old or
the new contents, never a half-written or failed write. Nothing is deleted: a failed write
leaves an uncommitted version that readers ignore, and superseded versions stay as history.

Full replacement (``replace``) writes a new version and checks its key and not-null rules on the
way: the figures are gathered while the rows are written, not by reading them again. Date-partitioned marts are replaced one
slice at a time (``replace_slices``). If the requested slices are all that the table holds, as on
a first backfill, the new rows simply become a new version. Otherwise they are written into the current
version with dynamic partition overwrite, which swaps each partition folder at job commit. A row that
breaks a rule fails that job before it commits; a requested slice with no new rows is overwritten with an empty one.

The root should be a shared folder all executors see. ``default_root`` derives one from the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmart.operators.quality import key_findings, watched_keys
from bankmart.schemas import TableSpec
from bankmart.sources.files import SharedFiles

COMMIT_MARKER = "_COMMITTED"
SPEC_FILE = "_SPEC"
BROKEN_RULE = "a row breaks the rules of table"


class ConstraintViolation(ValueError):
    """A write was blocked because the new rows break the table's key or not-null rules."""


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir`` or, if unset, the warehouse."""
    context = spark.sparkContext
    return (context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def default_root(spark: SparkSession, label: str = "warehouse") -> str:
    """A new, empty store root under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def as_values(v: object) -> tuple:
    return tuple(v) if isinstance(v, (tuple, list)) else (v,)


def _fmt(v: object) -> str:
    return v.isoformat() if isinstance(v, dt.date) else str(v)


def _slice_dir(cols: Sequence[str], values: Sequence[object]) -> str:
    return "/".join(f"{c}={_fmt(v)}" for c, v in zip(cols, values))


class TableStore:
    """Named tables under ``root``; see the module docstring for the write protocol."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs: dict[str, TableSpec] = dict(specs or {})
        self._fs = SharedFiles(spark)

    # --- locations ----------------------------------------------------------------------------
    def base(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        b = self.base(name)
        return [v for v in self._fs.list_dirs(b)
                if v.startswith("v") and self._fs.exists(f"{b}/{v}/{COMMIT_MARKER}")]

    def location(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.base(name)}/{v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def _new_version(self, name: str) -> str:
        existing = [v for v in self._fs.list_dirs(self.base(name)) if v.startswith("v")]
        seq = max((int(v[1:9]) for v in existing), default=0) + 1
        return f"{self.base(name)}/v{seq:08d}-{uuid.uuid4().hex[:8]}"

    # --- specs and reads ----------------------------------------------------------------------
    def declare(self, spec: TableSpec, name: str | None = None) -> None:
        """Registers ``spec`` (key, not-null columns, partitioning) for table ``name``. The next
        write stores it beside the table, so that other stores over this root keep to it."""
        self.specs[name or spec.name] = spec

    def spec(self, name: str) -> TableSpec | None:
        if name not in self.specs and self._fs.exists(f"{self.base(name)}/{SPEC_FILE}"):
            self.specs[name] = TableSpec.from_json(self._fs.read(f"{self.base(name)}/{SPEC_FILE}").decode())
        return self.specs.get(name)

    def _schema(self, name: str) -> StructType | None:
        s = self.spec(name)
        return s.schema if s else None

    def read(self, name: str) -> DataFrame:
        """The current contents of a table; an empty frame of its spec if it has none yet."""
        loc = self.location(name)
        schema = self._schema(name)
        if loc is None:
            if schema is None:
                raise KeyError(f"table {name} has no committed version and no spec")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(loc)
        return df.select(*schema.fieldNames()) if schema is not None else df

    # --- checks -------------------------------------------------------------------------------
    def stats(self, name: str, df: DataFrame) -> dict:
        """One aggregate job over ``df``: row count, repeated and NULL keys, and NULLs in not-null columns."""
        s = self.spec(name)
        key = list(s.key) if s and s.key else []
        required = [c for c in (s.not_null if s else ()) if c not in key]
        key_ok = F.lit(True)
        for k in key:
            key_ok = key_ok & F.col(k).isNotNull()
        per_key = df.groupBy(*(key or [F.lit(1)])).agg(
            F.count(F.lit(1)).alias("_n"), F.first(key_ok).alias("_key_ok"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required])
        r = per_key.agg(
            F.sum("_n").alias("n_rows"),
            F.count_if(F.col("_key_ok") & (F.col("_n") > 1)).alias("n_duplicate_keys"),
            F.sum(F.when(~F.col("_key_ok"), F.col("_n"))).alias("n_null_key_rows"),
            *[F.sum(f"_null_{c}").alias(f"null_{c}") for c in required]).first().asDict()
        r = {k: v or 0 for k, v in r.items()}
        if not key:
            r["n_duplicate_keys"] = r["n_null_key_rows"] = 0
        return r

    def check(self, name: str, df: DataFrame) -> dict:
        """Raises ``ConstraintViolation`` if ``df`` breaks the declared key or not-null rules;
        returns the statistics of ``stats``."""
        return self._verdict(name, self.stats(name, df))

    def _verdict(self, name: str, r: dict) -> dict:
        s = self.spec(name)
        if r["n_duplicate_keys"] or r["n_null_key_rows"]:
            raise ConstraintViolation(
                f"{name}: {r['n_duplicate_keys']} repeated keys, {r['n_null_key_rows']} "
                f"rows with a NULL key on {', '.join(s.key)}")
        nulls = {k[5:]: v for k, v in r.items() if k.startswith("null_") and v}
        if nulls:
            raise ConstraintViolation(f"{name}: NULL values in not-null columns {nulls}")
        return r

    def _conform(self, name: str, df: DataFrame, rebalance: bool = True) -> DataFrame:
        s = self.spec(name)
        if s is None:
            return df
        cols = []
        for f in s.schema.fields:
            c = F.col(f.name).cast(f.dataType) if f.name in df.columns else \
                F.lit(None).cast(f.dataType)
            n = s.lengths.get(f.name)
            if n is not None:
                c = F.when(F.length(c) > n, F.raise_error(F.concat(
                    F.lit(f"{name}.{f.name} holds at most {n} characters: "), c))).otherwise(c)
            cols.append(c.alias(f.name))
        out = df.select(*cols)
        if s.partition_by and rebalance:
            # One writer per partition value where it fits; adaptive execution merges small
            # partitions and splits a partition value too large for one task.
            out = out.hint("rebalance", *s.partition_by)
        return out

    # --- writes -------------------------------------------------------------------------------
    def _write_version(self, name: str, df: DataFrame) -> str:
        path = self._new_version(name)
        self._write_files(name, df, path)
        return path

    def _write_files(self, name: str, df: DataFrame, path: str) -> None:
        s = self.spec(name)
        w = df.write.mode("errorifexists")
        if s is not None and s.partition_by:
            w = w.partitionBy(*s.partition_by)
        w.parquet(path)
        if s is not None:
            self._fs.write(f"{self.base(name)}/{SPEC_FILE}", s.to_json().encode())

    def _read_path(self, name: str, path: str) -> DataFrame:
        schema = self._schema(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(path)
        return df if schema is None else df.select(*schema.fieldNames())

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` conformed to the spec to a new staging folder, unpartitioned, and
        returns it read back: later steps check and copy the written rows, not a
        recomputation."""
        stage = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._conform(name, df, rebalance=False).write.parquet(stage)
        return self._read_path(name, stage)

    def _write_checked(self, name: str, df: DataFrame, path: str, wanted: set[tuple] | None = None,
                       into: bool = False) -> dict:
        """Writes ``df`` as the table stores it to the new folder ``path``. Returns what ``offer`` says and,
        if ``wanted`` lists slices, ``n_stray``: the keys outside them. ``into`` replaces the slices of the
        existing folder ``path`` that have new rows, and fails without a change if a row breaks a rule."""
        s, seen = self.spec(name), Observation()
        key = list(s.key) if s else []
        required = [c for c in (s.not_null if s else ()) if c not in key]
        by_slice = [c for c in s.partition_by if c in key] if wanted is not None else []
        rows = watched_keys(self._conform(name, df, rebalance=False), key, by_slice)
        if s and s.partition_by:
            rows = rows.hint("rebalance", *s.partition_by)
        findings = [*key_findings(key), *(F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required)]
        stray = F.lit(False)
        if wanted is not None:
            if len(s.partition_by) == 1:
                inside = F.col(s.partition_by[0]).isin([v for v, in wanted])
            else:
                inside = F.concat_ws("|", *[F.col(c).cast("string") for c in s.partition_by]).isin(
                    sorted("|".join(_fmt(x) for x in v) for v in wanted))
            stray = F.coalesce(~inside, F.lit(False))
            findings.append(F.count_if(stray & (F.col("_copy") == 1 if key else F.lit(True))).alias("n_stray"))
        # Observed last, in the tasks that write: a repeated task of an earlier stage would count twice.
        rows = rows.observe(seen, *findings)
        if into:
            broken = stray | (~F.col("_keyed") | (F.col("_copy") > 1) if key else F.lit(False))
            for c in required:
                broken = broken | F.col(c).isNull()
            value = next(c for c in s.schema.names if c not in s.partition_by)
            rows = rows.withColumn(value, F.when(broken, F.raise_error(F.lit(f"{BROKEN_RULE} {name}"))).otherwise(F.col(value)))
            (rows.select(*s.schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*s.partition_by).parquet(path))
        else:
            self._write_files(name, rows.select(*(self._schema(name).names if s else df.columns)), path)
        found = dict(seen.get)
        found["ok"] = not any(n for finding, n in found.items() if finding != "n_rows")
        return found

    def offer(self, name: str, df: DataFrame) -> dict:
        """Writes a new version of the whole table and commits it only if its rows keep the declared
        key and not-null rules; else the old contents stay current.

        Returns ``ok`` and what was found: ``n_rows``, ``n_duplicate_keys``, ``n_duplicate_rows`` (rows
        beyond the first of such a key), ``n_null_key_rows`` and ``null_<column>`` for each other
        not-null column. All are counted while the rows are written.
        """
        path = self._new_version(name)
        found = self._write_checked(name, df, path)
        if found["ok"]:
            self._fs.touch(f"{path}/{COMMIT_MARKER}")
        return found

    def replace(self, name: str, df: DataFrame) -> int:
        """Replaces the whole table, as ``offer`` does, and raises ``ConstraintViolation`` if that is
        refused. Returns the number of rows written."""
        return int(self._verdict(name, self.offer(name, df))["n_rows"])

    def create(self, name: str, spec: TableSpec | None = None) -> None:
        """Creates an empty table if it does not exist (existing data is kept)."""
        if spec is not None:
            self.declare(spec, name)
        if not self.exists(name):
            path = self._write_version(name, self.spark.createDataFrame([], self.spec(name).schema))
            self._fs.touch(f"{path}/{COMMIT_MARKER}")

    def clone_schema(self, source: str, target: str) -> None:
        """Makes ``target`` an empty table with the columns, key and partitioning of ``source``."""
        s = self.spec(source)
        self.declare(TableSpec(target, s.columns, s.key, s.not_null, dict(s.lengths),
                               s.partition_by), target)
        path = self._write_version(target, self.spark.createDataFrame([], s.schema))
        self._fs.touch(f"{path}/{COMMIT_MARKER}")

    def append(self, name: str, df: DataFrame, checked: bool = True) -> int:
        """Appends rows by column name; columns the batch lacks are NULL. Existing rows are
        never rewritten. A checked append stages the batch first and checks its not-null columns
        and its key, which neither the batch nor the table may repeat. Returns the number of
        rows appended (-1 when unchecked)."""
        if not self.exists(name):
            self.create(name)
        s = self.spec(name)
        n = -1
        if checked:
            batch = self._stage(name, df)
            n = int(self.check(name, batch)["n_rows"])
            if s is not None and s.key:
                key = list(s.key)
                repeated = batch.select(*key).join(self.read(name).select(*key), key, "left_semi").count()
                if repeated:
                    raise ConstraintViolation(f"{name}: {repeated} new rows repeat a stored key on {', '.join(key)}")
        else:
            batch = self._conform(name, df)
        w = batch.write.mode("append")
        if s is not None and s.partition_by:
            w = w.partitionBy(*s.partition_by)
        w.parquet(self.location(name))
        return n

    def replace_slices(self, name: str, df: DataFrame, slices: Iterable[Sequence[object]]) -> int:
        """Replaces whole partitions (slices) of a partitioned table; other slices are untouched.

        ``slices`` lists the partition values requested, as tuples in partition-column order.
        Every row of ``df`` must fall in a requested slice, and a requested slice with no new
        rows ends up empty, so reruns are idempotent. The new rows are checked while they are written;
        if one breaks a rule, all slices stay as they were. ``df`` may read the slices it replaces.
        """
        s = self.spec(name)
        cols = list(s.partition_by)
        wanted = {tuple(as_values(v)) for v in slices}
        folders = {_slice_dir(cols, values): values for values in wanted}
        loc = self.location(name)
        whole = loc is None or self._slice_dirs(loc, len(cols)) <= folders.keys()
        if whole:
            path = self._new_version(name)
            r = self._checked_slices(name, df, path, wanted)
            self._fs.touch(f"{path}/{COMMIT_MARKER}")
            return int(r["n_rows"])
        held = self._slice_files(loc, folders)
        try:
            r = self._write_checked(name, df, loc, wanted, into=True)
        except Exception as failure:
            if BROKEN_RULE in str(failure):  # written aside, all its rows are counted for the message
                self._checked_slices(name, df, f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}", wanted)
            raise
        data_cols = [f for f in s.schema.fields if f.name not in cols]
        empty = self.spark.createDataFrame([], StructType(data_cols))
        # New files have new names, so a slice that still has its old ones got no rows.
        for folder, files in sorted(self._slice_files(loc, folders).items()):
            if files == held[folder]:
                empty.write.mode("overwrite").parquet(f"{loc}/{folder}")
        return int(r["n_rows"])

    def _checked_slices(self, name: str, df: DataFrame, path: str, wanted: set[tuple]) -> dict:
        """Writes slices to the new folder ``path``; raises ``ConstraintViolation`` if a row breaks a rule."""
        r = self._verdict(name, self._write_checked(name, df, path, wanted))
        if r["n_stray"]:
            raise ConstraintViolation(f"{name}: {r['n_stray']} keys outside the requested slices")
        return r

    def _slice_files(self, path: str, folders: Iterable[str]) -> dict[str, list[str]]:
        """The data files of each partition folder below ``path``; none if it does not exist."""
        return {f: self._fs.data_files(f"{path}/{f}") for f in folders}

    def _slice_dirs(self, path: str, depth: int) -> set[str]:
        """The partition folders below ``path``, as ``column=value`` for each partition column."""
        found = {""}
        for _ in range(depth):
            found = {f"{d}/{x}".lstrip("/") for d in found for x in self._fs.list_dirs(f"{path}/{d}") if "=" in x}
        return found

    def upsert(self, name: str, updates: DataFrame, keys: Sequence[str]) -> int:
        """Merges ``updates`` by ``keys``: new keys are inserted; for existing keys the columns
        the batch supplies are overwritten, NULLs included, and the others keep their values.
        ``updates`` must be unique on ``keys``. If these include the partition columns, files of other
        partitions stay as they are. Returns the table's row count afterwards."""
        s = self.spec(name)
        if s is None and not self.exists(name):
            return self.replace(name, updates)
        if s and s.partition_by and set(s.partition_by) <= set(keys):
            return self._upsert_partitions(name, updates, keys)
        return self.replace(name, self._merged(self.read(name), updates, keys))

    def _upsert_partitions(self, name: str, updates: DataFrame, keys: Sequence[str]) -> int:
        """An upsert whose key holds the partition columns: a row never leaves its partition, so only
        the partitions that ``updates`` names are read and written."""
        cols = list(self.spec(name).partition_by)
        stage = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        updates.write.parquet(stage)
        updates = self.spark.read.schema(updates.schema).parquet(stage)
        touched = updates.select(*cols).distinct()
        slices = [tuple(r) for r in touched.collect()]  # a row per partition
        if any(v is None for values in slices for v in values):
            raise ConstraintViolation(f"{name}: rows with a NULL key on {', '.join(cols)}")
        current = self.read(name)
        for k, c in enumerate(cols):  # literals, so that other partitions are not even listed
            current = current.filter(F.col(c).isin(sorted({values[k] for values in slices})))
        self.replace_slices(name, self._merged(current.join(touched, cols, "left_semi"), updates, keys), slices)
        return self.read(name).count()

    def _merged(self, current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        supplied = [c for c in updates.columns if c not in keys]
        u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in supplied],
                           F.lit(True).alias("_u_hit"))
        j = current.join(u, list(keys), "full")
        hit = F.coalesce(F.col("_u_hit"), F.lit(False))
        return j.select(*[
            (F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)) if c in supplied else F.col(c))
            .alias(c) for c in current.columns])

    def update_from(self, name: str, changes: DataFrame, keys: Sequence[str],
                    cols: Sequence[str]) -> int:
        """Updates ``cols`` of rows matching ``changes`` on ``keys``; never inserts.
        Returns the number of rows whose values changed."""
        current = self.read(name)
        c = changes.select(*keys, *[F.col(x).alias(f"_c_{x}") for x in cols],
                           F.lit(True).alias("_c_hit"))
        j = current.join(c, list(keys), "left")
        hit = F.coalesce(F.col("_c_hit"), F.lit(False))
        changed = F.lit(False)
        for x in cols:
            changed = changed | (hit & ~F.col(x).eqNullSafe(F.col(f"_c_{x}")))
        merged = j.select(*[
            (F.when(hit, F.col(f"_c_{x}")).otherwise(F.col(x)) if x in cols else F.col(x)).alias(x)
            for x in current.columns], changed.alias("_changed"))
        seen = Observation()
        self.replace(name, merged.observe(seen, F.count_if("_changed").alias("n")).drop("_changed"))
        return seen.get["n"]


def create_tables(store: TableStore, specs: Iterable[TableSpec]) -> None:
    """Creates each table of ``specs`` that does not exist yet; existing data is kept, so a
    rerun never resets a table (a reset is an explicit ``replace`` with an empty frame)."""
    for spec in specs:
        store.create(spec.name, spec)
