"""A versioned warehouse on plain Parquet, committed all-or-nothing.

Parquet has no MERGE, UPDATE or DELETE, and overwriting a folder that the same job reads
destroys it. So a load computes what changes, runs its checks, writes it into fresh folders
and only then records a commit that names the folders of every table. Readers follow the latest
commit; a failed or interrupted load leaves the previous version in force.

Most tables are one folder, replaced as a whole. Two are made of parts beside it. Facts have one
folder for each snapshot date that was loaded, so a load writes no other date. Staged rows have
one for each append, so a load can take away exactly the rows that it read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomstar.session import latest_commit, subfolders, write_commit
from loomstar.sources.tables import SCHEMAS, WAREHOUSE_TABLES, column_names, empty_table, table_path

# A part of such a table holds all rows with one value of this column.
PART_COLUMNS = {"fact_labor_metrics": "time_id"}


class CommitConflict(RuntimeError):
    """Another commit changed a table that this one replaces."""


def _files(entry: str | dict | None) -> dict:
    """Where a table lies: base, a folder or None, and parts, folders by key (None: no rows)."""
    return entry if isinstance(entry, dict) else {"base": entry, "parts": {}}


def read_tables(spark: SparkSession, paths: dict[str, str | dict]) -> dict[str, DataFrame]:
    """Read each table with its declared schema. Rows of the base whose part was written anew don't count."""
    tables = {}
    for name, entry in paths.items():
        files, found = _files(entry), []
        read = lambda *folders, name=name: spark.read.schema(SCHEMAS[name]).parquet(*folders).select(*column_names(name))
        if files["base"]:
            base = read(files["base"])
            if name in PART_COLUMNS and files["parts"]:
                key = F.col(PART_COLUMNS[name])
                base = base.filter(key.isNull() | ~key.isin([int(k) for k in files["parts"]]))
            found.append(base)
        if folders := [p for p in files["parts"].values() if p]:
            found.append(read(*folders))
        tables[name] = found[0].unionByName(found[1]) if len(found) == 2 else found[0] if found else empty_table(spark, name)
    return tables


@dataclass
class WarehouseStore:
    """Commits of warehouse versions under root; initial paths serve until the first commit."""

    spark: SparkSession
    root: str
    initial: dict[str, str] = field(default_factory=dict)

    @classmethod
    def over_folder(cls, spark: SparkSession, root: str, source_dir: str, tables=WAREHOUSE_TABLES) -> "WarehouseStore":
        """A store whose first version is the <name>.parquet tables in source_dir (read only)."""
        return cls(spark, root, {t: table_path(source_dir, t) for t in tables})

    def commits(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    def head(self) -> tuple[int, dict]:
        latest = latest_commit(self.spark, self.commits())
        if latest is None:
            return 0, {"paths": dict(self.initial), "progress": None}
        seq, text = latest
        return seq, json.loads(text)

    def paths(self) -> dict[str, str | dict]:
        return self.head()[1]["paths"]

    def progress(self):
        return self.head()[1].get("progress")

    def tables(self) -> dict[str, DataFrame]:
        return read_tables(self.spark, self.paths())

    def declared(self, name: str) -> StructType:
        """The columns a table was created with, and which of them may not be null."""
        return StructType.fromJson(self.head()[1]["declared"][name])

    def begin(self) -> "PendingVersion":
        """Start a new version; tables put into it are invisible until it commits."""
        seq, state = self.head()
        return PendingVersion(self, seq, state)

    def commit(self, changed: dict[str, DataFrame], progress=None) -> dict[str, DataFrame]:
        """Write the changed tables into a new version folder, then record the commit."""
        pending = self.begin()
        for name, df in changed.items():
            pending.put(name, df)
        return pending.commit(progress)


@dataclass
class PendingVersion:
    """A version being written. put() writes a table and returns it read back, so later steps
    of the same load build on the written copy instead of recomputing it. Every attempt writes
    into a folder of its own, so what a stopped load left behind is never in the way."""

    store: WarehouseStore
    begun: int
    state: dict
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)
    replaced: dict[str, dict] = field(default_factory=dict)
    added: dict[str, dict[str, str]] = field(default_factory=dict)
    drained: set[str] = field(default_factory=set)
    declared: dict[str, dict] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        """The version that this one builds on."""
        return read_tables(self.store.spark, self.state["paths"])

    def _folder(self, name: str) -> str:
        return f"{self.store.root.rstrip('/')}/v{self.begun + 1:08d}-{self.attempt}/{name}"

    def _read(self, name: str) -> DataFrame:
        return read_tables(self.store.spark, {name: self.replaced[name]})[name]

    def put(self, name: str, df: DataFrame, parts: list[int] | None = None) -> DataFrame:
        """Write a table, or only some parts of it: df then has all their rows and no others."""
        path, rows = self._folder(name), df.select(*column_names(name))
        if parts is None:
            rows.write.parquet(path)
            self.replaced[name] = _files(path)
            return self._read(name)
        key = PART_COLUMNS[name]
        before = self.replaced.get(name) or _files(self.state["paths"].get(name))
        # One task writes a part, or several if it is large; none writes files for every part.
        rows.withColumn("part", F.col(key)).repartition("part").write.partitionBy("part").parquet(path)
        written = {folder.rsplit("part=", 1)[1]: folder for folder in subfolders(self.store.spark, path)}
        self.replaced[name] = {"base": before["base"], "parts": before["parts"] | {str(p): written.get(str(p)) for p in parts}}
        return self._read(name)

    def append(self, name: str, df: DataFrame, notes: list[str] | None = None) -> DataFrame:
        """Write df as a further part of a table and return what was written.

        notes are further columns to keep in the files; readers of the table don't see them.
        """
        path = f"{self._folder(name)}-{uuid.uuid4().hex}"
        rows = df.select(*(notes or []), *column_names(name))
        rows.write.parquet(path)
        self.added.setdefault(name, {})[path] = path
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def drain(self, name: str) -> DataFrame:
        """Take away exactly the rows that tables() shows; parts appended meanwhile stay."""
        self.drained.add(name)
        return empty_table(self.store.spark, name)

    def declare(self, name: str, schema: StructType) -> None:
        self.declared[name] = schema.jsonValue()

    def _merged(self, state: dict) -> dict:
        """state, which may be newer than the one this version began with, with the changes of this version."""
        paths, begun = dict(state["paths"]), self.state["paths"]
        for name, files in self.replaced.items():
            if paths.get(name) != begun.get(name):
                raise CommitConflict(f"{name} was changed by another commit")
            paths[name] = files
        for name in self.drained:
            now, read = _files(paths.get(name)), _files(begun.get(name))
            parts = {k: p for k, p in now["parts"].items() if k not in read["parts"]}
            paths[name] = {"base": now["base"] if now["base"] != read["base"] else None, "parts": parts}
        for name, parts in self.added.items():
            now, read = _files(paths.get(name)), _files(begun.get(name))
            if now["parts"].keys() - read["parts"].keys():  # both may have given the same new ids
                raise CommitConflict(f"another commit appended to {name}")
            paths[name] = {"base": now["base"], "parts": now["parts"] | parts}
        return state | {"paths": paths, "declared": state.get("declared", {}) | self.declared}

    def commit(self, progress=None) -> dict[str, DataFrame]:
        """Put the version in force. Without a progress of its own it keeps the one before."""
        seq, state = self.store.head()
        state = self._merged(state)
        if progress is not None:
            state["progress"] = progress
        write_commit(self.store.spark, self.store.commits(), seq + 1, json.dumps(state))
        return read_tables(self.store.spark, state["paths"])


def create_tables(store: WarehouseStore) -> dict[str, DataFrame]:
    """Drop the six tables of the store, where there are any, and create them empty. One commit does both."""
    pending = store.begin()
    for name in WAREHOUSE_TABLES:
        empty = empty_table(store.spark, name)
        pending.put(name, empty)
        pending.declare(name, empty.schema)
    return pending.commit()


def init_warehouse(spark: SparkSession, root: str) -> WarehouseStore:
    """A store at root, with the six tables created empty if it is new."""
    store = WarehouseStore(spark, root, {})
    if store.head()[0] == 0:
        create_tables(store)
    return store
