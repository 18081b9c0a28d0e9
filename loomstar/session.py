"""Session helpers: a configured SparkSession and lineage cuts in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "loomstar", **conf: str) -> SparkSession:
    """A session with the settings these jobs rely on: UTC, ANSI, AQE with skew handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    The cluster names it; a local session without one gets a fresh temporary folder, which
    is only suitable for single-machine runs such as tests.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        current = tempfile.mkdtemp(prefix="loomstar-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/loomstar/{kind}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize df reliably in the shared checkpoint folder and return it with a short plan.

    Used where ids are assigned or an iteration would otherwise grow its plan, so that a lost
    executor recomputes from the files, not from a non-deterministic step. Columns are stored
    compressed, later steps read only those that they need, and joins know how large the rows are.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asking Hadoop's file system so any cluster store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly inside path."""
    _, hpath, fs = _fs(spark, path)
    return [str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory()]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_commit(spark: SparkSession, folder: str, seq: int, text: str) -> None:
    """Record commit number seq in folder as a new file; earlier commits are never touched.

    The file is written under a temporary name and renamed, so a reader sees it whole or not
    at all. Readers take the highest number (see latest_commit).
    """
    jvm, hfolder, fs = _fs(spark, folder)
    fs.mkdirs(hfolder)
    final = jvm.org.apache.hadoop.fs.Path(folder, f"{seq:012d}.commit")
    tmp = jvm.org.apache.hadoop.fs.Path(folder, f".{seq:012d}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"commit {seq} already exists in {folder}")


def latest_commit(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The highest-numbered commit in folder as (seq, text), or None when there is none."""
    jvm, hfolder, fs = _fs(spark, folder)
    if not fs.exists(hfolder):
        return None
    best = None
    for status in fs.listStatus(hfolder):
        name = status.getPath().getName()
        if name.endswith(".commit") and not name.startswith("."):
            seq = int(name.split(".")[0])
            if best is None or seq > best[0]:
                best = (seq, status.getPath().toString())
    if best is None:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(best[1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return best[0], "\n".join(lines)


__all__ = [
    "build_session",
    "checkpoint_root",
    "scratch_path",
    "cut_lineage",
    "path_exists",
    "subfolders",
    "write_commit",
    "latest_commit",
]
