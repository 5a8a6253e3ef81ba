"""A folder of written reports that a rerun can resume.

Each write of a report goes to a new Parquet folder ``<root>/<name>/<inputs>-<id>``, and
nothing is ever overwritten or removed.  Spark's file committer writes ``_SUCCESS`` only
after every task's output is committed, so a write counts exactly when that marker exists:
what a stopped job leaves is never read, and the rerun writes that report again.  ``inputs``
names the content that reports were made from, so changed inputs get new reports.  The root
should sit on shared storage: by default it is derived from the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder this session may write intermediate tables to.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); a session without one cannot run writing jobs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the session's checkpoint folder.

    For inputs that iterative steps (model fitting, repeated scoring) read
    several times: each later pass reads the stored rows instead of replaying
    the joins and windows behind them, and a lost executor costs a re-read,
    not a recompute.  The checkpoint folder comes from ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)


def row_digest(table: DataFrame) -> Column:
    """A number for each row of a table, made to be summed; nulls count."""
    return F.xxhash64(*table.columns, *(F.col(c).isNull() for c in table.columns)).cast("decimal(38,0)")


def fingerprint(*tables: DataFrame) -> str:
    """A digest of all rows of some tables: the same for the same rows in any order."""
    found = []
    for table in tables:
        found.append(tuple(table.agg(F.count("*"), F.sum(row_digest(table))).first()))
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


class ReportStore:
    """Named Parquet reports under one root folder, written once each for the same ``inputs``."""

    def __init__(self, spark: SparkSession, root: str, inputs: str = "all"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs

    def path(self, name: str) -> str:
        """The folder that holds all writes of report ``name``."""
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> str | None:
        """The folder of the report's committed write, on whatever file system the root names."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        writes = sorted(status.getPath().getName() for status in files.listStatus(folder))
        for write in writes:
            if write.startswith(f"{self.inputs}-") and files.exists(folder.suffix(f"/{write}/_SUCCESS")):
                return f"{self.path(name)}/{write}"
        return None

    def is_complete(self, name: str) -> bool:
        """Whether report ``name`` was fully committed by an earlier write."""
        return self._committed(name) is not None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write report ``name`` to a folder of its own.

        Rows of a partitioned report are first brought together by partition, large
        partitions in several tasks, so that files are few and of even size.
        """
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.path(name)}/{self.inputs}-{uuid.uuid4().hex}")

    def ensure(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Write report ``name`` unless it is complete already; return it read back.

        ``build`` is a zero-argument callable returning the DataFrame, so a
        complete report costs no planning work on a rerun.
        """
        if not self.is_complete(name):
            self.write(name, build(), partition_by)
        return self.read(name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The committed report; a partitioned one that may be empty needs its ``schema``."""
        path = self._committed(name)
        if path is None:
            raise FileNotFoundError(f"no complete report {name} under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)
