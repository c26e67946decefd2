"""Stage storage: every pipeline step writes a new Parquet table.

Stages are immutable: each write goes to its own path under the run folder,
replaced (not appended) when the same run writes it again. Reading a written
stage back cuts the plan's lineage, so long chains neither grow their plans
nor recompute earlier steps after a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import checkpoint_root


class StageStore:
    """Writes stage tables under ``<root>/<run>/<name>``.

    ``root`` defaults to the session's shared checkpoint folder, ``run`` to a
    fresh id, so separate runs never overwrite each other; passing the same
    ``run`` again overwrites that run's stages.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, run: str | None = None):
        self.spark = spark
        self.root = (root or checkpoint_root(spark)).rstrip("/")
        self.run = run or uuid.uuid4().hex
        self.base = f"{self.root}/skyledger-stages/{self.run}"
        self.written: list[str] = []
        #: Stages that are part of a written one, by name.
        self.views: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as stage ``name`` (overwrite) and return it read back.

        A partitioned stage is overwritten partition by partition: a rerun
        replaces only the partitions (e.g. flight dates) it writes again.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.written.append(name)
        back = self.spark.read.schema(df.schema).parquet(self.path(name))
        return back.select(*df.columns)

    def write_bucketed(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Write ``df`` as stage ``name`` in buckets of column ``key`` and return it.

        Groupings and joins on ``key`` of what comes back need no shuffle. There
        are as many buckets as the session has shuffle partitions, with one file each.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"stage_{name.replace('-', '_')}_{uuid.uuid4().hex}"
        dealt = df.repartition(buckets, key).write.bucketBy(buckets, key).mode("overwrite")
        dealt.saveAsTable(table, format="parquet", path=self.path(name))
        self.written.append(name)
        back = self.spark.table(table).select(*df.columns)
        self.spark.sql(f"DROP TABLE {table}")  # the entry alone; the files lie under the run's folder
        return back

    def read(self, name: str) -> DataFrame:
        return self.views[name] if name in self.views else self.spark.read.parquet(self.path(name))

    def register(self, name: str, view: str | None = None) -> DataFrame:
        """Expose a written stage to ad-hoc ``spark.sql`` as a temporary view."""
        df = self.read(name)
        df.createOrReplaceTempView(view or name.replace("-", "_"))
        return df

    def drop(self, *names: str) -> None:
        """Remove stages that this store wrote and nothing reads any more."""
        for name in names:
            if name in self.written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.written.remove(name)
