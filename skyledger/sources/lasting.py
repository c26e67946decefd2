"""Tables in a named place that later runs replace or update.

Data folders are written once and never changed. A numbered commit, put in place
by a rename when the data is complete, names the folders that make up the table
from then on, by part. So readers always see one whole state, a run that fails
leaves the last one, and an update writes only the parts that it touches. Data
of earlier states stays until whoever keeps the place clears it.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.session import checkpoint_root

WHOLE = ""


class LastingTable:
    """The table kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _commits(self) -> list[str]:
        folder = self._hadoop.Path(f"{self.path}/commits")
        found = self._files.listStatus(folder) if self._files.exists(folder) else []
        return sorted(x.getPath().getName() for x in found if x.getPath().getName().endswith(".json"))

    def _state(self) -> dict | None:
        """The last commit: the table's ``schema`` and the folder of each part."""
        commits = self._commits()
        if not commits:
            return None
        stream = self._files.open(self._hadoop.Path(f"{self.path}/commits/{commits[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, schema: StructType, parts: dict[str, str]) -> None:
        commits = self._commits()
        number = int(commits[-1].removesuffix(".json")) + 1 if commits else 1
        draft = self._hadoop.Path(f"{self.path}/commits/{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "parts": parts}), "utf-8"))
        stream.close()
        place = self._hadoop.Path(f"{self.path}/commits/{number:012d}.json")
        if self._files.exists(place) or not self._files.rename(draft, place):
            raise RuntimeError(f"{self.path} was changed by another run")

    def read(self) -> DataFrame | None:
        """The table as last committed, None if it never was."""
        state = self._state()
        return None if state is None else self._read(state, state["parts"])

    def read_parts(self, parts: list[str]) -> DataFrame | None:
        """Only the given parts of the table."""
        state = self._state()
        return None if state is None else self._read(state, {k: v for k, v in state["parts"].items() if k in parts})

    def _read(self, state: dict, parts: dict[str, str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in sorted(parts.values())))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table and return it read back."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        self._commit(rows.schema, {WHOLE: folder})
        return self.read()

    def replace_parts(self, rows: DataFrame, part: Column, touched: list[str]) -> DataFrame:
        """Replace the parts ``touched`` by ``rows``, each of which belongs to the
        part that ``part`` names, and return the whole table. Other parts stay as
        they are; a touched part without rows goes. Names of parts are made of
        letters, digits and hyphens."""
        state, folder = self._state(), f"data/{uuid.uuid4().hex}"
        rows.withColumn("_part", part.cast("string")).hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.path}/{folder}")
        written = [x.getPath().getName() for x in self._files.listStatus(self._hadoop.Path(f"{self.path}/{folder}"))]
        new = {name.removeprefix("_part="): f"{folder}/{name}" for name in written if name.startswith("_part=")}
        kept = {} if state is None else {k: v for k, v in state["parts"].items() if k not in touched}
        if set(new) - set(touched) or WHOLE in kept:
            raise ValueError("rows belong to parts that are not replaced")
        self._commit(rows.schema, kept | new)
        return self.read()


def output_table(spark: SparkSession, data_dir: str, name: str) -> LastingTable:
    """The table that a job over ``data_dir`` keeps under ``name``, in the shared
    folder of the session. A later run over the same folder finds it again."""
    place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return LastingTable(spark, f"{checkpoint_root(spark)}/skyledger-tables/{place}/{name}")
