"""Comparing the members of groups whose sizes vary without bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, key: str, columns: list[str], most: int = 400) -> DataFrame:
    """Bring together each pair of rows with equal ``key`` in some ``cell``.

    A key with more than ``most`` rows is dealt into parts, and each two parts
    meet in a cell of their own, so no cell and no task grows with a hot key.
    Rows alone in their key are left out. Rows come sorted by cell.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    part, parts = F.pmod(F.xxhash64(*columns), F.col("parts")), F.ceil(F.col("n") / most)
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    dealt = rows.join(sizes, key).select("*", parts.alias("parts")).select("*", part.alias("part"))
    cells = dealt.select(key, *columns, F.explode(meets).alias("meet")).select(F.xxhash64(key, "meet.low", "meet.high").alias("cell"), *columns)
    return cells.repartition("cell").sortWithinPartitions("cell")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Columns of runs of whole groups from rows sorted by ``key``, with the
    groups' ``starts``."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        rest = table.slice(last)
        if last:
            yield _columns(table.slice(0, last), key)
    if rest is not None and rest.num_rows:
        yield _columns(rest, key)


def _columns(table: pa.Table, key: str) -> dict[str, np.ndarray]:
    columns = {name: table[name].to_numpy() if not pa.types.is_nested(table.schema.field(name).type) else table[name].combine_chunks() for name in table.column_names}
    keys = columns[key]
    return columns | {"starts": np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))}
