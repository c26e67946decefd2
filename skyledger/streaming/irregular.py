"""Classify cached status lookups as they arrive and keep irregular flights.

Per flight key (carrier, number, date) only the first arriving lookup counts
(smallest ``fetch_id``); later lookups of the key are ignored. Each small batch is
reduced to its first lookup per key, compared with the keys seen before on the
batch's flight dates, and merged into a lasting table by flight date. That table
is both the sink and the memory of the stream: a batch that runs again finds its
keys there and changes nothing, and no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.status import STATUS_KEY, any_flag, first_per_key, parse_status
from skyledger.plans.status_feed import IRREGULAR_COLUMNS, classified
from skyledger.sources.lasting import LastingTable

STATUS_CACHE_SCHEMA = ("fetch_id BIGINT, airline_code STRING, flight_number STRING, flight_date DATE, "
                       "raw_json STRING, fetched_at TIMESTAMP_NTZ")


def read_status_stream(spark: SparkSession, source_dir: str, pattern: str = "*",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` matching ``pattern``."""
    reader = spark.readStream.schema(STATUS_CACHE_SCHEMA).option("basePath", source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def first_statuses(lookups: DataFrame) -> DataFrame:
    """The first lookup of each key, classified: ``status`` is NULL unless the
    flight was irregular."""
    first = classified(first_per_key(parse_status(lookups), carry=("usable", "st")))
    full = F.concat(F.col("airline_code"), F.col("flight_number")).alias("flight_number")
    columns = F.struct(*(full if c == "flight_number" else F.col(c) for c in IRREGULAR_COLUMNS))
    return first.select(*STATUS_KEY, F.when(F.col("usable") & any_flag(), columns).alias("status"))


def keep_first_statuses(table: LastingTable, lookups: DataFrame) -> None:
    """Add the keys of a batch that the table doesn't have yet."""
    days = [str(r.flight_date) for r in lookups.select("flight_date").distinct().collect()]
    new, seen = first_statuses(lookups), table.read_parts(days)
    if seen is not None:
        new = seen.unionByName(new.join(seen.select(*STATUS_KEY), list(STATUS_KEY), "left_anti"))
    table.replace_parts(new, F.col("flight_date"), days)


def irregular_flights(table: LastingTable) -> DataFrame:
    """The irregular flights that a stream has found so far."""
    found = table.read()
    if found is None:
        found = first_statuses(table.spark.createDataFrame([], STATUS_CACHE_SCHEMA))
    return found.filter("status is not null").select("status.*")


def stream_irregular_flights(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                             pattern: str = "*", available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream: first statuses of new lookups in ``source_dir`` go to the
    lasting table at ``sink_path``; progress lives in ``checkpoint_path``."""
    writer = read_status_stream(spark, source_dir, pattern, max_files_per_trigger).writeStream
    writer = writer.foreachBatch(lambda batch, _: keep_first_statuses(LastingTable(batch.sparkSession, sink_path), batch)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def first_statuses_batch(cache: DataFrame) -> DataFrame:
    """What the stream converges to: per key the smallest ``fetch_id``, kept when
    usable and irregular."""
    return first_statuses(cache).filter("status is not null").select("status.*")
