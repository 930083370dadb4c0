"""Streaming versions of the row-level jobs, as Structured Streaming queries.

Each job reads a stored table as a file stream (new files are new arrivals),
applies the same column expressions as the batch job, and keeps its state in a
checkpoint folder under the shared checkpoint directory. Sinks are exactly-once
(the file sink's commit log, or idempotent overwrites in ``foreachBatch``), so
a restart resumes from saved progress without loss or duplicates.

State: deduplication across arrivals keeps one key per distinct row, which
grows with the data; when the session names no state store provider, the
RocksDB provider is used so state lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans import corpus, orders, payloads, trips
from refinery.session import work_dir

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table ``<root>/<name>.parquet`` (file or folder) as a stream of its files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(query) -> None:
    query.awaitTermination()


def stream_clean_orders(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Repair arriving orders and append each new distinct repaired row to the output once."""
    _use_rocksdb(spark)
    clean = orders.repair_orders(source.select(*orders.ORDER_COLUMNS)).dropDuplicates()
    q = (
        clean.writeStream.format("parquet")
        .option("path", f"{out_dir}/clean_orders")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{out_dir}/clean_orders")


def stream_song_validation(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Clean and validate arriving sheets; each document is written once, under its status."""
    _use_rocksdb(spark)
    docs = corpus.read_documents(source)
    validated = corpus.validate_documents(corpus.clean_documents(docs))
    q = (
        validated.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{out_dir}/validated")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{out_dir}/validated").select("artist", "doc_key", "status", "text")


WEATHER_COLUMNS = ["request_id", "name", "country", "observed_at", "temp", "humidity", "conditions"]


def stream_weather_latest(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Keep the latest weather per city current as replies arrive, late ones included.

    The running aggregate keeps one row per city; each micro-batch replaces the
    stored table with the full current result.
    """
    parsed = payloads.parse_weather(source.where(F.col("endpoint") == "weather"))
    ok = parsed.where(F.col("status") == "success")
    latest = ok.groupBy("city_id").agg(
        F.max(F.struct("observed_at", "request_id", *[c for c in WEATHER_COLUMNS if c not in ("observed_at", "request_id")])).alias("r")
    )
    flat = latest.select("city_id", *[F.col(f"r.{c}").alias(c) for c in WEATHER_COLUMNS])
    target = f"{out_dir}/latest_weather"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    q = (
        flat.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(target)


def latest_counts(changes_dir: str, spark: SparkSession, keys: list[str], value: str) -> DataFrame:
    """The current value per key of a change log written by :func:`stream_trip_counts_hourly`.

    Each micro-batch stores the new totals of the keys it changed under
    ``batch_id=<n>``; the current total of a key is the one of its latest batch.
    The fold is a partial aggregate, so it costs one pass over the log.
    """
    log = spark.read.parquet(changes_dir)
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def stream_trip_counts_hourly(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Hourly trip counts per start station, updated as archives arrive.

    Arriving trips are deduplicated against all earlier ones (state), then
    counted per station and hour; late trips update their own window. The
    aggregate runs in update mode: a micro-batch writes only the windows it
    changed, with their new totals, into its own ``batch_id=`` folder of a change
    log (overwritten if the batch is replayed after a failure), so the cost of a
    batch follows its own size, not the size of all history.
    """
    _use_rocksdb(spark)
    trip_rows = trips.trips_of(source)
    counts = trip_rows.where(F.col("start_time").isNotNull()).groupBy(
        "start_station_id", F.window("start_time", "1 hour").alias("w")
    ).agg(F.count(F.lit(1)).alias("trips"))
    flat = counts.select("start_station_id", F.col("w.start").alias("window_start"), "trips")
    changes = f"{out_dir}/hourly_count_changes"

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    q = (
        flat.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return latest_counts(changes, spark, ["start_station_id", "window_start"], "trips")


# ---------------------------------------------------------------- table entry points


def run_stream_clean_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return stream_clean_orders(spark, table_stream(spark, root, "shop_orders"), out_dir or work_dir(spark, "stream_orders"))


def run_stream_song_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return stream_song_validation(spark, table_stream(spark, root, "song_sheets"), out_dir or work_dir(spark, "stream_songs"))


def run_stream_weather_latest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return stream_weather_latest(spark, table_stream(spark, root, "api_responses"), out_dir or work_dir(spark, "stream_weather"))


def run_stream_trip_counts_hourly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return stream_trip_counts_hourly(
        spark, table_stream(spark, root, "trip_archives"), out_dir or work_dir(spark, "stream_trips")
    )
