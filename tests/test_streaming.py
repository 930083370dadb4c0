"""Streaming jobs against their batch definitions, with split arrivals and a restart."""

from __future__ import annotations

from refinery.plans import corpus, orders
from refinery.streaming import jobs as S


def _arrivals(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder`` (a stream of arrivals)."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_orders_stream_equals_batch_and_restarts(spark, small, scratch_dir):
    raw = spark.read.parquet(f"{small}/shop_orders.parquet")
    first, second = raw.randomSplit([0.6, 0.4], seed=5)
    src = f"{scratch_dir}/src"
    _arrivals(spark, first.unionByName(first.limit(20)), f"{src}/a", 3)
    stream = spark.readStream.schema(raw.schema).parquet(f"{src}/*")
    S.stream_clean_orders(spark, stream, f"{scratch_dir}/out")
    # A later arrival (with repeats of rows seen before) after a restart.
    _arrivals(spark, second.unionByName(first.limit(50)), f"{src}/b", 2)
    stream = spark.readStream.schema(raw.schema).parquet(f"{src}/*")
    got = S.stream_clean_orders(spark, stream, f"{scratch_dir}/out")
    assert _rows(got) == _rows(orders.clean_orders(raw))


def test_song_validation_stream(spark, small, scratch_dir):
    raw = spark.read.parquet(f"{small}/song_sheets.parquet")
    _arrivals(spark, raw.unionByName(raw.limit(10)), f"{scratch_dir}/src", 4)
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/src")
    got = S.stream_song_validation(spark, stream, f"{scratch_dir}/out")
    expected = corpus.validate_documents(corpus.clean_documents(corpus.read_documents(raw)))
    assert _rows(got) == _rows(expected)


def test_change_log_keeps_latest_batch_and_replays_idempotently(spark, scratch_dir):
    import datetime as dt

    log = f"{scratch_dir}/changes"
    h = dt.datetime(2025, 1, 1, 8)
    batches = {0: [(1, h, 2), (2, h, 1)], 1: [(1, h, 5)], 2: [(3, h, 1)]}
    for batch_id, rows in batches.items():
        spark.createDataFrame(rows, "start_station_id bigint, window_start timestamp_ntz, trips bigint").write.mode(
            "overwrite"
        ).parquet(f"{log}/batch_id={batch_id}")
    # A replay of batch 1 rewrites its own folder only.
    spark.createDataFrame(batches[1], "start_station_id bigint, window_start timestamp_ntz, trips bigint").write.mode(
        "overwrite"
    ).parquet(f"{log}/batch_id=1")
    got = S.latest_counts(log, spark, ["start_station_id", "window_start"], "trips")
    assert _rows(got.select("start_station_id", "trips")) == [(1, 5), (2, 1), (3, 1)]
