"""Add later batches of race data to a stored star schema.

A race's place in its year, and with it the race that a participation belongs to,
can change when rows of the same year arrive later. The source rows that facts come
from are therefore stored beside the star, by year. A load appends its rows to them,
adds new dimension members after the last id, and builds only the races and facts of
the years it touches again. The result equals one build over all rows, ids aside.

Every step can be repeated: a load that failed half-way is completed by running it
again under the same ``load_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.ids import sequential_ids
from refinery.plans import warehouse as W
from refinery.session import store_table

_RACE_KEY = ["year", "date", "circuit"]


def _cleaned_once(results: DataFrame, winners: DataFrame, subject: str) -> tuple[DataFrame, DataFrame]:
    """Both inputs, stored, since each feeds several tables and is costly to clean.

    A star takes only years and teams from the result rows of other drivers, so
    their remaining columns are null.
    """
    own = F.col("driver_name") == F.lit(subject)
    needed = [F.col(c) if c in ("year", "team") else F.when(own, F.col(c)).alias(c) for c in results.columns]
    return store_table(results.select(*needed), "results"), store_table(winners, "winners")


def _add_source_rows(rows: DataFrame, path: str, load_id: str) -> DataFrame:
    """Store a load's rows under their year and load; returns the rows of all loads."""
    rows = rows.where(F.col("year").isNotNull())
    columns = rows.columns
    by_year = rows.withColumn("load_id", F.lit(load_id)).repartitionByRange("year", "grand_prix")
    by_year.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "load_id").parquet(path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", load_id string"
    return rows.sparkSession.read.schema(schema).parquet(path).select(*columns)


def _add_members(spark: SparkSession, star_dir: str, name: str, members: DataFrame, key: str, id_col: str) -> None:
    stored = W.stored_table(spark, star_dir, name)
    new = members.join(stored, key, "left_anti").select(key)
    if new.isEmpty():
        return
    last = stored.agg(F.max(id_col)).first()[0] or 0
    new = sequential_ids(new, [key], id_col)
    new.select((F.col(id_col) + last).cast("int").alias(id_col), key).write.mode("append").parquet(f"{star_dir}/{name}")


def _replace_years(df: DataFrame, path: str) -> None:
    """Overwrite the yearly folders that ``df`` has rows for."""
    writer = df.repartitionByRange("year", "race_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("year").parquet(path)


def _renew_races(spark: SparkSession, star_dir: str, winners: DataFrame) -> None:
    """Place the races of some years again; known races keep their ids, new ones follow the last id."""
    stored = W.stored_table(spark, star_dir, "dim_race")
    last = stored.agg(F.max("race_id")).first()[0] or 0
    races = store_table(W.races_in_order(winners).join(stored.select("race_id", *_RACE_KEY), _RACE_KEY, "left"), "races")
    new = sequential_ids(races.where(F.col("race_id").isNull()).drop("race_id"), _RACE_KEY, "race_id")
    new = new.withColumn("race_id", (F.col("race_id") + last).cast("int"))
    _replace_years(races.where(F.col("race_id").isNotNull()).unionByName(new), f"{star_dir}/dim_race")


def _renew_facts(
    spark: SparkSession, star_dir: str, name: str, years: list[int], build: Callable[[list[int]], DataFrame]
) -> None:
    """Build the facts of some years again, under the ids that no other year's facts hold.

    All ids stay gap-free. Should there be fewer facts than before, the years that hold
    the ids beyond the new total are numbered again too.
    """
    stored = W.stored_table(spark, star_dir, name)
    seasons = W.stored_table(spark, star_dir, "dim_season")
    touched = F.col("year").isin(years)
    facts = store_table(build(years).join(seasons, "season_id"), name)
    others = stored.where(~touched)
    total = facts.count() + others.count()
    beyond = [r["year"] for r in others.where(F.col("fact_id") > total).select("year").distinct().collect()]
    if beyond:
        return _renew_facts(spark, star_dir, name, years + beyond, build)
    free = stored.where(touched & (F.col("fact_id") <= total)).select("fact_id")
    free = free.union(spark.range(stored.count() + 1, total + 1).toDF("fact_id"))
    facts = facts.withColumnRenamed("fact_id", "place").join(sequential_ids(free, ["fact_id"], "place"), "place").drop("place")
    # A year that lost all its facts keeps one empty row, so that its folder is overwritten; readers skip it.
    facts = facts.join(stored.where(touched).select("year").distinct(), "year", "full")
    _replace_years(store_table(facts, name), f"{star_dir}/{name}")


def store_star(
    spark: SparkSession, star_dir: str, results: DataFrame, winners: DataFrame, subject: str = W.SUBJECT, load_id: str = "first"
) -> W.Star:
    """Build the star of a first load in a new folder, with the source rows that later loads need."""
    results, winners = _cleaned_once(results, winners, subject)
    _add_source_rows(W.subject_rows(results, subject), f"{star_dir}/source_results", load_id)
    _add_source_rows(winners, f"{star_dir}/source_winners", load_id)
    W.write_star(W.build_star(results, winners, subject), star_dir)
    return W.stored_star(spark, star_dir)


def add_to_star(
    spark: SparkSession,
    star_dir: str,
    results: DataFrame,
    winners: DataFrame,
    subject: str = W.SUBJECT,
    load_id: str | None = None,
) -> W.Star:
    """Add a batch of cleaned rows to a star stored by :func:`store_star`; returns the grown star.

    Rows equal to stored ones count again, as they would in one build, unless they come
    under a ``load_id`` that was stored before: then the load is repeated, not added.
    """
    load_id = load_id or uuid.uuid4().hex
    results, winners = _cleaned_once(results, winners, subject)
    participations = W.subject_rows(results, subject)
    years = participations.select("year").union(winners.where(F.col("year").isNotNull()).select("year")).distinct()
    years = [r["year"] for r in years.collect()]  # the calendar years of one batch
    all_results = _add_source_rows(participations, f"{star_dir}/source_results", load_id)
    all_winners = _add_source_rows(winners, f"{star_dir}/source_winners", load_id)

    def named(df, column, name):
        return df.select(F.col(column).alias(name))

    _add_members(spark, star_dir, "dim_season", W.union_distinct(results, winners, column="year"), "year", "season_id")
    drivers = W.union_distinct(named(winners, "winner_name", "driver_name"), column="driver_name")
    _add_members(spark, star_dir, "dim_driver", drivers, "driver_name", "driver_id")
    teams = W.union_distinct(named(results, "team", "team_name"), named(winners, "team", "team_name"), column="team_name")
    _add_members(spark, star_dir, "dim_team", teams, "team_name", "team_id")
    if years:
        _renew_races(spark, star_dir, all_winners.where(F.col("year").isin(years)))
        star = W.stored_star(spark, star_dir)
        dims = (star.dim_race, star.dim_season, star.dim_driver, star.dim_team)
        _renew_facts(
            spark, star_dir, "fact_winners", years,
            lambda ys: W.fact_winners(all_winners.where(F.col("year").isin(ys)), *dims),
        )
        _renew_facts(
            spark, star_dir, "fact_results", years,
            lambda ys: W.fact_results(all_results.where(F.col("year").isin(ys)), *dims, subject),
        )
    return W.stored_star(spark, star_dir)


def missing_ids(star: W.Star) -> DataFrame:
    """One ``ids_<table>`` row per table: how many of the numbers 1 to its row count are no row's id."""
    parts = []
    for name, df in star.tables().items():
        ids = df.select(F.col(df.columns[0]).alias("id"))
        n = ids.count()
        used = ids.where(F.col("id").between(1, n)).agg(F.countDistinct("id").alias("used"))
        parts.append(used.select(F.lit(f"ids_{name}").alias("check_name"), (F.lit(n) - F.col("used")).cast("bigint").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("value") == 0)


def audit_grown_star(spark: SparkSession, star_dir: str, expected: DataFrame | int) -> DataFrame:
    """Audit a stored star and its ids, write the report beside it and return it; failures don't raise."""
    star = W.stored_star(spark, star_dir)
    report = W.audit_report(star, expected).unionByName(missing_ids(star))
    report.write.mode("overwrite").parquet(f"{star_dir}/audit_report")
    return spark.read.parquet(f"{star_dir}/audit_report")
