"""Compare race sources with one another, and answer the standing questions from CSV files.

``resolve_team_names`` suggests one name for the variants of a team,
``reconcile_sources`` sets the result sheets against the winners list, and
``insights_from_csv`` runs the whole warehouse from headered files to figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.frames import union_distinct
from refinery.plans import warehouse as W
from refinery.sources.files import read_csv

# ---------------------------------------------------------------- team names


def canonical_names(names: DataFrame) -> DataFrame:
    """``team_name`` to ``team_name, canonical_name``: the shortest name that each one contains.

    A name contains another if all the other's words occur in it in the same
    order, in any case and with words in between. Of several, the one with the
    fewest words counts, then the smallest. Each word sequence is looked up by
    its rarest word only, in the names that hold this word, so common words such
    as "racing" don't pair all names with one another.
    """
    words = F.split(F.lower("team_name"), r"(?U)\s+")
    spelled = names.select("team_name", words.alias("words")).where(F.col("team_name").isNotNull()).distinct()
    sequences = spelled.groupBy("words").agg(F.min("team_name").alias("name"))
    held = sequences.select("words", "name", F.explode(F.array_distinct("words")).alias("word"))
    uses = held.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = held.join(uses, "word").groupBy("words", "name").agg(F.min(F.struct("uses", "word")).alias("rarest"))
    short = rarest.select(F.col("rarest.word").alias("word"), F.col("words").alias("part"), F.col("name").alias("canonical"))
    pairs = held.select("words", "word").join(short, "word").where(F.size("part") <= F.size("words"))
    # Words of the part found so far, in order, while the name is read once.
    found = F.aggregate("words", F.lit(0), lambda n, word: F.when(word == F.get("part", n), n + 1).otherwise(n))
    best = pairs.where(found == F.size("part")).groupBy("words").agg(F.min(F.struct(F.size("part"), "canonical")).alias("best"))
    return spelled.join(best, "words").select("team_name", F.col("best.canonical").alias("canonical_name"))


# ---------------------------------------------------------------- reconciliation


def reconcile_sources(results: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per year and race name of either source: rows in each, and winners that both name.

    Rows are counted by race and name first, so a race's many sheets shrink
    before they meet, and both sources pass through one grouping.
    """
    won = F.when(F.col("race_position") == 1, F.col("driver_name"))
    sheet = results.select("year", F.lower("grand_prix").alias("race_name"), won.alias("winner"), F.lit(1).alias("sheet"), F.lit(0).alias("listed"))
    listed = winners.select("year", F.lower("grand_prix").alias("race_name"), F.col("winner_name").alias("winner"), F.lit(0).alias("sheet"), F.lit(1).alias("listed"))
    rows = sheet.unionByName(listed).where(F.col("year").isNotNull() & F.col("race_name").isNotNull())
    by_name = rows.groupBy("year", "race_name", "winner").agg(F.sum("sheet").alias("sheet"), F.sum("listed").alias("listed"))
    named, in_sheet, in_list = F.col("winner").isNotNull(), F.col("sheet") > 0, F.col("listed") > 0
    races = by_name.groupBy("year", "race_name").agg(
        F.sum("sheet").alias("result_rows"),
        F.sum("listed").alias("winner_rows"),
        F.count_if(named & in_sheet).alias("sheet_winners"),
        F.count_if(named & in_list).alias("listed_winners"),
        F.count_if(named & in_sheet & in_list).alias("agreed_winners"),
    )
    status = F.when(F.col("winner_rows") == 0, "results_only").when(F.col("result_rows") == 0, "winners_only").otherwise("both")
    counts = ["result_rows", "winner_rows", "sheet_winners", "listed_winners", "agreed_winners"]
    return races.select("year", "race_name", status.alias("status"), *counts)


# ---------------------------------------------------------------- insights


def _figures(insight: str, answer: DataFrame, label: str | None = None) -> DataFrame:
    """``insight, item, value`` rows: one per labelled row, or one per column of a one-row answer."""
    values = [c for c in answer.columns if c != label]
    items = [F.struct((F.col(label).cast("string") if label else F.lit(c)).alias("item"), F.col(c).cast("double").alias("value")) for c in values]
    return answer.select(F.lit(insight).alias("insight"), F.inline(F.array(*items)))


def insights(star: W.Star) -> DataFrame:
    """The eight standing questions on a star, one row per figure."""
    answers = [
        _figures("subject_participation_summary", W.participation_summary(star)),
        _figures("subject_avg_finish_by_season", W.avg_finish_by_season(star), "year"),
        _figures("top_winners", W.top_winners(star), "driver_name"),
        _figures("wins_by_team", W.wins_by_team(star), "team_name"),
        _figures("subject_wins", W.subject_wins(star)),
        _figures("subject_podium_distribution", W.podium_distribution(star), "race_position"),
        _figures("races_by_continent", W.races_by_continent(star.dim_race), "continent"),
        _figures("subject_avg_position_change", W.avg_position_change(star)),
    ]
    out = answers[0]
    for answer in answers[1:]:
        out = out.unionByName(answer)
    return out


def insights_from_csv(spark: SparkSession, results_path: str, winners_path: str, out_dir: str) -> DataFrame:
    """Stage two headered CSV inputs, build and audit the star, and answer from the stored tables.

    Columns are found by header name. A missing input or a failed gate ends the
    run with an error and without answers. Failed audit checks are logged and
    stored in ``<out_dir>/star/audit_report``; the answers still come.
    """
    W.stage_sources(spark, read_csv(spark, results_path), read_csv(spark, winners_path), f"{out_dir}/staged")
    results, winners = (spark.read.parquet(f"{out_dir}/staged/{name}") for name in ("results", "winners"))
    W.build_and_store_star(spark, results, winners, f"{out_dir}/star", stop_on_failed_audit=False)
    return insights(W.stored_star(spark, f"{out_dir}/star"))


# ---------------------------------------------------------------- table entry points


def run_resolve_team_names(spark: SparkSession, root: str) -> DataFrame:
    results, winners = W.load_clean(spark, root)
    teams = [df.select(F.col("team").alias("team_name")) for df in (results, winners)]
    return canonical_names(union_distinct(*teams, column="team_name"))


def run_reconcile_race_sources(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_sources(*W.load_clean(spark, root))
