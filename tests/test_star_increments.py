"""Stars grown batch by batch against one build over the same rows. All race data here are invented."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refinery.plans import star_increments as I
from refinery.plans import warehouse as W

RESULT_COLS = "driver_name string, race_number string, year string, grand_prix string, team string, grid_position string, race_position string, event string"
WINNER_COLS = "year string, date string, grand_prix string, circuit string, continent string, winner_name string, team string, laps string, time string"


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """A load runs many small jobs; two partitions each are enough for a handful of rows."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _results(spark, *rows):
    """Sheets of (race number, year, team, position)."""
    full = [("Sub", n, y, "GP", team, "1", pos, None) for n, y, team, pos in rows]
    return W.clean_results(spark.createDataFrame(full, RESULT_COLS))


def _winners(spark, *rows):
    """Winners of (date, circuit, name); the year is the date's."""
    full = [(d[:4], d, "GP " + c, c, "Asia", name, "Red", "50", None) for d, c, name in rows]
    return W.clean_winners(spark.createDataFrame(full, WINNER_COLS))


def _content(star: W.Star) -> dict[str, list]:
    """Every table's rows with ids replaced by what they stand for."""
    races = star.dim_race.select("race_id", "year", "date", "circuit")
    out = {
        "seasons": star.dim_season.select("year"),
        "drivers": star.dim_driver.select("driver_name"),
        "teams": star.dim_team.select("team_name"),
        "races": star.dim_race.drop("race_id"),
    }
    for name, fact in (("winner_facts", star.fact_winners), ("result_facts", star.fact_results)):
        linked = fact.join(races, "race_id").join(star.dim_driver, "driver_id").join(star.dim_team, "team_id")
        linked = linked.join(star.dim_season.withColumnRenamed("year", "season"), "season_id")
        out[name] = linked.drop("fact_id", "race_id", "driver_id", "team_id", "season_id")
    return {name: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for name, df in out.items()}


def test_load_within_a_season(spark, scratch_dir):
    """An earlier race and participation that arrive late move the later ones on by one round.

    Rows that equal stored ones count again; a load repeated under its id counts once.
    """
    r0 = _results(spark, ("2", "2020", "Red", "1"), ("3", "2020", "Red", "ab"), ("1", "2021", "Blue", "4"))
    w0 = _winners(spark, ("2020-04-01", "Oval", "Ace"), ("2020-05-01", "Park", "Bee"), ("2021-03-01", "Ring", "Ace"))
    r1 = _results(spark, ("1", "2020", "Green", "7"), ("2", "2020", "Red", "1"))
    w1 = _winners(spark, ("2020-03-01", "Ring", "Cat"), ("2020-04-01", "Oval", "Ace"))
    first = I.store_star(spark, scratch_dir, r0, w0, "Sub")
    keys = {"dim_season": "year", "dim_race": "date", "dim_driver": "driver_name", "dim_team": "team_name"}
    before = {t: set(first.tables()[t].select(first.tables()[t].columns[0], k).collect()) for t, k in keys.items()}
    for _ in range(2):
        grown = I.add_to_star(spark, scratch_dir, r1, w1, "Sub", load_id="late")
    assert _content(grown) == _content(W.build_star(r0.union(r1), w0.union(w1), "Sub"))
    for t, k in keys.items():
        assert before[t] <= set(grown.tables()[t].select(grown.tables()[t].columns[0], k).collect()), t


def test_empty_star_and_facts_that_lose_their_race(spark, scratch_dir):
    """A participation without a team takes the only race of its year, so the year's one fact goes."""
    r0 = _results(spark, ("5", "2020", "Red", "1"), ("1", "2021", "Red", "2"), ("1", "2022", "Red", "3"))
    w0 = _winners(spark, ("2020-03-01", "Ring", "Ace"), ("2021-03-01", "Ring", "Ace"), ("2022-03-01", "Ring", "Ace"))
    I.store_star(spark, scratch_dir, r0.limit(0), w0.limit(0), "Sub")
    full = I.add_to_star(spark, scratch_dir, r0, w0, "Sub")
    assert sorted((r["fact_id"], r["race_position"]) for r in full.fact_results.collect()) == [(1, 1), (2, 2), (3, 3)]
    grown = I.add_to_star(spark, scratch_dir, _results(spark, ("1", "2020", None, "9")), w0.limit(0), "Sub")
    assert sorted((r["fact_id"], r["race_position"]) for r in grown.fact_results.collect()) == [(1, 3), (2, 2)]


def test_inputs_are_cleaned_once_a_load(spark, scratch_dir):
    """Each load reads its rows once; rows of other, unnamed and repeated drivers still give years and teams."""
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sheets = [
        ("Sub", "1", "2020", "GP", "Red", "1", "2", None), ("Sub", "1", "2020", "GP", "Red", "1", "2", None),
        ("Sub", "2", None, "GP", "Grey", "1", "2", None), ("Other", "1", "2019", "GP", "Blue", "1", "x", None),
        (None, "1", "2018", "GP", "Green", "1", "1", None), ("Other", "1", None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame(sheets, RESULT_COLS)
    results = W.clean_results(raw.mapInPandas(counted, raw.schema))
    winners = _winners(spark, ("2020-03-01", "Ring", "Ace"), ("2020-04-01", "Oval", "Ace"))
    I.store_star(spark, scratch_dir, results, winners, "Sub")
    assert rows_read.value == len(sheets)
    grown = I.add_to_star(spark, scratch_dir, results, winners.limit(0), "Sub")
    assert rows_read.value == 2 * len(sheets)
    both = W.clean_results(raw.union(raw))
    assert _content(grown) == _content(W.build_star(both, winners, "Sub"))


def test_sample_split_by_row(spark, small, scratch_dir):
    """Any split of the stored sample, here by driver and circuit, gives the star of one build."""
    results, winners = W.load_clean(spark, small)
    late_r = F.coalesce(F.crc32(F.concat_ws("|", "race_number", "team")) % 3 == 0, F.lit(False))
    late_w = F.coalesce(F.crc32("circuit") % 3 == 0, F.lit(False))
    I.store_star(spark, scratch_dir, results.where(~late_r), winners.where(~late_w))
    grown = I.add_to_star(spark, scratch_dir, results.where(late_r), winners.where(late_w))
    assert _content(grown) == _content(W.build_star(results, winners))
    report = I.audit_grown_star(spark, scratch_dir, W.expected_results(results)).collect()
    assert len(report) == 24 and all(r["passed"] for r in report)
