"""Star schema rules on invented race data, with planted faults for the audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.operators.quality import DataQualityError
from refinery.plans import warehouse as W

RESULT_COLS = "driver_name string, race_number string, year string, grand_prix string, team string, driver_number string, constructor string, car string, engine_type string, tyre string, grid_position string, race_position string, event string"
WINNER_COLS = "year string, date string, grand_prix string, circuit string, continent string, winner_name string, team string, laps string, time string"

# Invented drivers, teams and circuits.
RESULTS = [
    ("Sub", "1", "2020", "GP A", "Team Red ", "5", "R", "c", "e", "t", "3", "1", None),
    ("Sub", "2", "2020", "GP B", "Team Red", "5", "R", "c", "e", "t", "", "ab", "Engine"),
    ("Sub", None, "2021", "GP A", "Team Red", "5", "R", "c", "e", "t", "2", "4", None),
    ("Other", "1", "2021", "GP A", "Team Blue", "7", "B", "c", "e", "t", "1", "2", None),
]
WINNERS = [
    ("2020", "2020-03-01", "GP A", "Ring", "Europe", "Sub", "Team Red", "58.0", "1:30:00.000"),
    ("2020", "2020-04-01 14:00:00", "gp b", "Oval", None, "Ace", "Team Blue", "n/a", None),
    ("2020", "2020-04-01", "GP B", "Oval", "Asia", "Bee", "Team Blue", "60", None),
    ("2021", "2021-03-01", "GP A", "Ring", "Europe", "Ace", "Team Blue", "58", "1:31:00.000"),
    ("2021", "01/05/2021", "GP C", "Park", "Asia", "Ace", "Team Blue", "58", None),
]


@pytest.fixture()
def star(spark):
    results = W.clean_results(spark.createDataFrame(RESULTS, RESULT_COLS))
    winners = W.clean_winners(spark.createDataFrame(WINNERS, WINNER_COLS))
    return results, winners, W.build_star(results, winners, "Sub")


def test_dimensions(star):
    _, _, s = star
    assert [(r["season_id"], r["year"]) for r in s.dim_season.orderBy("season_id").collect()] == [(1, 2020), (2, 2021)]
    races = s.dim_race.orderBy("race_id").collect()
    assert [(r["race_id"], r["year"], r["race_number"], r["circuit"], r["grand_prix"], r["continent"]) for r in races] == [
        (1, 2020, 1, "Ring", "GP A", "Europe"),
        (2, 2020, 2, "Oval", "GP B", "Asia"),
        (3, 2021, 1, "Ring", "GP A", "Europe"),
    ]
    assert [r["driver_name"] for r in s.dim_driver.orderBy("driver_id").collect()] == ["Ace", "Bee", "Sub"]
    assert [r["team_name"] for r in s.dim_team.orderBy("team_id").collect()] == ["Team Blue", "Team Red"]


def test_facts(star):
    _, _, s = star
    fw = s.fact_winners.orderBy("fact_id").collect()
    assert [(r["fact_id"], r["race_id"], r["driver_id"], r["laps"]) for r in fw] == [(1, 1, 3, 58), (2, 2, 1, None), (3, 2, 2, 60), (4, 3, 1, 58)]
    fr = s.fact_results.orderBy("fact_id").collect()
    assert [(r["race_id"], r["race_number"], r["race_position"], r["did_finish"], r["grid_position"]) for r in fr] == [
        (1, 1, 1, 1, 3), (2, 2, None, 0, None), (3, 1, 4, 1, 2),
    ]


def test_reports(star):
    results, _, s = star
    assert W.top_winners(s, 2).collect()[0]["driver_name"] == "Ace"
    checks = {r["check_name"]: r["passed"] for r in W.count_checks(s, W.expected_results(results, "Sub")).collect()}
    assert checks == {"dims_not_empty": True, "winners_cover_races": True, "results_total": True}
    assert all(r["violations"] == 0 for r in W.orphan_report(s).collect())
    assert all(r["passed"] for r in W.constraint_report(s).collect())
    season = W.subject_season_report(s, "Sub").orderBy("year").collect()
    assert [(r["year"], r["races"], r["finishes"], r["dnfs"], r["podiums"], r["wins"]) for r in season] == [
        (2020, 2, 1, 1, 1, 1), (2021, 1, 1, 0, 0, 0),
    ]
    assert W.participation_summary(s).collect()[0].asDict() == {"total_races": 3, "dnfs": 1}


def test_audits_catch_planted_faults(star):
    _, _, s = star
    broken = W.Star(
        s.dim_season,
        s.dim_race.unionByName(s.dim_race.where("race_id = 1")),
        s.dim_driver.where("driver_name <> 'Ace'"),
        s.dim_team,
        s.fact_winners.unionByName(s.fact_winners.where("fact_id = 1").withColumn("team_id", F.lit(None).cast("int"))),
        s.fact_results,
    )
    orphans = {(r["fact_table"], r["dimension"]): r["violations"] for r in W.orphan_report(broken).collect()}
    assert orphans[("winners", "driver")] == 2 and orphans[("winners", "team")] == 1
    grain = {r["check_name"]: r["violations"] for r in W.grain_report(broken).collect()}
    assert grain["dup_race_key"] == 1
    cons = {r["constraint_name"]: r["violations"] for r in W.constraint_report(broken).collect()}
    assert cons["primary_key:dim_race:race_id"] == 1 and cons["primary_key:fact_winners:fact_id"] == 1
    assert cons["not_null:fact_winners:team_id"] == 1


def test_gates_fail_without_writing(spark, scratch_dir):
    bad = spark.createDataFrame([("Sub", "1", "1800", "  ", "T", "1", "c", "c", "e", "t", "1", "1", None)], RESULT_COLS)
    winners = spark.createDataFrame(WINNERS, WINNER_COLS).drop("date")
    with pytest.raises(DataQualityError) as err:
        W.stage_sources(spark, bad, winners, scratch_dir)
    assert "year_range@results" in str(err.value) and "required_columns@winners" in str(err.value)
    import os

    assert not os.path.exists(f"{scratch_dir}/results")


def test_clean_winner_dates(spark):
    w = W.clean_winners(spark.createDataFrame(WINNERS, WINNER_COLS)).collect()
    assert [r["date"] for r in w] == [dt.date(2020, 3, 1), dt.date(2020, 4, 1), dt.date(2020, 4, 1), dt.date(2021, 3, 1), None]


def test_reports_by_name_equal_those_by_id(star):
    results, winners, built = star
    named = W.star_by_name(results, winners, "Sub")
    reports = [
        W.top_winners, W.wins_by_team, lambda s: W.subject_wins(s, "Sub"), W.participation_summary, W.avg_finish_by_season,
        W.podium_distribution, W.avg_position_change, lambda s: W.subject_season_report(s, "Sub"), W.table_counts,
    ]
    for report in reports:
        assert report(named).collect() == report(built).collect()
