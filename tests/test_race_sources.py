"""Team names, source reconciliation and the run from CSV files, on invented race rows."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from refinery.operators.quality import DataQualityError
from refinery.plans import race_sources as R
from refinery.plans import warehouse as W
from refinery.sources.files import write_csv
from refinery.session import read_table


def contains(name: str, part: str) -> bool:
    words = iter(name.lower().split())
    return all(word in words for word in part.lower().split())


def test_canonical_names_by_brute_force(spark):
    rng = random.Random(2)
    words = ["Racing", "racing", "Corva", "CORVA", "Petrol", "Blue", "Ñu", "Team", "A"]
    names = {" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(300)} | {"Corva  Racing", "Zeta", "Sólo"}
    rows = R.canonical_names(spark.createDataFrame([(n,) for n in names] + [(None,), ("Zeta",)], "team_name string")).collect()
    found = {r.team_name: r.canonical_name for r in rows}
    expected = {n: min((len(p.split()), p) for p in names if contains(n, p))[1] for n in names}
    assert found == expected and len(rows) == len(names)
    assert all(found[name] == name for name in found.values())


def test_reconciliation(spark):
    results = spark.createDataFrame(
        [(2000, "Gran X", "Ana", 1), (2000, "GRAN X", "Ana", 1), (2000, "gran x", "Bo", 2), (2000, "Gran X", None, 1),
         (2001, "Solo", "Cy", 1), (None, "Gran X", "Ana", 1), (2000, None, "Ana", 1), (2002, "Split", "Di", 1)],
        "year int, grand_prix string, driver_name string, race_position int",
    )
    winners = spark.createDataFrame(
        [(2000, "Gran X", "Ana"), (2000, "gran x", "Eve"), (2003, "Only", None), (2002, "Split", "di"), (2002, None, "Di")],
        "year int, grand_prix string, winner_name string",
    )
    rows = sorted(tuple(r) for r in R.reconcile_sources(results, winners).collect())
    assert rows == [
        (2000, "gran x", "both", 4, 2, 1, 2, 1),
        (2001, "solo", "results_only", 1, 0, 1, 0, 0),
        (2002, "split", "both", 1, 1, 1, 1, 0),
        (2003, "only", "winners_only", 0, 1, 0, 0, 0),
    ]


def test_insights_from_csv_equal_the_reports(spark, small, scratch_dir):
    for name in ("race_results", "race_winners"):
        table = read_table(spark, small, name)
        write_csv(table.select(*reversed(table.columns)), f"{scratch_dir}/{name}")  # columns go by name, not place
    rows = R.insights_from_csv(spark, f"{scratch_dir}/race_results", f"{scratch_dir}/race_winners", f"{scratch_dir}/out").collect()
    found = {(r.insight, r.item): r.value for r in rows}
    star = W.star_from_tables(spark, small)
    expected = {("top_winners", r.driver_name): r.wins for r in W.top_winners(star).collect()}
    expected |= {("wins_by_team", r.team_name): r.wins for r in W.wins_by_team(star).collect()}
    expected |= {("races_by_continent", r.continent): r.races for r in W.races_by_continent(star.dim_race).collect()}
    expected |= {("subject_avg_finish_by_season", str(r.year)): r.avg_finish_position for r in W.avg_finish_by_season(star).collect()}
    expected |= {("subject_podium_distribution", str(r.race_position)): r.times for r in W.podium_distribution(star).collect()}
    for name, answer in (
        ("subject_participation_summary", W.participation_summary(star)),
        ("subject_wins", W.subject_wins(star)),
        ("subject_avg_position_change", W.avg_position_change(star)),
    ):
        expected |= {(name, item): value for item, value in answer.first().asDict().items()}
    assert found == pytest.approx(expected) and len(rows) == len(found)
    audit = spark.read.parquet(f"{scratch_dir}/out/star/audit_report")
    assert {r.check_name for r in audit.collect()} >= {"count_dim_race", "orphan_winners_race", "races_without_winner"}


def race_rows(spark, year="2000"):
    """A subject with two races in a year that held only one, so that the audit fails."""
    sheet = {c: "x" for c in ("constructor", "car", "engine_type", "tyre", "event", "driver_number")}
    row = sheet | {"driver_name": W.SUBJECT, "year": year, "grand_prix": "G", "team": "T", "grid_position": "2", "race_position": "1"}
    results = spark.createDataFrame([row | {"race_number": "1"}, row | {"race_number": "2"}])
    winner = {"year": year, "date": "2000-05-01", "grand_prix": "G", "circuit": "C", "continent": "Z", "winner_name": W.SUBJECT, "team": "T", "laps": "9", "time": "1"}
    return results, spark.createDataFrame([winner])


def test_failed_audits_are_stored_and_failed_gates_stop(spark, scratch_dir):
    results, winners = race_rows(spark)
    write_csv(results, f"{scratch_dir}/results")
    write_csv(winners, f"{scratch_dir}/winners")
    rows = R.insights_from_csv(spark, f"{scratch_dir}/results", f"{scratch_dir}/winners", f"{scratch_dir}/out").collect()
    assert ("subject_wins", "subject_wins", 1.0) in [tuple(r) for r in rows]
    failed = spark.read.parquet(f"{scratch_dir}/out/star/audit_report").where("not passed").collect()
    assert [(r.check_name, r.value) for r in failed] == [("results_total", 1)]
    with pytest.raises(DataQualityError, match="results_total"):
        W.build_and_store_star(spark, W.clean_results(results), W.clean_winners(winners), f"{scratch_dir}/strict")
    assert spark.read.parquet(f"{scratch_dir}/strict/audit_report").where("not passed").count() == 1
    write_csv(race_rows(spark, "20")[0], f"{scratch_dir}/bad")
    with pytest.raises(DataQualityError, match="year_range"):
        R.insights_from_csv(spark, f"{scratch_dir}/bad", f"{scratch_dir}/winners", f"{scratch_dir}/none")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        R.insights_from_csv(spark, f"{scratch_dir}/missing", f"{scratch_dir}/winners", f"{scratch_dir}/none")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch_dir}/none/star/dim_race")
