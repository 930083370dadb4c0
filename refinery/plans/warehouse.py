"""Race results warehouse: raw sheets to a checked star schema and its reports.

Two raw inputs, both all-text: per-driver result sheets (``race_results``) and
the list of race winners (``race_winners``). They are cleaned, gated, modelled
into four dimensions and two facts, audited, and queried.

The results fact belongs to one featured driver, the *subject*. Each of the
subject's participations is linked to the race with the same ordinal within its
year, because the result sheets carry no date or circuit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.numbers import (
    parse_date_with_optional_time,
    parse_integral,
    round_half_even_int,
)
from refinery.functions.text import clean_text, strip_ws
from refinery.operators.frames import union_distinct
from refinery.operators.ids import sequential_ids
from refinery.operators.quality import (
    DataQualityError,
    check_rows,
    enforce,
    key_group_violations,
    orphan_count,
)
from refinery.session import read_table, store_table, work_dir

log = logging.getLogger(__name__)

SUBJECT = "Teodor Valmarez"

RESULTS_REQUIRED = ["year", "grand_prix", "race_number", "team", "grid_position", "race_position"]
WINNERS_REQUIRED = ["year", "grand_prix", "winner_name", "team", "date"]
RESULTS_TEXT = ["driver_name", "grand_prix", "team", "constructor", "car", "engine_type", "tyre", "event"]
WINNERS_TEXT = ["grand_prix", "circuit", "continent", "winner_name", "team", "time"]


# ---------------------------------------------------------------- cleaning


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; two columns may not end up with one name."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def _text_or_null(df: DataFrame, name: str) -> Column:
    return clean_text(F.col(name)) if name in df.columns else F.lit(None).cast("string")


def clean_results(raw: DataFrame) -> DataFrame:
    """Typed result sheets with the finish outcome parsed; one row per input row."""
    df = normalize_headers(raw)
    pos_raw = _text_or_null(df, "race_position")
    pos = parse_integral(pos_raw)

    def num(name):
        return parse_integral(_text_or_null(df, name)) if name in df.columns else F.lit(None).cast("int")

    return df.select(
        _text_or_null(df, "driver_name").alias("driver_name"),
        num("race_number").alias("race_number"),
        num("year").alias("year"),
        _text_or_null(df, "grand_prix").alias("grand_prix"),
        _text_or_null(df, "team").alias("team"),
        num("driver_number").alias("driver_number"),
        _text_or_null(df, "constructor").alias("constructor"),
        _text_or_null(df, "car").alias("car"),
        _text_or_null(df, "engine_type").alias("engine_type"),
        _text_or_null(df, "tyre").alias("tyre"),
        num("grid_position").alias("grid_position"),
        pos.alias("race_position"),
        pos_raw.alias("race_position_raw"),
        pos.isNotNull().cast("int").alias("did_finish"),
        _text_or_null(df, "event").alias("event"),
    )


def clean_winners(raw: DataFrame) -> DataFrame:
    """Typed winners list; dates must be ISO (a trailing time is dropped)."""
    df = normalize_headers(raw)
    return df.select(
        parse_integral(_text_or_null(df, "year")).alias("year"),
        parse_date_with_optional_time(_text_or_null(df, "date")).alias("date"),
        _text_or_null(df, "grand_prix").alias("grand_prix"),
        _text_or_null(df, "circuit").alias("circuit"),
        _text_or_null(df, "continent").alias("continent"),
        _text_or_null(df, "winner_name").alias("winner_name"),
        _text_or_null(df, "team").alias("team"),
        round_half_even_int(_text_or_null(df, "laps")).alias("laps"),
        _text_or_null(df, "time").alias("time"),
    )


# ---------------------------------------------------------------- gates


def gate_report(results: DataFrame, winners: DataFrame, raw_results=None, raw_winners=None) -> DataFrame:
    """Not-empty, required-column, year-range and non-blank grand prix checks.

    All checks are computed in one aggregate per table, so each input is scanned once.
    ``raw_*`` give the column names to check for presence (the cleaned frames
    always carry every column).
    """
    parts = []
    for table, df, raw, required in (
        ("results", results, raw_results, RESULTS_REQUIRED),
        ("winners", winners, raw_winners, WINNERS_REQUIRED),
    ):
        present = {c.strip().lower() for c in (raw if raw is not None else df).columns}
        missing = sum(1 for c in required if c not in present)
        year_bad = F.count_if(F.col("year").isNull() | ~F.col("year").between(1900, 2100))
        gp_bad = F.count_if(F.coalesce(strip_ws(F.col("grand_prix")) == "", F.lit(True)))
        agg = df.agg(
            F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias("not_empty"),
            F.lit(missing).cast("bigint").alias("required_columns"),
            year_bad.cast("bigint").alias("year_range"),
            gp_bad.cast("bigint").alias("grand_prix_not_blank"),
        )
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(k).alias("check_name"), F.col(k).alias("violations"))
                            for k in ("not_empty", "required_columns", "year_range", "grand_prix_not_blank")
                        ]
                    )
                ).alias("c"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        F.col("c.check_name").alias("check_name"),
        "table_name",
        F.col("c.violations").alias("violations"),
        (F.col("c.violations") == 0).alias("passed"),
    )


# ---------------------------------------------------------------- star


def dim_season(results: DataFrame, winners: DataFrame) -> DataFrame:
    years = union_distinct(results, winners, column="year")
    return sequential_ids(years, ["year"], "season_id", "int").select("season_id", "year")


def races_in_order(winners: DataFrame) -> DataFrame:
    """One row per (year, date, circuit) with its place in the year; name and continent come from the smallest grand prix."""
    keyed = winners.where(F.col("year").isNotNull() & F.col("date").isNotNull() & F.col("circuit").isNotNull())
    pick = F.min(
        F.struct(
            F.col("grand_prix").isNull().alias("gn"),
            F.col("grand_prix").alias("gp"),
            F.col("continent").isNull().alias("cn"),
            F.col("continent").alias("ct"),
        )
    )
    races = keyed.groupBy("year", "date", "circuit").agg(pick.alias("p"))
    races = races.select("year", "date", "circuit", F.col("p.gp").alias("grand_prix"), F.col("p.ct").alias("continent"))
    return races.withColumn(
        "race_number", F.row_number().over(Window.partitionBy("year").orderBy("date", "circuit")).cast("int")
    )


def dim_race(winners: DataFrame) -> DataFrame:
    """The races of all years, numbered by year, date and circuit."""
    races = sequential_ids(races_in_order(winners), ["year", "date", "circuit"], "race_id", "int")
    return races.select("race_id", "year", "race_number", "grand_prix", "date", "circuit", "continent")


def dim_driver(winners: DataFrame, subject: str = SUBJECT) -> DataFrame:
    spark = winners.sparkSession
    seed = spark.range(1).select(F.lit(subject).cast("string").alias("driver_name"))
    names = union_distinct(winners.select(F.col("winner_name").alias("driver_name")), seed, column="driver_name")
    return sequential_ids(names, ["driver_name"], "driver_id", "int").select("driver_id", "driver_name")


def dim_team(results: DataFrame, winners: DataFrame) -> DataFrame:
    teams = union_distinct(
        results.select(F.col("team").alias("team_name")), winners.select(F.col("team").alias("team_name")), column="team_name"
    )
    return sequential_ids(teams, ["team_name"], "team_id", "int").select("team_id", "team_name")


@dataclass
class Star:
    dim_season: DataFrame
    dim_race: DataFrame
    dim_driver: DataFrame
    dim_team: DataFrame
    fact_winners: DataFrame
    fact_results: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_season": self.dim_season,
            "dim_race": self.dim_race,
            "dim_driver": self.dim_driver,
            "dim_team": self.dim_team,
            "fact_winners": self.fact_winners,
            "fact_results": self.fact_results,
        }


def _keep(df: DataFrame) -> DataFrame:
    return store_table(df, "star")


class LazyStar(Star):
    """A star whose tables are built on first use, each once, and kept.

    Each table is stored in the shared work folder when first used, so the many
    small aggregates of an audit read it instead of re-deriving the dimensions
    from raw text, and a report that needs two tables does not pay for all six.
    No cached table stays behind.
    """

    def __init__(self, results: DataFrame, winners: DataFrame, subject: str = SUBJECT):
        self._results, self._winners, self._subject = results, winners, subject

    @cached_property
    def dim_season(self) -> DataFrame:
        return _keep(dim_season(self._results, self._winners))

    @cached_property
    def dim_race(self) -> DataFrame:
        return _keep(dim_race(self._winners))

    @cached_property
    def dim_driver(self) -> DataFrame:
        return _keep(dim_driver(self._winners, self._subject))

    @cached_property
    def dim_team(self) -> DataFrame:
        return _keep(dim_team(self._results, self._winners))

    @cached_property
    def fact_winners(self) -> DataFrame:
        return _keep(fact_winners(self._winners, self.dim_race, self.dim_season, self.dim_driver, self.dim_team))

    @cached_property
    def fact_results(self) -> DataFrame:
        return _keep(fact_results(self._results, self.dim_race, self.dim_season, self.dim_driver, self.dim_team, self._subject))


def fact_winners(winners: DataFrame, races: DataFrame, seasons: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Each winner row with its four dimension ids; unmatched rows are dropped.

    Dimension joins are plain equi-joins: AQE turns them into broadcast joins
    when the measured dimension size is under the broadcast threshold and keeps
    a sort-merge join otherwise.
    """
    w = winners.where(F.col("year").isNotNull() & F.col("date").isNotNull() & F.col("circuit").isNotNull())
    j = (
        w.join(races.select("race_id", "year", "date", "circuit"), ["year", "date", "circuit"])
        .join(seasons, ["year"])
        .join(drivers, w["winner_name"] == drivers["driver_name"])
        .join(teams, w["team"] == teams["team_name"])
    )
    j = j.select("year", "date", "circuit", "winner_name", "race_id", "season_id", "driver_id", "team_id", "laps", "time")
    j = sequential_ids(
        j,
        ["year", "date", "circuit", "winner_name", "team_id", F.col("laps").asc_nulls_last(), F.col("time").asc_nulls_last()],
        "fact_id",
    )
    return j.select("fact_id", "race_id", "season_id", "driver_id", "team_id", "laps", "time")


def subject_rows(results: DataFrame, subject: str = SUBJECT) -> DataFrame:
    return results.where((F.col("driver_name") == F.lit(subject)) & F.col("year").isNotNull())


def rows_in_order(results: DataFrame, subject: str = SUBJECT) -> DataFrame:
    """The subject's rows with ``season_round``, their place within the year."""
    rows = subject_rows(results, subject)
    rest = [c for c in rows.columns if c not in ("year", "race_number")]
    order = [F.col("race_number").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return rows.withColumn("season_round", F.row_number().over(Window.partitionBy("year").orderBy(*order)).cast("int"))


def fact_results(
    results: DataFrame, races: DataFrame, seasons: DataFrame, drivers: DataFrame, teams: DataFrame, subject: str = SUBJECT
) -> DataFrame:
    """The subject's participations, the n-th of a year linked to the n-th race of that year."""
    rows = rows_in_order(results, subject)
    j = (
        rows.join(
            races.select("race_id", "year", F.col("race_number").alias("season_round")),
            ["year", "season_round"],
        )
        .join(seasons, ["year"])
        .join(teams, rows["team"] == teams["team_name"])
        .join(drivers, rows["driver_name"] == drivers["driver_name"])
    )
    j = j.select(
        "year", "season_round", "race_id", "season_id", "driver_id", "team_id",
        "grid_position", "race_position", "did_finish", "event",
    )
    j = sequential_ids(j, ["year", "season_round"], "fact_id")
    return j.select(
        "fact_id", "race_id", "season_id", "driver_id", "team_id",
        F.col("season_round").alias("race_number"),
        "grid_position", "race_position", "did_finish", "event",
    )


def build_star(results: DataFrame, winners: DataFrame, subject: str = SUBJECT) -> Star:
    """The six star tables from cleaned inputs, each built when first used."""
    return LazyStar(results, winners, subject)


def star_by_name(results: DataFrame, winners: DataFrame, subject: str = SUBJECT) -> Star:
    """The star with names and years in place of ids, for reports that only count.

    It has the rows of :func:`build_star`, but nothing is numbered or stored, so
    a report is one plan over the cleaned inputs.
    """
    years, teams = union_distinct(results, winners, column="year"), [df.select(F.col("team").alias("team_name")) for df in (results, winners)]
    names = winners.select(F.col("winner_name").alias("driver_name"))
    seed = winners.sparkSession.range(1).select(F.lit(subject).alias("driver_name"))
    races = races_in_order(winners).withColumn("race_id", F.struct("year", "date", "circuit"))
    won = winners.na.drop(subset=["year", "date", "circuit", "winner_name", "team"])
    rounds = races.select("race_id", "year", F.col("race_number").alias("season_round"))
    own = rows_in_order(results, subject).where(F.col("team").isNotNull()).join(rounds, ["year", "season_round"])
    return Star(
        dim_season=years.select(F.col("year").alias("season_id"), "year"),
        dim_race=races,
        dim_driver=union_distinct(names, seed, column="driver_name").select(F.col("driver_name").alias("driver_id"), "driver_name"),
        dim_team=union_distinct(*teams, column="team_name").select(F.col("team_name").alias("team_id"), "team_name"),
        fact_winners=won.select(
            F.struct("year", "date", "circuit").alias("race_id"),
            F.col("year").alias("season_id"), F.col("winner_name").alias("driver_id"), F.col("team").alias("team_id"), "laps", "time",
        ),
        fact_results=own.select(
            "race_id", F.col("year").alias("season_id"), F.col("driver_name").alias("driver_id"), F.col("team").alias("team_id"),
            F.col("season_round").alias("race_number"), "grid_position", "race_position", "did_finish", "event",
        ),
    )


def load_clean(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return clean_results(read_table(spark, root, "race_results")), clean_winners(read_table(spark, root, "race_winners"))


def star_from_tables(spark: SparkSession, root: str, subject: str = SUBJECT) -> Star:
    """The star over the stored raw tables; the cleaned inputs are kept, as each feeds several tables."""
    results, winners = load_clean(spark, root)
    return build_star(_keep(results), _keep(winners), subject)


# ---------------------------------------------------------------- audits


_COUNT_NAMES = ("seasons", "races", "drivers", "teams", "winner_facts", "result_facts")


def _named_counts(star: Star) -> DataFrame:
    """(name, n) rows, one per table; each count is its own one-row aggregate."""
    frames = (star.dim_season, star.dim_race, star.dim_driver, star.dim_team, star.fact_winners, star.fact_results)
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("name"), "n") for k, df in zip(_COUNT_NAMES, frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row(named: DataFrame, names) -> DataFrame:
    """Fold (name, n) rows into one row with a column per name."""
    return named.agg(*[F.max(F.when(F.col("name") == k, F.col("n"))).cast("bigint").alias(k) for k in names])


def table_counts(star: Star) -> DataFrame:
    """One row with the size of each table."""
    return _one_row(_named_counts(star), _COUNT_NAMES)


def expected_results(results: DataFrame, subject: str = SUBJECT) -> DataFrame:
    return subject_rows(results, subject).agg(F.count(F.lit(1)).alias("expected_results"))


def count_checks(star: Star, expected: DataFrame | int) -> DataFrame:
    named = _named_counts(star)
    if isinstance(expected, int):
        exp = named.sparkSession.range(1).select(F.lit("expected_results").alias("name"), F.lit(expected).cast("bigint").alias("n"))
    else:
        exp = expected.select(F.lit("expected_results").alias("name"), F.col("expected_results").cast("bigint").alias("n"))
    counts = _one_row(named.unionByName(exp), _COUNT_NAMES + ("expected_results",))
    smallest = F.least("seasons", "races", "drivers", "teams")
    rows = F.array(
        F.struct(F.lit("dims_not_empty").alias("check_name"), smallest.alias("actual"), F.lit(1).cast("bigint").alias("expected")),
        F.struct(F.lit("winners_cover_races").alias("check_name"), F.col("winner_facts").alias("actual"), F.col("races").alias("expected")),
        F.struct(F.lit("results_total").alias("check_name"), F.col("result_facts").alias("actual"), F.col("expected_results").alias("expected")),
    )
    out = counts.select(F.inline(rows))
    passed = F.when(F.col("check_name") == "results_total", F.col("actual") == F.col("expected")).otherwise(
        F.col("actual") >= F.col("expected")
    )
    return out.withColumn("passed", passed)


def orphan_report(star: Star) -> DataFrame:
    dims = {"race": (star.dim_race, "race_id"), "driver": (star.dim_driver, "driver_id"), "team": (star.dim_team, "team_id")}
    parts = []
    for fact_name, fact in (("winners", star.fact_winners), ("results", star.fact_results)):
        for dim_name, (dim, key) in dims.items():
            parts.append(
                orphan_count(fact, dim, key).select(
                    F.lit(fact_name).alias("fact_table"), F.lit(dim_name).alias("dimension"), "violations"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def grain_report(star: Star) -> DataFrame:
    a = key_group_violations(star.dim_race, ["year", "date", "circuit"]).select(
        F.lit("dup_race_key").alias("check_name"), "violations"
    )
    b = key_group_violations(star.fact_results, ["race_id"]).select(
        F.lit("dup_results_per_race").alias("check_name"), "violations"
    )
    return a.unionByName(b).withColumn("passed", F.col("violations") == 0)


def races_without_winner(star: Star) -> DataFrame:
    return star.dim_race.join(star.fact_winners.select("race_id"), "race_id", "left_anti").select(
        "race_id", "year", "date", "circuit", "grand_prix"
    )


# Declared constraints of the six tables: primary key, unique keys, not-null columns.
STAR_CONSTRAINTS = {
    "dim_season": (["season_id"], [["year"]], ["season_id", "year"]),
    "dim_race": (["race_id"], [["year", "date", "circuit"]], ["race_id", "year", "grand_prix", "date", "circuit"]),
    "dim_driver": (["driver_id"], [["driver_name"]], ["driver_id", "driver_name"]),
    "dim_team": (["team_id"], [["team_name"]], ["team_id", "team_name"]),
    "fact_winners": (["fact_id"], [], ["fact_id", "race_id", "season_id", "driver_id", "team_id"]),
    "fact_results": (["fact_id"], [], ["fact_id", "race_id", "season_id", "driver_id", "team_id"]),
}


def _table_constraints(table: str, df: DataFrame) -> DataFrame:
    """Every constraint of one table from a single grouping-sets aggregate.

    Each key (primary or unique) and each not-null column is one grouping set,
    so the table is scanned and shuffled once: duplicated key groups are groups
    with more than one row, and a column's null count is the size of its null
    group.
    """
    pk, uniques, not_null = STAR_CONSTRAINTS[table]
    checks = [("primary_key", pk)] + [("unique", u) for u in uniques] + [("not_null", [c]) for c in not_null]
    cols = sorted({c for _, keys in checks for c in keys})
    sets = []
    for _, keys in checks:
        if keys not in sets:
            sets.append(keys)
    gid = F.grouping_id(*cols)
    groups = df.groupingSets([[F.col(c) for c in keys] for keys in sets], *cols).agg(
        F.count(F.lit(1)).alias("_n"), gid.alias("_gid")
    )

    def set_id(keys):
        # grouping_id sets a bit (most significant first) for each column not in the set.
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)

    aggs = []
    for i, (kind, keys) in enumerate(checks):
        in_set = F.col("_gid") == set_id(keys)
        any_null = F.lit(False)
        for c in keys:
            any_null = any_null | F.col(c).isNull()
        if kind == "not_null":
            v = F.sum(F.when(in_set & any_null, F.col("_n")).otherwise(0))
        else:
            v = F.count_if(in_set & (F.col("_n") > 1) & ~any_null)
            if kind == "primary_key":
                v = v + F.sum(F.when(in_set & any_null, F.col("_n")).otherwise(0))
            else:
                v = v + F.count_if(in_set & any_null & (F.col("_n") > 1))
        aggs.append(F.coalesce(v, F.lit(0)).cast("bigint").alias(f"v{i}"))
    row = groups.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f"{kind}:{table}:{','.join(keys)}").alias("constraint_name"),
                        F.lit(table).alias("table_name"),
                        F.col(f"v{i}").alias("violations"),
                    )
                    for i, (kind, keys) in enumerate(checks)
                ]
            )
        )
    )


def constraint_report(star: Star) -> DataFrame:
    """Violations of every declared constraint, computed before anything is written."""
    parts = [_table_constraints(table, df) for table, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def audit_report(star: Star, expected: DataFrame | int) -> DataFrame:
    """The post-load audit as (check_name, value, passed) rows."""
    counts = table_counts(star)
    count_rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f"count_{t}").alias("check_name"), F.col(c).alias("value"), F.lit(True).alias("passed"))
                    for t, c in (
                        ("dim_season", "seasons"), ("dim_race", "races"), ("dim_driver", "drivers"),
                        ("dim_team", "teams"), ("fact_winners", "winner_facts"), ("fact_results", "result_facts"),
                    )
                ]
            )
        )
    )
    checks = count_checks(star, expected).select("check_name", F.col("actual").alias("value"), "passed")
    orphans = orphan_report(star).select(
        F.concat(F.lit("orphan_"), F.col("fact_table"), F.lit("_"), F.col("dimension")).alias("check_name"),
        F.col("violations").alias("value"),
        "passed",
    )
    grain = grain_report(star).select("check_name", F.col("violations").alias("value"), "passed")
    uncovered = races_without_winner(star).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("races_without_winner").alias("check_name"), "value", (F.col("value") == 0).alias("passed")
    )
    return count_rows.unionByName(checks).unionByName(orphans).unionByName(grain).unionByName(uncovered)


# ---------------------------------------------------------------- analytics


def top_winners(star: Star, k: int = 10) -> DataFrame:
    wins = star.fact_winners.join(star.dim_driver, "driver_id").groupBy("driver_name").agg(F.count(F.lit(1)).alias("wins"))
    return wins.orderBy(F.col("wins").desc(), F.col("driver_name").asc()).limit(k)


def wins_by_team(star: Star) -> DataFrame:
    wins = star.fact_winners.join(star.dim_team, "team_id").groupBy("team_name").agg(F.count(F.lit(1)).alias("wins"))
    return wins.orderBy(F.col("wins").desc(), F.col("team_name").asc())


def _subject_driver(star: Star, subject: str) -> DataFrame:
    return star.dim_driver.where(F.col("driver_name") == F.lit(subject)).select("driver_id")


def subject_wins(star: Star, subject: str = SUBJECT) -> DataFrame:
    return star.fact_winners.join(_subject_driver(star, subject), "driver_id", "left_semi").agg(
        F.count(F.lit(1)).alias("subject_wins")
    )


def participation_summary(star: Star) -> DataFrame:
    return star.fact_results.agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(F.when(F.col("did_finish") == 0, 1).otherwise(0)).cast("bigint").alias("dnfs"),
    )


def avg_finish_by_season(star: Star) -> DataFrame:
    fin = star.fact_results.where(F.col("did_finish") == 1).join(star.dim_season, "season_id")
    return fin.groupBy("year").agg(F.avg("race_position").alias("avg_finish_position")).orderBy("year")


def podium_distribution(star: Star, top: int = 3) -> DataFrame:
    fin = star.fact_results.where((F.col("did_finish") == 1) & (F.col("race_position") <= top))
    return fin.groupBy("race_position").agg(F.count(F.lit(1)).alias("times")).orderBy("race_position")


def races_by_continent(races: DataFrame) -> DataFrame:
    return races.groupBy("continent").agg(F.count(F.lit(1)).alias("races"))


def avg_position_change(star: Star) -> DataFrame:
    fin = star.fact_results.where((F.col("did_finish") == 1) & F.col("grid_position").isNotNull())
    return fin.agg(F.avg(F.col("race_position") - F.col("grid_position")).alias("avg_position_change"))


def subject_season_report(star: Star, subject: str = SUBJECT) -> DataFrame:
    per_year = star.fact_results.join(star.dim_season, "season_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("did_finish") == 1).alias("finishes"),
        F.count_if(F.col("did_finish") == 0).alias("dnfs"),
        F.count_if((F.col("did_finish") == 1) & (F.col("race_position") <= 3)).alias("podiums"),
        F.avg(F.when(F.col("did_finish") == 1, F.col("race_position"))).alias("avg_finish"),
    )
    wins = (
        star.fact_winners.join(_subject_driver(star, subject), "driver_id", "left_semi")
        .join(star.dim_season, "season_id")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    out = per_year.join(wins, "year", "left").withColumn("wins", F.coalesce("wins", F.lit(0)).cast("bigint"))
    return out.select(
        "year",
        *[F.col(c).cast("bigint").alias(c) for c in ("races", "finishes", "dnfs", "podiums")],
        "avg_finish",
        "wins",
    ).orderBy("year")


def driver_career_summary(results: DataFrame) -> DataFrame:
    r = results.where(F.col("driver_name").isNotNull())
    return r.groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("did_finish") == 1).alias("finishes"),
        F.count_if(F.lower("race_position_raw") == "ab").alias("retirements"),
        F.min("race_position").alias("best_finish"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("year").alias("seasons"),
    )


def retirement_causes(results: DataFrame) -> DataFrame:
    r = results.where(F.col("did_finish") == 0)
    out = r.groupBy("event").agg(F.count(F.lit(1)).alias("retirements"), F.countDistinct("driver_name").alias("drivers"))
    return out.orderBy(F.col("retirements").desc(), F.col("event").asc_nulls_last())


# ---------------------------------------------------------------- jobs


def stage_sources(spark: SparkSession, raw_results: DataFrame, raw_winners: DataFrame, out_dir: str) -> DataFrame:
    """Clean both inputs, gate them, and write the staged tables only if every gate passes.

    Every check is computed before stopping; a failure raises with the failed
    checks named, and nothing is written.
    """
    results, winners = clean_results(raw_results), clean_winners(raw_winners)
    report = gate_report(results, winners, raw_results, raw_winners)
    rows = report.collect()  # eight rows
    enforce(rows, "staging gates")
    results.write.mode("overwrite").parquet(f"{out_dir}/results")
    winners.write.mode("overwrite").parquet(f"{out_dir}/winners")
    return spark.createDataFrame(rows, report.schema)


# Columns of the stored tables. Races and facts lie in one folder per year.
STAR_COLUMNS = {
    "dim_season": "season_id int, year int",
    "dim_race": "race_id int, year int, race_number int, grand_prix string, date date, circuit string, continent string",
    "dim_driver": "driver_id int, driver_name string",
    "dim_team": "team_id int, team_name string",
    "fact_winners": "fact_id bigint, race_id int, season_id int, driver_id int, team_id int, laps int, time string",
    "fact_results": "fact_id bigint, race_id int, season_id int, driver_id int, team_id int, "
    "race_number int, grid_position int, race_position int, did_finish int, event string",
}


def write_star(star: Star, out_dir: str) -> None:
    """Replace the six stored tables; sorting by year and id spreads a big year over several files."""
    for name, df in star.tables().items():
        writer = df.write
        if name in ("dim_race", "fact_winners", "fact_results"):
            if "year" not in df.columns:
                df = df.join(star.dim_season, "season_id")
            writer = df.repartitionByRange("year", "race_id").write.partitionBy("year")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out_dir}/{name}")


def stored_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """One table of a stored star; facts come with their ``year``. Stays readable when it has no rows."""
    columns = STAR_COLUMNS[name]
    if name.startswith("fact_"):
        columns += ", year int"
    df = spark.read.schema(columns).parquet(f"{star_dir}/{name}")
    df = df.select(*[c.split()[0] for c in columns.split(", ")])
    return df.where(F.col("fact_id").isNotNull()) if name.startswith("fact_") else df


def stored_star(spark: SparkSession, star_dir: str) -> Star:
    """The six tables of a star stored under ``star_dir``."""
    tables = {name: stored_table(spark, star_dir, name) for name in STAR_COLUMNS}
    return Star(**{name: df.drop("year") if name.startswith("fact_") else df for name, df in tables.items()})


def build_and_store_star(
    spark: SparkSession,
    results: DataFrame,
    winners: DataFrame,
    out_dir: str,
    subject: str = SUBJECT,
    stop_on_failed_audit: bool = True,
) -> DataFrame:
    """Build the star, check constraints, replace the six tables, then audit what was written.

    The tables checked are the tables written: each is stored when first
    built, so the writes reuse it instead of deriving it again. The audit reads
    the written tables back, so it checks what is stored. Its result is a fixed
    list of about twenty named checks, returned as rows and stored in
    ``<out_dir>/audit_report``; failed ones raise, or are only logged if
    ``stop_on_failed_audit`` is false.
    """
    lazy = build_star(results, winners, subject)
    constraints = check_rows(constraint_report(lazy))
    enforce(constraints, "star constraints")
    write_star(lazy, out_dir)
    stored = stored_star(spark, out_dir)
    for name, df in stored.tables().items():
        df.createOrReplaceTempView(name)
    audit_report(stored, expected_results(results, subject)).write.mode("overwrite").parquet(f"{out_dir}/audit_report")
    audit = spark.read.parquet(f"{out_dir}/audit_report")
    try:
        enforce(audit.collect(), "star audit")
    except DataQualityError as problem:
        if stop_on_failed_audit:
            raise
        log.warning("%s", problem)
    return audit


# ---------------------------------------------------------------- table entry points


def run_clean_race_results(spark: SparkSession, root: str) -> DataFrame:
    return clean_results(read_table(spark, root, "race_results"))


def run_clean_race_winners(spark: SparkSession, root: str) -> DataFrame:
    return clean_winners(read_table(spark, root, "race_winners"))


def run_race_gate_report(spark: SparkSession, root: str) -> DataFrame:
    raw_r, raw_w = read_table(spark, root, "race_results"), read_table(spark, root, "race_winners")
    return gate_report(clean_results(raw_r), clean_winners(raw_w), raw_r, raw_w)


def run_stage_race_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "staged_race_sources")
    return stage_sources(spark, read_table(spark, root, "race_results"), read_table(spark, root, "race_winners"), out_dir)


def run_dim_season(spark: SparkSession, root: str) -> DataFrame:
    results, winners = load_clean(spark, root)
    return dim_season(results, winners)


def run_dim_race(spark: SparkSession, root: str) -> DataFrame:
    return dim_race(clean_winners(read_table(spark, root, "race_winners")))


def run_dim_driver(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return dim_driver(clean_winners(read_table(spark, root, "race_winners")), subject)


def run_dim_team(spark: SparkSession, root: str) -> DataFrame:
    results, winners = load_clean(spark, root)
    return dim_team(results, winners)


def run_fact_winners(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return star_from_tables(spark, root, subject).fact_winners


def run_fact_results(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return star_from_tables(spark, root, subject).fact_results


def run_build_race_star(spark: SparkSession, root: str, out_dir: str | None = None, subject: str = SUBJECT) -> DataFrame:
    results, winners = load_clean(spark, root)
    return build_and_store_star(spark, results, winners, out_dir or work_dir(spark, "race_star"), subject)


def run_star_table_counts(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return table_counts(star_from_tables(spark, root, subject))


def run_star_count_checks(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    results, winners = load_clean(spark, root)
    return count_checks(build_star(results, winners, subject), expected_results(results, subject))


def run_star_orphan_report(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return orphan_report(star_from_tables(spark, root, subject))


def run_star_grain_report(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return grain_report(star_from_tables(spark, root, subject))


def run_races_without_winner(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return races_without_winner(star_from_tables(spark, root, subject))


def run_star_constraint_report(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return constraint_report(star_from_tables(spark, root, subject))


def run_top_winners(spark: SparkSession, root: str, k: int = 10, subject: str = SUBJECT) -> DataFrame:
    return top_winners(star_by_name(*load_clean(spark, root), subject), k)


def run_wins_by_team(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return wins_by_team(star_by_name(*load_clean(spark, root), subject))


def run_subject_wins(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return subject_wins(star_by_name(*load_clean(spark, root), subject), subject)


def run_subject_participation_summary(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return participation_summary(star_by_name(*load_clean(spark, root), subject))


def run_subject_avg_finish_by_season(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return avg_finish_by_season(star_by_name(*load_clean(spark, root), subject))


def run_subject_podium_distribution(spark: SparkSession, root: str, top: int = 3, subject: str = SUBJECT) -> DataFrame:
    return podium_distribution(star_by_name(*load_clean(spark, root), subject), top)


def run_races_by_continent(spark: SparkSession, root: str) -> DataFrame:
    return races_by_continent(dim_race(clean_winners(read_table(spark, root, "race_winners"))))


def run_subject_avg_position_change(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return avg_position_change(star_by_name(*load_clean(spark, root), subject))


def run_subject_season_report(spark: SparkSession, root: str, subject: str = SUBJECT) -> DataFrame:
    return subject_season_report(star_by_name(*load_clean(spark, root), subject), subject)


def run_driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return driver_career_summary(clean_results(read_table(spark, root, "race_results")))


def run_retirement_causes(spark: SparkSession, root: str) -> DataFrame:
    return retirement_causes(clean_results(read_table(spark, root, "race_results")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what some of the queries above return; tests compare them.


def _clean_sql(c: str) -> str:
    """Text cleaning: no-break spaces to spaces, Unicode edges trimmed, empty to null."""
    return f"nullif(regexp_replace(replace({c}, chr(160), ' '), '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), '')"


def _int_sql(c: str) -> str:
    v = _clean_sql(c)
    d = f"TRY_CAST({v} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]*)?') AND {d} = floor({d}) THEN CAST({d} AS INTEGER) END"


_RESULTS_CTE = f"""
WITH r AS (
  SELECT {_clean_sql('driver_name')} AS driver_name, {_int_sql('year')} AS year,
         {_clean_sql('race_position')} AS pos_raw, {_int_sql('race_position')} AS pos,
         {_clean_sql('event')} AS event, {_clean_sql('team')} AS team
  FROM race_results
)"""

_WINNERS_CTE = f"""
WITH w AS (
  SELECT {_int_sql('year')} AS year,
         CASE WHEN regexp_full_match({_clean_sql('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
              THEN CAST(try_strptime(substr({_clean_sql('date')}, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         {_clean_sql('grand_prix')} AS grand_prix, {_clean_sql('circuit')} AS circuit,
         {_clean_sql('continent')} AS continent, {_clean_sql('winner_name')} AS winner_name,
         {_clean_sql('team')} AS team
  FROM race_winners
), facts AS (
  SELECT * FROM w
  WHERE year IS NOT NULL AND date IS NOT NULL AND circuit IS NOT NULL AND winner_name IS NOT NULL AND team IS NOT NULL
)"""

DRIVER_CAREER_SUMMARY_SQL = _RESULTS_CTE + """
SELECT driver_name, count(*) AS starts, count(pos) AS finishes,
       count(*) FILTER (WHERE lower(pos_raw) = 'ab') AS retirements, min(pos) AS best_finish,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS seasons
FROM r WHERE driver_name IS NOT NULL GROUP BY driver_name
"""

RETIREMENT_CAUSES_SQL = _RESULTS_CTE + """
SELECT event, count(*) AS retirements, count(DISTINCT driver_name) AS drivers
FROM r WHERE pos IS NULL GROUP BY event ORDER BY retirements DESC, event NULLS LAST
"""

DIM_SEASON_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS season_id, year FROM (
  SELECT DISTINCT y AS year FROM (
    SELECT {_int_sql('year')} AS y FROM race_results UNION ALL SELECT {_int_sql('year')} FROM race_winners
  ) WHERE y IS NOT NULL
)"""

TOP_WINNERS_SQL = _WINNERS_CTE + """
SELECT winner_name AS driver_name, count(*) AS wins FROM facts
GROUP BY winner_name ORDER BY wins DESC, driver_name LIMIT 10
"""

WINS_BY_TEAM_SQL = _WINNERS_CTE + """
SELECT team AS team_name, count(*) AS wins FROM facts GROUP BY team ORDER BY wins DESC, team_name
"""

SUBJECT_WINS_SQL = _WINNERS_CTE + f"""
SELECT count(*) AS subject_wins FROM facts WHERE winner_name = '{SUBJECT}'
"""

RACES_BY_CONTINENT_SQL = _WINNERS_CTE + """
, races AS (
  SELECT continent, row_number() OVER (
    PARTITION BY year, date, circuit ORDER BY grand_prix NULLS LAST, continent NULLS LAST) AS k
  FROM w WHERE year IS NOT NULL AND date IS NOT NULL AND circuit IS NOT NULL
)
SELECT continent, count(*) AS races FROM races WHERE k = 1 GROUP BY continent
"""

DIM_DRIVER_SQL = _WINNERS_CTE + f"""
, names AS (SELECT winner_name AS driver_name FROM w WHERE winner_name IS NOT NULL UNION SELECT '{SUBJECT}')
SELECT CAST(row_number() OVER (ORDER BY driver_name) AS INTEGER) AS driver_id, driver_name FROM names
"""

DIM_TEAM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS team_id, team_name FROM (
  SELECT {_clean_sql('team')} AS team_name FROM race_results
  UNION SELECT {_clean_sql('team')} FROM race_winners
) WHERE team_name IS NOT NULL
"""

_RACES_CTE = _WINNERS_CTE + """
, picked AS (
  SELECT year, date, circuit, grand_prix, continent, row_number() OVER (
    PARTITION BY year, date, circuit ORDER BY grand_prix NULLS LAST, continent NULLS LAST) AS k
  FROM w WHERE year IS NOT NULL AND date IS NOT NULL AND circuit IS NOT NULL
), races AS (
  SELECT CAST(row_number() OVER (ORDER BY year, date, circuit) AS INTEGER) AS race_id, year,
         CAST(row_number() OVER (PARTITION BY year ORDER BY date, circuit) AS INTEGER) AS race_number,
         grand_prix, date, circuit, continent
  FROM picked WHERE k = 1
)"""

DIM_RACE_SQL = _RACES_CTE + """
SELECT race_id, year, race_number, grand_prix, date, circuit, continent FROM races
"""

RACES_WITHOUT_WINNER_SQL = _RACES_CTE + """
SELECT race_id, year, date, circuit, grand_prix FROM races r
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.year = r.year AND f.date = r.date AND f.circuit = r.circuit)
"""

_RESULT_TEXT_SQL = ["driver_name", "grand_prix", "team", "constructor", "car", "engine_type", "tyre", "event"]

# The subject's result rows numbered within each year and linked to the race of that ordinal.
_FACT_RESULTS_CTE = _RACES_CTE + f"""
, rr AS (
  SELECT {_clean_sql('driver_name')} AS driver_name, {_int_sql('race_number')} AS race_number, {_int_sql('year')} AS year,
         {_clean_sql('grand_prix')} AS grand_prix, {_clean_sql('team')} AS team, {_int_sql('driver_number')} AS driver_number,
         {_clean_sql('constructor')} AS constructor, {_clean_sql('car')} AS car, {_clean_sql('engine_type')} AS engine_type,
         {_clean_sql('tyre')} AS tyre, {_int_sql('grid_position')} AS grid_position, {_int_sql('race_position')} AS race_position,
         {_clean_sql('race_position')} AS race_position_raw,
         CAST({_int_sql('race_position')} IS NOT NULL AS INTEGER) AS did_finish, {_clean_sql('event')} AS event
  FROM race_results
), sub AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY race_number NULLS LAST,
    driver_name NULLS FIRST, grand_prix NULLS FIRST, team NULLS FIRST, driver_number NULLS FIRST,
    constructor NULLS FIRST, car NULLS FIRST, engine_type NULLS FIRST, tyre NULLS FIRST,
    grid_position NULLS FIRST, race_position NULLS FIRST, race_position_raw NULLS FIRST,
    did_finish NULLS FIRST, event NULLS FIRST) AS season_round
  FROM rr WHERE driver_name = '{SUBJECT}' AND year IS NOT NULL
), fr AS (
  SELECT s.*, r.race_id FROM sub s JOIN races r ON r.year = s.year AND r.race_number = s.season_round
  WHERE s.team IS NOT NULL
)"""

SUBJECT_PARTICIPATION_SQL = _FACT_RESULTS_CTE + """
SELECT count(*) AS total_races, sum(CASE WHEN did_finish = 0 THEN 1 ELSE 0 END) AS dnfs FROM fr
"""

SUBJECT_PODIUM_SQL = _FACT_RESULTS_CTE + """
SELECT race_position, count(*) AS times FROM fr WHERE did_finish = 1 AND race_position <= 3 GROUP BY 1 ORDER BY 1
"""

SUBJECT_AVG_FINISH_SQL = _FACT_RESULTS_CTE + """
SELECT year, avg(race_position) AS avg_finish_position FROM fr WHERE did_finish = 1 GROUP BY year ORDER BY year
"""

SUBJECT_AVG_CHANGE_SQL = _FACT_RESULTS_CTE + """
SELECT avg(race_position - grid_position) AS avg_position_change FROM fr WHERE did_finish = 1 AND grid_position IS NOT NULL
"""
