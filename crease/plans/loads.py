"""History and incremental loads of the five batch feeds into silver.

Every load follows one shape: read a slice in its delivery format, gate what
must be checked on raw text (malformed dates), stage the slice as a numbered
version, read that version back, clean it, gate it, then append (history) or
merge (increments) into the silver table.  A rejected slice leaves an audit
row and the table untouched; the failure is returned in the load report.

Whether an increment of a plain table is accepted depends on its own rows only,
so all new slices are gated side by side and the accepted ones merged at once,
the last one winning.  Players are merged slice by slice, as a late row is
judged against the history that earlier slices left.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import is_malformed_mdy, parse_mdy, season_start_date
from crease.functions.numbers import flag_to_boolean, lenient_int
from crease.functions.text import name_initials
from crease.operators.keys import with_surrogate_keys
from crease.operators.quality import (
    Check,
    GateFailed,
    allowed_values,
    enforce,
    min_age,
    not_null,
    quality_report,
)
from crease.operators.scd2 import HistoryConflict, scd2_initial, scd2_merge
from crease.operators.staging import CHANGE, VERSION, read_staged, stage_append
from crease.operators.transforms import conditional_override, exclude_value, recode_values, single_version
from crease.operators.upsert import collapse_repeats, upsert
from crease.plans.context import LeagueRun
from crease.session import written
from crease.sources.feeds import HISTORY_SLICE, slice_version

# Day on which the minimum-age gate measures age, and the minimum age.
AGE_AS_OF = _dt.date(2020, 1, 1)
MIN_AGE = 16

# Values the results feed may hold after normalisation.
TOSS_VALUES = ["bat", "field"]
WIN_TYPE_VALUES = ["runs", "wickets", "tie", "no result"]


# Notes kept with snapshots: the history repeats were collapsed; a slice was rejected.
COLLAPSED = "collapsed"
REJECTED = "rejected:"


class TargetNotEmpty(Exception):
    """A one-time history load found rows already in its target."""


@dataclass(frozen=True)
class FeedLoad:
    """How one feed is staged, cleaned, gated and keyed into silver."""

    feed: str
    table: str
    staging: str
    stage_columns: list[tuple[str, str]]
    silver_schema: str
    surrogate_key: str
    keys: list[str]
    clean: Callable[[DataFrame], DataFrame]
    checks: Callable[[bool], list[Check]]
    raw_checks: Callable[[], list[Check]] = lambda: []
    pre_stage: Callable[[DataFrame], DataFrame] = lambda df: df
    history_shape: Callable[[DataFrame], DataFrame] | None = None
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    # Rows of the history, repeats collapsed, that the increments start from.
    opening: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def silver_columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.silver_schema.split(",")]


@dataclass
class SliceOutcome:
    load_slice: str
    version: int
    accepted: bool
    reason: str | None = None


@dataclass
class LoadReport:
    table: DataFrame
    slices: list[SliceOutcome] = field(default_factory=list)
    # Version and table after each accepted slice, where slices are merged in turn.
    snapshots: list[tuple[int, DataFrame]] = field(default_factory=list)


def last_appended(keys: list[str], surrogate_key: str) -> Callable[[DataFrame], DataFrame]:
    """Of different history rows with one key, the one appended last stays."""
    def last(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), surrogate_key).alias("row"))
                .select("row.*"))
    return last


def gate(df: DataFrame, checks: list[Check]) -> None:
    """Run all checks in one aggregation and raise if any failed."""
    if checks:
        enforce(quality_report(df, checks))


def unique_key_gate(df: DataFrame, keys: list[str]) -> None:
    """Reject a batch in which one key still has two different rows."""
    batch_gate(df, [], keys)


def batch_gate(df: DataFrame, checks: list[Check], keys: list[str]) -> None:
    """Row checks and the one-row-per-key rule in a single job.

    Rows are first counted per key, with each check's violations, so a hot
    key collapses map-side before the shuffle; a global sum then gives the
    batch totals and the number of keys holding two different rows.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.coalesce(c.violated, F.lit(False))).alias(f"__v{i}") for i, c in enumerate(checks)])
    totals = per_key.agg(F.sum("__n").alias("rows"), F.count_if(F.col("__n") > 1).alias("dups"),
                         *[F.sum(f"__v{i}").alias(f"v{i}") for i in range(len(checks))]).first()
    rows = int(totals["rows"] or 0)
    failed = [{"check": c.name, "column": c.column, "rows": rows, "violations": int(totals[f"v{i}"])}
              for i, c in enumerate(checks) if totals[f"v{i}"]]
    if totals["dups"]:
        failed.append({"check": "unique_key", "column": ",".join(keys), "rows": rows,
                       "violations": int(totals["dups"])})
    if failed:
        raise GateFailed(failed)


# --- team -----------------------------------------------------------------

def _clean_team(b: DataFrame) -> DataFrame:
    name = F.lower(F.col("Team_Name"))
    return b.select("Team_Id", name.alias("Team_Name"), name_initials(name).alias("Team_Name_Short"))


TEAM = FeedLoad(
    feed="team_feed", table="Team", staging="stg_team",
    stage_columns=[("Team_Id", "int"), ("Team_Name", "string")],
    silver_schema="id bigint, Team_Id int, Team_Name string, Team_Name_Short string",
    surrogate_key="id", keys=["Team_Id"],
    clean=_clean_team,
    checks=lambda history: [not_null("Team_Id")],
    opening=last_appended(["Team_Id"], "id"),
)


# --- player (type-2 dimension) ------------------------------------------------

def _clean_player(b: DataFrame) -> DataFrame:
    return (b.withColumn("Player_Name", F.initcap("Player_Name"))
            .withColumn("effc_start_dt", season_start_date("Season_year")))


def _player_checks(history: bool) -> list[Check]:
    season = Check("integer_season", "Season_year", F.col("Season_year").isNull())
    return [season, min_age("DOB", F.col("DOB"), AGE_AS_OF, MIN_AGE)]


_PLAYER_ATTRS = ["Player_Id", "Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name", "Player_team"]


def _player_history_shape(cleaned: DataFrame) -> DataFrame:
    rows = cleaned.dropDuplicates()
    unique_key_gate(rows, ["Player_Id", "Season_year"])
    return scd2_initial(rows.select(*_PLAYER_ATTRS, "effc_start_dt"), "Player_Id", "Player_team")


def _player_merge(table: DataFrame, cleaned: DataFrame) -> DataFrame:
    return scd2_merge(table, cleaned.select(*_PLAYER_ATTRS, "effc_start_dt"), "Player_Id", "Player_team", "Player_SK")


PLAYER = FeedLoad(
    feed="player_feed", table="player", staging="stg_player",
    stage_columns=[("Player_Id", "bigint"), ("Player_Name", "string"), ("DOB", "date"),
                   ("Batting_hand", "string"), ("Bowling_skill", "string"), ("Country_Name", "string"),
                   ("Player_team", "string"), ("Season_year", "int")],
    silver_schema=("Player_SK bigint, Player_Id bigint, Player_Name string, DOB date, Batting_hand string, "
                   "Bowling_skill string, Country_Name string, Player_team string, effc_start_dt date, "
                   "effc_end_dt date"),
    surrogate_key="Player_SK", keys=["Player_Id"],
    clean=_clean_player,
    checks=_player_checks,
    raw_checks=lambda: [Check("valid_date", "DOB", is_malformed_mdy(F.col("DOB")))],
    pre_stage=lambda raw: raw.withColumn("DOB", parse_mdy("DOB")),
    history_shape=_player_history_shape,
    merge=_player_merge,
)


# --- match schedule -----------------------------------------------------------

# Of different history rows for one match the greatest counts, in this order.
_SCHEDULE_ORDER = ["match_date", "Team1", "Team2", "Season_Year", "Venue_Name", "City_Name", "Country_Name"]


def _latest_schedule(rows: DataFrame) -> DataFrame:
    """The row of each match with the latest date; rows without an id all stay."""
    unknown = F.when(F.col("match_id").isNull(), F.col("match_schedule_sk"))
    latest = rows.groupBy("match_id", unknown.alias("unknown")).agg(
        F.max(F.struct(*_SCHEDULE_ORDER, "match_schedule_sk")).alias("row"))
    return latest.select("match_id", "row.*").select(*rows.columns)


SCHEDULE = FeedLoad(
    feed="schedule_feed", table="match_schedule", staging="stg_match_schedule",
    stage_columns=[("match_id", "bigint"), ("Team1", "string"), ("Team2", "string"), ("match_date", "date"),
                   ("Season_Year", "string"), ("Venue_Name", "string"), ("City_Name", "string"),
                   ("Country_Name", "string")],
    silver_schema=("match_schedule_sk bigint, match_id bigint, Team1 string, Team2 string, match_date date, "
                   "Season_Year string, Venue_Name string, City_Name string, Country_Name string"),
    surrogate_key="match_schedule_sk", keys=["match_id"],
    clean=lambda b: b,
    checks=lambda history: [] if history else [not_null("match_id")],
    raw_checks=lambda: [Check("valid_date", "match_date", is_malformed_mdy(F.col("match_date")))],
    pre_stage=lambda raw: raw.withColumn("match_date", parse_mdy("match_date")),
    opening=_latest_schedule,
)


# --- match status -------------------------------------------------------------

def normalise_result_values(df: DataFrame) -> DataFrame:
    """Lowercase toss, win type and outcome, mark ties and recode ``run``."""
    df = df.withColumns({c: F.lower(F.col(c)) for c in ("Toss_Name", "Win_Type", "Outcome_Type")})
    df = conditional_override(df, "Win_Type", "Outcome_Type", ["tied"], "tie")
    return recode_values(df, "Win_Type", {"run": "runs"})


def normalise_results(df: DataFrame) -> DataFrame:
    """Normalised results without abandoned matches or those lacking an outcome.

    The drop only removes rows, so recoding before or after it is the same.
    """
    return exclude_value(normalise_result_values(df), "Outcome_Type", "abandoned")


def _clean_status(b: DataFrame) -> DataFrame:
    return (normalise_results(b)
            .withColumn("ManOfMach", lenient_int("ManOfMach", "bigint"))
            .withColumn("Win_Margin", lenient_int("Win_Margin", "int")))


def status_checks(history: bool = True) -> list[Check]:
    return [allowed_values("Toss_Name", TOSS_VALUES), allowed_values("Win_Type", WIN_TYPE_VALUES),
            not_null("match_id")]


STATUS = FeedLoad(
    feed="status_feed", table="match_status", staging="stg_match_status",
    stage_columns=[("match_id", "bigint"), ("Toss_winner", "string"), ("match_winner", "string"),
                   ("Toss_Name", "string"), ("Win_Type", "string"), ("Outcome_Type", "string"),
                   ("ManOfMach", "string"), ("Win_Margin", "string")],
    silver_schema=("match_status_sk bigint, match_id bigint, Toss_winner string, match_winner string, "
                   "Toss_Name string, Win_Type string, Outcome_Type string, ManOfMach bigint, Win_Margin int"),
    surrogate_key="match_status_sk", keys=["match_id"],
    clean=_clean_status,
    checks=status_checks,
    opening=last_appended(["match_id"], "match_status_sk"),
)


# --- player appearances ---------------------------------------------------------

_APPEARANCE_TEXT = ["Match_Id", "Player_Id", "Role_Desc", "Opposit_Team", "Season_year", "is_manofThematch",
                    "IsPlayers_Team_won", "Batting_Status", "Bowling_Status", "Player_Captain",
                    "Opposit_captain", "Player_keeper", "Opposit_keeper"]


def _clean_appearance(b: DataFrame) -> DataFrame:
    return b.withColumns({
        "Match_Id": lenient_int("Match_Id", "bigint"),
        "Player_Id": lenient_int("Player_Id", "bigint"),
        "is_manofThematch": flag_to_boolean("is_manofThematch"),
        "IsPlayers_Team_won": flag_to_boolean("IsPlayers_Team_won"),
    })


APPEARANCE = FeedLoad(
    feed="appearance_feed", table="player_match", staging="stg_player_match",
    stage_columns=[(c, "string") for c in _APPEARANCE_TEXT],
    silver_schema=("Match_Player_SK bigint, Match_Id bigint, Player_Id bigint, Role_Desc string, "
                   "Opposit_Team string, Season_year string, is_manofThematch boolean, "
                   "IsPlayers_Team_won boolean, Batting_Status string, Bowling_Status string, "
                   "Player_Captain string, Opposit_captain string, Player_keeper string, Opposit_keeper string"),
    surrogate_key="Match_Player_SK", keys=["Match_Id", "Player_Id"],
    clean=_clean_appearance,
    checks=lambda history: [not_null("Match_Id"), not_null("Player_Id")],
    opening=last_appended(["Match_Id", "Player_Id"], "Match_Player_SK"),
)

LOADS = {"team": TEAM, "player": PLAYER, "schedule": SCHEDULE, "status": STATUS, "appearance": APPEARANCE}


# --- runners ------------------------------------------------------------------

def _cleaned(run: LeagueRun, load: FeedLoad, load_slice: str) -> DataFrame:
    """A staged slice read back and cleaned."""
    staged = read_staged(run.spark, run.wh.path(load.staging), load.stage_columns)
    return load.clean(single_version(staged, slice_version(load_slice)).drop(VERSION, CHANGE))


def _staged_slice(run: LeagueRun, load: FeedLoad, load_slice: str) -> DataFrame:
    """Stage a slice under its version, check its raw text and clean it."""
    raw = run.feed(load.feed).read_slice(load_slice)
    stage_append(load.pre_stage(raw), run.wh.path(load.staging), load.stage_columns, slice_version(load_slice))
    gate(raw, load.raw_checks())
    return _cleaned(run, load, load_slice)


def history_load(run: LeagueRun, load: FeedLoad, process: str) -> LoadReport:
    """One-time load of the history slice; refuses a non-empty target."""
    if not run.wh.is_empty(load.table):
        raise TargetNotEmpty(f"{load.table} already holds rows")
    outcome = SliceOutcome(HISTORY_SLICE, 1, True)
    try:
        with run.audit.step(f"{process}:{HISTORY_SLICE}"):
            cleaned = _staged_slice(run, load, HISTORY_SLICE)
            gate(cleaned, load.checks(True))
            shaped = load.history_shape(cleaned) if load.history_shape else cleaned
            rows = with_surrogate_keys(shaped, load.surrogate_key).select(*load.silver_columns)
    except (GateFailed, HistoryConflict) as exc:
        outcome = SliceOutcome(HISTORY_SLICE, 1, False, str(exc))
        rows = run.spark.createDataFrame([], load.silver_schema)
    return LoadReport(run.wh.write(rows, load.table, notes=[HISTORY_SLICE]), [outcome])


def resume_or_load_history(run: LeagueRun, load: FeedLoad, process: str) -> LoadReport:
    """The history load, or, when an earlier run already did it in this
    warehouse, the table it left (a restart does not load history twice)."""
    if HISTORY_SLICE in run.wh.notes(load.table):
        return LoadReport(run.wh.read(load.table), [SliceOutcome(HISTORY_SLICE, 1, True, "done earlier")])
    return history_load(run, load, process)


def opening_rows(load: FeedLoad, history: DataFrame) -> DataFrame:
    """The table that increments start from: the history with repeats once."""
    return load.opening(collapse_repeats(history, load.surrogate_key))


def incremental_load(run: LeagueRun, load: FeedLoad, process: str, start: DataFrame,
                     only: list[str] | None = None) -> LoadReport:
    """Apply the increments after the history slice to ``start``.

    ``only`` restricts the call to the named slices, as when each increment
    is loaded on arrival.  Slices this warehouse already applied or rejected
    (recorded with its snapshots) are skipped, so a run restarted after a
    stop continues where it stopped and gives the same table.
    """
    done = set(run.wh.notes(load.table))
    names = [n for n in run.feed(load.feed).slices() if n != HISTORY_SLICE and (only is None or n in only)]
    earlier = [SliceOutcome(n, slice_version(n), n in done, "done earlier")
               for n in names if n in done or f"{REJECTED}{n}" in done]
    new = [n for n in names if n not in {o.load_slice for o in earlier}]
    apply = _merge_in_order if load.merge else _merge_at_once
    report = apply(run, load, process, start, new)
    run.wh.refresh(load.staging, partitioned=True)
    report.slices = sorted(earlier + report.slices, key=lambda o: o.version)
    return report


def _accepted_slice(run: LeagueRun, load: FeedLoad, process: str, name: str,
                    use: Callable[[DataFrame], None] = lambda cleaned: None) -> SliceOutcome:
    """Stage and gate one increment, then ``use`` its cleaned rows."""
    try:
        with run.audit.step(f"{process}:{name}"):
            cleaned = _staged_slice(run, load, name).dropDuplicates()
            batch_gate(cleaned, load.checks(False), load.keys)
            use(cleaned)
    except (GateFailed, HistoryConflict) as exc:
        return SliceOutcome(name, slice_version(name), False, str(exc))
    return SliceOutcome(name, slice_version(name), True)


def _merge_at_once(run: LeagueRun, load: FeedLoad, process: str, start: DataFrame,
                   names: list[str]) -> LoadReport:
    """Gate all slices side by side, then merge each key's last accepted row.

    A slice that arrives late leaves alone the keys that a later one has set."""
    outcomes = run.in_parallel([(lambda n=n: _accepted_slice(run, load, process, n)) for n in names])
    accepted = [o for o in outcomes if o.accepted]
    notes = [o.load_slice if o.accepted else f"{REJECTED}{o.load_slice}" for o in outcomes]
    table, collapsed = start, COLLAPSED in run.wh.notes(load.table)
    if not collapsed:
        table, notes = opening_rows(load, start), [COLLAPSED, *notes]
        if accepted:  # the merge reads the table several times
            table = written(table, f"{load.table}-opening")
    if accepted:
        rows = last_rows(run, load, accepted, later_slices(run, load, accepted))
        table = upsert(table, written(rows, f"{load.table}-batch"), load.keys, load.surrogate_key)
    if accepted or not collapsed:
        table = run.wh.write(table.select(*load.silver_columns), load.table, notes=notes)
    elif notes:
        run.wh.mark(load.table, notes)
    return LoadReport(table, outcomes)


def versioned_rows(run: LeagueRun, load: FeedLoad, accepted: Sequence[SliceOutcome]) -> DataFrame:
    """Cleaned rows of accepted slices with the version they came in."""
    slices = [_cleaned(run, load, o.load_slice).withColumn(VERSION, F.lit(o.version)) for o in accepted]
    return functools.reduce(DataFrame.unionByName, slices)


def later_slices(run: LeagueRun, load: FeedLoad, accepted: Sequence[SliceOutcome]) -> list[SliceOutcome]:
    """Slices merged by earlier calls that come after the first of ``accepted``."""
    merged = set(run.wh.notes(load.table)) & set(run.feed(load.feed).slices()) - {HISTORY_SLICE}
    first = min(o.version for o in accepted)
    return [SliceOutcome(n, slice_version(n), True) for n in sorted(merged) if slice_version(n) > first]


def last_rows(run: LeagueRun, load: FeedLoad, accepted: Sequence[SliceOutcome],
              later: Sequence[SliceOutcome] = ()) -> DataFrame:
    """The last row that accepted slices hold for each key, where no ``later``
    slice, merged before, holds the key."""
    rows = versioned_rows(run, load, accepted)
    if later:
        # Only keys and versions of the later slices are read again.
        rows = rows.unionByName(versioned_rows(run, load, later).select(*load.keys, VERSION), allowMissingColumns=True)
    values = [c for c in rows.columns if c not in (*load.keys, VERSION)]
    last = rows.groupBy(*load.keys).agg(F.max_by(F.struct(*values), VERSION).alias("row"), F.max(VERSION).alias(VERSION))
    return last.where(F.col(VERSION).isin([o.version for o in accepted])).select(*load.keys, "row.*")


def _merge_in_order(run: LeagueRun, load: FeedLoad, process: str, start: DataFrame,
                    names: list[str]) -> LoadReport:
    """Merge slice after slice, each into the table that the one before left."""
    report = LoadReport(start)
    for name in names:
        def merge(cleaned: DataFrame, name: str = name) -> None:
            merged = load.merge(report.table, written(cleaned, f"{load.table}-batch"))
            report.table = run.wh.write(merged.select(*load.silver_columns), load.table, notes=[name])
            report.snapshots.append((slice_version(name), report.table))

        outcome = _accepted_slice(run, load, process, name, merge)
        if not outcome.accepted:
            run.wh.mark(load.table, [f"{REJECTED}{name}"])
        report.slices.append(outcome)
    return report


HISTORY_PROCESS = {"team": "team_history_load", "player": "player_history_scd2",
                   "schedule": "schedule_history_load", "status": "status_history_load",
                   "appearance": "appearance_history_load"}
INCREMENT_PROCESS = {"team": "team_incremental_upsert", "player": "player_incremental_scd2",
                     "schedule": "schedule_incremental_upsert", "status": "status_incremental_upsert",
                     "appearance": "appearance_incremental_upsert"}


def history_report(run: LeagueRun, name: str) -> LoadReport:
    return run.once(f"history:{name}",
                    lambda: resume_or_load_history(run, LOADS[name], HISTORY_PROCESS[name]))


def history_table(run: LeagueRun, name: str) -> DataFrame:
    """Silver table after the history load of feed ``name`` (once per run)."""
    return history_report(run, name).table


def silver_table(run: LeagueRun, name: str) -> DataFrame:
    """Silver table after the history load and every increment (once per run)."""
    return silver_report(run, name).table


def silver_report(run: LeagueRun, name: str) -> LoadReport:
    """The same table with what became of each increment."""
    def build() -> LoadReport:
        history = history_report(run, name)
        return incremental_load(run, LOADS[name], INCREMENT_PROCESS[name], history.table)
    return run.once(f"silver:{name}", build)


def silver_tables(run: LeagueRun, names: Sequence[str]) -> dict[str, DataFrame]:
    """Silver tables of several feeds, loaded concurrently."""
    names = list(names)
    tables = run.in_parallel([(lambda n=n: silver_table(run, n)) for n in names])
    return dict(zip(names, tables))
