"""The league's batch feeds: their shape, slices and where they land.

A feed arrives in slices: ``all`` is the one-time history load, then yearly
increments (``2017``, ``2018``, ...) loaded in ascending order.  A feed can be
read from a table that carries the slice as a ``load_slice`` column
(:class:`TableFeed`) or from landing folders, one per slice, in the feed's
own file format (:class:`LandedFeed`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import folder_exists
from crease.sources.files import slice_scan

HISTORY_SLICE = "all"
# Season of the first increment.
FIRST_INCREMENT = 2017

PLAYER_JSON_SCHEMA = (
    "Player_Id bigint, Player_Name string, DOB string, Batting_hand string, "
    "Bowling_skill string, Country_Name string, Player_team string, Season_year string"
)


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is delivered: file format, reader options and schema."""

    name: str
    file_format: str
    options: dict[str, str] = field(default_factory=dict)
    schema: str | None = None


# Headed CSV that keeps text as it was sent: everything quoted, quotes doubled,
# line breaks inside values allowed.  Records end with the control character made
# for it, which no text holds, so that several tasks can share a large file.  NULL
# is written as a code point that Unicode reserves for such marks.
CSV_FORMAT = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "\ufdd0",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\x1e",
}

# One task reads a packed file, so its rows are capped.
PACKED_TEXT = {"compression": "gzip", "maxRecordsPerFile": "250000"}

FEEDS: dict[str, FeedSpec] = {
    "team_feed": FeedSpec("team_feed", "csv", CSV_FORMAT),
    "player_feed": FeedSpec("player_feed", "json", {}, PLAYER_JSON_SCHEMA),
    "schedule_feed": FeedSpec("schedule_feed", "parquet"),
    "status_feed": FeedSpec("status_feed", "csv", CSV_FORMAT),
    "appearance_feed": FeedSpec("appearance_feed", "csv", CSV_FORMAT),
}


def slice_order_key(load_slice: str) -> tuple[int, str]:
    """History first, then increments in ascending order."""
    return (0, "") if load_slice == HISTORY_SLICE else (1, load_slice)


def slice_version(load_slice: str) -> int:
    """Number of a slice in its staging table: 1 for the history, then one for
    each season.  A slice that is missing or arrives late moves no other."""
    return 1 if load_slice == HISTORY_SLICE else int(load_slice) - FIRST_INCREMENT + 2


def slices_in_order(df: DataFrame, column: str = "load_slice") -> list[str]:
    """Distinct slices of a feed, history first (a tiny aggregate)."""
    names = [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]
    return sorted(names, key=slice_order_key)


def slice_folder(load_slice: str) -> str:
    """Folder name of one landed slice."""
    return f"load_slice={load_slice}"


class TableFeed:
    """A feed held in one table with a ``load_slice`` column."""

    def __init__(self, df: DataFrame, column: str = "load_slice"):
        self.df = df
        self.column = column

    def read_slice(self, load_slice: str) -> DataFrame:
        return self.df.where(F.col(self.column) == F.lit(load_slice)).drop(self.column)

    def slices(self) -> list[str]:
        return slices_in_order(self.df, self.column)


class LandedFeed:
    """A feed landed as files, one folder per slice (see :func:`land_feed`)."""

    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec, slices: list[str]):
        self.spark = spark
        self.root = root
        self.spec = spec
        self._slices = slices

    def read_slice(self, load_slice: str) -> DataFrame:
        return slice_scan(self.spark, self.root, self.spec.name, slice_folder(load_slice),
                          self.spec.file_format, self.spec.options, self.spec.schema)

    def slices(self) -> list[str]:
        return list(self._slices)


def land_feed(df: DataFrame, root: str, spec: FeedSpec, column: str = "load_slice") -> None:
    """Write the slices in ``df`` into one folder each, in the feed's file format.

    Spark writes them aside and then moves each folder into its place
    ``root/name/load_slice=<slice>`` at once, so a folder that is there is
    whole, and a landing that was stopped leaves nothing in the way.  Text is packed.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
     .options(**(spec.options if spec.file_format == "csv" else {}))
     .options(**(PACKED_TEXT if spec.file_format in ("csv", "json") else {}))
     .format(spec.file_format).save(f"{root.rstrip('/')}/{spec.name}"))


def is_landed(spark: SparkSession, root: str, spec: FeedSpec, load_slice: str) -> bool:
    """Whether a slice has its folder; nothing in it is read."""
    return folder_exists(spark, f"{root.rstrip('/')}/{spec.name}/{slice_folder(load_slice)}")
