"""Readers for files, slices of feeds, whole tables and staged change rows."""

from crease.sources.feeds import FEEDS, FeedSpec, LandedFeed, TableFeed, land_feed, slices_in_order
from crease.sources.files import read_table, slice_scan, sql_over_view

__all__ = [
    "FEEDS",
    "FeedSpec",
    "LandedFeed",
    "TableFeed",
    "land_feed",
    "read_table",
    "slice_scan",
    "slices_in_order",
    "sql_over_view",
]
