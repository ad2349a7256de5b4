"""crease: a PySpark warehouse toolkit for league data.

Raw feeds (CSV, JSON lines, Parquet and a CSV file stream) move through
bronze staging tables, cleaned silver tables and joined gold tables.  The
package offers the building blocks as ``DataFrame -> DataFrame`` operators
(cleansing, quality gates, keyed upserts, type-2 dimensions, surrogate keys,
audit logging) and the league's loads as plans composed from them.
"""

__version__ = "0.1.0"
