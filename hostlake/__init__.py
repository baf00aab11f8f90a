"""hostlake: a host-blocklist lake on Apache Spark.

Vendors publish host blocklists as text, CSV or JSON files. hostlake lands those
files in dated bronze folders, stages a look-back window of them into a
date-partitioned silver history, and loads a small star schema (insert-only
dimensions with permanent surrogate keys, a fact table and a flat reporting
table reloaded by date, and a calendar), keeping an audit trail of every copy
and staging run. On top of the lake it offers reports on vendor agreement,
host churn, listing histories and data quality.

Every job is a composition of DataFrame operators; the work runs on Spark.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
