"""Schemas of the lake's tables, in declared column order."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: One row per kept line of a feed, as staging writes it (per-feed silver tables hold value, date).
SILVER = _struct(("value", S), ("date", D))
#: The whole silver history of all feeds, tagged with its feed.
STG_HOSTS = _struct(("value", S), ("date", D), ("vendor", S), ("category", S))

#: All that a record says besides its host, as names with texts.
FIELD_LIST = T.ArrayType(_struct(("name", S), ("text", S)))
RECORD_FIELDS = _struct(("fields", FIELD_LIST))

DIM_VENDOR = _struct(("vendor_key", L), ("vendor_name", S))
DIM_CATEGORY = _struct(("category_key", L), ("category", S))
DIM_HOST = _struct(("host_key", L), ("host", S))
FACT_HOSTS = _struct(("date", D), ("host_key", L), ("category_key", L), ("vendor_key", L))
OBT_HOSTS = _struct(("date", D), ("host", S), ("category", S), ("vendor", S))
OPS_RAW_LOAD = _struct(
    ("raw_load_key", L), ("ts", TS), ("is_success", B), ("file_source", S), ("file_destination", S)
)
OPS_STAGE_LOAD = _struct(
    ("stage_load_key", L), ("ts", TS), ("is_success", B), ("param_str", S), ("error_message", S)
)
#: What finished model runs covered: one row per run and date, with a digest of the date's silver files.
OPS_MODEL_LOAD = _struct(("model_load_key", L), ("ts", TS), ("date", D), ("n_files", L), ("files_digest", L))
#: What a staging run read of each feed and wrote to silver.
OPS_STAGE_ROWS = _struct(
    ("ts", TS), ("category", S), ("vendor", S), ("is_success", B),
    ("n_files", L), ("n_read", L), ("n_kept", L), ("n_no_value", L), ("n_written", L),
)
#: Where a table stands after its files were joined; the latest version counts.
TABLE_FOLDERS = _struct(("name", S), ("version", L), ("folder", S))
#: Bronze files that staging leaves out.
WITHDRAWN_FILES = _struct(("object_key", S))
DIM_DATE = _struct(
    ("date", D),
    ("year", I),
    ("month", I),
    ("day", I),
    ("day_of_week", I),
    ("week_of_year", I),
    ("quarter", I),
    ("day_of_year", I),
    ("day_name", S),
    ("month_name", S),
    ("is_weekend", B),
    ("is_leap_year", B),
)

#: The seven tables the warehouse declares, in declaration order.
DECLARED_TABLES: dict[str, T.StructType] = {
    "dim_vendor": DIM_VENDOR,
    "dim_category": DIM_CATEGORY,
    "obt_hosts": OBT_HOSTS,
    "dim_host": DIM_HOST,
    "fact_hosts": FACT_HOSTS,
    "ops_raw_load": OPS_RAW_LOAD,
    "ops_stage_load": OPS_STAGE_LOAD,
}

#: Tables written partitioned by day, so a reload can replace single days.
DATE_PARTITIONED = {"fact_hosts", "obt_hosts", "stg_hosts"}

#: Tables that every run appends to, so that they gain small files.
AUDITS = {"ops_raw_load", "ops_stage_load", "ops_stage_rows", "ops_model_load"}

#: Every table the warehouse knows, with its schema.
ALL_TABLES: dict[str, T.StructType] = {
    **DECLARED_TABLES,
    "stg_hosts": STG_HOSTS,
    "dim_date": DIM_DATE,
    "ops_model_load": OPS_MODEL_LOAD,
    "ops_stage_rows": OPS_STAGE_ROWS,
    "table_folders": TABLE_FOLDERS,
    "withdrawn_files": WITHDRAWN_FILES,
}

#: A bronze file seen as lines: its bucket-relative key, the 1-based line number and the text.
BRONZE_LINES = _struct(("object_key", S), ("line_no", I), ("line", S))

#: One replacement of a feed's cleaning rules.
CLEAN_RULE = T.StructType(
    [T.StructField("pattern", S, True), T.StructField("replacement", S, True)]
)
#: Rules that were given to feeds after they had been staged without any; see ``plans.corrections``.
FEED_RULES = _struct(
    ("version", L), ("category", S), ("vendor", S), ("starts_with", S), ("clean_rules", T.ArrayType(CLEAN_RULE, True)),
    ("folder", S), ("is_applied", B),
)
ALL_TABLES["feed_rules"] = FEED_RULES

#: Feed configuration.
FEEDS = T.StructType(
    [
        T.StructField("category", S, False),
        T.StructField("vendor", S, False),
        T.StructField("source_bucket", S, False),
        T.StructField("source_prefix", S, False),
        T.StructField("sink_bucket", S, False),
        T.StructField("sink_prefix", S, False),
        T.StructField("data_type", S, False),
        T.StructField("days_to_load", I, True),
        T.StructField("starts_with", S, True),
        T.StructField("clean_rules", T.ArrayType(CLEAN_RULE, True), True),
        T.StructField("value_field", S, True),
    ]
)

#: The listing of a vendor drop bucket.
SOURCE_OBJECTS = _struct(
    ("object_key", S), ("size_bytes", L), ("last_modified", TS), ("etag", S)
)


def ddl(schema: T.StructType) -> str:
    """``name type, ...`` text for a schema, in Spark SQL type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
