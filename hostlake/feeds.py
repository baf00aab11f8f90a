"""Feed configuration: one row per ``(category, vendor)`` feed.

A feed says where a vendor's files are listed (``source_bucket``/``source_prefix``),
where landing copies them (``sink_bucket``/``sink_prefix``), their format
(``data_type``), how many days staging looks back (``days_to_load``), and how a text
line becomes a host: keep lines that start with ``starts_with``, then apply
``clean_rules`` (Java regular expressions, every match replaced) in order. CSV and JSON
feeds name the field that holds the host in ``value_field``.

The configuration is a small table; jobs collect it once per run to build their plans,
like any job reads its settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.schemas import FEEDS

#: Formats staging can read from a bronze line table or from text-like files.
LINE_FORMATS = ("text", "csv", "json")
#: Formats whose files staging reads as they are.
COLUMNAR_FORMATS = ("parquet", "orc")
#: File extension staged for each format.
EXTENSIONS = {"text": ".txt", "csv": ".csv", "json": ".json", "parquet": ".parquet", "orc": ".orc"}


@dataclass(frozen=True)
class Feed:
    category: str
    vendor: str
    source_bucket: str
    source_prefix: str
    sink_bucket: str
    sink_prefix: str
    data_type: str
    days_to_load: int | None
    starts_with: str | None = None
    clean_rules: tuple[tuple[str | None, str | None], ...] = field(default_factory=tuple)
    value_field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.category}/{self.vendor}"

    @property
    def extension(self) -> str | None:
        return EXTENSIONS.get(self.data_type)

    def param_str(self) -> str:
        """The run parameters of this feed as one line of text, for the staging audit."""
        rules = " then ".join(f"s/{p}/{r}/" for p, r in self.clean_rules) or "none"
        return (
            f"source_bucket_name: {self.sink_bucket} source_prefix: {self.sink_prefix} "
            f"data_type: {self.data_type} days_to_load: {self.days_to_load} "
            f"starts_with: {self.starts_with!r} clean_rules: {rules} value_field: {self.value_field}"
        )

    @staticmethod
    def from_row(row) -> "Feed":
        d = row.asDict(recursive=True)
        rules = tuple((r.get("pattern"), r.get("replacement")) for r in (d.get("clean_rules") or []))
        return Feed(
            category=d["category"],
            vendor=d["vendor"],
            source_bucket=d.get("source_bucket"),
            source_prefix=d.get("source_prefix"),
            sink_bucket=d.get("sink_bucket"),
            sink_prefix=d.get("sink_prefix"),
            data_type=d.get("data_type"),
            days_to_load=d.get("days_to_load"),
            starts_with=d.get("starts_with"),
            clean_rules=rules,
            value_field=d.get("value_field"),
        )


def load_feeds(feeds_df: DataFrame) -> list[Feed]:
    """Collect the feed configuration, one ``Feed`` per distinct ``(category, vendor)``.

    Rows repeating a feed are copies; the first is kept. The table is configuration that
    people write, one row for each feed.
    """
    rows = feeds_df.collect()
    seen: dict[tuple[str, str], Feed] = {}
    for row in rows:
        feed = Feed.from_row(row)
        seen.setdefault((feed.category, feed.vendor), feed)
    return sorted(seen.values(), key=lambda f: (f.category, f.vendor))


def with_new_rules(feeds: list[Feed], rules: DataFrame) -> list[Feed]:
    """Feeds configured without filter and rules get the latest that ``rules`` (see ``FEED_RULES``) has for them."""
    latest = {(r["category"], r["vendor"]): r for r in rules.orderBy("version").collect()}

    def current(feed: Feed) -> Feed:
        new = latest.get((feed.category, feed.vendor))
        if new is None or feed.starts_with is not None or feed.clean_rules:
            return feed
        return replace(feed, starts_with=new["starts_with"], clean_rules=tuple(map(tuple, new["clean_rules"])))

    return [current(f) for f in feeds]


def feeds_frame(spark: SparkSession, feeds: list[Feed]) -> DataFrame:
    """The feed list as a small DataFrame with the configuration schema."""
    rows = [
        (
            f.category,
            f.vendor,
            f.source_bucket,
            f.source_prefix,
            f.sink_bucket,
            f.sink_prefix,
            f.data_type,
            f.days_to_load,
            f.starts_with,
            [{"pattern": p, "replacement": r} for p, r in f.clean_rules] if f.clean_rules else None,
            f.value_field,
        )
        for f in feeds
    ]
    return spark.createDataFrame(rows, FEEDS)


def _pattern_is_valid(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression (null is invalid)."""
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return pattern.isNotNull() & compiled.isNotNull()


def validate_feeds(feeds_df: DataFrame, supported: tuple[str, ...] = LINE_FORMATS) -> DataFrame:
    """Check every feed's configuration; one row per feed with its problem codes.

    Codes, sorted and without repeats: ``bad_days`` (days_to_load null or below 1),
    ``bad_pattern`` (a rule pattern null or not a valid Java regular expression),
    ``no_value_field`` (csv or json without value_field), ``unsupported_type``
    (data_type not among ``supported``). One bad feed never hides another's checks.
    """
    rules = F.coalesce(F.col("clean_rules"), F.array().cast("array<struct<pattern:string,replacement:string>>"))
    bad_pattern = F.exists(rules, lambda r: ~_pattern_is_valid(r["pattern"]))
    days = F.col("days_to_load")
    codes = F.array(
        F.when(days.isNull() | (days < 1), F.lit("bad_days")),
        F.when(bad_pattern, F.lit("bad_pattern")),
        F.when(
            F.col("data_type").isin("csv", "json") & F.col("value_field").isNull(),
            F.lit("no_value_field"),
        ),
        F.when(~F.col("data_type").isin(*supported), F.lit("unsupported_type")),
    )
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return feeds_df.select(
        "category",
        "vendor",
        problems.alias("problems"),
        (F.size(problems) == 0).alias("is_valid"),
    ).dropDuplicates(["category", "vendor"])


def feed_problems(feeds_df: DataFrame, supported: tuple[str, ...] = LINE_FORMATS) -> dict[tuple[str, str], list[str]]:
    """Problem codes per feed, collected for the run's bookkeeping (configuration-sized)."""
    out = {}
    for r in validate_feeds(feeds_df, supported).collect():
        out[(r["category"], r["vendor"])] = list(r["problems"])
    return out
