"""The daily run: land new vendor files, stage the look-back window, rebuild the model.

One run stamp and one as-of day serve the whole run. Each step starts only after the
previous one returned; a landing or staging failure of one feed is audited and does not
stop the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hostlake.feeds import Feed, load_feeds
from hostlake.plans import landing, modeling, staging
from hostlake.sources import bronze
from hostlake.warehouse import Warehouse


@dataclass
class RunReport:
    landed: int
    landing_failures: int
    staged_feeds: int
    staging_failures: int
    model_steps: list[str]


def land(
    feeds: Sequence[Feed],
    roots: Mapping[str, str],
    run_ts: dt.datetime,
    warehouse: Warehouse,
    listing: DataFrame | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Land what the vendors' buckets hold, or what ``listing`` says they hold; returns the outcomes."""
    if listing is not None:
        return landing.land_feeds(listing, feeds, run_ts, roots, warehouse, only_changed)
    outcomes = []
    for bucket in sorted({f.source_bucket for f in feeds}):
        mine = [f for f in feeds if f.source_bucket == bucket]
        found = landing.listing_from_storage(warehouse.spark, roots[bucket])
        outcomes.append(landing.land_feeds(found, mine, run_ts, roots, warehouse, only_changed))
    return reduce(DataFrame.unionByName, outcomes)


def landed_lines(spark: SparkSession, feeds: Sequence[Feed], roots: Mapping[str, str], as_of: dt.date) -> DataFrame:
    """Bronze as lines, read from the landed files of all sink buckets."""
    buckets = sorted({f.sink_bucket for f in feeds})
    return reduce(
        DataFrame.unionByName,
        (bronze.landed_lines(spark, roots[b], [f for f in feeds if f.sink_bucket == b], as_of) for b in buckets),
    )


def daily_run(
    feeds_df: DataFrame,
    warehouse: Warehouse,
    roots: Mapping[str, str],
    run_ts: dt.datetime,
    as_of: dt.date,
    listing: DataFrame | None = None,
    bronze_lines: DataFrame | None = None,
    only_changed: bool = False,
) -> RunReport:
    """Land, stage and model in order; ``only_changed`` files land and only changed dates are modelled.

    By default the source buckets are listed and the landed files staged. ``listing`` replaces
    the first by a table of objects, ``bronze_lines`` the second by a table of lines.
    """
    feeds = load_feeds(feeds_df)
    outcomes = land(feeds, roots, run_ts, warehouse, listing, only_changed)
    by_outcome = {r["is_success"]: r["count"] for r in outcomes.groupBy("is_success").count().collect()}
    lines = landed_lines(warehouse.spark, feeds, roots, as_of) if bronze_lines is None else bronze_lines
    staged = staging.stage_feeds(lines, feeds_df, warehouse, as_of, roots=roots)
    if only_changed:
        steps = [f"reloaded {day}" for day in modeling.update_model(warehouse, feeds_df)]
    else:
        steps = modeling.build_model(warehouse, feeds_df)
    return RunReport(
        landed=by_outcome.get(True, 0),
        landing_failures=by_outcome.get(False, 0),
        staged_feeds=sum(1 for o in staged if o.is_success),
        staging_failures=sum(1 for o in staged if not o.is_success),
        model_steps=steps,
    )
