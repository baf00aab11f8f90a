"""Column expressions over bucket-relative object keys.

Bronze keys look like ``<sink_prefix>/<yyyy-MM-dd>/<stem>_<yyyyMMdd_HHmmss><ext>``: the
folder is the landing day and the stamp the landing clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlake.functions._util import as_col

#: A day folder name: four-digit year, two-digit month and day.
DAY_FOLDER_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
#: The last run stamp in a file stem.
STAMP_PATTERN = r"^.*_(\d{8}_\d{6})"
#: Java date-time pattern of a run stamp.
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def base_name(key) -> Column:
    """Text after the last ``/`` (the whole key when it has none)."""
    return F.substring_index(as_col(key), "/", -1)


def folder(key) -> Column:
    """Text up to the last ``/``, itself included; '' for a key without ``/``."""
    k = as_col(key)
    return F.left(k, F.length(k) - F.length(base_name(k)))


def parent_segment(key) -> Column:
    """The path segment just before the base name; '' for a key without ``/``."""
    k = as_col(key)
    return F.when(k.contains("/"), F.substring_index(F.substring_index(k, "/", -2), "/", 1)).otherwise(F.lit(""))



def extension(key) -> Column:
    """The base name's last ``.`` and what follows, or '' when it has no ``.``."""
    name = base_name(key)
    return F.when(name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def stem(key) -> Column:
    """The base name without its extension."""
    name = base_name(key)
    return F.substr(name, F.lit(1), F.length(name) - F.length(extension(key)))


def parse_day(text) -> Column:
    """``yyyy-MM-dd`` text to a date when it is a real calendar day, else null."""
    t = as_col(text)
    return F.when((F.length(t) == 10) & t.rlike(DAY_FOLDER_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def folder_date(key) -> Column:
    """The landing day named by the folder that holds the file, or null."""
    return parse_day(parent_segment(key))


def stamp_text(key) -> Column:
    """The last ``_yyyyMMdd_HHmmss`` in the file stem, without its '_'; '' when there is none.

    Stems normally end in their stamp, which is checked on the last 16 characters; only
    other stems are searched with a regular expression.
    """
    s = stem(key)
    tail = F.substr(s, F.greatest(F.length(s) - 14, F.lit(1)), F.lit(15))
    ends_in_stamp = (F.length(s) >= 16) & F.substr(s, F.greatest(F.length(s) - 15, F.lit(1)), F.lit(16)).rlike(
        r"^_\d{8}_\d{6}$"
    )
    return F.when(ends_in_stamp, tail).otherwise(F.regexp_extract(s, STAMP_PATTERN, 1))


def run_stamp(key) -> Column:
    """The last ``_yyyyMMdd_HHmmss`` in the file stem as a timestamp (session time zone), or null."""
    text = stamp_text(key)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(STAMP_FORMAT)))


def is_hidden_name(key) -> Column:
    """True when the base name starts with ``_`` or ``.``, which listings skip."""
    return base_name(key).rlike(r"^[_.]")
