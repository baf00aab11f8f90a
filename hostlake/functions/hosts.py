"""Column expressions over host values: validity, parent domains, suffixes, normal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlake.functions._util import as_col

#: One DNS label: 1-63 ASCII letters, digits or '-', not starting or ending with '-'.
LABEL_PATTERN = r"[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
#: A whole host: labels joined by dots.
HOST_PATTERN = rf"^{LABEL_PATTERN}(\.{LABEL_PATTERN})*\z"

#: Two-label endings treated as public suffixes when rolling hosts up to a parent domain.
PUBLIC_SUFFIXES = ("example.com", "example.net", "example.org")


def is_valid_host(value) -> Column:
    """True for a well-formed ASCII host name of 1 to 253 characters."""
    v = as_col(value)
    return (F.length(v).between(1, 253)) & v.rlike(HOST_PATTERN)


def labels(value) -> Column:
    """The '.'-separated labels of a value, empty labels included."""
    return F.split(as_col(value), r"\.", -1)


def parent_domain(value, public_suffixes: tuple[str, ...] = PUBLIC_SUFFIXES) -> Column:
    """The registrable parent of a host: its last three labels when it ends in a public
    suffix of two labels, else its last two; a value with fewer labels is its own parent."""
    parts = labels(value)
    n = F.size(parts)
    last2 = F.array_join(F.slice(parts, F.greatest(n - 1, F.lit(1)), 2), ".")
    in_suffix = (n >= 2) & last2.isin(*public_suffixes)
    keep = F.when(in_suffix, F.lit(3)).otherwise(F.lit(2))
    return F.when(n <= keep, as_col(value)).otherwise(
        F.array_join(F.slice(parts, n - keep + 1, keep), ".")
    )


def suffixes(value) -> Column:
    """Array of ``struct(suffix, n_labels)``: the value's last k labels for k = 1..n."""
    parts = labels(value)
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda k: F.struct(
            F.array_join(F.slice(parts, n - k + 1, k), ".").alias("suffix"),
            k.cast("int").alias("n_labels"),
        ),
    )


def normal_form(value) -> Column:
    """Surrounding whitespace removed, then lower case: how duplicates of one host are found."""
    return F.lower(F.regexp_replace(as_col(value), r"^\s+|\s+$", ""))
