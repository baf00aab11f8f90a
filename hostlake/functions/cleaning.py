"""Line cleaning: the prefix filter and ordered regular-expression rules.

Rules are data, never code: a rule is a ``(pattern, replacement)`` pair applied with
``regexp_replace`` (Java regular expression, every match replaced, ``$1`` group references
allowed in the replacement). A callable ``Column -> Column`` may stand in for a custom step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlake.functions._util import as_col

Rule = tuple[str, str] | Callable[[Column], Column]

#: Adblock rule to host: drop the leading double pipe, then one final caret.
ADBLOCK_RULES: tuple[tuple[str, str], ...] = ((r"^\|\|", ""), (r"\^\z", ""))
ADBLOCK_PREFIX = "||"
#: Hosts-file line pointing at 0.0.0.0: drop the address and the whitespace after it.
HOSTS_ZERO_RULES: tuple[tuple[str, str], ...] = ((r"^0\.0\.0\.0\s+", ""),)
HOSTS_ZERO_PREFIX = "0.0.0.0"
#: Hosts-file line pointing at 127.0.0.1: drop the address and the whitespace after it.
HOSTS_LOOPBACK_RULES: tuple[tuple[str, str], ...] = ((r"^127\.0\.0\.1\s+", ""),)
HOSTS_LOOPBACK_PREFIX = "127.0.0.1"


def keeps_prefix(line, prefix: str | None) -> Column:
    """True when the line starts with ``prefix`` (literal, case-sensitive, untrimmed).

    No prefix keeps every line.
    """
    if prefix is None:
        return F.lit(True)
    return as_col(line).startswith(F.lit(prefix))


def apply_rules(line, rules: Iterable[Rule] | None) -> Column:
    """Fold the rules over the line, in order. No rules leave it unchanged."""
    def step(acc: Column, rule: Rule) -> Column:
        if callable(rule):
            return rule(acc)
        pattern, replacement = rule
        return F.regexp_replace(acc, F.lit(pattern), F.lit(replacement if replacement is not None else ""))

    return reduce(step, list(rules or ()), as_col(line))
