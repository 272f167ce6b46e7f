"""Column expression helpers shared by the web log and lab pipelines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots, spaces and Cyrillic are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(column: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    A generator blocks that pushdown, so a single-element `explode` avoids repeating an expensive parse.
    """
    return F.explode(F.array(column))


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def build_max_length_rules(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    """Build a `long_<column>` rule per column that matches values exceeding its maximum character length."""
    return {
        f"long_{name}": F.length(quoted(name)) > max_length
        for name, max_length in max_lengths.items()
    }


def fingerprint(column: Column | str) -> Column:
    """Compute a SHA-256 digest, used to compare long strings or files without shuffling their contents."""
    return F.unhex(F.sha2(column, 256))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since the Unix epoch, independent of the session time zone."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")
