"""Label rows by the first matching rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true. Null conditions are treated as false."""
    (name, condition), *remaining_rules = rules.items()
    label = F.when(condition, name)
    for name, condition in remaining_rules:
        label = label.when(condition, name)
    return label.otherwise(otherwise)
