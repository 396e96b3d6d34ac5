"""Column expressions for container measures, flags and yard location keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardflow.functions.text import code
from yardflow.schemas import GENERAL_PURPOSE


def teu(length_col: str = "length") -> Column:
    """Return twenty-foot equivalent units: 1 for a 20-foot container, 2 for a 40-foot container, otherwise 0."""
    return (
        F.when(F.col(length_col) == 20, 1).when(F.col(length_col) == 40, 2).otherwise(0)
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def general_flag(item_type: Column | str = "item_type") -> Column:
    """Return 1 for a general-purpose container, otherwise 0."""
    return flag(code(item_type) == GENERAL_PURPOSE)


def location_key(
    region: Column | str = "region", area: Column | str = "area"
) -> Column:
    """Concatenate region and area into the wide mart's location key, removing spaces and treating null as empty."""
    return F.replace(F.concat_ws("", region, area), F.lit(" "), F.lit(""))
