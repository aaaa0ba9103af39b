"""Event folder layout: ``<root>/<partition>/yyyy/MM/dd/HH/<file>``.

The folder parts are taken with one anchored pattern so a path either matches
the whole layout (exactly 4, 2, 2 and 2 digits right after the partition
folder) or yields ``''`` for every part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# <root>/<partition>/<yyyy>/<MM>/<dd>/<HH>/<file>
FOLDER_LAYOUT = r"^(.+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([^/]+)$"

FOLDER_COLUMNS = ("PartitionEventFolder", "YearEventFolder", "MonthEventFolder", "DayEventFolder", "HourEventFolder")


def folder_parts(path: Column) -> dict[str, Column]:
    """Partition, year, month, day and hour folder strings; ``''`` when unmatched."""
    p = F.coalesce(path, F.lit(""))
    return {name: F.regexp_extract(p, FOLDER_LAYOUT, i + 2) for i, name in enumerate(FOLDER_COLUMNS)}


def folder_hour(path: Column) -> Column:
    """The folder's hour as a UTC instant, NULL when the path does not match."""
    parts = folder_parts(path)
    text = F.concat(
        parts["YearEventFolder"], F.lit("-"), parts["MonthEventFolder"], F.lit("-"),
        parts["DayEventFolder"], F.lit("T"), parts["HourEventFolder"], F.lit(":00:00Z"),
    )
    return F.when(parts["YearEventFolder"] != "", text.try_cast("timestamp"))


def hour_folder_key(path: Column) -> Column:
    """``yyyy/MM/dd/HH`` of a matching path, ``''`` otherwise (partition ignored)."""
    parts = folder_parts(path)
    return F.when(
        parts["YearEventFolder"] != "",
        F.concat_ws("/", parts["YearEventFolder"], parts["MonthEventFolder"], parts["DayEventFolder"], parts["HourEventFolder"]),
    ).otherwise(F.lit(""))
