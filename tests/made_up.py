"""Raw tables made up from the few columns that a test is about."""

from __future__ import annotations

import datetime as dt

from rentlake.schemas import RAW_SCHEMAS
from rentlake.sources import RawTables


def moment(day: int, hour: int = 0) -> dt.datetime:
    """A time in January 2025."""
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day - 1, hours=hour)


def raw_tables(spark, **rows) -> RawTables:
    """Raw tables with these rows, each a dictionary; columns left out are NULL."""
    names = ["sessions", "searches", "bookings", "cancellations", "partners"]
    return RawTables(*[spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMAS[f"raw_{name}"]) for r in rows.get(name, [])],
                                             RAW_SCHEMAS[f"raw_{name}"]) for name in names])
