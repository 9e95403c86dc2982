"""Geographic hotspots: delivery locations on a 0.05° grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercube.functions import columns as C

CELL = 0.05


def grid_cell(x) -> Column:
    """Grid index of a coordinate: (x − r)/0.05 rounded, r being the floating
    remainder of x by 0.05 with the divisor's sign (so 13.0 → 259, not 260)."""
    x = F.col(x) if isinstance(x, str) else x
    r = F.pmod(x, F.lit(CELL))
    return F.round((x - r) / F.lit(CELL)).cast("long")


def hotspot_grid(orders: DataFrame, top: int = 30) -> DataFrame:
    """The ``top`` grid cells by order count with mean time, delay % and a
    traffic-light colour."""
    located = orders.where(F.col("drop_lat").isNotNull() & F.col("drop_lon").isNotNull()
                           & F.col("time_taken_min").isNotNull())
    cells = (located
             .select(F.round(grid_cell("drop_lat") * F.lit(CELL), 3).alias("cell_lat"),
                     F.round(grid_cell("drop_lon") * F.lit(CELL), 3).alias("cell_lon"),
                     "time_taken_min", "is_delayed")
             .groupBy("cell_lat", "cell_lon")
             .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                  F.avg("time_taken_min").alias("avg_time"),
                  F.avg("is_delayed").alias("_rate")))
    return (cells.orderBy(F.desc("orders"), F.asc("cell_lat"), F.asc("cell_lon")).limit(top)
            .select("cell_lat", "cell_lon", "orders", "avg_time",
                    (F.lit(100.0) * F.col("_rate")).alias("delay_pct"),
                    C.hotspot_color("_rate").alias("color")))
