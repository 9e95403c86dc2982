"""Order tables whose columns are named and ordered differently from the order feed's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercube.sources.csv_lines import HEADER_SPELLINGS
from ordercube.sources.tables import RAW_ORDER_SCHEMA

# Parts of a name that tell the drop position when no known name does.
NAME_PARTS = {"drop_lat": "delivery_location_lat", "drop_lon": "delivery_location_lon"}


def resolve_columns(columns: list[str]) -> dict[str, int | None]:
    """Place in ``columns`` of every order field, None for a field that no column gives.

    Case and outer blanks don't matter. A field's own name comes first, then its known
    spellings in their order, then a column whose name holds the field's part; of equal
    names the first column counts.
    """
    names = [c.strip().lower() for c in columns]
    found = {}
    for field in RAW_ORDER_SCHEMA.names:
        known = [n for n in [field, *HEADER_SPELLINGS.get(field, [])] if n in names]
        part = [n for n in names if field in NAME_PARTS and NAME_PARTS[field] in n]
        found[field] = names.index((known or part)[0]) if known or part else None
    return found


def as_order_records(table: DataFrame) -> DataFrame:
    """``table`` as raw order records; fields that it lacks are null, other columns are left out."""
    places = resolve_columns(table.columns)
    # By place, since names may hold dots or differ in case only.
    numbered = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
    return numbered.select(*((F.lit(None) if places[f.name] is None else F.col(f"c{places[f.name]}")).cast(f.dataType).alias(f.name)
                             for f in RAW_ORDER_SCHEMA.fields))


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The column that gives each order field of each table, null for a missing field."""
    rows = [(name, field, None if place is None else table.columns[place])
            for name, table in tables.items() for field, place in resolve_columns(table.columns).items()]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, "table string, field string, column string")
