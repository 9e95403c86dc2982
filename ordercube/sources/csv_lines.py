"""Landed order CSV files, read line by line.

Each file's first line is its header. Header names are resolved to the 22
order fields case-insensitively (blanks and quotes removed); a name that no
spelling matches keeps its position in the standard field order. Data
lines are split by one rule, whatever their width. Lines with more fields
than their header are dropped, shorter lines are padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercube.sources.tables import ORDER_FIELDS

# Header spellings accepted for each order field (compared lower-case, after
# removing quotes and surrounding blanks).
HEADER_SPELLINGS = {
    "order_code": ["id", "order_id"],
    "courier_code": ["delivery_person_id"],
    "courier_age": ["delivery_person_age", "age"],
    "courier_rating": ["delivery_person_ratings", "rating", "delivery_person_rating"],
    "rest_lat": ["restaurant_latitude"],
    "rest_lon": ["restaurant_longitude"],
    "drop_lat": ["delivery_location_latitude"],
    "drop_lon": ["delivery_location_longitude"],
    "order_date": ["order_date", "date"],
    "time_ordered": ["time_orderd", "time_ordered"],
    "time_picked": ["time_order_picked"],
    "weather": ["weather_conditions", "weather"],
    "traffic": ["road_traffic_density", "traffic", "road_traffic"],
    "vehicle_condition": ["vehicle_condition"],
    "order_type": ["type_of_order", "order_type"],
    "vehicle_type": ["type_of_vehicle", "vehicle", "vehicle_type"],
    "multiple_deliveries": ["multiple_deliveries"],
    "festival": ["festival"],
    "city": ["city"],
    "time_taken_min": ["time_taken (min)", "time_taken", "delivery_time"],
    "distance_km": ["distance_km", "distance"],
    "speed_label": ["delivery_speed"],
}

# Field texts read as missing values.
CSV_NULL_TOKENS = ["", "NaN", "nan", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>"]

# A field with the comma before it. A field is quoted only if it starts with a
# quote; then it holds commas, a doubled quote is one quote, a missing closing quote
# is at the end of the line, and text after the closing quote belongs to the field.
# Elsewhere a quote is an ordinary character.
_FIELD = r',(?:"(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?'


def split_fields(line) -> Column:
    """The fields of a line as an array of text, as many as it has."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))

    def value(field: Column) -> Column:
        text = F.substr(field, F.lit(2))
        inner = F.regexp_extract(text, _QUOTED, 1)
        rest = F.regexp_replace(text, _QUOTED, "")
        return F.when(F.startswith(text, F.lit('"')), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(text)

    return F.transform(fields, value)


def field_count(line) -> Column:
    """Number of fields of a CSV line."""
    return F.size(split_fields(line))


def _spelling_map() -> Column:
    pairs = []
    for field, names in HEADER_SPELLINGS.items():
        for n in names:
            pairs += [F.lit(n), F.lit(field)]
    return F.create_map(*pairs)


def resolve_headers(lines: DataFrame) -> DataFrame:
    """Per file: header width and the 1-based header position of each order
    field (0 when the field has no column)."""
    hdr = lines.where(F.col("line_no") == 1).select("file_name", split_fields("line").alias("names"),
                                                    field_count("line").alias("width"))
    spelled = _spelling_map()
    names = F.transform(F.slice("names", 1, F.col("width")),
                        lambda n: F.lower(F.btrim(F.replace(n, F.lit('"'), F.lit("")))))
    hdr = hdr.select("file_name", "width", F.transform(names, lambda n: spelled[n]).alias("named"))

    def position(i: int, field: str) -> Column:
        """Where the field is named, else its standard place if the name there is unknown."""
        by_place = F.when((F.col("width") > i) & F.get("named", F.lit(i)).isNull(), i + 1).otherwise(0)
        return F.coalesce(F.nullif(F.array_position("named", field), F.lit(0)), by_place).cast("int")

    return hdr.select("file_name", "width", *[position(i, f).alias(f"pos_{f}") for i, f in enumerate(ORDER_FIELDS)])


def load_order_lines(lines: DataFrame) -> DataFrame:
    """Raw text order records from landed CSV lines (``orders_csv_load``)."""
    headers = resolve_headers(lines)
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_name", "line_no", field_count("line").alias("n_fields"),
                    split_fields("line").alias("v")))
    joined = data.join(headers, "file_name").where(F.col("n_fields") <= F.col("width"))

    def value(f: str) -> Column:
        pos = F.col(f"pos_{f}")
        v = F.when((pos > 0) & (pos <= F.col("n_fields")), F.element_at("v", pos))
        return F.when(v.isin(CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)

    return joined.select("file_name", F.col("line_no").cast("int"), *[value(f).alias(f) for f in ORDER_FIELDS])


def load_report(lines: DataFrame) -> DataFrame:
    """Scan metadata per file: lines read, rows kept, lines skipped for
    too many fields, empty lines, header width."""
    headers = resolve_headers(lines).select("file_name", "width")
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", (F.col("line") == "").alias("empty"), field_count("line").alias("n_fields"))
    return (data.join(headers, "file_name", "right")
            .groupBy("file_name", "width")
            .agg(F.count("n_fields").alias("lines"),
                 F.count_if(~F.col("empty") & (F.col("n_fields") <= F.col("width"))).alias("rows"),
                 F.count_if(~F.col("empty") & (F.col("n_fields") > F.col("width"))).alias("skipped_too_many"),
                 F.count_if(F.col("empty")).alias("empty_lines"))
            .withColumn("columns", F.lit(2 + len(ORDER_FIELDS))))
