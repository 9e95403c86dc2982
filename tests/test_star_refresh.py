"""The star schema loaded month by month."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir, diff_frames
from ordercube.operators import warehouse as W
from ordercube.plans import warehouse
from ordercube.plans.orders import current_orders
from ordercube.session import fresh_dir
from ordercube.sources.tables import read_orders


def test_keys_stay_and_facts_follow(spark):
    """Half of the months first, one of them with an unfinished attempt, then all of them twice."""
    base, target = str(data_dir() / "sf0.001"), fresh_dir(spark, "star")
    records, landed = read_orders(spark, base), F.date_format("landed_at", "yyyy-MM")
    months = sorted(r[0] for r in records.select(landed).distinct().collect())
    for month in months[:2]:
        warehouse.load_month(spark, target, month, records.where(landed == month))
    spark.range(3).write.parquet(f"{target}/{months[2]}-broken/dim_time")
    early = {n: t.toPandas() for n, t in warehouse.refreshed_star(spark, target).items() if n != "fact_delivery"}
    fact = warehouse.star_schema_refresh(spark, base, target).toPandas()
    again = warehouse.star_schema_refresh(spark, base, target).toPandas()
    assert diff_frames(again, fact, ["order_code"]) == []

    star = warehouse.refreshed_star(spark, target)
    joined = star["fact_delivery"]
    for name, (key, natural, _) in W.DIMENSIONS.items():
        members = star[name].toPandas()
        assert members[key].is_unique and not members.duplicated(natural).any()
        assert sorted(members[key]) == list(range(len(members)))
        old = members[members[key] < len(early[name])]
        assert diff_frames(old, early[name], [key]) == []
        joined = joined.join(star[name].select(key, *natural), key)
    columns = ["order_code", *[c for _, natural, _ in W.DIMENSIONS.values() for c in natural], *W.FACT_MEASURES]
    want = W.star_attributes(current_orders(spark, base)).select(*columns).toPandas()
    assert diff_frames(joined.select(*columns).toPandas(), want, ["order_code"]) == []
