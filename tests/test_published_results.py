"""Jobs that write their results: what they write reads back, with the rejected input beside it."""

from __future__ import annotations

from ordercube.plans import etl
from ordercube.session import fresh_dir


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_run_on_new_input_publishes_a_new_version(spark, sf0001, sf001):
    target = fresh_dir(spark, "test-orders")
    first = etl.boot_etl(spark, sf0001, target)
    manifest = etl.published_manifest(spark, target)
    assert manifest["etl_metrics"] == etl.etl_metrics(spark, sf0001).first().asDict()
    rows = first.count()
    second = etl.boot_etl(spark, sf001, target)
    assert second.count() == etl.orders_features(spark, sf001).count() != rows
    assert etl.published_manifest(spark, target)["data"] != manifest["data"]
    assert spark.read.parquet(manifest["data"]).count() == rows
