"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import data_dir, diff_frames, duck_for
from ordercube.operators import sql as S
from ordercube.plans import analysis, etl, mining, overview, warehouse
from ordercube.streaming import orders as streams

CASES = [
    ("overview_kpis", overview.overview_kpis),
    ("orders_per_day", overview.orders_per_day),
    ("time_by_hour", overview.time_by_hour),
    ("delivery_time_histogram", overview.delivery_time_histogram),
    ("dimension_summary", overview.dimension_summary),
    ("category_counts", overview.category_counts),
    ("delay_rate_by_dimension", overview.delay_rate_by_dimension),
    ("mean_by_dimension", overview.mean_by_dimension),
    ("time_by_six_dimensions", overview.time_by_six_dimensions),
    ("best_worst_levels", overview.best_worst_levels),
    ("city_area_table", overview.city_area_table),
    ("far_distance_delay", overview.far_distance_delay),
    ("column_statistics", overview.column_statistics),
    ("distance_time_correlation", overview.distance_time_correlation),
    ("sla_bands", overview.sla_bands),
    ("sla_summary", overview.sla_summary),
    ("late_arrivals_report", overview.late_arrivals_report),
    ("delivery_filter_metrics", analysis.delivery_filter_metrics),
    ("orders_search_page", analysis.orders_search_page),
    ("longest_deliveries", analysis.longest_deliveries),
    ("filter_options", analysis.filter_options),
    ("olap_dimensions", analysis.olap_dimensions),
    ("olap_rollup", analysis.olap_rollup),
    ("olap_drilldown", analysis.olap_drilldown),
    ("olap_slice_dice", analysis.olap_slice_dice),
    ("olap_pivot", analysis.olap_pivot),
    ("olap_cube", analysis.olap_cube),
    ("hotspot_grid", analysis.hotspot_grid),
    ("order_peer_gaps", analysis.order_peer_gaps),
    ("expected_by_distance", analysis.expected_by_distance),
    ("star_fact_query", warehouse.star_fact_query),
    ("sla_window_stream", streams.sla_window_counts),
    ("etl_metrics", etl.etl_metrics),
    ("raw_profile", etl.raw_profile),
    ("data_quality_score", etl.data_quality_score),
    ("invalid_value_quarantine", etl.invalid_value_quarantine),
    ("order_version_conflicts", etl.order_version_conflicts),
    ("late_factor_shares", analysis.late_factor_shares),
    ("basket_items", mining.basket_items),
    ("apriori_itemsets", mining.apriori_itemsets),
    ("fpgrowth_itemsets", mining.fpgrowth_itemsets),
    ("overview_insights", overview.overview_insights),
    ("recommendations", overview.recommendations),
]


@pytest.mark.parametrize("name,job,select", [
    ("current_orders", etl.orders_upsert_latest, "SELECT * FROM current_orders"),
    ("features", etl.orders_features, "SELECT * FROM features"),
    ("clean", etl.orders_clean, "SELECT * EXCLUDE (hour) FROM hours"),
    ("stream", streams.current_from_stream, "SELECT * FROM current_orders"),
])
def test_etl_matches_sql(spark, sf0001, name, job, select):
    got = job(spark, sf0001).toPandas()
    want = duck_for(sf0001).execute(S.over_current_orders(select)).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert diff_frames(got, want) == []


def test_hourly_windows_match_sql(spark, sf0001):
    got = streams.hourly_delay_windows(spark, sf0001).toPandas()
    want = duck_for(sf0001).execute(S.load("hourly_delay_stream")).fetchdf()
    assert diff_frames(got, want) == []


def test_odd_tables_current_orders(spark):
    """Nulls, repeated rows and repeated keys of the odd copy."""
    from ordercube.plans.orders import current_orders
    odd = str(data_dir() / "odd")
    got = current_orders(spark, odd).toPandas()
    want = duck_for(odd).execute(S.over_current_orders("SELECT * FROM current_orders")).fetchdf()
    # versions tied on (landed_at, time_taken_min) are broken by a fixed
    # column order, so whole rows must agree
    assert diff_frames(got, want) == []
