"""ordercube: delivery-operations analytics on Spark.

Raw order records are cleaned, enriched and merged into a current-orders
table; every report (KPIs, breakdowns, OLAP, hotspots, rules, explanations,
scoring, mining, star schema, listings) is a DataFrame job over that table.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
