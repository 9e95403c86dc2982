"""Readable texts for the rule-based insights and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _minutes(c: str) -> Column:
    return F.format_string("%.1f minutes", F.col(c))


def _percent(c: str) -> Column:
    return F.format_string("%.1f%%", F.col(c) * 100)


def _say(*parts) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _texts() -> dict[str, tuple]:
    """Title and evidence of each rule."""
    return {
        "R1": ("Peak delivery pressure",
               _say("Orders placed in hour ", F.col("subject"), " take ", _minutes("value"), " on average, longer than in any other hour.")),
        "R2": ("Traffic impact",
               _say("Deliveries in ", F.col("subject"), " traffic take ", _minutes("value"), " on average, against ",
                    _minutes("other_value"), " in ", F.col("other"), " traffic.")),
        "R3": ("Distance effect",
               _say("Delivery time and distance have a correlation of ", F.format_string("%.2f", F.col("value")), ".")),
        "R4": ("Weather risk", _say(_percent("value"), " of the orders in ", F.col("subject"), " weather are late.")),
        "R5": ("City hotspot",
               _say(_percent("value"), " of the orders in ", F.col("subject"), " are late, against ", _percent("other_value"),
                    " in ", F.col("other"), ".")),
        "R6": ("Evening/peak-hour delivery delays",
               _say("Delays peak at ", F.col("subject"), ": up to ", _percent("value"), " of orders are late, against ",
                    _percent("other_value"), " in an average hour.")),
        "R7": (_say("High delays under '", F.col("subject"), "' traffic"),
               _say(_percent("value"), " of the orders in ", F.col("subject"), " traffic are late.")),
        "R8": ("Long-distance orders fail more often",
               _say(_percent("value"), " of the farthest fifth of orders are late, against ", _percent("other_value"), " of all orders.")),
        "R9": (_say("Vehicle gap: ", F.col("slow"), " slower than ", F.col("fast")),
               _say("Deliveries by ", F.col("slow"), " take ", _minutes("value"), " on average, against ", _minutes("other_value"),
                    " by ", F.col("fast"), ".")),
        "R10": (_say("Weather-linked delays (", F.col("subject"), ")"),
                _say(_percent("value"), " of the orders in ", F.col("subject"), " weather are late.")),
        "R11": ("No dominant risk pattern", F.lit("No hour, traffic, distance, vehicle or weather group stands out.")),
    }


# Per recommendation: what to do, and the impact to expect.
ACTIONS = {
    "R6": ("Plan more couriers for these hours and start preparing orders earlier.", "Fewer late orders at the busiest time of day."),
    "R7": ("Quote longer delivery times in this traffic and route around the worst roads.", "Promises that couriers can keep."),
    "R8": ("Limit the delivery radius at busy times, or charge and quote long trips apart.", "Fewer late long trips."),
    "R9": ("Give long or urgent orders to the faster vehicle.", "Shorter delivery times with the same couriers."),
    "R10": ("Add time to the quote and keep couriers in reserve when this weather is forecast.", "Fewer late orders in bad weather."),
    "R11": ("Keep watching the overview; no change is called for.", "Steady service."),
}


def advice_texts(insights: DataFrame, recommendations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row of texts per fired rule. ``vehicles`` is the slowest and the fastest
    vehicle type (slow, fast), one row or none."""
    named = recommendations.join(vehicles.select("slow", "fast"), F.col("rule_id") == "R9", "left")
    fired = (insights.select("rule_id", F.lit("insight").alias("kind"), "subject", "value", "other", "other_value", "severity",
                             F.lit(None).cast("string").alias("slow"), F.lit(None).cast("string").alias("fast"))
             .unionByName(named.select("rule_id", F.lit("recommendation").alias("kind"), "subject", "value",
                                       F.lit(None).cast("string").alias("other"), F.col("baseline").alias("other_value"),
                                       F.lit(None).cast("string").alias("severity"), "slow", "fast")))

    texts = _texts()

    def by_rule(texts: dict) -> Column:
        out = F.lit(None).cast("string")
        for rule, text in texts.items():
            out = F.when(F.col("rule_id") == rule, text).otherwise(out)
        return out

    return fired.select("rule_id", "kind", by_rule({r: t[0] for r, t in texts.items()}).alias("title"),
                        by_rule({r: t[1] for r, t in texts.items()}).alias("evidence"),
                        by_rule({r: t[0] for r, t in ACTIONS.items()}).alias("action"),
                        by_rule({r: t[1] for r, t in ACTIONS.items()}).alias("impact"), "severity")
