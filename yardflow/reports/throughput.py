"""Gate throughput reports: rollups, trends, cargo mix and traffic by hour of week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.functions.cargo import teu
from yardflow.functions.clock import year_and_month
from yardflow.schemas import DEFAULT_CODES, DELIVERY, RECEIPT
from yardflow.sources.scratch import materialize

TIME_LEVELS = (["year", "month"], ["year"], [])
PLACE_LEVELS = (["region", "area"], ["region"], [])
HOURS_PER_WEEK = 7 * 24


def _add_period_and_teu(moves: DataFrame) -> DataFrame:
    return moves.dropna(subset=["arr_ts"]).select(
        "*", *year_and_month("arr_ts"), teu().alias("teu")
    )


def _grouping_level(coarse: str, fine: str) -> Column:
    return (
        F.when(F.grouping(fine) == 0, fine)
        .when(F.grouping(coarse) == 0, coarse)
        .otherwise("all")
    )


def throughput_rollup(moves: DataFrame) -> DataFrame:
    """Aggregate denormalized moves over nine grouping sets: (month, year, all) x (area, region, all)."""
    dimensions = [*TIME_LEVELS[0], *PLACE_LEVELS[0]]
    totals = (
        _add_period_and_teu(moves)
        .groupingSets(
            [
                time_cols + place_cols
                for time_cols in TIME_LEVELS
                for place_cols in PLACE_LEVELS
            ],
            *dimensions,
        )
        .agg(
            _grouping_level("year", "month").alias("time_level"),
            _grouping_level("region", "area").alias("place_level"),
            F.count_if(F.col("r_d") == RECEIPT).alias("receipts"),
            F.count_if(F.col("r_d") == DELIVERY).alias("deliveries"),
            F.sum("teu").alias("teu"),
            F.zeroifnull(F.sum("exec_time")).alias("dwell_hours"),
            F.count_distinct("item_key").alias("visits"),
        )
    )
    return totals.select(
        "time_level", "place_level", *totals.drop("time_level", "place_level").columns
    )


def throughput_trend(moves: DataFrame) -> DataFrame:
    """Compute monthly TEU per location with previous-month, previous-year and year-to-date comparisons.

    Each location gets all twelve months of every year in the data. Months without moves are zero-filled.
    """
    monthly_teu = materialize(
        _add_period_and_teu(moves)
        .groupBy("loc_key", "year", "month")
        .agg(F.sum("teu").alias("teu"))
    )
    years = monthly_teu.agg(F.collect_set("year")).first()[0]
    month_spine = (
        monthly_teu.select("loc_key")
        .distinct()
        .withColumn("year", F.explode(F.lit(years).cast("array<int>")))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    month_window = Window.partitionBy("loc_key").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    comparisons = {
        "prev_month_teu": F.sum("teu").over(month_window.rangeBetween(-1, -1)),
        "prev_year_teu": F.sum("teu").over(month_window.rangeBetween(-12, -12)),
        "ytd_teu": F.sum("teu").over(
            Window.partitionBy("loc_key", "year").orderBy("month")
        ),
    }
    return (
        month_spine.join(monthly_teu, ["loc_key", "year", "month"], "left")
        .fillna({"teu": 0})
        .withColumns(comparisons)
        .withColumn(
            "yoy_growth",
            F.try_divide(F.col("teu") - F.col("prev_year_teu"), F.col("prev_year_teu")),
        )
    )


def cargo_mix(moves: DataFrame) -> DataFrame:
    """Aggregate yearly containers and TEU by cargo flag combination, so overlapping classes aren't double-counted."""
    return (
        _add_period_and_teu(moves)
        .groupBy("year", "r_d", "is_g", "is_r", "is_o", "is_d")
        .agg(F.count("*").alias("boxes"), F.sum("teu").alias("teu"))
        .withColumn(
            "teu_share",
            F.try_divide("teu", F.sum("teu").over(Window.partitionBy("year", "r_d"))),
        )
    )


def gate_hour_profile(
    visits: DataFrame, transport: str = DEFAULT_CODES.transport
) -> DataFrame:
    """Return truck arrivals, departures and peak hourly volume per site for each of the week's 168 hours."""
    is_valid_departure = F.col("arr_ts").isNull() | (F.col("dep_ts") >= F.col("arr_ts"))
    gate_events = visits.select(
        "site_id",
        F.when(F.col("arr_by") == transport, F.col("arr_ts")).alias("arrivals"),
        F.when(
            (F.col("dep_by") == transport) & is_valid_departure, F.col("dep_ts")
        ).alias("departures"),
    ).unpivot("site_id", None, "direction", "time")
    directions = ["arrivals", "departures"]
    metric_cols = [*directions, "peak_trucks"]
    site_profiles = (
        gate_events.dropna(subset=["time"])
        .groupBy(
            "site_id", F.to_date("time").alias("day"), F.hour("time").alias("hour")
        )
        .agg(
            *(
                F.count_if(F.col("direction") == name).alias(name)
                for name in directions
            ),
            F.count("*").alias("trucks"),
        )
        .groupBy("site_id", (F.weekday("day") * 24 + F.col("hour")).alias("slot"))
        .agg(
            *(F.sum(name).alias(name) for name in directions),
            F.max("trucks").alias("peak_trucks"),
        )
        .groupBy("site_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("slot", F.struct(metric_cols)))
            ).alias("week")
        )
    )
    return site_profiles.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    ).select(
        "site_id",
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        *(
            F.zeroifnull(F.col("week")[F.col("slot")][name]).alias(name)
            for name in metric_cols
        ),
    )
