"""Queries that build the mart tables from a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardflow.marts import star, wide
from yardflow.sources.extracts import read_extracts, read_table
from yardflow.sources.scratch import materialize


def wide_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct truck receipts and deliveries of full containers, with dwell hours, location and cargo flags."""
    return wide.wide_moves(read_extracts(spark, data_dir))


def wide_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every yard area and region with a fulfilled gate order."""
    return wide.wide_location(read_extracts(spark, data_dir))


def wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return container counts, TEU and dwell hours per month and location, by direction, size and cargo class."""
    return wide.order_by_period(wide.wide_fact(wide_moves(spark, data_dir)))


def classify_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed truck arrivals of full containers, one row per cargo tag."""
    return star.classify_cargo(read_extracts(spark, data_dir))


def star_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt and delivery events with cargo class, stack and dwell seconds, one per history row."""
    return star.star_moves(read_extracts(spark, data_dir))


def star_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mapped stack, area and region, with its surrogate key."""
    return star.build_location_dimension(read_table(spark, data_dir, "yard_area"))


def star_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all twelve months of each year with at least one move."""
    return star.build_month_dimension(read_extracts(spark, data_dir))


def star_fact(
    spark: SparkSession, data_dir: str, grain: star.Grain = star.Grain.MONTH
) -> DataFrame:
    """Return move counts and dwell seconds per month, stack, direction, length and cargo class."""
    extracts = read_extracts(spark, data_dir)
    locations = materialize(star.build_location_dimension(extracts.yard_area))
    fact = star.build_star_fact(
        star.build_gate_events(extracts), extracts.item_location, locations, grain
    )
    return star.with_locations(fact, locations)


def star_fact_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star fact table at event timestamp grain, including the month key."""
    return star_fact(spark, data_dir, star.Grain.TIMESTAMP)


def star_fact_next_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star fact table with each move assigned only to its next stack, avoiding fan-out on history rows."""
    extracts = read_extracts(spark, data_dir)
    locations = materialize(star.build_location_dimension(extracts.yard_area))
    moves = star.moves_at_next_stack(
        star.build_gate_events(extracts), extracts.item_location
    )
    return star.with_locations(star.build_fact_from_moves(moves, locations), locations)
