"""Routes and trips: legs, carriers and a trip summary for each booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.text import or_empty
from fareledger.operators import trips
from fareledger.operators.carriers import ticket_carriers
from fareledger.operators.items import (
    prefix_booking_columns,
    prefilter_queued,
    queued_bookings,
    load_queued_tables,
    with_booking,
)
from fareledger.sources.tables import Tables


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of each ticket's billed route, flagging those that match a flight segment."""
    tables = Tables(spark, data_dir)
    bookings = trips.with_ticket_count(
        prefix_booking_columns(tables.bookings), tables.tickets
    )
    tickets = with_booking(tables.tickets, bookings).withColumn(
        "route", trips.billed_route()
    )
    legs = trips.explode_ticket_legs(tickets, tables.flight_segments)
    return legs.select("ticket_id", "leg_no", "origin", "destination", "flown")


def carrier_path(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the carriers, in route order, for each unused ticket of a queued booking."""
    tables = load_queued_tables(spark, data_dir, config)
    unused_tickets = prefilter_queued(
        tables.tickets.where("used = false"), tables, config
    )
    segments = prefilter_queued(tables.flight_segments, tables, config)
    return ticket_carriers(unused_tickets, queued_bookings(tables, config), segments)


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's flown route, first destination, trip type, VAT exemption and dates."""
    tables = Tables(spark, data_dir)
    bookings = tables.bookings.select("booking_id")
    return trips.with_trip(
        bookings, tables.flight_segments, tables.master_data, route=trips.flown_route()
    ).select(
        "booking_id",
        "segment_count",
        or_empty("route").alias("route"),
        "first_destination",
        when(col("round_trip"), "RT").otherwise("OW").alias("trip_type"),
        col("exempt_route").alias("exempt"),
        "starts_on",
        "ends_on",
    )
