"""Derive trip attributes from flight segments, and match ticket routes to those segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from fareledger.functions.columns import is_true, alias_columns
from fareledger.functions.money import or_zero
from fareledger.functions.routes import legs_between, stops_of
from fareledger.functions.text import is_blank, or_empty
from fareledger.operators.codes import with_master_fields
from fareledger.operators.scale.joins import (
    join_many_to_one,
    prevent_broadcast_if_large,
)
from fareledger.operators.scale.ordering import with_rank

TRAVEL_ORDER = ["seq", "segment_id"]
UNKNOWN_AIRPORT = "XXX"

# Width of the route field on a stored ticket line.
ROUTE_WIDTH = 63

# This booking system (GDS) sends no usable route on tickets.
_GDS_WITHOUT_TICKET_ROUTES = 2


def with_trip(
    bookings: DataFrame,
    segments: DataFrame,
    master: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add ``segment_count``, ``first_destination``, ``round_trip``, ``starts_on`` and ``ends_on``.

    If ``master`` is given, also add ``exempt_route``: whether the trip includes a VAT-exempt
    airport. Extra ``aggregates`` over the booking's segments are computed in the same pass.
    """
    if master is not None:
        segments = with_master_fields(
            segments, "origin", master, "AIRPORT", _from_exempt="exempt"
        )
        segments = with_master_fields(
            segments, "destination", master, "AIRPORT", _to_exempt="exempt"
        )
        aggregates["exempt_route"] = bool_or(col("_from_exempt") | col("_to_exempt"))
    sort_key = struct(*TRAVEL_ORDER)
    trips = segments.groupBy("booking_id").agg(
        *alias_columns(
            segment_count=count("*"),
            first_destination=min_by("destination", sort_key),
            round_trip=min_by("origin", sort_key) == max_by("destination", sort_key),
            starts_on=F.min("departs_on").cast("date"),
            ends_on=F.max("departs_on").cast("date"),
            **aggregates,
        )
    )
    defaults = {
        "segment_count": 0,
        "first_destination": UNKNOWN_AIRPORT,
        "round_trip": False,
    }
    if master is not None:
        defaults["exempt_route"] = False
    return bookings.join(
        prevent_broadcast_if_large(trips), "booking_id", "left"
    ).fillna(defaults)


def flown_route() -> Column:
    """Aggregate a booking's segments into a route string: first origin, then every destination."""
    sorted_segments = sort_array(collect_list(struct(*TRAVEL_ORDER, "destination")))
    origin = or_empty(min_by("origin", struct(*TRAVEL_ORDER)))
    return concat(origin, lit("-"), array_join(sorted_segments.destination, "-", ""))


def with_ticket_count(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``tickets_in_booking``, counting tickets regardless of status."""
    counts = tickets.groupBy("booking_id").agg(count("*").alias("tickets_in_booking"))
    return bookings.join(prevent_broadcast_if_large(counts), "booking_id", "left")


def ticket_or_booking_route(prefer_ticket_route: Column | None = None) -> Column:
    """Return the ticket's route if its booking system sends one, otherwise the booking's route."""
    use_ticket_route = ~is_blank("route") & ~col("gds").eqNullSafe(
        _GDS_WITHOUT_TICKET_ROUTES
    )
    if prefer_ticket_route is not None:
        use_ticket_route &= prefer_ticket_route
    return when(use_ticket_route, col("route")).otherwise(col("booking_route"))


def billed_route() -> Column:
    """Return the route printed on a ticket line. Single-ticket bookings use the booking's route."""
    return substring(
        ticket_or_booking_route(col("tickets_in_booking") > 1), 1, ROUTE_WIDTH
    )


def explode_ticket_legs(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Explode each ticket's ``route`` into legs; ``flown`` flags those matching a booked segment."""
    stops = tickets.select("ticket_id", "booking_id", stops_of("route").alias("stops"))
    legs = stops.select("*", posexplode(legs_between("stops"))).select(
        "ticket_id", "booking_id", (col("pos") + 1).alias("leg_no"), "col.*"
    )
    join_keys = ["booking_id", "origin", "destination"]
    flown_legs = segments.select(*join_keys, lit(True).alias("flown")).distinct()
    return join_many_to_one(legs, flown_legs, join_keys, "left").withColumn(
        "flown", is_true("flown")
    )


def trip_cabins(segments: DataFrame) -> DataFrame:
    """Return the cabins of each booking's segments, in travel order and separated by '/'."""
    flights = sort_array(collect_list(struct(*TRAVEL_ORDER, "cabin")))
    return segments.groupBy("booking_id").agg(
        array_join(flights.cabin, "/").alias("trip_cabins")
    )


def join_ticket_segments(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each ticket to every segment of its booking, numbered by ``leg_no`` in travel order."""
    flight_cols = [
        "origin",
        "destination",
        "departs_on",
        "carrier",
        "flight",
        "cabin",
        "amount",
        "co2",
    ]
    segments = segments.select("booking_id", *TRAVEL_ORDER, *flight_cols)
    legs = with_rank(segments, ["booking_id"], TRAVEL_ORDER, "leg_no").withColumns(
        {
            "leg_no": col("leg_no").cast("int"),
            **{name: or_empty(name) for name in ("carrier", "flight", "cabin")},
            **{name: or_zero(name) for name in ("amount", "co2")},
        }
    )
    joined = join_many_to_one(prevent_broadcast_if_large(tickets), legs, "booking_id")
    return joined.select(*tickets.columns, "segment_id", "leg_no", *flight_cols).drop(
        "booking_id"
    )
