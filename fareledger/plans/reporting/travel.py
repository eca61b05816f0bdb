"""Reports on client air travel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    date_format,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import alias_columns
from fareledger.functions.money import WIDE_MONEY_TYPE, money, total
from fareledger.functions.routes import stops_of
from fareledger.functions.text import (
    normalize_code,
    first_non_blank,
    is_blank,
    or_empty,
)
from fareledger.operators.items import prefix_booking_columns, with_booking
from fareledger.operators.offices import branch_or_head_office
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.tables import Tables

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Limits a quantile's rank error to 0.1% of its group's size.
_QUANTILE_ACCURACY = 1_000

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def cost_center_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights and CO2 by client and cost centre, with each centre's share of client CO2.

    Every ticket covers all segments of its booking, so per-booking totals are multiplied instead
    of joining tickets to segments.
    """
    tables = Tables(spark, data_dir)
    trips = tables.flight_segments.groupBy("booking_id").agg(
        *alias_columns(segments=count("*"), trip_co2=money(total("co2")))
    )
    cost_center = or_empty(first_non_blank("department", "cost_center")).alias(
        "cost_center"
    )
    travellers = col("travellers")
    center_totals = checkpoint_rows(
        _ticketed_bookings(tables)
        .join(trips, "booking_id", "left")
        .groupBy("client", cost_center)
        .agg(
            *alias_columns(
                ticket_count=F.sum(travellers),
                flights=coalesce(F.sum(travellers * col("segments")), lit(0)),
                co2=total((travellers * col("trip_co2")).cast(WIDE_MONEY_TYPE)),
            )
        )
    )
    client_totals = center_totals.groupBy("client").agg(
        total("co2").alias("client_co2")
    )
    share = try_divide(col("co2").cast("double"), col("client_co2").cast("double"))
    return join_many_to_one(center_totals, client_totals, "client").select(
        *center_totals.columns, share.alias("co2_share")
    )


def top_client_routes(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each client's most flown airport pairs, ignoring direction, with the main carrier."""
    tables = Tables(spark, data_dir)
    segments = tables.flight_segments.where(
        "origin is not null and destination is not null"
    )
    airport_pair = alias_columns(
        airport_a=least("origin", "destination"),
        airport_b=greatest("origin", "destination"),
    )
    by_carrier = (
        with_booking(segments, _ticketed_bookings(tables))
        .groupBy("client", *airport_pair, "carrier")
        .agg(F.sum("travellers").alias("flights"))
    )
    carrier_sort_key = when(
        col("carrier").isNotNull(), struct(-col("flights"), "carrier")
    )
    pairs = by_carrier.groupBy("client", "airport_a", "airport_b").agg(
        *alias_columns(
            flights=F.sum("flights"), main_carrier=F.min(carrier_sort_key).carrier
        )
    )
    # Spark also applies this limit before the shuffle, so no task gets all rows of a large client.
    rank_window = Window.partitionBy("client").orderBy(
        desc("flights"), "airport_a", "airport_b"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = pairs.select(
        "client", rank, "airport_a", "airport_b", "flights", "main_carrier"
    )
    return ranked.where(col("place") <= top_n)


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare percentiles per airline, currency and scope, for setting fee bands."""
    tables = Tables(spark, data_dir)
    priced_tickets = tables.tickets.where("voided = false and fare > 0")
    estimates = percentile_approx("fare", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    quantiles = {name: estimates[index] for index, name in enumerate(QUANTILES)}
    return (
        with_booking(priced_tickets, prefix_booking_columns(tables.bookings))
        .groupBy(
            *alias_columns(
                airline=normalize_code("airline"),
                currency="currency",
                scope="booking_scope",
            )
        )
        .agg(*alias_columns(ticket_count=count("*"), **quantiles))
    )


def distinct_travellers(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct travellers per branch, by month and overall (period 'all').

    The overall count merges the monthly HyperLogLog sketches, so tickets are scanned only once.
    """
    tables = Tables(spark, data_dir)
    dated_bookings = tables.bookings.where("booked_at is not null").select(
        "booking_id",
        "client",
        branch_or_head_office(config).alias("branch"),
        date_format(col("booked_at").cast("date"), "yyyy-MM").alias("month"),
    )
    traveller_key = [
        or_empty(normalize_code(field))
        for field in ("client", "last_name", "first_name")
    ]
    monthly_sketches = (
        with_booking(tables.tickets.where("voided = false"), dated_bookings)
        .groupBy("branch", "month")
        .agg(
            *alias_columns(
                tickets=count("*"),
                seen=hll_sketch_agg(xxhash64(*traveller_key), _SKETCH_BITS),
            )
        )
    )
    travellers = hll_sketch_estimate(hll_union_agg("seen"))
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("branch", "period")
        .agg(*alias_columns(ticket_count=F.sum("tickets"), travellers=travellers))
    )


def frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.0004
) -> DataFrame:
    """Return the full itineraries that make up at least ``min_share`` of the bookings with a route.

    Partial aggregation before the shuffle makes exact counts only slightly costlier than a sketch.
    """
    stops = Tables(spark, data_dir).bookings.select(stops_of("route").alias("stops"))
    route = when(array_size("stops") >= 2, array_join("stops", "/")).alias("route")
    counts = (
        stops.select(route).groupBy("route").agg(count("route").alias("booking_count"))
    )
    routed_booking_count = counts.agg(F.sum("booking_count")).scalar()
    return counts.where(
        col("booking_count") >= greatest(routed_booking_count * min_share, lit(1))
    )


def _ticketed_bookings(tables: Tables) -> DataFrame:
    """Return bookings that have a client and valid tickets, with the count of those tickets."""
    valid_tickets = tables.tickets.where("voided = false")
    ticket_counts = valid_tickets.groupBy("booking_id").agg(
        count("*").alias("travellers")
    )
    client_bookings = tables.bookings.where(~is_blank("client")).withColumn(
        "client", normalize_code("client")
    )
    return client_bookings.join(ticket_counts, "booking_id")
