"""Billing attributes of items. Unless noted, items must already be joined to their booking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, least, lit, struct, when

from fareledger.config import BillingConfig
from fareledger.functions.columns import (
    ColumnOrName,
    col,
    timestamp_ntz_literal,
    null_if_zero,
)
from fareledger.functions.money import PERCENT_TYPE, add, money, or_zero
from fareledger.functions.text import (
    normalize_code,
    clean_name,
    first_non_blank,
    is_blank,
    null_if_blank,
    or_empty,
    default_if_blank,
)
from fareledger.operators.codes import (
    filter_master_by_kind,
    join_lookup_with_alt_code,
    with_master_fields,
)
from fareledger.operators.items import is_air

DOMESTIC = 1
INTERNATIONAL = 2

DEFAULT_DOCUMENT_TYPE = "ETK"
CLEARING_HOUSE = "BSP"
CLEARING_HOUSE_SALE = "1"


def choose_by_scope(scope: ColumnOrName, domestic, international) -> Column:
    """Return ``international`` for the international scope and ``domestic`` for any other."""
    return when(col(scope) == INTERNATIONAL, international).otherwise(domestic)


def ticket_concept(scope: ColumnOrName) -> Column:
    """Return the billing concept for a ticket with the given scope."""
    return choose_by_scope(scope, "TKN", "TKI")


def ticket_scope(config: BillingConfig) -> Column:
    """Return the ticket's scope: the booking's, except for ancillaries of configured airlines.

    One booking system flags ancillaries by ticket type and the other by penalty code. With
    ``use_ticket_scope``, a non-null scope on the ticket itself takes precedence.
    """
    scope = F.col("booking_scope")
    if config.ancillary_airlines:
        has_ancillary_type = (F.col("gds") == 1) & (
            F.col("ticket_type") == config.ancillary_type
        )
        has_penalty_code = (F.col("gds") == 2) & ~is_blank("penalty_code")
        is_ancillary_airline = normalize_code("airline").isin(
            *config.ancillary_airlines
        )
        scope = when(
            is_ancillary_airline & (has_ancillary_type | has_penalty_code),
            config.ancillary_scope,
        ).otherwise(scope)
    return coalesce("scope", scope) if config.use_ticket_scope else scope


def with_ticket_concept(tickets: DataFrame, config: BillingConfig) -> DataFrame:
    """Set ``scope``, ``concept`` and a null ``service_type`` on a ticket-only DataFrame."""
    scope = ticket_scope(config)
    null_service_type = lit(None).cast("string")
    return tickets.withColumns(
        {
            "scope": scope,
            "concept": ticket_concept(scope),
            "service_type": null_service_type,
        }
    )


def classify_items(items: DataFrame, config: BillingConfig) -> DataFrame:
    """Set the ``scope``, ``concept`` and ``service_type`` of tickets and services."""
    service_scope = coalesce(
        null_if_zero("scope"), null_if_zero("booking_scope"), lit(DOMESTIC)
    )
    scope = when(is_air(), ticket_scope(config)).otherwise(service_scope)
    service_concept = default_if_blank("concept", lit(config.default_concept))
    service_type = coalesce(
        when(F.col("scope") == DOMESTIC, config.domestic_service_type),
        when(F.col("scope") == INTERNATIONAL, config.international_service_type),
        default_if_blank("service_type", lit(config.default_service_type)),
    )
    return items.withColumn("scope", scope).withColumns(
        {
            "concept": when(is_air(), ticket_concept("scope")).otherwise(
                service_concept
            ),
            "service_type": when(~is_air(), service_type),
        }
    )


def separate_surcharges() -> dict[str, Column]:
    """Return airport tax, fuel and other charges without double counting, treating nulls as 0.

    Booking systems include the first two in ``other``, except on corrections with a negative part.
    """
    airport_tax = or_zero("airport_tax")
    fuel = or_zero("fuel")
    other = or_zero("other")
    included_in_other = least(airport_tax, fuel, other) >= 0
    remainder = when(included_in_other, money(other - airport_tax - fuel)).otherwise(
        other
    )
    return {"airport_tax": airport_tax, "fuel": fuel, "other": remainder}


def item_total() -> Column:
    """Return the item's total, computed from the raw booking system amounts."""
    return add("fare", "vat", *separate_surcharges().values())


def tour_code() -> Column:
    """Return the booking's tour code, falling back to the ticket's."""
    return or_empty(default_if_blank("booking_tour_code", "tour_code"))


def cost_center() -> Column:
    """Return the client's department tag, falling back to the booking's cost center."""
    return default_if_blank("department", "cost_center")


def passenger() -> Column:
    """Return the passenger's full name, last name first, or null if blank."""
    parts = [null_if_blank(clean_name(part)) for part in ("last_name", "first_name")]
    return null_if_blank(concat_ws(" ", *parts))


def ticket_description() -> Column:
    """Return the description for a ticket line."""
    return concat(
        lit("Tkt "), "ticket_number", lit(" - "), "last_name", lit(" "), "first_name"
    )


def ticket_attributes(config: BillingConfig) -> dict[str, Column]:
    """Return a ticket's non-monetary accounting columns."""
    is_clearing_house_sale = lit(config.clearing_house_only) | F.col(
        "transaction_type"
    ).isin("A", "B")
    # Booking system 1 includes the ticket itself in its conjunction ticket count.
    count_includes_self = (F.col("gds") == 1) & (F.col("conjunctions") > 0)
    share = F.col("billed_share")
    remaining_share = when((share > 0) & (share < 100), 100 - share).otherwise(share)
    return {
        "transaction_type": when(is_clearing_house_sale, CLEARING_HOUSE_SALE).otherwise(
            F.col("transaction_type")
        ),
        "conjunctions": F.col("conjunctions")
        - when(count_includes_self, 1).otherwise(0),
        "tour_code": tour_code(),
        "remaining_share": remaining_share.cast(PERCENT_TYPE),
        "cost_center": cost_center(),
        "category": default_if_blank("category", lit(config.default_category)),
    }


def ticket_line_terms() -> dict[str, Column]:
    """Return the commission base, billed share and passenger count for a stored ticket line."""
    return {
        "commission_base": F.col("fare"),
        "billed_share": coalesce("billed_share", lit(100).cast(PERCENT_TYPE)),
        "passengers": coalesce("passengers", lit(1)),
    }


def stay_period(config: BillingConfig) -> dict[str, Column]:
    """Return a service line's start and end, defaulting to the run timestamp if it has no stay."""
    run_at = timestamp_ntz_literal(config.run_at)
    return {
        "begins_at": coalesce("stay.check_in", run_at),
        "ends_at": coalesce("stay.check_out", run_at),
    }


def supplied_admin_fee() -> dict[str, Column]:
    """Return a ticket's supplied admin fee and VAT, moving the VAT into the fee if VAT-exempt."""
    is_exempt = F.col("profile.vat_exempt")
    return {
        "admin_fee": add("admin_fee", when(is_exempt, F.col("admin_fee_vat"))),
        "admin_fee_vat": when(is_exempt, money(0)).otherwise(or_zero("admin_fee_vat")),
    }


def with_airline(
    tickets: DataFrame, master: DataFrame, **fields: ColumnOrName
) -> DataFrame:
    """Add airline fields to tickets, matching on the airline's primary or alternate code."""
    airlines = filter_master_by_kind(master, "AIRLINE")
    return join_lookup_with_alt_code(
        tickets, normalize_code("airline"), airlines, "code", **fields
    )


def with_ticket_document(
    tickets: DataFrame, master: DataFrame, offices: DataFrame
) -> DataFrame:
    """Add ``airline_code``, ``doc_type``, ``distributor`` and ``issuing_office``."""
    airline_fields = struct("off_gds", "domestic_doc", "international_doc")
    df = with_airline(tickets, master, airline_code="code", _airline=airline_fields)
    df = with_master_fields(df, "ticket_type", master, "DOC_TYPE", _own_type="code")
    branches = offices.where("parent is null")
    df = join_lookup_with_alt_code(
        df, "issuing_branch", branches, "office", issuing_office="office"
    )
    scope = F.col("booking_scope")
    airline = F.col("_airline")
    airline_doc_type = when(scope == DOMESTIC, airline.domestic_doc).when(
        scope == INTERNATIONAL, airline.international_doc
    )
    return df.withColumns(
        {
            "doc_type": coalesce(
                "_own_type", airline_doc_type, lit(DEFAULT_DOCUMENT_TYPE)
            ),
            "distributor": when(airline.off_gds, F.col("airline_code")).otherwise(
                CLEARING_HOUSE
            ),
        }
    ).drop("_airline", "_own_type")


def with_provider(services: DataFrame, master: DataFrame) -> DataFrame:
    """Fill a blank ``provider`` from the service's hotel, and add the provider's name and type."""
    df = with_master_fields(
        services, "stay.hotel", master, "HOTEL", _of_hotel="provider"
    )
    df = df.withColumn("provider", first_non_blank("provider", "_of_hotel")).drop(
        "_of_hotel"
    )
    return with_master_fields(
        df,
        "provider",
        master,
        "PROVIDER",
        provider_name="name",
        provider_type="provider_type",
    )
