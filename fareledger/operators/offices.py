"""Branch and implant lookups: resolve an invoice's office, numbering office and numbering permit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from fareledger.config import BillingConfig
from fareledger.functions.columns import is_true, make_struct
from fareledger.functions.text import (
    first_non_blank,
    is_blank,
    null_if_blank,
    or_empty,
    default_if_blank,
)
from fareledger.operators.codes import with_master_fields, with_office_fields


def branch_or_head_office(config: BillingConfig) -> Column:
    """Return the row's branch, defaulting to the head office if it is blank."""
    return default_if_blank("branch", lit(config.head_office))


def with_default_branch(df: DataFrame, config: BillingConfig) -> DataFrame:
    """Assign rows with a blank branch to the head office and set their implant to null."""
    implant = when(~is_blank("branch"), null_if_blank("implant"))
    return df.withColumns({"branch": branch_or_head_office(config), "implant": implant})


def with_numbering_office(df: DataFrame, offices: DataFrame) -> DataFrame:
    """Add the ``office`` whose counter numbers the row, ``branch_known`` and ``stray_implant``.

    The office is the first match in ``offices`` among the branch's delegate, the implant's
    delegate, the implant and the branch. ``stray_implant`` flags an implant that does not belong
    to the row's branch.
    """
    joined = with_office_fields(
        df, "branch", offices, _branch="office", _of_branch="delegate"
    )
    joined = with_office_fields(
        joined,
        "implant",
        offices,
        _implant="office",
        _of_implant="delegate",
        _parent="parent",
    )
    joined = with_office_fields(joined, "_of_branch", offices, _for_branch="office")
    joined = with_office_fields(joined, "_of_implant", offices, _for_implant="office")
    belongs_to_branch = is_true(col("_parent") == col("branch"))
    return joined.withColumns(
        {
            "office": coalesce("_for_branch", "_for_implant", "_implant", "_branch"),
            "branch_known": col("_branch").isNotNull(),
            "stray_implant": col("implant").isNotNull() & ~belongs_to_branch,
        }
    ).drop(*set(joined.columns) - set(df.columns))


def with_office_terms(
    df: DataFrame, offices: DataFrame, config: BillingConfig
) -> DataFrame:
    """Add a booking's business ``unit``, its ``fee_cost_center``, and its offices if they exist.

    The implant's terms take precedence over the branch's, but only if the implant belongs to that
    branch (``own_implant``).
    """
    branch_fields = {
        "_branch": "office",
        "_branch_unit": "unit",
        "_branch_center": "cost_center",
    }
    implant_fields = {
        "_implant": "office",
        "_implant_unit": "unit",
        "_implant_center": "cost_center",
    }
    joined = with_office_fields(df, "branch", offices, **branch_fields)
    joined = with_office_fields(
        joined, "implant", offices, **implant_fields, _parent="parent"
    )
    head_office = when(is_blank("_branch_unit"), config.head_office)
    joined = with_office_fields(joined, head_office, offices, _head_unit="unit")
    belongs_to_branch = col("_parent") == col("branch")
    implant, unit, cost_center = (
        when(belongs_to_branch, col(name)) for name in implant_fields
    )
    cost_centers = [
        *([cost_center] if config.cost_center_from_implant else []),
        *(["_branch_center"] if config.cost_center_from_branch else []),
    ]
    return joined.withColumns(
        {
            "own_branch": col("_branch"),
            "own_implant": implant,
            "unit": first_non_blank(unit, "_branch_unit", "_head_unit"),
            "fee_cost_center": first_non_blank(
                *cost_centers, "department", "cost_center"
            ),
        }
    ).drop(*set(joined.columns) - set(df.columns))


def with_sale_type(df: DataFrame, master_data: DataFrame) -> DataFrame:
    """Add the ``sale_type`` of the row's agent, defaulting to 1."""
    df = with_master_fields(df, "agent", master_data, "AGENT", sale_type="sale_type")
    return df.fillna({"sale_type": 1})


def with_credited_staff(
    bookings: DataFrame, offices: DataFrame, config: BillingConfig
) -> DataFrame:
    """Set the ``agent`` and ``seller`` credited with a booking, and the ``basis`` for that agent.

    A foreign desk is an issuing desk that neither created the booking nor is an implant of the
    agency. ``bookings`` must already be joined to their account.
    """
    df = with_office_fields(
        bookings, "branch", offices, _fixed="fixed_agent", _use_seller="use_seller"
    )
    df = with_office_fields(df, "issuing_desk", offices, _desk_parent="parent")
    is_foreign_desk = (
        lit(config.credit_foreign_desks)
        & ~is_blank("issuing_desk")
        & ~col("issuing_desk").eqNullSafe(col("desk"))
        & col("_desk_parent").isNull()
    )
    basis = (
        when(col("_fixed").isNotNull(), "fixed")
        .when(col("_use_seller"), "branch")
        .when(is_foreign_desk, "foreign_desk")
        .otherwise("booking")
    )
    agent = when(basis == "booking", col("agent")).otherwise(
        coalesce("_fixed", "seller")
    )
    seller = or_empty("account_seller") if config.use_client_seller else col("seller")
    credited = df.withColumns({"basis": basis, "agent": agent, "seller": seller})
    return credited.drop("_fixed", "_use_seller", "_desk_parent")


def with_resolution(df: DataFrame, offices: DataFrame) -> DataFrame:
    """Add the applicable numbering permit (``resolution``) and its ``resolution_office``.

    The permit of an implant's delegate, or of the implant if it has no delegate, is used only if
    complete. An invoice issued in ``contingency`` uses its own office's contingency permit if
    there is one.
    """
    permit = struct("office", "resolution")
    offices = with_office_fields(offices, "delegate", offices, delegated=permit)
    office_contingency = when(
        col("contingency_resolution").isNotNull(),
        make_struct(office="office", resolution="contingency_resolution"),
    )
    permits = make_struct(
        own=permit, delegated="delegated", emergency=office_contingency
    )
    df = with_office_fields(df, "branch", offices, _branch=permits)
    df = with_office_fields(df, "implant", offices, _implant=permits)

    branch = col("_branch")
    implant = col("_implant")
    regular_permit = when(
        implant.delegated.isNotNull(), _permit_if_complete(implant.delegated)
    ).otherwise(coalesce(_permit_if_complete(implant.own), branch.delegated))
    contingency_permit = when(col("contingency"), coalesce(implant, branch).emergency)
    resolved = df.withColumn(
        "_permit", coalesce(contingency_permit, regular_permit, branch.own)
    )
    return resolved.withColumns(
        {
            "resolution_office": coalesce("_permit.office", "branch"),
            "resolution": col("_permit.resolution"),
        }
    ).drop("_branch", "_implant", "_permit")


def _permit_if_complete(permit: Column) -> Column:
    resolution = permit.resolution
    has_code_and_wording = resolution.code.isNotNull() & resolution.wording.isNotNull()
    return when(
        has_code_and_wording
        & (resolution.range_from != 0)
        & (resolution.range_to != 0),
        permit,
    )


def days_to_expiry(config: BillingConfig) -> Column:
    """Return the days from the run date until the row's ``resolution`` expires; negative if expired."""
    return datediff("resolution.expires", lit(config.run_day))
