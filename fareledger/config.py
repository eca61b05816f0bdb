"""Billing configuration for the travel agency.

Every setting that can affect a result is defined here, including the run time. Batch jobs never
read the system clock, so runs are reproducible.
"""

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from enum import Enum
from typing import Any, get_args, get_origin, get_type_hints


class InvoiceGrouping(str, Enum):
    """How tickets are grouped into invoices."""

    LOCATOR = "locator"
    TICKET = "ticket"
    CLIENT = "client"


@dataclass(frozen=True)
class AdminFeeTariffs:
    """Admin fee per ticket: by trip type if domestic, by fare band if international."""

    one_way: Decimal = Decimal(12)
    round_trip: Decimal = Decimal(20)
    band1: Decimal = Decimal(15)
    band2: Decimal = Decimal(25)
    band3: Decimal = Decimal(40)
    band4: Decimal = Decimal(60)


@dataclass(frozen=True)
class Vat:
    """A VAT code and its rate in percent."""

    code: str
    rate: Decimal


@dataclass(frozen=True)
class BillingConfig:
    """Settings for a single run. Derive variants with :func:`dataclasses.replace`."""

    # Run scope. Empty office lists select all offices; rate_day defaults to the run date.
    run_at: datetime = datetime(2025, 7, 1)
    rate_day: date | None = None
    branches: tuple[str, ...] = ()
    implants: tuple[str, ...] = ()
    head_office: str = "OFP"

    # Billing scope. In quote mode, services are quoted instead of invoiced.
    enrolled_only: bool = False
    quote_mode: bool = False
    grouping: InvoiceGrouping = InvoiceGrouping.LOCATOR
    group_size: int = 5

    # Item attributes.
    clearing_house_only: bool = False
    use_client_seller: bool = False
    credit_foreign_desks: bool = False
    default_category: str = "STD"
    default_concept: str = "GEN"
    default_service_type: str = "GEN1"
    domestic_service_type: str | None = None
    international_service_type: str | None = None
    use_ticket_scope: bool = False
    ancillary_airlines: tuple[str, ...] = ()
    ancillary_type: str = "EMD"
    ancillary_scope: int = 1
    extract_variables: bool = False

    # Payment cards.
    always_use_authorization: bool = False
    unmasked_card_type: str | None = "PV"
    lodge_any_card: bool = False
    rule_fees_follow_fee_method: bool = True

    # Amounts. usd_rate overrides the daily rate. With apply_schedules, a billing cycle adds each
    # client's scheduled charges. With spare_exempt_clients, it adds no VAT for exempt clients.
    decimals: int = 2
    truncate_percentages: bool = False
    auto_calculate: bool = False
    local_currency: str = "LOC"
    usd_rate: Decimal | None = None
    convert_at_booking_rate: bool = True
    bands_in_usd: bool = False
    tax_by_unit: bool = False
    apply_schedules: bool = False
    standard_vat_code: str = "IVA"
    spare_exempt_clients: bool = False

    # Fees. Clients with custom tariffs always pay an admin fee.
    admin_fee_for_all: bool = False
    admin_fee_systems: tuple[int, ...] = ()
    tariffs: AdminFeeTariffs = AdminFeeTariffs()
    band_limits: tuple[Decimal, ...] = (Decimal(300), Decimal(500), Decimal(800))
    domestic_fee_vat: Vat = Vat("IVA", Decimal(19))
    international_fee_vat: Vat = Vat("IVR", Decimal(5))
    cost_center_from_implant: bool = True
    cost_center_from_branch: bool = True

    # Validation. A cycle always checks office, seller and currency; full_checks enables the rest.
    full_checks: bool = False
    manual_ticket_cap: int | None = 5
    require_card_authorization: bool = True
    vat_tolerance: Decimal | None = Decimal(2)

    # Documents.
    store_flights: bool = False
    fiscal_numbers: bool = False
    fiscal_follows_invoice_number: bool = False
    derive_invoice_type: bool = True
    default_invoice_type: str = "FA"
    e_invoicing: bool = True
    print_automatic: bool = True
    print_manual: bool = False

    def __post_init__(self) -> None:
        if self.group_size < 1:
            raise ValueError("group_size must be at least 1")
        if not 0 <= self.decimals <= 4:
            raise ValueError("decimals must lie between 0 and 4")
        if len(self.band_limits) != 3 or list(self.band_limits) != sorted(
            self.band_limits
        ):
            raise ValueError("band_limits must be three ascending fares")

    @property
    def run_day(self) -> date:
        """The run date, used to date invoices and check resolutions for expiry."""
        return self.run_at.date()

    @property
    def vat_codes(self) -> list[str]:
        """The tax codes treated as VAT."""
        fee_vat_codes = (self.domestic_fee_vat.code, self.international_fee_vat.code)
        return sorted({self.standard_vat_code, *fee_vat_codes})

    @property
    def exchange_day(self) -> date:
        """The date of the exchange rates used to convert fees."""
        return self.rate_day or self.run_day


DEFAULT_CONFIG = BillingConfig()


def apply_config_overrides(
    config: BillingConfig, overrides: Mapping[str, Any]
) -> BillingConfig:
    """Return a copy of the config with overrides applied, coercing TOML values to field types."""
    field_types = get_type_hints(type(config))
    unknown_keys = sorted(set(overrides) - set(field_types))
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    coerced = {
        name: (
            apply_config_overrides(getattr(config, name), value)
            if is_dataclass(field_types[name])
            else _coerce_setting(name, value, field_types[name])
        )
        for name, value in overrides.items()
    }
    return replace(config, **coerced)


def _coerce_setting(name: str, value: Any, target_type: Any) -> Any:
    if get_origin(target_type) is tuple:
        if isinstance(value, list | tuple):
            return tuple(
                _coerce_setting(name, item, get_args(target_type)[0]) for item in value
            )
    elif isinstance(value, target_type):
        return value
    elif target_type is InvoiceGrouping:
        return InvoiceGrouping(value)
    elif Decimal in (target_type, *get_args(target_type)) and isinstance(
        value, int | float
    ):
        return Decimal(str(value))
    raise ValueError(f"setting {name} cannot be {value!r}")
