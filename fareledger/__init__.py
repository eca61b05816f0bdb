"""Automatic invoicing for travel bookings, as Spark batch and streaming jobs."""

from fareledger.config import BillingConfig

__all__ = ["BillingConfig"]
