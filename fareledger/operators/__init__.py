"""Billing steps implemented as DataFrame transformations."""
