"""Audits, reports and estimates over bookings and invoices."""
