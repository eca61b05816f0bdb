"""Structured Streaming jobs over the billing queue and the invoice drafts."""
