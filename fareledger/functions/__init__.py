"""Shared column expressions for text, money, arrays, cards and routes."""
