"""Jobs that compute fees, charges, taxes and payments."""
