"""Jobs that validate, number and store invoices."""
