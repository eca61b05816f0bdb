"""Jobs that identify and enrich billable items."""
