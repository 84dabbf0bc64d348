"""Read-only analysis of the feeds, the warehouse and its alerts."""
