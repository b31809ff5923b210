"""End-to-end data quality runs, range checks, and reports on their findings."""
