"""Cross-table consistency checks on keys, dates and intervals."""
