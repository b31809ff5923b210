"""Load jobs that apply schemas to raw tables, merge updates and clean the data."""
