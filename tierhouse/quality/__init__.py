"""Data quality checks, audits and profiling for the warehouse."""
