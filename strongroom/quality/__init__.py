"""Data quality tests, audits and profiling for the vault and its sources."""
