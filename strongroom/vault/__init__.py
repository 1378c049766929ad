"""Load and maintain the raw vault: runs, refreshes, incremental loads, migrations and repairs."""
