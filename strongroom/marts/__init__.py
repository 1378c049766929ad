"""Make the vault easy to query: current and point-in-time views, bridges and reports."""
