"""History tables for the raw vault: versions, effectivity periods and first/last seen times."""
