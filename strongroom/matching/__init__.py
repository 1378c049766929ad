"""Rule-based and model-based entity resolution: find customer keys for the same person."""
