"""Vault entity definitions, declared in Python or loaded from descriptions."""
