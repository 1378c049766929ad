"""Keep the vault and its monitors up to date from streaming file sources.

Rows may arrive arbitrarily late and must never be dropped, so no stream uses a watermark. State
that must be kept indefinitely, such as previously seen keys, is therefore looked up in the stored
tables rather than held in a state store. Any batch can be replayed after an interruption without
creating duplicates.
"""
