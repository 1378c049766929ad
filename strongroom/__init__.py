"""Build, refresh, test and query a Data Vault 2.0 raw vault with Spark."""

from strongroom.functions.hashing import hash_columns
from strongroom.operators.entity_rows import build_rows
from strongroom.plans.entities import Entity, hub, link, satellite
from strongroom.session import build_session
from strongroom.sources.tables import SourceError, read_catalog, read_folder
from strongroom.vault.runs import refresh, run
from strongroom.vault.store import Vault

__all__ = [
    "Entity",
    "SourceError",
    "Vault",
    "build_rows",
    "build_session",
    "hash_columns",
    "hub",
    "link",
    "read_catalog",
    "read_folder",
    "refresh",
    "run",
    "satellite",
]
