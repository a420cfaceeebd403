"""A star-schema warehouse of song plays, built from JSON activity logs and song metadata with Spark."""

from playmart.session import build_session
from playmart.storage.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
