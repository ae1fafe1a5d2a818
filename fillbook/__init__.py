"""Round-trip trade ledgers for many exchange accounts, built with Spark."""

from fillbook.rules import Rules
from fillbook.session import build_session

__all__ = ["Rules", "build_session"]
