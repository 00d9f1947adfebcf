"""Candlemill: an equity-market warehouse and its analytics, built on PySpark."""

from candlemill.session import WorkArea, build_session
from candlemill.sources.warehouse import Warehouse

__all__ = ["Warehouse", "WorkArea", "build_session"]
