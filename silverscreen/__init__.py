"""Raw, bronze, silver and gold pipelines for a movie catalogue and step tracker readings, built on plain Spark."""

from silverscreen.session import build_session
from silverscreen.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "build_session"]
