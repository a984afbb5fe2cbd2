"""A finance lakehouse on PySpark: API and database loads, Silver and Gold tables, and checks."""

from tallylake.run import Run
from tallylake.session import build_session
from tallylake.storage.lakehouse import Lakehouse

__all__ = ["Lakehouse", "Run", "build_session"]
