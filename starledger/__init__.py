"""Auditing, cleaning, joins, reporting and ML for a sales star schema on Apache Spark."""

from starledger.sources.scratch import Workspace
from starledger.warehouse import Warehouse

__all__ = ["Warehouse", "Workspace"]
