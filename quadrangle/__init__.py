"""Validated loading, reports and analytics for campus event data on Apache Spark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. Batch jobs are in
``quadrangle.plans`` and streaming jobs in ``quadrangle.streaming``.
"""

from quadrangle.session import build_session
from quadrangle.sources.staged import StagedTables
from quadrangle.sources.warehouse import Warehouse

__all__ = ["StagedTables", "Warehouse", "build_session"]
