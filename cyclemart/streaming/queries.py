"""Queries that run the streaming jobs over a directory of source tables.

Each query replays full tables into a new warehouse in several micro-batches and returns the final
stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclemart.ingestion.log import INGESTION_LOG
from cyclemart.marts.payment_fact import read_fact
from cyclemart.operators.ranking import first_per_key
from cyclemart.plans.lineage import Models
from cyclemart.staging.payments import PAYMENT_COLUMNS
from cyclemart.storage.warehouse import Warehouse
from cyclemart.streaming import payments
from cyclemart.vault.model import CORE_PAYMENT_FEED
