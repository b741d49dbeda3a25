"""Run booking warehouse jobs from a shell or a scheduler.

The exit status is 0 on success and 3 if the circuit breaker halted a load, so that a scheduler can distinguish
non-retryable data quality failures from other errors.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayledger.cli import reporting
from stayledger.plans.ledger import LoadHaltedError
from stayledger.session import get_session
from stayledger.sources.folders import require_folder
from stayledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXIT_HALTED = 3


def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session and return the exit status."""
    if not arguments.may_create:
        require_folder(spark, arguments.warehouse)
    try:
        arguments.command(
            Warehouse(spark, arguments.warehouse, arguments.quarantine), arguments
        )
    except LoadHaltedError as error:
        log.error("%s", error)
        return EXIT_HALTED
    return 0
