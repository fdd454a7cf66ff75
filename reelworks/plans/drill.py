"""Fault injection: simulate a crash during a partition swap to verify that the file system and jobs recover."""

import logging
from collections.abc import Callable

from reelworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SimulatedCrash(BaseException):
    """A simulated process crash. Cleanup handlers must not catch it, so it extends ``BaseException``."""


def run_with_simulated_crashes(
    warehouse: Warehouse, write_fn: Callable[[Warehouse], object], crashes: int = 2
) -> int:
    """Run a film table write, crash it mid-swap while a month partition is missing, and restart from stored state.

    Retries are interrupted too, up to ``crashes`` times in total. Return the number of injected crashes,
    which is 0 for a no-op write.
    """
    for crash_count in range(crashes):
        try:
            write_fn(Warehouse(warehouse.spark, warehouse.root, midway=_simulate_crash))
        except SimulatedCrash as crash:
            log.info("broken off in the exchange of %s", crash)
        else:
            return crash_count
    write_fn(Warehouse(warehouse.spark, warehouse.root))
    return crashes


def _simulate_crash(month_folder: str) -> None:
    raise SimulatedCrash(month_folder)
