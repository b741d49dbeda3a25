"""Load outcomes and the audit ledger, which stores one row per load run."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.ordered import top_per_group
from stayledger.session import create_local_df
from stayledger.sources.warehouse import LEDGER, Warehouse

LOADED = "loaded"
HALTED = "halted"
FAILED = "failed"


@dataclass(frozen=True)
class LoadOutcome:
    """Row counts and circuit breaker result for a load, or its ``error`` if it failed."""

    load_id: str
    threshold: float
    attempts: int = 1
    total_rows: int = 0
    bad_entries: int = 0
    accepted_rows: int = 0
    enriched_rows: int = 0
    error: str | None = None

    @property
    def bad_ratio(self) -> float | None:
        """Ratio of bad entries to raw rows, or ``None`` for an empty load."""
        return self.bad_entries / self.total_rows if self.total_rows else None

    @property
    def halted(self) -> bool:
        """Whether ``bad_ratio`` is strictly greater than the threshold."""
        return self.bad_ratio is not None and self.bad_ratio > self.threshold

    @property
    def outcome(self) -> str:
        """Load status: ``loaded``, ``halted`` or ``failed``. Only failed loads are retried automatically."""
        if self.error:
            return FAILED
        return HALTED if self.halted else LOADED

    @property
    def loaded_rows(self) -> int:
        """Number of rows written to the fact table."""
        return 0 if self.halted else self.enriched_rows

    @property
    def message(self) -> str:
        """One-line summary for operational alerts."""
        if self.error:
            return f"Load {self.load_id} failed after {self.attempts} attempts: {self.error}"
        return (
            f"Load {self.load_id} {self.outcome}: {self.bad_entries} bad entries in {self.total_rows} rows, "
            f"ratio {self.bad_ratio or 0:.4f} against threshold {self.threshold:g}; "
            f"{self.loaded_rows} fact rows written."
        )


class LoadHaltedError(RuntimeError):
    """Raised when the circuit breaker halts loads. Their bad entries are quarantined and no fact rows are written."""

    def __init__(self, halted: list[LoadOutcome]) -> None:
        super().__init__("\n".join(outcome.message for outcome in halted))
        self.halted = halted


def raise_if_halted(outcomes: Iterable[LoadOutcome]) -> None:
    """Raise :class:`LoadHaltedError` if the circuit breaker halted any load."""
    if halted := [outcome for outcome in outcomes if outcome.halted]:
        raise LoadHaltedError(halted)


def read_latest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest ledger row for each finished load, ignoring failed runs."""
    return top_per_group(
        warehouse.ledger.read().filter(F.col("outcome") != FAILED),
        ["load_id"],
        [F.desc("entry")],
    )


def get_finished_loads(
    warehouse: Warehouse, load_ids: Collection[str] | None = None
) -> dict[str, LoadOutcome]:
    """Return the results of :func:`read_latest_outcomes` keyed by load ID, optionally filtered to ``load_ids``."""
    if not warehouse.ledger.commits():
        return {}
    latest_df = read_latest_outcomes(warehouse).filter(
        F.lit(True) if load_ids is None else F.col("load_id").isin(sorted(load_ids))
    )
    return {outcome.load_id: outcome for outcome in iter_outcomes(latest_df)}


def iter_outcomes(ledger_df: DataFrame) -> Iterator[LoadOutcome]:
    """Collect ledger rows and iterate over their outcomes in the order they were recorded."""
    rows = ledger_df.select(
        "entry", *(field.name for field in fields(LoadOutcome))
    ).collect()
    return (
        LoadOutcome(*values)
        for _, *values in sorted(rows, key=lambda row: (row.entry or 0, row.load_id))
    )


def record_loads(warehouse: Warehouse, outcomes: Sequence[LoadOutcome]) -> None:
    """Append ``outcomes`` to the ledger in a single write. Existing rows, including failures, are preserved."""
    if outcomes:
        entry = {"entry": len(warehouse.ledger.history()) + 1}
        records = [
            {name: getattr(outcome, name) for name in LEDGER.names if name not in entry}
            | entry
            for outcome in outcomes
        ]
        warehouse.ledger.append(
            create_local_df(warehouse.spark, records, LEDGER).coalesce(1)
        )
