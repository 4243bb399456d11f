"""Business constants of the pipeline, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PipelineConfig:
    """Cleaning bounds, the status that counts as a completed transfer,
    the reporting month and the default fault rates of the generators."""

    # Valid amounts satisfy amount_lo < amount <= amount_hi.
    amount_lo: int = 0
    amount_hi: int = 100000
    success_status: str = "succeeded"
    # Reporting month, YYYY-MM, UTC.
    month: str = "2026-01"
    seed: int = 42
    rate_invalid_amount: float = 0.01
    rate_orphan_receiver: float = 0.01
    rate_time_shift: float = 0.02
    rate_unknown_user: float = 0.02


DEFAULT_CONFIG = PipelineConfig()
