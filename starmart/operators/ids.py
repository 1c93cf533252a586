"""Surrogate ids for large tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def generate_surrogate_id(after: int) -> Column:
    """Generate a unique id greater than ``after`` for each row, without a shuffle or a second pass.

    The ids have gaps and are non-deterministic until written. Add them in the last stage before
    a write, where a retried task rewrites its whole partition from its own id range.
    Use ``add_sequential_ids`` for gapless, deterministic ids.
    """
    return F.monotonically_increasing_id() + (after + 1)
