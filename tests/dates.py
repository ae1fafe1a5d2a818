"""Date parameters for the sample inputs, which cover the first half of 2024."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

DATES = {
    "start": date(2024, 1, 1),
    "end": date(2024, 7, 1),
    "as_of": datetime(2024, 7, 1, tzinfo=UTC),
    "reported_at": datetime(2024, 6, 1, tzinfo=UTC),
    "train_until": datetime(2024, 5, 1, tzinfo=UTC),
}


def bind_dates(job: Callable) -> Callable:
    """Return ``job`` with the date parameters it accepts bound to their ``DATES`` values."""
    parameters = inspect.signature(job).parameters
    return partial(
        job, **{name: value for name, value in DATES.items() if name in parameters}
    )
