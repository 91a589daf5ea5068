"""Retry policy for idempotent writes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """Retries a failed action up to ``times`` times with exponential backoff."""

    times: int = 3
    first_pause_seconds: float = 1.0

    def run(self, action: Callable[[], Result]) -> Result:
        """Run ``action`` with retries and return its result. An error from the final attempt propagates unchanged."""
        for attempt in range(self.times):
            try:
                return action()
            except Exception as error:
                _log.warning(
                    "attempt %d of %d failed: %s", attempt + 1, self.times + 1, error
                )
                time.sleep(self.first_pause_seconds * 2**attempt)
        return action()
