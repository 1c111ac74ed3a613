"""Retry handling for transient failures, such as a dropped connection."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

Result = TypeVar("Result")

log = logging.getLogger(__name__)


class TransientError(RuntimeError):
    """Raised when an operation fails but may succeed on retry."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with a maximum number of attempts and exponential backoff."""

    attempts: int = 3
    first_pause_sec: float = 2.0

    def run(self, action: Callable[[], Result]) -> Result:
        """Run `action` with retries and return its result. `AnalysisException` is never retried."""
        for attempt in range(self.attempts - 1):
            try:
                return action()
            except AnalysisException:
                raise
            except (PySparkException, Py4JJavaError, TransientError) as error:
                log.warning(
                    "Attempt %d failed with %s", attempt + 1, type(error).__name__
                )
                time.sleep(self.first_pause_sec * 2**attempt)
        return action()
