"""Wall-clock timing for reports that include their elapsed time."""

import time


class Stopwatch:
    """Context manager that times a block and sets elapsed_ms on exit."""

    elapsed_ms: int

    def __enter__(self) -> "Stopwatch":
        self._started_ns = time.monotonic_ns()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.elapsed_ms = (time.monotonic_ns() - self._started_ns) // 1_000_000
