"""Fake suppression clients. ``RecordingClient`` lets tests inspect calls made in other processes."""

import os
import time
from pathlib import Path

from postsieve.service.calls import ServiceError
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)


class PickyClient:
    """Accepts any address containing '@' and rejects the rest."""

    def suppress(self, address: str, reason: str) -> None:
        if "@" not in address:
            raise ServiceError(
                "BadRequestException",
                400,
                f"Refused (BadRequestException): {address} is no address",
            )


class RecordingClient(PickyClient):
    """Logs each call to a file. Simulates a connection failure for the address ``breaks_at``."""

    def __init__(
        self, log_path: Path, breaks_at: str | None = None, seconds_per_call: float = 0
    ):
        self._record = log_path
        self._breaks_at = breaks_at
        self._seconds_per_call = seconds_per_call

    def suppress(self, address: str, reason: str) -> None:
        if address == self._breaks_at:
            self._record.with_suffix(".outage").write_text(str(time.time()))
            raise ConnectionError("staged outage")
        with self._record.open("a") as log_file:
            log_file.write(f"{time.time()}\t{reason}\t{address}\n")
        time.sleep(self._seconds_per_call)
        super().suppress(address, reason)


class DyingClient(RecordingClient):
    """Throttles the first call for each address. Kills its process immediately on the second call for ``dies_at``."""

    def __init__(self, log_path: Path, dies_at: str | None = None):
        super().__init__(log_path)
        self._dies_at, self._throttled = dies_at, set()

    def suppress(self, address: str, reason: str) -> None:
        if address not in self._throttled:
            self._throttled.add(address)
            raise ServiceError("Throttling")
        if address == self._dies_at:
            os._exit(1)
        super().suppress(address, reason)


class HangingClient(RecordingClient):
    """Logs each call, then blocks until ``release_file`` exists."""

    def __init__(self, log_path: Path, release_file: Path):
        super().__init__(log_path)
        self._gate = release_file

    def suppress(self, address: str, reason: str) -> None:
        super().suppress(address, reason)
        wait_until(self._gate.exists)


def wait_until(condition, timeout_seconds: float = 300) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.1)


def recorded_calls(log_path: Path) -> list[tuple[float, str, str]]:
    entries = (
        (line.split("\t") for line in log_path.read_text().splitlines())
        if log_path.exists()
        else ()
    )
    return [
        (float(timestamp), reason, address) for timestamp, reason, address in entries
    ]


def read_called_addresses(log_path: Path) -> list[str]:
    """Return the logged addresses in call order."""
    return [address for _, _, address in recorded_calls(log_path)]
