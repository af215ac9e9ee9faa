"""Submit a single address to the suppression service, retrying when throttled."""

import logging
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Protocol

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

SUPPRESSION_REASON = "BOUNCE"

# Error codes and HTTP status that indicate a throttled request.
THROTTLING_CODES = ("TooManyRequestsException", "ThrottlingException", "Throttling")
THROTTLING_HTTP_STATUS = 429


class ServiceError(Exception):
    """An error response from the service. It is recorded for the address and does not abort the run."""

    def __init__(
        self, code: str, http_status: int | None = None, message: str | None = None
    ):
        """``message`` is the service's full error text. Failure reports parse the parenthesized code from it."""
        super().__init__(code, http_status, message)
        self.code = code
        self.http_status = http_status
        self.message = message or f"({code})"

    @property
    def throttled(self) -> bool:
        return (
            self.code in THROTTLING_CODES or self.http_status == THROTTLING_HTTP_STATUS
        )


class SuppressionClient(Protocol):
    def suppress(self, address: str, reason: str) -> None:
        """Add an address to the suppression list, or raise ``ServiceError``.

        Must be idempotent, since a worker may fail after making the call but before recording it.
        """


ClientFactory = Callable[[], SuppressionClient]


@dataclass(frozen=True)
class CallPolicy:
    """Retry, rate limit and concurrency settings for service calls. Durations are in seconds.

    ``pause`` is the interval per successful call across all workers. ``workers`` is the number of concurrent tasks;
    it defaults to a few for a rate-limited run, and one per core otherwise. ``sleep`` is the function used to wait.
    """

    max_retries: int = 6
    first_wait: float = 0.5
    longest_wait: float = 8.0
    jitter: float = 0.25
    pause: float = 0.25
    workers: int | None = None
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if any(
            setting < 0
            for setting in vars(self).values()
            if isinstance(setting, int | float)
        ):
            raise ValueError(f"No part of a call policy can be negative: {self}")

    def wait_after(self, attempt: int) -> tuple[float, float]:
        """Return the capped exponential backoff after a throttled call as (base delay, delay with jitter)."""
        base_delay = float(min(self.first_wait * 2 ** (attempt - 1), self.longest_wait))
        return base_delay, base_delay * (1 + self.jitter * random.random())


NO_WAIT_POLICY = CallPolicy(first_wait=0, pause=0)


class Submission(NamedTuple):
    result: str
    error: str | None
    calls: int
    message: str | None = None


class Call(NamedTuple):
    """The result of one service call. ``outcome`` is 'success', 'error' or 'retry'; retries include the backoff."""

    call_no: int
    outcome: str
    error_code: str | None = None
    message: str | None = None
    base_wait_seconds: float | None = None
    wait_seconds: float | None = None


def submit_address(
    client: SuppressionClient,
    address: str,
    policy: CallPolicy,
    on_response: Callable[[Call], None] = lambda call: None,
) -> Submission:
    """Submit an address until the call succeeds, fails with a non-throttling error, or exhausts its retries.

    ``on_response`` is called immediately after each response, and each retry is logged as a warning.
    """
    for attempt in count(1):
        on_response(call := _call_once(client, address, policy, attempt))
        if call.outcome != "retry":
            return Submission(call.outcome, call.error_code, attempt, call.message)
        logging.getLogger(__name__).warning(
            "Throttled on attempt %d of %d; waiting %.2f s",
            attempt,
            policy.max_retries + 1,
            call.wait_seconds,
        )
        policy.sleep(call.wait_seconds)


def _call_once(
    client: SuppressionClient, address: str, policy: CallPolicy, attempt: int
) -> Call:
    try:
        client.suppress(address, SUPPRESSION_REASON)
    except Exception as exc:
        # Duck-type ServiceError: a task has its own pickled copy of this module, and a client may import another.
        if not hasattr(exc, "throttled"):
            raise
        if exc.throttled and attempt <= policy.max_retries:
            return Call(
                attempt, "retry", exc.code, exc.message, *policy.wait_after(attempt)
            )
        return Call(attempt, "error", exc.code, exc.message)
    return Call(attempt, "success")
