"""What the remote services have in common: HTTP replies and a rate limit shared by tasks."""

import time
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from math import ceil
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError

from pyspark import TaskContext

TIMEOUT_S = 60
# Slots are a little longer than the rate allows, so that a slightly late request breaks no limit.
_SLOT_MARGIN = 1.02


class Reply(NamedTuple):
    """An HTTP reply. Both fields are None if no answer came."""

    http_status: int | None
    body: str | None


def send_request(prepared: request.Request) -> Reply:
    """Send a request. Failures are replies too, so that they get stored like any other."""
    try:
        try:
            response = request.urlopen(prepared, timeout=TIMEOUT_S)
        except HTTPError as refusal:
            response = refusal
        with response:
            return Reply(response.status, response.read().decode(errors="replace"))
    except (OSError, HTTPException):
        return Reply(None, None)


class Clock:
    """Wall-clock time. Tests put in one that only pretends to sleep."""

    def seconds(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass
class RateLimit:
    """An overall request rate, shared by ``lanes`` tasks that each get their own copy.

    Time is cut into slots of one request each, which the lanes own in turn, so they need no contact
    with each other. By default there are enough lanes for replies that take up to a second.
    """

    requests_per_second: float
    lanes: int | None = None
    clock: Clock = field(default_factory=Clock)
    _last_slot: int = field(default=-1, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.lanes is None:
            self.lanes = ceil(self.requests_per_second)
        if self.requests_per_second <= 0 or self.lanes < 1:
            raise ValueError(
                "A rate limit needs a positive rate and at least one lane."
            )

    def take_turn(self, backoff_s: float = 0.0) -> datetime:
        """Wait at least ``backoff_s``, and then for this task's next slot; return the time."""
        slot_s = _SLOT_MARGIN / self.requests_per_second
        lane = TaskContext.get().partitionId()
        now = self.clock.seconds()
        slot = max(ceil((now + max(backoff_s, 0)) / slot_s), self._last_slot + 1)
        self._last_slot = slot + (lane - slot) % self.lanes
        self.clock.sleep(max(self._last_slot * slot_s - now, 0))
        return datetime.fromtimestamp(self.clock.seconds(), UTC)
