"""GET requests made by tasks, at a bounded rate per host.

A host's requests are split over a fixed number of parts, each with its share of the
host's rate, so the rate holds however many tasks run. An answer of 429 with
``Retry-After`` stops its part until the host wants to hear from it again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from threading import Lock

import pandas as pd

# Bodies held in memory at once, per connection.
HELD = 4


class Pace:
    """Lets callers through at ``rate`` a second, one after another, and none before ``pause`` is over."""

    def __init__(self, rate: float | None, clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep):
        self.gap, self.clock, self.sleep = 1 / rate if rate else 0.0, clock, sleep
        self.free, self.lock = clock(), Lock()

    def take(self) -> None:
        with self.lock:
            at = max(self.free, self.clock())
            self.free = at + self.gap
        while (left := at - self.clock()) > 0:
            self.sleep(left)

    def pause(self, seconds: float) -> None:
        with self.lock:
            self.free = max(self.free, self.clock() + seconds)


def asked_wait(header: str | None, now: datetime) -> float | None:
    """Seconds to wait by a ``Retry-After`` header, which holds seconds or a date; None without a readable one."""
    if header is None:
        return None
    if header.strip().isdigit():
        return float(header)
    try:
        return max(0.0, (parsedate_to_datetime(header) - now).total_seconds())
    except (TypeError, ValueError):
        return None


@dataclass
class Fetcher:
    """Fetches the URLs of a partition: bounded retries, a pool of connections, a pace per host and part.

    ``secrets`` are sent as query parameters added at request time and masked in any
    error text, so they never reach a column. Waits longer than ``patience`` seconds
    are not waited for: the 429 is the answer.
    """

    timeout: float = 5.0
    retries: int = 2
    backoff: float = 0.05
    parallel: int = 16
    rate: float | None = None
    patience: float = 120.0
    headers: dict[str, str] = field(default_factory=dict)
    secrets: dict[str, str] = field(default_factory=dict)

    def get(self, url: str) -> tuple[int | None, str | None, str | None, str | None]:
        """Status, body, error and ``Retry-After`` of one GET. Nothing is raised."""
        if self.secrets:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(self.secrets)
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", "replace"), None, None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), self.masked(str(e)), e.headers.get("Retry-After")
        except Exception as e:  # network failures are data
            return None, None, self.masked(f"{type(e).__name__}: {e}"), None

    def masked(self, text: str) -> str:
        for secret in filter(None, self.secrets.values()):
            text = text.replace(secret, "***").replace(urllib.parse.quote_plus(secret), "***")
        return text

    def fetch(self, url: str, pace: Pace) -> tuple:
        """``status, body, error, fetched_at, elapsed_ms, attempts`` of a URL."""
        start = pace.clock()
        for attempt in range(1, self.retries + 2):
            pace.take()
            status, body, error, header = self.get(url)
            if status is not None and status < 500 and status != 429 or attempt > self.retries:
                break
            wait = asked_wait(header, datetime.now(timezone.utc))
            if wait is None:
                pace.sleep(self.backoff * 2 ** (attempt - 1))
            elif wait > self.patience:
                break
            else:
                pace.pause(wait)
        return status, body, error, datetime.now(timezone.utc), int((pace.clock() - start) * 1000), attempt

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paces: dict[tuple, Pace] = {}
        size = self.parallel * HELD
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            for batch in batches:
                for at in range(0, len(batch), size):
                    rows = batch.iloc[at:at + size]
                    for key in zip(rows["host"], rows["part"]):
                        paces.setdefault(key, Pace(self.rate))
                    answers = pool.map(self.fetch, rows["url"], [paces[k] for k in zip(rows["host"], rows["part"])])
                    out = pd.DataFrame(list(answers), columns=["status", "body", "error", "fetched_at", "elapsed_ms", "attempts"])
                    out.insert(0, "url", rows["url"].values)
                    out.insert(0, "request_id", rows["request_id"].values)
                    out["status"] = out["status"].astype("Int32")
                    yield out
