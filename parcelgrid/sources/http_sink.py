"""HTTP delivery sink: POST each request body from executors, with retries, one receipt per attempt.

Requests are sent from ``mapInPandas`` tasks, one transport client per
partition, so the number of partitions caps the concurrency. The retry rule:
a status of 500 or more, or a timeout, is retried after 1, 2 and 4 seconds (4
attempts in all); connection errors and other statuses are final. Receipts
have the ``delivery_attempts`` schema, so the run summaries read them directly.
Headers (which carry credentials) are never logged or stored.

Delivery is at least once: a task that is retried after a lost executor sends
its requests again. Every attempt carries the same ``Idempotency-Key`` (run id
and request key), so the receiver can recognise repeats.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from parcelgrid.sources.schemas import DELIVERY_ATTEMPTS, NOT_SENT

RETRY_DELAYS_S = (1, 2, 4)
TIMEOUT_S = 30


class HttpTransport:
    """POST JSON with urllib. Raises TimeoutError on timeouts and ConnectionError when no reply came."""

    def __init__(self, url: str, headers: dict | None = None, timeout_s: float = TIMEOUT_S):
        self.url, self.headers, self.timeout_s = url, dict(headers or {}), timeout_s

    def post(self, body: str, key: str | None = None) -> tuple[int, str]:
        headers = {"Content-Type": "application/json", **self.headers}
        if key is not None:
            headers["Idempotency-Key"] = key
        req = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST", headers=headers)
        try:
            try:
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:  # its reply may be cut off too
                return err.code, err.read().decode("utf-8", "replace")
        except TimeoutError:
            raise
        except urllib.error.URLError as err:
            if isinstance(err.reason, TimeoutError):
                raise TimeoutError(str(err.reason)) from err
            raise ConnectionError(str(err.reason)) from err
        except (http.client.HTTPException, OSError) as err:  # a malformed or cut-off reply
            raise ConnectionError(repr(err)) from err


class DryRunTransport:
    """Sends nothing: every receipt has no status and the error kind ``not_sent``, so it counts as neither delivered nor failed."""

    def post(self, body: str, key: str | None = None) -> tuple[None, None]:
        return None, None


def _attempt_id(run_id: int, key: str, attempt: int) -> int:
    digest = hashlib.sha256(f"{run_id}|{key}|{attempt}".encode()).hexdigest()
    return int(digest[:15], 16)


def send_with_retries(transport, body: str, success: set[int], sleep: Callable[[float], None],
                      clock: Callable[[], dt.datetime], key: str | None = None) -> list[dict]:
    """Send one request; return one receipt dict per attempt."""
    receipts = []
    for attempt in range(1, len(RETRY_DELAYS_S) + 2):
        sent_at = clock()
        status, reply, error = None, None, None
        try:
            status, reply = transport.post(body, key)
            error = NOT_SENT if status is None else None
        except TimeoutError:
            error = "timeout"
        except ConnectionError:
            error = "connection"
        receipts.append({"attempt": attempt, "sent_at": sent_at, "http_status": status, "error_kind": error,
                         "body": reply})
        retry = (status is not None and status >= 500) or error == "timeout"
        if (status in success) or not retry or attempt > len(RETRY_DELAYS_S):
            break
        sleep(RETRY_DELAYS_S[attempt - 1])
    return receipts


def deliver(requests: DataFrame, transport_factory: Callable[[], object], run_id: int, run_kind: str,
            run_started_at: dt.datetime, success: set[int], concurrency: int = 8,
            sleep: Callable[[float], None] = time.sleep,
            clock: Callable[[], dt.datetime] | None = None) -> DataFrame:
    """POST every row of ``requests`` (``request_key``, ``body``, ``marketplace``, ``event_count``).

    Returns the receipts DataFrame (lazy: write it once, then read it back, so a
    second action does not send again).
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    started = pd.Timestamp(run_started_at)
    columns = [f.name for f in DELIVERY_ATTEMPTS.fields]

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                key = f"{run_id}:{rec.request_key}"
                for r in send_with_retries(transport, rec.body, success, sleep, clock, key):
                    rows.append({"attempt_id": _attempt_id(run_id, rec.request_key, r["attempt"]), "run_id": run_id,
                                 "run_kind": run_kind, "run_started_at": started, "request_key": rec.request_key,
                                 "marketplace": rec.marketplace, "event_count": rec.event_count, **r})
            out = pd.DataFrame(rows, columns=columns)
            out["http_status"] = out["http_status"].astype("Int32")
            out["event_count"] = out["event_count"].astype("Int32")
            out["attempt"] = out["attempt"].astype("int32")
            out["sent_at"] = pd.to_datetime(out["sent_at"], utc=True)
            out["run_started_at"] = pd.to_datetime(out["run_started_at"], utc=True)
            yield out

    shaped = requests.select(F.col("request_key").cast("string"), F.col("body"),
                             F.col("marketplace").cast("string"), F.col("event_count").cast("int"))
    return shaped.repartition(concurrency, "request_key").mapInPandas(send_partition, DELIVERY_ATTEMPTS)
