"""The Beta feed as a replayable streaming source, read through its sequence cursor.

The feed answers ``poll(since, limit)`` with at most ``limit`` pings whose
sequence is greater than ``since``, in sequence order.  The source's offset is
the cursor: the highest sequence taken.  Each micro-batch covers the cursor
range ``(start, end]`` and is split into input partitions of one or, in large
batches, several pages of at most ``page_limit`` sequences, fetched on the
executors; the driver only probes for the head of the feed with one-ping polls.  Offsets are saved in the query
checkpoint, so a restart resumes at the saved cursor, and a failed fetch fails
the task, which Spark retries at the same cursor.

Pings come from the feed's HTTP endpoint (``url``), or from any other function that
``register`` is given.  An answer may repeat pings; the first copy of each counts.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FEED_SCHEMA = ("sequence bigint, vin string, latitude double, longitude double, time double, "
               "obd_codes array<string>")
PAGE_LIMIT = 200
MIN_POLL_INTERVAL_S = 2.0
# Pages admitted per micro-batch: with the ingest's 10 s trigger, five pages
# keep the feed's rate of one 200-ping poll per 2 s on average.
PAGES_PER_BATCH = 5
# Input partitions per micro-batch: each carries the source's code, and the driver holds them all.
PARTITIONS_PER_BATCH = 1000


def http_fetch(since: int, limit: int, options: dict) -> list[dict]:
    """One poll of the feed's HTTP endpoint: a JSON array of ping objects."""
    url = f"{options['url']}?since={since}&limit={limit}"
    with urllib.request.urlopen(url, timeout=float(options.get("timeout", "30"))) as resp:
        if resp.status != 200:
            raise OSError(f"feed answered HTTP {resp.status} for since={since}")
        pings = json.loads(resp.read().decode("utf-8"))
    if not isinstance(pings, list):
        raise ValueError(f"feed page for since={since} is not a JSON array")
    return pings


class FeedPages(InputPartition):
    def __init__(self, since: int, until: int):
        self.since, self.until = since, until


class BetaFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict, fetch: Callable[[int, int, dict], list[dict]]):
        self.options, self.fetch = dict(options), fetch
        self.page_limit = int(self.options.get("page_limit", PAGE_LIMIT))
        self.max_pages = int(self.options.get("max_pages_per_batch", str(PAGES_PER_BATCH)))
        self.min_interval = float(self.options.get("min_poll_interval", MIN_POLL_INTERVAL_S))
        self.start_cursor = int(self.options.get("start_cursor", "-1"))
        self._last_poll = 0.0
        self._head = None

    def _fetch(self, since: int, limit: int) -> list[dict]:
        wait = self._last_poll + self.min_interval - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        self._last_poll = time.monotonic()
        return self.fetch(since, limit, self.options)

    def _exists_after(self, since: int) -> bool:
        return len(self._fetch(since, 1)) > 0

    def initialOffset(self) -> dict:
        return {"cursor": self.start_cursor}

    def latestOffset(self) -> dict:
        """Highest available sequence, at most ``max_pages_per_batch`` pages past the last head.

        The head is found by galloping one-ping probes: a probe after ``x``
        answers whether any sequence above ``x`` exists.  A feed that starts at a
        large sequence is entered at its first ping.
        """
        base = self._head if self._head is not None else self.start_cursor
        if self._head is None:
            first = self._first_after(base)
            if first is None:
                return {"cursor": base}
            base = max(base, first - 1)
        cap = base + self.max_pages * self.page_limit
        if self._exists_after(cap - 1):
            self._head = cap
            return {"cursor": cap}
        if not self._exists_after(base):
            return {"cursor": base}
        lo, step = base + 1, 1
        while lo + step <= cap and self._exists_after(lo + step - 1):
            lo, step = lo + step, step * 2
        hi = min(lo + step, cap + 1)
        while hi - lo > 1:
            mid = (lo + hi) // 2
            lo, hi = (mid, hi) if self._exists_after(mid - 1) else (lo, mid)
        self._head = lo
        return {"cursor": lo}

    def _first_after(self, since: int):
        first = self._fetch(since, 1)
        return int(first[0]["sequence"]) if first else None

    def partitions(self, start: dict, end: dict):
        s, e = int(start["cursor"]), int(end["cursor"])
        self._head = max(self._head or e, e)
        if e <= s:
            return []
        first = self._first_after(s)
        if first is None or first > e:
            return []
        s = max(s, first - 1)
        pages = -(-(e - s) // self.page_limit)
        width = self.page_limit * -(-pages // PARTITIONS_PER_BATCH)
        return [FeedPages(p, min(p + width, e)) for p in range(s, e, width)]

    def read(self, partition: FeedPages):
        since = partition.since
        while since < partition.until:
            before = since
            for ping in self.fetch(since, min(self.page_limit, partition.until - since), self.options):
                seq = int(ping["sequence"])
                if since < seq <= partition.until:
                    since, codes = seq, ping.get("obd_codes")
                    yield (seq, ping.get("vin"), _num(ping.get("latitude")), _num(ping.get("longitude")),
                           _num(ping.get("time")), list(codes) if codes is not None else None)
            if since == before:  # the feed has no more up to here
                break

    def commit(self, end: dict) -> None:
        pass


def _num(v):
    return None if v is None else float(v)


class BetaFeedSource(DataSource):
    """``spark.readStream.format("beta_feed")``: the Beta feed by sequence cursor.

    Options: ``url`` (HTTP endpoint), ``page_limit`` (200), ``max_pages_per_batch`` (5), ``min_poll_interval``
    (2 seconds between polls), ``start_cursor`` (-1, so sequence 0 is read).
    """

    fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "beta_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def streamReader(self, schema):
        return BetaFeedReader(self.options, self.fetch)


def register(spark, fetch: Callable[[int, int, dict], list[dict]] = http_fetch) -> None:
    """Register the ``beta_feed`` format; ``fetch(since, limit, options)`` polls the feed."""
    import sys

    from pyspark import cloudpickle

    # The reader runs in Python processes that may not import this package or that of
    # ``fetch``; send their code with the pickled source instead of a reference.
    for module in {__name__, fetch.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.dataSource.register(type("PolledFeed", (BetaFeedSource,), {"fetch": staticmethod(fetch)}))
