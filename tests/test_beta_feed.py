"""The Beta cursor source reads every ping once across restarts, in small pages.

The pings are made up for the test and served from a file, some of them twice; the
feed's visible head grows between runs, as a live feed would.
"""

from __future__ import annotations

import json

from fleetlens.streaming import beta_feed


def fetch(since, limit, options):
    with open(options["file"]) as file:
        return [ping for ping in json.load(file) if since < ping["sequence"] <= int(options["head"])][:limit]


def test_cursor_reads_each_ping_once_across_restarts(spark, tmp_path):
    first = 5_000_000_000
    rows = [{"sequence": first + i, "vin": f"B{i % 3}", "latitude": 35.0 + i / 100, "longitude": -80.0,
             "time": 1773014400.0 + 30 * i, "obd_codes": [] if i % 2 else None} for i in range(40)]
    repeated = [copy for i, row in enumerate(rows) for copy in [row, *[row | {"vin": "repeat"}] * (i % 4)]]
    (tmp_path / "feed.json").write_text(json.dumps(repeated))
    beta_feed.register(spark, fetch)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for head in (first + 16, first + 39):
        opts = {"file": str(tmp_path / "feed.json"), "head": str(head), "page_limit": "3", "max_pages_per_batch": "2",
                "min_poll_interval": "0"}
        q = (spark.readStream.format("beta_feed").options(**opts).load().writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(processingTime="0 seconds").start())
        q.processAllAvailable()
        q.stop()
        got = spark.read.parquet(out).collect()
        assert sorted(r.sequence for r in got) == list(range(first, head + 1))
    by_seq = {r.sequence: r for r in spark.read.parquet(out).collect()}
    assert by_seq[first + 5].vin == "B2" and by_seq[first + 5].obd_codes == []
    assert by_seq[first + 4].obd_codes is None


def test_a_large_batch_has_few_partitions_and_small_polls():
    polls = []

    def answer(since, limit, options):
        polls.append(limit)
        return [{"sequence": n} for n in range(since + 1, min(since + limit, 1_000_000) + 1)]

    reader = beta_feed.BetaFeedReader({"min_poll_interval": "0"}, answer)
    parts = reader.partitions({"cursor": 0}, {"cursor": 1_000_000})
    assert len(parts) <= beta_feed.PARTITIONS_PER_BATCH
    assert [(p.since, p.until) for p in parts] == list(zip([0, *[p.until for p in parts]], [p.until for p in parts]))
    assert [row[0] for row in reader.read(parts[1])] == list(range(parts[1].since + 1, parts[1].until + 1))
    assert max(polls) <= beta_feed.PAGE_LIMIT
