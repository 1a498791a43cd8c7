"""Growing files: every finished line once, wherever ranges and micro-batches cut them."""

from __future__ import annotations

import io
import random

from fleetlens.streaming import ingest, tail


def expected(data: bytes) -> list[tuple[int, bytes]]:
    found, at = [], 0
    for line in data.split(b"\n")[:-1]:
        found.append((at, line))
        at += len(line) + 1
    return found


def test_any_cuts_give_every_line_once(monkeypatch):
    monkeypatch.setattr(tail, "LOOK_BACK", 7)
    rng = random.Random(3)
    for _ in range(300):
        data = b"".join(rng.choice([b"\n", b"\n\n", b"ab", "é".encode(), b"long line without end"]) for _ in range(rng.randrange(25)))
        cuts = sorted({0, len(data), *(rng.randrange(len(data) + 1) for _ in range(4))})
        got = []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            got += zip(*tail.lines_ending_in(io.BytesIO(data), begin, end), strict=True)
        assert got == expected(data)


def test_files_that_grow_between_runs(spark, tmp_path):
    """Made up: two files that grow in uneven steps, one of them in the midst of a line and of a character."""
    folder = tmp_path / "alpha"
    folder.mkdir()
    texts = {"v.csv": "".join(f"v,{i},2.5,{i}.5\r\n" for i in range(500)).encode() + b"v,1,1",
             "w é.csv": "vin,lat\né,1,2,3\n\né,1,2,3\n".encode() * 40}
    steps, done = (0, 11, 2500, 2501, 10**9), dict.fromkeys(texts, 0)
    for step in steps:
        for name, data in texts.items():
            with open(folder / name, "ab") as file:
                file.write(data[done[name] : step])
            done[name] = max(done[name], min(step, len(data)))
        ingest.start_alpha_tail(spark, f"file:{folder}", f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True, range_bytes=700).awaitTermination()
    pings, rejects = (spark.read.parquet(f"{tmp_path}/out/{x}").collect() for x in ("pings", "rejects"))
    lines = [(name, at, line) for name, data in texts.items() for at, line in expected(data)]
    assert sorted((r.file_name, r.position) for r in [*pings, *rejects]) == sorted((name, at) for name, at, _ in lines)
    assert sorted((r.file_name, r.position, r.vin, r.latitude) for r in pings) == sorted(
        (name, at, line.decode().split(",")[0], float(line.split(b",")[1])) for name, at, line in lines if line.count(b",") == 3)


def test_many_short_files_share_tasks():
    reader = tail.TailReader({"path": "/", "range_bytes": str(1 << 20)})
    sizes = {f"{i:03}": 100 for i in range(160)} | {"large": 3 << 20}
    ranges = [r for part in reader.partitions({}, sizes) for r in part.ranges]
    assert len(reader.partitions({}, sizes)) <= 14
    assert sorted(ranges) == sorted([(f"{i:03}", 0, 100) for i in range(160)] + [("large", i << 20, (i + 1) << 20) for i in range(3)])
