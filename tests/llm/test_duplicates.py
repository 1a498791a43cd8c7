"""Duplicate, mixing, packing and line operators on small made-up texts and the stored tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import exact_dedup, line_dedup, mixing, packing
from fleetlens.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_shingles string, size int, kept boolean"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, text, "en", source, "x", -1, None) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up: edited copies, ties, nulls, empty, wordless and very long texts, repeated rows and ids."""
    rng = np.random.default_rng(1)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 4000, 60)) for _ in range(12)]
    rows = []
    for i in range(150):
        words = base[i % 12].split()
        for at in rng.integers(0, 60, i % 4):
            words[at] = f"new{rng.integers(0, 99)}"
        rows.append((i, " ".join(words), f"s{i % 3}"))
    rows += [(200, None, None), (201, "", "s0"), (202, " \n\t", "s1"), (203, "One two", None), (204, "one  TWO", "s2"), (205, "É one", "s2"),
             (206, "é one", "s2"), (207, " ".join(map(str, range(30000))), "s1"), (208, " ".join(map(str, range(29000))), "s1"),
             (209, "same", "s1"), (209, "same", "s1"), (None, "same", "s1"), (None, None, None)]
    return rows


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    sets = {i: shingle_set(t) for i, t, _ in odd_docs if i is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates(table(spark, odd_docs)).collect()
    assert len(got) == len(odd_docs)
    assert len(set(group.values())) < len(group) - 50
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
        else:
            assert row.component_id is None


def test_empty_tables(spark):
    docs = table(spark, [])
    for found in (near_duplicates(docs), exact_dedup.exact_duplicates(docs), line_dedup.drop_frequent_lines(docs), mixing.mix(docs),
                  packing.packed_pieces(docs)):
        assert found.collect() == []


def test_exact_duplicates(spark, odd_docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, odd_docs), keep="largest").collect() if r.doc_id is not None}
    assert (got[203].keep_id, got[203].group_size) == (203, 1)
    assert got[205].keep_id == 205 and got[206].keep_id == 206, "only A-Z are folded"
    assert got[200].keep_id == 201 and got[200].group_size == 3 and not got[200].kept, "null counts as empty"
    assert got[209].group_size == 3 and got[209].kept


def test_runs_of_many_lanes_merge_into_one(spark):
    """Made up: one text in every lane, some in a few, one without ids, over several rounds of merging."""
    rows = [(i, f"{i % 97:064x}" if i % 3 else "0" * 64, 5) for i in range(1000)] + [(None, "f" * 64, 5)] * 9 + [(7, "0" * 64, 6)]
    digests = spark.createDataFrame(rows, "id long, digest string, n_bytes int").repartition(21)
    want = {}
    for i, digest, n in rows:
        want.setdefault((digest, n), []).append(i)
    got = exact_dedup.merged_runs(digests).collect()
    assert len(got) == len(want)
    for r in got:
        ids = want[r.digest, r.n_bytes]
        named = [i for i in ids if i is not None] or [None]
        assert (r.smallest, r.largest, r.group_size) == (named[0], named[-1], len(ids))


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    a, b, c = "one two three four five six", "a text that no other row has", "said by rows without any id"
    docs = table(spark, [(5, a, "s"), (5, b, "s"), (9, a, "s"), (9, a, "s"), (None, a, "s"), (None, c, "s"), (None, c, "s")])
    for drop, keeper in ((exact_dedup.drop_exact_duplicates, 9), (drop_near_duplicates, 5)):
        got = drop(docs)
        assert got.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(keeper, a), (5, b), (None, c)])


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
@pytest.mark.parametrize("query, sql", [(exact_dedup.exact_duplicate_groups, exact_dedup.EXACT_DUPLICATE_GROUPS_SQL),
                                        (line_dedup.frequent_line_removal, line_dedup.FREQUENT_LINE_REMOVAL_SQL)])
def test_reference_sql(spark, size, query, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], size)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
    rows = con.execute(sql)
    columns = [c[0] for c in rows.description]
    assert Counter(map(tuple, query(spark, tables).select(*columns).collect())) == Counter(rows.fetchall())


def test_frequent_lines_with_repeated_ids(spark):
    rows = [(1, "Menu \nbody", "s"), (1, "menu\n\nother", "s"), (None, "\tMENU", "s"), (4, None, "s")]
    got = line_dedup.drop_frequent_lines(table(spark, rows), min_documents=3).collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == Counter(
        [(1, "body", 2, 1), (1, "\nother", 3, 1), (None, "", 1, 1), (4, "", 1, 0)])


def test_mix_keeps_words_and_limits(spark, odd_docs):
    docs = table(spark, odd_docs)
    got = mixing.mix(docs).collect()
    assert len(got) == len(odd_docs)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        taken = sum(r.size * r.copies for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own)
        assert own[0].source_size == sum(r.size for r in own)
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix(docs.repartition(7)).collect())), "order doesn't matter"
    repeated = mixing.repeat_to_mix(docs)
    assert repeated.columns == docs.columns


def source_target(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """The share of each source, worked out one round at a time."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, found, left = {s: weights[i % 3] for i, s in enumerate(names)}, {}, total * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in found]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > most * sizes[s]]
        if not full:
            return found | share
        for s in full:
            found[s] = most * sizes[s]
            left -= found[s]


def test_targets_of_sources(spark, odd_docs):
    sizes = Counter()
    for _, text, source in odd_docs:
        sizes[source] += len(WORD.findall(text or ""))
    want = source_target(sizes)
    for row in mixing.mix(table(spark, odd_docs)).collect():
        assert abs(row.target - want[row.source]) < 1e-6 * (1 + want[row.source])


def test_rows_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, f"word{i % 700} and three more", f"s{i % 2}") for i in range(1400)]
    docs = table(spark, rows).withColumn("_key", F.lit("clash")).withColumn("_copies", F.lit(7)).withColumn("n_copies", F.lit(8))
    got = mixing.repeat_to_mix(docs)
    assert got.columns == docs.columns and got.where("_key = 'clash' and _copies = 7 and n_copies = 8").count() == got.count()
    taken = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(taken["s0"] - 1400) < 60 and abs(taken["s1"] - 700) < 60


def test_whole_pipeline(spark, tmp_path):
    """Documents with and without ids, copies, and columns named like those the stages add."""
    said = lambda n: " ".join(f"the {x} of that house and the people were here with {x + n}" for x in range(6))
    rows = [(i, said(i * 10), "en", "a", 1) for i in range(60)] + [(None, said(10_000 + i * 10), "en", "b", 1) for i in range(60)]
    rows += [(1000, said(0), "en", "a", 1), (None, said(10), "en", "b", 1), (1001, "12 34 !!", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    extra = docs.withColumns({c: F.lit(c) for c in ("_row", "_judged", "n_copies", "_copies")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        extra = stage(spark, extra, None)
        assert set(extra.columns) == {*docs.columns, "_row", "_judged", "n_copies", "_copies"}
    assert extra.where("_row = '_row' and _judged = '_judged' and n_copies = 'n_copies'").count() == extra.count()
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").groupBy("doc_id").count().collect()
    found = {r.doc_id: r["count"] for r in pieces}
    assert set(found) <= {None, *range(60), 1000} and 1001 not in found and not {0, 1000} <= set(found)
    assert 130 < sum(found.values()) < 230 and 40 < found[None] < 130


def test_packing_round_trip(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made up: an added token inside a text, and white space of more than a million characters.
    rows = [r for r in odd_docs if r[0] is not None and r[0] != 209] + [(300, "a  b \n\n c <|endoftext|> ", "s"), (301, "a" + " " * 1_100_000 + "b", "s")]
    pieces = packing.pack(table(spark, rows), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(ids.setdefault(p.doc_id, [])) == p.start and p.length == len(p.tokens) // 4
        ids[p.doc_id].extend(np.frombuffer(p.tokens, "<u4").tolist())
    assert 50256 in ids[300]
    for doc_id, text, _ in rows:
        assert ids[doc_id] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert windows.get(p.sequence_id, 0) == p.offset
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 1024 and sum(windows.values()) > 0.9 * 1024 * len(windows)
    checked = {(r.doc_id, r.start): r.ids_crc32 for r in packing.packed_pieces(table(spark, rows)).collect()}
    assert checked[207, 0] == zlib.crc32(np.array(ids[207][:1024], "<u4").tobytes())


def test_packed_corpus_holds_its_tokens(spark):
    piece, = packing.pack_documents(table(spark, [(1, "a b", "s")])).collect()
    assert np.frombuffer(piece.tokens, "<u4").tolist() == [64, 275, 0]


def test_differencing_deals_every_piece_once():
    lengths = [400, 300, 300, 200, 200, 200, 100, 100]
    windows = packing.deal(lengths, 3)
    assert sorted(i for w in windows for i in w) == list(range(8))
    assert max(sum(lengths[i] for i in w) for w in windows) - min(sum(lengths[i] for i in w) for w in windows) <= 100
