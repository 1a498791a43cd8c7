"""Packing of tokenised texts into fixed windows by multiway differencing.

Whole windows are cut from each text first.  What remains is cut into pieces, which
gather until they fill a group of windows; differencing then deals them into windows
of nearly equal length: it keeps merging the two most uneven partial partitions, each
one's long windows with the other's short ones.  The few tokens by which a window passes
its capacity wait for the next group; the last group is dealt again over one more window
until none does.  Each task packs its own texts, so nothing is shuffled and a lost task is
repeated by itself.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read

# How byte-level rank files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOWS_PER_GROUP = 16
# A run of white space from here on may be too long for the rank file's reader, which fails at a million characters.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def load_encoding(path: str):
    """A byte-level encoding from a rank file, without added tokens."""
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids as the ``tokenizers`` library gives them for the tokenizer file beside a rank file.

    The rank file makes the same ids several times faster, but for added tokens such as
    ``<|endoftext|>`` and for very long white space; texts with these go to ``tokenizers``.
    """

    def __init__(self, ranks_path: str):
        self.path = os.path.splitext(ranks_path)[0] + ".json"
        with open(self.path, encoding="utf-8") as file:
            self.added = [token["content"] for token in json.load(file)["added_tokens"]]
        self.ranks, self.whole = load_encoding(ranks_path), None

    def __call__(self, text: str) -> list[int]:
        if not any(token in text for token in self.added) and not (len(text) >= LONG_SPACE and LONG_SPACES.search(text)):
            return self.ranks.encode_ordinary(text)
        if self.whole is None:
            import tokenizers

            self.whole = tokenizers.Tokenizer.from_file(self.path)
        return self.whole.encode(text, add_special_tokens=False).ids


def deal(lengths: list[int], n_windows: int) -> list[list[int]]:
    """Pieces for each of ``n_windows``, by index, with nearly equal total lengths."""
    empty = [(0, None)] * (n_windows - 1)
    heap = [(-length, i, [(length, i), *empty]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    turn = len(lengths)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        both = sorted(((x[0] + y[0], (x[1], y[1]) if x[1] is not None and y[1] is not None else x[1] if y[1] is None else y[1])
                       for x, y in zip(a, reversed(b), strict=True)), key=lambda x: -x[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], turn, both))
        turn += 1
    windows = []
    for _, tree in heap[0][2] if heap else []:
        pieces, open_nodes = [], [tree] if tree is not None else []
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                open_nodes.extend(node)
            else:
                pieces.append(node)
        windows.append(pieces)
    return windows


class Packer:
    """Collects token arrays and gives out finished pieces with their window and offset."""

    def __init__(self, capacity: int, first_window: int):
        self.capacity = capacity
        self.room = WINDOWS_PER_GROUP * capacity
        self.window = first_window
        self.waiting: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, doc_id, tokens: np.ndarray) -> None:
        n, at = len(tokens), 0
        while n - at >= self.capacity:
            self.done.append((doc_id, at, tokens[at : at + self.capacity], n, self.window, 0))
            self.window, at = self.window + 1, at + self.capacity
        n_pieces = -(-(n - at) // max(1, self.capacity // 2))
        ends = [at + (n - at) * (k + 1) // n_pieces for k in range(n_pieces)]
        for end in ends:
            while at < end:
                cut = min(end, at + self.room - self.filled)
                self.waiting.append((doc_id, at, tokens[at:cut], n))
                self.filled, at = self.filled + cut - at, cut
                if self.filled == self.room:
                    self.close()

    def close(self, last: bool = False) -> None:
        """Deal the waiting pieces into windows."""
        pieces, lengths = self.waiting, [len(piece[2]) for piece in self.waiting]
        n_windows = -(-self.filled // self.capacity)
        windows = deal(lengths, n_windows)
        while last and any(sum(lengths[i] for i in window) > self.capacity for window in windows):
            n_windows += 1
            windows = deal(lengths, n_windows)
        self.waiting, self.filled = [], 0
        for window in windows:
            offset = 0
            for i in window:
                doc_id, start, tokens, n = pieces[i]
                fits = min(len(tokens), self.capacity - offset)
                if fits:
                    self.done.append((doc_id, start, tokens[:fits], n, self.window, offset))
                if fits < len(tokens):
                    self.waiting.append((doc_id, start + fits, tokens[fits:], n))
                    self.filled += len(tokens) - fits
                offset += fits
            self.window += 1

    def take(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        ids, starts, tokens, totals, windows, offsets = zip(*done, strict=True) if done else [()] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(map(len, tokens), pa.int64()), pa.array([x.tobytes() for x in tokens], pa.binary()),
             pa.array(totals, pa.int64()), pa.array(windows, pa.int64()), pa.array(offsets, pa.int64())],
            names=["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024, end_token: int = 0) -> DataFrame:
    """Pieces of all texts, packed into sequences of at most ``capacity`` tokens.

    Each text becomes its tokens and ``end_token``; a null text is empty.  A piece has its
    ``start`` in the text's tokens, its ``length``, the ``tokens`` as little-endian 32-bit
    integers, the text's ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.
    ``ranks_path`` is a rank file that every executor can read, with the tokenizer file of
    the same name, ending in ``.json``, beside it.  Rows that repeat an id or have none are
    texts of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks_path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, np.array([*encode(text.as_py() or ""), end_token], "<u4"))
                if len(packer.done) >= 1000:
                    yield packer.take()
        if packer.waiting:
            packer.close(last=True)
        yield packer.take()

    pieces = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The last stage of a corpus: its documents as packed pieces with their tokens."""
    return pack(docs, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_pieces(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The pieces with a checksum in place of their tokens."""
    return pack_documents(docs, ranks_path).select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return packed_pieces(read(spark, tables_dir, "documents"))
