"""Token ids of documents packed into the rows of fixed-width matrices.

Each task encodes its documents, cuts those longer than a row without losing a
token, and packs the segments of a bounded number of tokens at a time by
best-fit decreasing. A segment tree over the rows' free room finds the fullest
row that still has room.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ridgeline.llm.texts import bound_batches
from ridgeline.session import read_table

ROW_TOKENS = 2048
#: Tokens that a task packs together.
PACKED_TOKENS = 1 << 21
#: How text is cut before byte pairs are merged, as the vocabulary expects it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED_WORDS = 300_000

_TWO_SPACES = re.compile(r"\s\s")
#: White space of so many characters is cut out, since the pattern would try every length of it.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ids from a file of base64 text and number pairs."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts to 16-bit or 32-bit ids, remembering the ids of words it has met.

    A cut before a single space never changes the ids, so words can be encoded
    one by one; texts with longer white space are encoded whole.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.kind = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")
        self.padding = len(ranks)
        self.known: dict[str, bytes] = {}

    def _bytes(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), self.kind).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for a missing one."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text or ""):
            # White space is one piece, but for its last character if a word follows.
            end = run.end() - (run.end() < len(text))
            parts += [self._encode(text[at : run.start()]), np.array(self.whole.encode_ordinary(text[run.start() : end]), self.kind)]
            at = end
        rest = self._encode((text or "")[at:])
        return np.concatenate([*parts, rest]) if parts else rest

    def _encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, self.kind)
        if _TWO_SPACES.search(text):
            return np.frombuffer(self._bytes(text), self.kind)
        first, *words = text.split(" ")
        known, found = self.known, [self._bytes(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                ids = known[word] = self._bytes(" " + word)
            found.append(ids)
        return np.frombuffer(b"".join(found), self.kind)


def best_fit_decreasing(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Rows of segments (by position): longest first, each to the fullest row with room for it."""
    leaves = 1 << width.bit_length()
    tree = [0] * (2 * leaves)  # how many rows have free room in each range
    rooms: list[list[int]] = [[] for _ in range(width + 1)]
    rows: list[list[int]] = []

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        node = length + leaves
        if not tree[node]:  # go up to the first range with more room that holds a row
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node += node > 1
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            row = rooms[room].pop()
            change(room, -1)
        else:
            room, row = width, len(rows)
            rows.append([])
        rows[row].append(k)
        if room > length:
            rooms[room - length].append(row)
            change(room - length, 1)
    return rows


SCHEMA = pa.schema(
    [
        ("ids", pa.binary()),
        ("cumulative_lengths", pa.list_(pa.int32())),
        ("positions", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
    ]
)


def packed_rows(segments: list[tuple[int, int, np.ndarray]], width: int, padding: int) -> Iterator[pa.RecordBatch]:
    """Matrix rows of (doc_id, first token's number, ids) segments."""
    if not segments:
        return
    rows = best_fit_decreasing(np.array([len(ids) for _, _, ids in segments]), width)
    for first in range(0, len(rows), 1024):
        columns: list[list] = [[], [], [], [], []]
        for row in rows[first : first + 1024]:
            held = [segments[k] for k in row]
            lengths = [len(ids) for _, _, ids in held]
            rest = width - sum(lengths)
            kind = held[0][2].dtype
            columns[0].append(np.concatenate([*(ids for _, _, ids in held), np.full(rest, padding, kind)]).tobytes())
            columns[1].append(np.cumsum([0, *lengths]))
            columns[2].append(np.concatenate([np.arange(n, dtype=kind) for n in (*lengths, rest)]).tobytes())
            columns[3].append([doc for doc, _, _ in held])
            columns[4].append([start for _, start, _ in held])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)


def pack_tokens(documents: DataFrame, ranks: dict[bytes, int], width: int = ROW_TOKENS) -> DataFrame:
    """Matrix rows of ``width`` ids that hold every token of every document once.

    ``ids`` and ``positions`` are little-endian unsigned integers (16 bits for
    vocabularies under 65,536, else 32); positions restart at 0 with each
    segment and with the padding. ``cumulative_lengths`` are the segments'
    bounds. ``doc_ids`` and ``doc_starts`` tell which tokens of which document a
    segment holds. Documents without text have no tokens and appear in no row.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        held: list[tuple[int, int, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py())
                held += [(doc, at, ids[at : at + width]) for at in range(0, len(ids), width)]
                tokens += len(ids)
                if tokens >= PACKED_TOKENS:
                    yield from packed_rows(held, width, encoder.padding)
                    held, tokens = [], 0
        yield from packed_rows(held, width, encoder.padding)

    columns = "ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, doc_starts array<long>"
    return documents.select("doc_id", "text").mapInArrow(pack, columns)


def document_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """Packed token rows of all documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack_tokens(read_table(spark, root, "documents"), ranks)
