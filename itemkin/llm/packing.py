"""Packing tokenised documents into training sequences of a fixed length.

A document becomes its token ids and an end-of-document id. Documents longer
than a sequence are cut into full pieces and a rest; all others stay whole.

Sequences are filled by best-two-fit: take the longest waiting piece, then
again and again the longest that still fits. If a gap remains, take the
sequence's smallest piece out and look for the two waiting pieces that fill
the wider gap best; they replace it if they leave less room.

Each Spark partition packs its own documents, so neither texts nor ids are
shuffled, and a lost task simply runs again. A partition leaves at most one
badly filled sequence, which matters only where partitions hold few sequences.
A task holds about ``BUFFER_TOKENS`` tokens: when there are more, it packs half
of them and goes on reading.

Null and empty texts become the end-of-document id alone. Repeated rows are
packed like different documents. Ids may be null.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

BUFFER_TOKENS = 1 << 23
REMEMBERED = 600_000
MARKS = b".,;:!?*$%&#"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, sequence_id bigint, offset bigint"


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    For tokenizers that lower-case, drop white space and split letters from
    punctuation, the ids of a text are those of its words one after another, and
    the ids of ``word,`` are those of ``word`` and of ``,``. Each is encoded
    once and remembered. Words end at ASCII white space; the tokenizer handles
    any other inside them.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        waiting: list[list[bytes]] = []
        n = 0
        for text in texts:
            waiting.append((text or "").encode().split())
            n += len(waiting[-1])
            if n > 100_000:
                yield from self._encode(waiting)
                waiting, n = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.parts) > 2 * REMEMBERED:
            self.parts = {b"": b""}
        split = {word: _without_marks(word) for word in set().union(*texts).difference(self.words)}
        new = list({part for parts in split.values() for part in parts}.difference(self.parts))
        for part, found in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            self.parts[part] = pack_ids("<%dI" % len(ids := found.ids), *ids)
        for word, (core, marks) in split.items():
            self.words[word] = self.parts[core] + self.parts[marks]
        for words in texts:
            yield b"".join(map(self.words.__getitem__, words))


def _without_marks(word: bytes) -> tuple[bytes, bytes]:
    """A word with A-Z lower-cased, and the marks behind its last letter or digit."""
    core = word.rstrip(MARKS)
    if core and (core[-1:].isalnum() or core[-1] > 127 and core.decode()[-1].isalpha()):
        return core.lower(), word[len(core):]
    return word, b""


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> WordEncoder:
    """The encoder of a Python worker, which serves one task after another, on one thread like any task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)


def pack(lengths: np.ndarray, capacity: int, keep: int = 0) -> Iterator[list[int]]:
    """Positions in ``lengths`` that make up each sequence; stops when at most ``keep`` tokens are waiting."""
    waiting: dict[int, list[int]] = {}
    for position in range(len(lengths) - 1, -1, -1):
        waiting.setdefault(int(lengths[position]), []).append(position)
    sizes = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    # longest[x]: the longest waiting piece of at most x tokens, or 0.
    longest = np.maximum.accumulate(np.where(count > 0, sizes, 0))
    left = int(lengths.sum())

    def take(size: int) -> None:
        count[size] -= 1
        if not count[size]:
            upto = size + int(np.argmax(longest[size:] > size)) if longest[-1] > size else capacity + 1
            longest[size:upto] = longest[size - 1]

    def put_back(size: int) -> None:
        count[size] += 1
        longest[size:] = np.maximum(longest[size:], size)

    while left > keep:
        taken: list[int] = []
        gap = capacity
        while gap and (size := int(longest[gap])):
            take(size)
            taken.append(size)
            gap -= size
        while gap and len(taken) > 1:
            smallest = taken[-1]
            room = gap + smallest
            first = np.flatnonzero(count[: room + 1])
            both = first + longest[room - first]
            both[(longest[room - first] == first) & (count[first] < 2)] = 0
            at = int(np.argmax(both)) if len(both) else 0
            if not len(both) or both[at] <= smallest or longest[room - first[at]] == 0:
                break
            one, two = int(first[at]), int(longest[room - first[at]])
            take(one)
            take(two)
            put_back(smallest)
            taken[-1:] = sorted((one, two), reverse=True)
            taken.sort(reverse=True)
            gap = capacity - sum(taken)
        left -= capacity - gap
        yield [waiting[size].pop() for size in taken]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: its tokens (``token_ids``) and its place (``sequence_id``, ``offset``).

    ``docs`` needs ``doc_id`` and ``text``. ``tokenizer_path`` is the file of a
    tokenizer that drops white space. ``start`` counts the document's ids
    before the piece. A sequence is made of the pieces with its
    ``sequence_id``, ordered by ``offset``, which leave no gap.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []  # doc_id, piece, start, length, ids
        tokens = 0

        def packed(keep: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, pieces, tokens
            lengths = np.array([p[3] for p in pieces], np.int64)
            rows: list[tuple] = []
            placed = np.zeros(len(pieces), bool)
            for members in pack(lengths, capacity, keep):
                offset = 0
                for position in members:
                    rows.append((*pieces[position], sequence, offset))
                    offset += pieces[position][3]
                    placed[position] = True
                sequence += 1
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            pieces = [p for p, done in zip(pieces, placed) if not done]
            tokens = sum(p[3] for p in pieces)

        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    pieces.append((doc_id, piece, at // 4, len(part) // 4, part))
                tokens += len(ids) // 4
                if tokens > BUFFER_TOKENS:
                    yield from packed(BUFFER_TOKENS // 2)
        if pieces:
            yield from packed(0)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
