"""Packing documents into training windows of several lengths.

Documents are routed to tiers by length: each belongs to the shortest window
that holds it. Every tier's windows are then filled, longest first; what a
document leaves open is filled with documents of the shorter tiers, and the last
gap with the beginning of one more. So all windows are full and almost no
document is cut twice. Windows are dealt to training steps of equal token
numbers.

Packing needs no shuffle: each task packs the documents it reads, pool by pool,
so its memory is bounded by a pool, and a lost task repeats only its own work.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesframe.llm import word_codes as wc
from salesframe.llm.bpe import local_vocabulary, word_bpe

WINDOWS = (4096, 2048, 1024, 512)
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 2_000_000
STEP_TOKENS = 131_072


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of document number ``doc``."""

    length: int
    doc: int
    start: int


def pack(lengths: Sequence[int], windows: Sequence[int] = WINDOWS) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these lengths once.

    ``windows`` are powers of two, longest first. Every sequence is exactly one
    window long, but for the remainder of the whole pool, which is cut into
    shorter powers of two. Documents without tokens appear nowhere.
    """
    tiers: dict[int, list[Piece]] = {w: [] for w in windows}

    def route(piece: Piece) -> None:
        if piece.length:
            insort(tiers[min((w for w in windows if w >= piece.length), default=windows[0])], piece)

    sequences = []
    for doc, length in enumerate(lengths):
        whole = length - length % windows[0]
        sequences += [[Piece(windows[0], doc, s)] for s in range(0, whole, windows[0])]
        if length > whole:
            piece = Piece(length - whole, doc, whole)
            tiers[min(w for w in windows if w >= piece.length)].append(piece)
    for tier in tiers.values():
        tier.sort()

    rest: list[Piece] = []
    for k, window in enumerate(windows):
        while tiers[window]:
            sequence, gap = [tiers[window].pop()], window
            gap -= sequence[0].length
            while gap:
                # the longest piece that fits, from this tier or a shorter one
                for shorter in windows[k:]:
                    if at := bisect_right(tiers[shorter], (gap, float("inf"))):
                        piece = tiers[shorter].pop(at - 1)
                        break
                else:
                    source = next((tiers[w] for w in reversed(windows[k:]) if tiers[w]), None)
                    if source is None:
                        break
                    cut = source.pop(0)
                    piece = Piece(gap, cut.doc, cut.start)
                    route(Piece(cut.length - gap, cut.doc, cut.start + gap))
                sequence.append(piece)
                gap -= piece.length
            if gap:
                rest = sequence
            else:
                sequences.append(sequence)
    return sequences + list(powers_of_two(rest))


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence into shorter ones whose lengths are falling powers of two."""
    left = sum(p.length for p in pieces)
    queue = pieces[::-1]
    while left:
        size = gap = 1 << (left.bit_length() - 1)
        sequence = []
        while gap:
            p = queue.pop()
            if p.length > gap:
                queue.append(Piece(p.length - gap, p.doc, p.start + gap))
                p = Piece(gap, p.doc, p.start)
            sequence.append(p)
            gap -= p.length
        yield sequence
        left -= size


def step_groups(sizes: Sequence[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A training step for each sequence, so that steps hold nearly equal token numbers."""
    steps = [(0, k) for k in range(max(1, round(sum(sizes) / step_tokens)))]
    groups = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, k = heapq.heappop(steps)
        groups[i] = k
        heapq.heappush(steps, (tokens + sizes[i], k))
    return groups


SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, window int, step_id long"
)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Tokenize and pack every whole text of ``docs`` (doc_id, text).

    A document is its token ids in ``vocabulary`` followed by ``end_id``; a null
    or empty text is that one id. One row per piece: which tokens of which
    document (``start``, ``length``, the CRC-32 of the ids as little-endian 32-bit
    numbers, ``doc_tokens`` in all), where they lie (``sequence_id``, ``offset``),
    and the sequence's length ``window`` and training step ``step_id``. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(local_vocabulary(vocabulary))
        first_id = TaskContext.get().partitionId() << 36
        sequence_id, step_id = first_id, first_id
        doc_ids: list = []
        tokens: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence_id, step_id
            sequences = pack([len(t) for t in tokens], windows)
            sizes = [sum(p.length for p in s) for s in sequences]
            steps = step_groups(sizes)
            rows = []
            for pieces, size, step in zip(sequences, sizes, steps):
                offset = 0
                for p in pieces:
                    crc = zlib.crc32(tokens[p.doc][p.start : p.start + p.length].astype("<u4"))
                    rows.append((doc_ids[p.doc], p.start, p.length, crc, len(tokens[p.doc]), sequence_id, offset, size, step_id + step))
                    offset += p.length
                sequence_id += 1
            step_id += max(steps, default=0) + 1
            schema = pa.schema([(n, pa.int32() if n == "window" else pa.int64()) for n in (c.split()[0] for c in SCHEMA.split(", "))])
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        held = 0
        for batch in batches:
            for ids, texts in wc.text_runs(batch):
                e = bpe.encode(texts)
                for i, doc_id in enumerate(ids):
                    doc_ids.append(doc_id)
                    tokens.append(np.append(e.ids[e.bounds[i] : e.bounds[i + 1]], np.uint32(end_id)).astype(np.uint32))
                    held += len(tokens[-1])
                if held >= POOL_TOKENS:
                    yield packed()
                    doc_ids.clear()
                    tokens.clear()
                    held = 0
        if tokens:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
