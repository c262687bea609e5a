"""Byte-pair encoding of whole texts with a public tokenizer vocabulary.

Texts are split into words as the vocabulary file's normaliser and pattern say
(composed Unicode form, lower case, white space dropped, contractions, runs of
letters, single numbers, runs of symbols). Each word is encoded once per worker
by ``merge_symbols``, which takes pair merges from a priority queue of merge
ranks over a doubly linked list of symbols; every later occurrence is a lookup.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from salesframe.llm import word_codes as wc

#: Encoded words that a worker keeps before it starts afresh.
MAX_KNOWN_WORDS = 600_000
WORD_END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_symbols(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Apply pair merges to ``symbols``, lowest rank first, leftmost first among equals.

    ``merges`` maps ``left << 20 | right`` to ``rank << 20 | merged``. Queue
    entries whose pair has changed since they were queued are skipped.
    """
    n, find = len(symbols), merges.get
    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [
        (m >> 20) << 32 | i
        for i in range(n - 1)
        if (m := find(symbols[i] << 20 | symbols[i + 1])) is not None
    ]
    heapq.heapify(queue)
    while queue:
        entry = heapq.heappop(queue)
        i = entry & 0xFFFFFFFF
        j = after[i]
        if symbols[i] < 0 or j == n:
            continue
        m = find(symbols[i] << 20 | symbols[j])
        if m is None or m >> 20 != entry >> 32:
            continue
        merged = symbols[i] = m & 0xFFFFF
        symbols[j] = -1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (m := find(merged << 20 | symbols[k])) is not None:
                heapq.heappush(queue, (m >> 20) << 32 | i)
        h = before[i]
        if h >= 0 and (m := find(symbols[h] << 20 | merged)) is not None:
            heapq.heappush(queue, (m >> 20) << 32 | h)
    return [s for s in symbols if s >= 0]


class Encoded(NamedTuple):
    """Token ids of some texts in one array, the bounds of each text, and its words' numbers."""

    ids: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray


class WordBpe:
    """Encoder and decoder for a vocabulary file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.tokens = dict(map(reversed, vocab.items()))
        self.merges = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.merges[vocab[left] << 20 | vocab[right]] = rank << 20 | vocab[left + right]
        letters = byte_symbols()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + WORD_END] for c in letters]
        self.marks = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.marks.items()}
        self.mark_pattern = re.compile("(" + "|".join(map(re.escape, self.marks)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        #: The ids of known words one after another; word k has those from starts[k] to starts[k + 1].
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.decoded: list[bytes] = []

    def _plain(self, text: str) -> str:
        # a capital sigma has one lower-case form here, wherever it stands in its word
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _codes(self, text: str) -> bytes:
        """Code points of the normalised text; a special token in it is one mark."""
        if "<|" not in text:
            return self._plain(text).encode("utf-32-le", "surrogatepass")
        parts = self.mark_pattern.split(text)
        return b"".join(
            (wc.FIRST_MARK + self.marks[p]).to_bytes(4, "little")
            if i % 2 else self._plain(p).encode("utf-32-le", "surrogatepass")
            for i, p in enumerate(parts)
        )

    def _words(self, codes: np.ndarray, bounds: np.ndarray) -> wc.Words:
        words = wc.find_words(codes, bounds, wc.letter_number_symbol())
        at = np.flatnonzero(codes[words.starts] == ord("'"))
        if not len(at):
            return words
        return self._split_contractions(codes, words, at)

    @staticmethod
    def _split_contractions(codes: np.ndarray, words: wc.Words, at: np.ndarray) -> wc.Words:
        """Make 's 't 'm 'd 're 've 'll words of their own, as the split pattern does."""
        starts, ends, owner = words.starts.copy(), words.ends.copy(), words.owner
        at = at[(ends[at] - starts[at] == 1) & (at + 1 < len(starts))]
        at = at[(starts[at + 1] == ends[at]) & (owner[at + 1] == owner[at])]
        first = codes[starts[at + 1]]
        second = codes[np.minimum(starts[at + 1] + 1, len(codes) - 1)]
        second = np.where(ends[at + 1] - starts[at + 1] > 1, second, 0)
        taken = np.isin(first, [ord(c) for c in "stmd"]).astype(np.int64)
        for pair in ("re", "ve", "ll"):
            taken[(first == ord(pair[0])) & (second == ord(pair[1]))] = 2
        at, taken = at[taken > 0], taken[taken > 0]
        ends[at] += taken
        starts[at + 1] += taken
        keep = ends > starts
        starts, ends = starts[keep], ends[keep]
        return wc.Words(wc.hash_spans(codes, starts, ends), owner[keep], starts, ends)

    def encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Ids of some single words, all in one list, and how many each word has."""
        ids: list[int] = []
        counts = []
        for word in words:
            if word in self.marks:
                ids.append(self.marks[word])
                counts.append(1)
                continue
            raw = word.encode("utf-8", "surrogatepass")
            symbols = [self.inner[b] for b in raw]
            symbols[-1] = self.last[raw[-1]]
            merged = merge_symbols(symbols, self.merges)
            ids += merged
            counts.append(len(merged))
        return ids, counts

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet and number them on."""
        ids, counts = self.encode_words(words)
        flat = np.array(ids, np.uint32)
        ends = self.starts[-1:] + np.cumsum(counts)
        self.flat = np.concatenate([self.flat, flat])
        self.starts = np.concatenate([self.starts, ends])

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of ``ids``, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def decoded_words(self) -> list[bytes]:
        """The decoded form of every known word, by number."""
        starts = self.starts[len(self.decoded) :]
        ids, starts = self.flat[starts[0] :].tolist(), (starts - starts[0]).tolist()
        self.decoded += [self.decode(ids[s:e]).encode() for s, e in zip(starts, starts[1:])]
        return self.decoded

    def encode(self, texts: list[str]) -> Encoded:
        """Token ids of every text; meant for a chunk of texts at a time."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        raw = [self._codes(t) for t in texts]
        bounds = np.zeros(len(raw) + 1, np.int64)
        np.cumsum([len(r) // 4 for r in raw], out=bounds[1:])
        codes = np.frombuffer(b"".join(raw), np.uint32)
        words = self._words(codes, bounds)
        number, hashes = pd.factorize(words.hashes)
        known = self.known
        of_hash = [known.get(h, -1) for h in hashes.tolist()]
        new = [i for i, k in enumerate(of_hash) if k < 0]
        if new:
            first = np.empty(len(hashes), np.int64)
            first[number[::-1]] = np.arange(len(number) - 1, -1, -1)
            for k, i in enumerate(new, start=len(known)):
                of_hash[i] = known[int(hashes[i])] = k
            whole, at = codes.tobytes(), first[new]
            self._learn([
                whole[4 * s : 4 * e].decode("utf-32-le", "surrogatepass") if codes[s] < wc.FIRST_MARK
                else self.tokens[int(codes[s]) - wc.FIRST_MARK]
                for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())
            ])
        number = np.array(of_hash, np.int64)[number]
        counts = self.starts[number + 1] - self.starts[number]
        total = np.zeros(len(number) + 1, np.int64)
        np.cumsum(counts, out=total[1:])
        ids = self.flat[np.repeat(self.starts[number] - total[:-1], counts) + np.arange(total[-1])]
        word_bounds = np.searchsorted(words.owner, np.arange(len(texts) + 1))
        return Encoded(ids, total[word_bounds], number, word_bounds)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, kept by each worker between tasks."""
    return WordBpe(path)


def local_vocabulary(path: str) -> str:
    """``path`` if this machine has it, else the copy that Spark sent under its name."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a word-end BPE file that every machine has, or
    that was sent with ``SparkContext.addFile``. Returns doc_id, n_tokens, and
    the SHA-256 of the ids (little-endian 32-bit) and of the decoded text. A null
    text counts as empty: no tokens, digests of nothing. Repeated rows give
    repeated rows; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(local_vocabulary(vocabulary))
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for _, texts in wc.text_runs(batch):
                e = bpe.encode(texts)
                decoded = bpe.decoded_words()
                b, w, numbers = e.bounds.tolist(), e.word_bounds.tolist(), e.words.tolist()
                for i in range(len(b) - 1):
                    counts.append(b[i + 1] - b[i])
                    ids_sha.append(hashlib.sha256(e.ids[b[i] : b[i + 1]]).hexdigest())
                    words = map(decoded.__getitem__, numbers[w[i] : w[i + 1]])
                    text_sha.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
