"""Phrases whose words belong together, for each language, by Rabin-Karp fingerprints.

Every word sequence gets a fingerprint from prefix polynomials and a checksum from
digests of its words. Only both together stand for a phrase, so phrases that share a
fingerprint stay apart. What is shuffled are these numbers and counts, never documents:

1. All words and word pairs are counted, then phrases of three words whose pairs are
   frequent, then longer ones. Frequent ones set bits in a filter of fixed size. A
   longer phrase can only be frequent if all shorter ones inside it are; false hits
   of the filter cost time, but change no count.
2. The texts of frequent phrases are looked up in some of the documents, which hold
   nearly all of them, and those still missing in all documents. Nothing is counted
   again, so few tasks have to name each phrase, however many there are.

The count of the empty phrase is the number of words. All numbers are exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm import word_codes as wc
from salesframe.sources.tables import new_output_dir, write_table

#: Language of texts that name none.
UNKNOWN = "und"
#: Bytes that end a piece of text (``.,;:!?`` and line breaks), and those between words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Bytes of text that are processed at once, and fingerprints that are counted at once.
PART_BYTES = 1 << 20
BATCH = 1 << 20
#: Rows that a task hands over at once.
SENT = 1 << 17
#: Phrases that a task remembers as named.
HELD = 1 << 18
#: Share of the documents in which texts of phrases are looked up first.
FIRST_SHARE = 1 / 8
#: The filter has 2**FILTER_BITS bits (8 MB) however large the corpus is.
FILTER_BITS = 26
#: Phrases of up to so many words are looked up in the filter.
FILTERED = 3
#: Parts in which the phrases of one language are processed.
PARTS = 64

_CLASSES = np.full(256, wc.LETTER, np.uint8)
_CLASSES[list(BLANKS + PIECE_ENDS)] = wc.SEPARATOR
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_HALF = np.uint64((1 << 31) - 1)


class Part(NamedTuple):
    """Some of the texts of a batch, as words in reading order.

    ``texts`` holds lower-cased bytes, ``at`` the first word's place among all bytes
    of the batch; ``piece`` is equal for words of one piece of text.
    """

    texts: np.ndarray
    at: int
    words: wc.Words
    piece: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column without nulls, and the bounds of each text."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def parts(column: pa.Array) -> Iterator[Part]:
    """The words of a column of texts, about ``PART_BYTES`` at a time; long texts are cut between pieces."""
    data, bounds = utf8(column)
    start, end = int(bounds[0]), int(bounds[-1])
    while start < end:
        stop = min(start + PART_BYTES, end)
        if stop < end:
            ends = np.flatnonzero(_ENDS[data[start:stop]])
            if len(ends):
                stop = start + int(ends[-1]) + 1
            else:  # one long piece: up to its end, or that of its text
                stop = int(bounds[np.searchsorted(bounds, stop)])
                ends = np.flatnonzero(_ENDS[data[start:stop]])
                stop = start + int(ends[0]) + 1 if len(ends) else stop
        texts = _LOWER[data[start:stop]]
        words = wc.find_words(texts, np.clip(bounds, start, stop) - start, _CLASSES)
        yield Part(texts, start, words, np.cumsum(_ENDS[texts])[words.starts] + words.owner)
        start = stop


def fingerprints(part: Part, langs: np.ndarray, longest: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the words at which a phrase begins, and its fingerprint with its language."""
    words = part.words.hashes
    polynomials = wc.PrefixPolynomials(words & _LOW_HALF, (words >> np.uint64(31)) & _LOW_HALF)
    for n in range(1, min(longest, len(words)) + 1):
        first = np.flatnonzero(part.piece[: len(words) - n + 1] == part.piece[n - 1 :])
        prints = wc.mixed(polynomials.spans(first, first + n) + langs[part.words.owner[first]])
        yield n, first, prints >> np.uint64(64 - bits)


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    """A hash of the language of each row."""
    named = batch.column("lang").dictionary_encode()
    return wc.hash_words(named.dictionary.to_pylist())[named.indices.to_numpy()]


def _passes(table: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    place = prints >> np.uint64(max(0, bits - FILTER_BITS))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def possible_phrases(
    part: Part, langs: np.ndarray, longest: int, bits: int, table: np.ndarray, known: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``fingerprints`` of phrases that may be frequent, by a filter for phrases of up to ``known`` words."""
    alive = np.ones(len(part.words.hashes) + 1, bool)
    for n, first, prints in fingerprints(part, langs, longest, bits):
        kept = alive[first] & alive[first + (n > 1)]  # both phrases inside that are one word shorter
        if n <= known:
            kept &= _passes(table, prints, bits)
        first = first[kept]
        alive = np.zeros(len(alive), bool)
        alive[first] = True
        yield n, first, prints[kept]


def word_numbers(part: Part) -> np.ndarray:
    """A number for each word of a part that only equal words share, whatever their hashes."""
    words = part.words
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    like, sizes = first[number], words.ends - words.starts
    if np.array_equal(sizes, sizes[like]):
        ends = np.cumsum(sizes)
        steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        at, at_like = (np.repeat(starts, sizes) + steps for starts in (words.starts, words.starts[like]))
        if np.array_equal(part.texts[at], part.texts[at_like]):
            return number
    known: dict[bytes, int] = {}
    spans = zip(words.starts.tolist(), words.ends.tolist())
    return np.array([known.setdefault(part.texts[s:e].tobytes(), len(known)) for s, e in spans], np.int64)


def checksums(part: Part, langs: np.ndarray, phrases: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """For each length in ``phrases`` (as ``fingerprints`` gives them): checksums of the language and the phrase."""
    used = np.zeros(len(part.words.hashes) + 1, np.int64)
    for n, first, _ in phrases:
        used[first] += 1
        used[first + n] -= 1
    used = np.flatnonzero(np.cumsum(used))
    words, text = wc.Words(*(column[used] for column in part.words)), part.texts.tobytes()
    numbers = word_numbers(part._replace(words=words))
    one = np.zeros(numbers.max(initial=-1) + 1, np.int64)
    one[numbers] = np.arange(len(numbers))
    spans = zip(words.starts[one].tolist(), words.ends[one].tolist())
    digests = np.zeros(len(part.words.hashes), np.uint64)
    digests[used] = np.frombuffer(b"".join([hashlib.blake2b(text[s:e], digest_size=8).digest() for s, e in spans]), np.uint64)[numbers]
    for n, first, _ in phrases:
        sums = langs[part.words.owner[first]]
        for k in range(n):
            sums = wc.mixed(sums + digests[first + k])
        yield sums


def distinct(prints: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place and the count of each phrase. A phrase may come twice if another one has its checksum."""
    order = np.argsort(sums)
    prints, sums = prints[order], sums[order]
    new = np.ones(len(order), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (prints[1:] != prints[:-1])
    first = np.flatnonzero(new)
    return order[first], np.diff(first, append=len(order))


def _empty_print(langs: np.ndarray, bits: int) -> np.ndarray:
    return wc.mixed(langs) >> np.uint64(64 - bits)


def _print_counts(docs: DataFrame, sizes: tuple[int, ...], bits: int, table: np.ndarray, known: int) -> DataFrame:
    """Counts of possible phrases with so many words, added up in parts; with single words also all words of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def rows(prints: np.ndarray, sums: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [prints.view(np.int64), sums.view(np.int64), times]
        for k in range(0, len(times), SENT):
            yield pa.RecordBatch.from_arrays([pa.array(c[k : k + SENT]) for c in columns], ["print", "checksum", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        all_words: Counter[int] = Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            if found:
                prints, sums = (np.concatenate(c) for c in zip(*found))
                found.clear()
                one, times = distinct(prints, sums)
                yield from rows(prints[one], sums[one], times)

        for batch in batches:
            langs = _languages(batch)
            for part in parts(batch.column("text")):
                possible = possible_phrases(part, langs, max(sizes), bits, shared.value, known)
                phrases = [phrase for phrase in possible if phrase[0] in sizes]
                found += [(prints, sums) for (_, _, prints), sums in zip(phrases, checksums(part, langs, phrases))]
                if 1 in sizes:
                    for lang, times in zip(*np.unique(langs[part.words.owner], return_counts=True)):
                        all_words[int(lang)] += int(times)
                if sum(len(prints) for prints, _ in found) >= BATCH:
                    yield from counted()
        yield from counted()
        seeds = np.array(list(all_words), np.uint64)
        yield from rows(_empty_print(seeds, bits), seeds, np.array(list(all_words.values()), np.int64))

    return docs.mapInArrow(run, "print long, checksum long, times long")


def _filter(phrases: DataFrame, bits: int) -> np.ndarray:
    """A filter whose bits are set for the fingerprints of all ``phrases``."""
    place = F.shiftrightunsigned("print", max(0, bits - FILTER_BITS)).alias("place")
    rows = phrases.select(place).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def frequent_prints(docs: DataFrame, least: int, longest: int, bits: int) -> DataFrame:
    """``print``, ``checksum`` and ``times`` of all phrases of up to ``longest`` words found ``least`` times or more."""
    table, found = np.zeros(1 << (FILTER_BITS - 6), np.uint64), []
    for sizes in ((1, 2), *((n,) for n in range(3, FILTERED + 1)), tuple(range(FILTERED + 1, longest + 1))):
        sizes = tuple(n for n in sizes if n <= longest)
        if sizes:
            counts = _print_counts(docs, sizes, bits, table, sizes[0] - 1).groupBy("print", "checksum").agg(F.sum("times").alias("times"))
            found.append(write_table(counts.where(F.col("times") >= least), new_output_dir(docs.sparkSession, "phrase_prints")))
            table |= _filter(found[-1], bits)
    return reduce(DataFrame.union, found)


def phrase_texts(docs: DataFrame, table: np.ndarray, longest: int, bits: int) -> DataFrame:
    """The phrases that pass a filter, with their language and text, about once for each task that meets them."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = ["print", "checksum", "words", "lang", "phrase"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named: set[tuple[int, int]] = set()
        for batch in batches:
            langs, languages = _languages(batch), batch.column("lang").to_pylist()
            for part in parts(batch.column("text")):
                words, text, rows = part.words, part.texts.tobytes(), []

                def add(n: int, first: np.ndarray, prints: np.ndarray, sums: np.ndarray) -> None:
                    ends = words.ends[first + n - 1] if n else words.starts[first]
                    columns = (prints.view(np.int64), sums.view(np.int64), words.owner[first], words.starts[first], ends)
                    for mark, checksum, row, start, end in zip(*(c.tolist() for c in columns)):
                        if (mark, checksum) not in named:
                            named.add((mark, checksum))
                            phrase = b" ".join(text[start:end].split()) if n > 1 else text[start:end]
                            rows.append((mark, checksum, n, languages[row], phrase))

                seeds, first = np.unique(langs[words.owner], return_index=True)
                add(0, first, _empty_print(seeds, bits), seeds)
                hits = []
                for n, first, prints in fingerprints(part, langs, longest, bits):
                    kept = _passes(shared.value, prints, bits)
                    hits.append((n, first[kept], prints[kept]))
                for (n, first, prints), sums in zip(hits, checksums(part, langs, hits)):
                    one, _ = distinct(prints, sums)
                    add(n, first[one], prints[one], sums[one])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                if len(named) >= HELD:
                    named.clear()

    found = docs.mapInArrow(run, "print long, checksum long, words long, lang string, phrase binary")
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, bits: int = 64) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language, if ``least`` times or more.

    ``docs`` needs ``lang`` and ``text``. A-Z are lower-cased, overlapping occurrences
    count, and no phrase spans two pieces. Returns ``lang``, ``phrase`` (words joined
    by one space), ``words`` and ``times``; the empty phrase has the number of all
    words. Null texts are empty, null languages are ``und``, repeated rows count each
    time, and an empty table gives an empty one. Fingerprints of fewer ``bits`` make
    more collisions to sort out.
    """
    text = lambda name, default: F.coalesce(F.col(name).cast("string"), F.lit(default)).alias(name)
    rows = docs.select(text("lang", UNKNOWN), text("text", ""))
    missing, found = frequent_prints(rows, least, longest, bits), []
    for some in (rows.sample(FIRST_SHARE, seed=1).hint("rebalance"), rows):
        table = _filter(missing, bits)
        if found and not table.any():
            break
        texts = phrase_texts(some, table, longest, bits).dropDuplicates(["print", "checksum"])
        found.append(write_table(missing.join(texts, ["print", "checksum"]), new_output_dir(docs.sparkSession, "phrase_counts")))
        missing = missing.join(found[-1], ["print", "checksum"], "left_anti")
    return reduce(DataFrame.union, found).select("lang", "phrase", "words", "times")


def _joined(first: str, size: str) -> F.Column:
    """The words from ``first`` (from 1) on, ``size`` of them, as one phrase."""
    return F.expr(f"array_join(slice(split(phrase, ' '), int({first}), int({size})), ' ')")


def _part() -> F.Column:
    """Languages are dealt out in parts, since one of them may hold most phrases."""
    return F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).cast("int")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more at its weakest cut.

    Cut in two, a phrase scores how many times more often it occurs than its parts
    would meet by chance, in thousandths rounded down. Of equal scores the earliest cut
    counts. Returns ``lang``, ``phrase``, ``words``, ``a`` (its count), ``l`` and ``r``
    (those of its parts), ``n`` (all words) and ``score``.
    """
    cuts = counts.where("words >= 2").withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", F.col("times").alias("a"), "k",
                       _joined("1", "k").alias("left"), _joined("k + 1", "words - k").alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(count))
    whole = counts.where("words = 0").select("lang", F.col("times").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    scored = scored.withColumn("part", _part()).join(whole, ["lang", "part"])
    exact = "cast(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0))"
    score = F.expr(f"{exact} div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("w")
    return scored.groupBy("lang", "phrase", "words", "a").agg(weakest).select(
        "lang", "phrase", "words", "a", "w.l", "w.r", "w.n", "w.score"
    )


def inside_longer(counts: DataFrame) -> DataFrame:
    """For every phrase inside a longer one: ``lang``, ``phrase``, and the ``longest_count`` of those around it."""
    longer = counts.where("words >= 3").withColumnRenamed("times", "longest_count")
    sizes = longer.withColumn("size", F.explode(F.sequence(F.lit(2).cast("long"), F.col("words") - 1)))
    places = sizes.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - F.col("size") + 1)))
    inner = places.select("lang", _joined("first", "size").alias("phrase"), "longest_count")
    return inner.groupBy("lang", "phrase").agg(F.max("longest_count").alias("longest_count"))


def best_of_each(rows: DataFrame, group: str, order: list, size: int) -> DataFrame:
    """The first ``size`` rows of each ``group`` with their ``rank``; large groups are first cut down in parts."""
    for keys in ([group, _part()], [group]):
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
        rows = ranked.where(F.col("rank") <= size)
    return rows


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, absorbed: int = 100, size: int = 2000) -> DataFrame:
    """The ``size`` phrases of each language whose words belong together most.

    A phrase is dropped if a longer one around it has at least ``absorbed`` % of its
    count. Ties go to the more frequent phrase, then by the bytes of the phrase. See
    ``phrase_counts`` for what counts, and ``score_phrases`` for the columns.
    """
    counts = phrase_counts(docs, least, longest)
    kept = score_phrases(counts).join(inside_longer(counts), ["lang", "phrase"], "left").where(
        F.col("longest_count").isNull() | (100 * F.col("longest_count") < absorbed * F.col("a"))
    )
    ranked = best_of_each(kept.drop("longest_count"), "lang", [F.desc("score"), F.desc("a"), "phrase"], size)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
