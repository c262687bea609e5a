"""Secrets in texts: fixed patterns, and a character network for those that no pattern names.

Patterns for named values, access keys and hexadecimal keys give the sure findings.
Every other string of letters and digits is a candidate. A small convolutional
network reads each candidate with the characters around it. It learns from all findings
that carry a label, half of them moved to harmless surroundings, so that it knows a
secret by its own look too. Tasks learn from groups of findings at once, and their
networks are averaged after each round. The scores are calibrated on findings kept for that,
and the threshold is the highest one that still finds the wanted share of each kind,
moved or not. What is more likely harmless is never reported. One long ordinary word
of each text shows the network what prose looks like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.linear import calibrated, sigmoid
from salesframe.sources.tables import new_output_dir, write_table

#: A value that a telling name introduces, an access key, and a long hexadecimal key.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ASSIGN_LEAST, ACCESS_LEAST = 6, 20
KINDS = ("assign", "access", "hex", "learned")
#: Strings with letters and digits that may be secrets.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])[A-Za-z0-9+/_.-]{12,}={0,2}")

#: Characters before, in and after a candidate that are read at once; longer candidates are read in steps.
BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH, FILTERS, SYMBOLS = 5, 16, 128
SHAPES = ((WIDTH, SYMBOLS, FILTERS), (FILTERS,), (2 * FILTERS + 1,))
#: The share of each kind that has to be found.
RECALL = 0.99
#: Findings that a task learns from together, and the least number of each label among them.
GROUP, LEAST = 8192, 256
#: Rounds of training, the least steps of a group in each, and the findings read in a step.
ROUNDS, STEPS, BATCH = 5, 100, 128
#: Scores are counted in steps of 1/MARKS up to HIGHEST; networks are added up in whole numbers of 1/UNIT.
MARKS, HIGHEST, UNIT = 64, 64, 1 << 40

#: An ordinary word that is no candidate, to learn from.
WORD = re.compile(r"(?<!\S)[^\W\d_]{8,}(?!\S)")
PLAIN = -2

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_FINDING = pa.struct([*_SPAN, ("before", pa.string()), ("value", pa.string()), ("after", pa.string())])


class Network(NamedTuple):
    """Convolution filters by place and character, weights of the filters' peaks, calibration and threshold."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float
    threshold: float


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The sure findings as (number of the kind, start, end), in order."""
    spans, lowered = [], text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    spans += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """All candidates with their surroundings; the kind is that of a sure finding that covers a part, else -1.

    One ordinary word, of kind -2, comes first.
    """
    word = WORD.search(text)
    found = [(PLAIN, *word.span(), text[max(0, word.start() - BEFORE) : word.start()], word[0], text[word.end() : word.end() + AFTER])] if word else []
    for m in CANDIDATE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".-"))
        kind = next((k for k, s, e in spans if s < end and start < e), -1)
        found.append((kind, start, end, text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER]))
    return found


def _rows(values: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    names = [f.name for f in kind]
    return pa.array([[dict(zip(names, v)) for v in row] for row in values], pa.list_(kind))


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, the sure findings (``sure``) and all candidates (``found``) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sure = [pattern_spans(t) for t in texts]
            found = [candidates(t, s) for t, s in zip(texts, sure)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _rows(sure, _SPAN), _rows(found, _FINDING)], ["doc_id", "sure", "found"])

    span = "kind: int, start: long, end: long"
    schema = f"doc_id long, sure array<struct<{span}>>, found array<struct<{span}, before: string, value: string, after: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def windows(findings: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Character numbers around and in each finding (before, value, after), and the finding each row belongs to."""
    lines, owner = [], []
    for i, (before, value, after) in enumerate(findings):
        for k in range(0, max(1, len(value) - INSIDE // 2), INSIDE // 2):
            inside = value[k : k + INSIDE] + (after if k + INSIDE >= len(value) else "")
            lines.append((before if k == 0 else "")[-BEFORE:].rjust(BEFORE, "\0") + inside[: INSIDE + AFTER].ljust(INSIDE + AFTER, "\0"))
            owner.append(i)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, SYMBOLS - 1).astype(np.int64).reshape(len(lines), BEFORE + INSIDE + AFTER), np.array(owner, np.int64)


def _peaks(x: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest answer of every filter before and inside the candidate, and where it is."""
    places = x.shape[1] - WIDTH + 1
    answers = sum(filters[k][x[:, k : k + places]] for k in range(WIDTH)) + bias
    at = np.stack([answers[:, :BEFORE].argmax(axis=1), answers[:, BEFORE:].argmax(axis=1) + BEFORE], axis=1)
    return np.maximum(np.take_along_axis(answers, at, axis=1), 0), at


def raw_scores(x: np.ndarray, filters: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> np.ndarray:
    parts = [np.zeros(0)]
    for k in range(0, len(x), 256):
        peaks, _ = _peaks(x[k : k + 256], filters, bias)
        parts.append(peaks.reshape(len(peaks), 2 * FILTERS) @ weights[:-1] + weights[-1])
    return np.concatenate(parts)


def _arrays(values: np.ndarray) -> list[np.ndarray]:
    """Filters, bias and weights as views of the one array in which they are added up."""
    cuts = np.cumsum([np.prod(s) for s in SHAPES])[:-1]
    return [v.reshape(s) for v, s in zip(np.split(values, cuts), SHAPES)]


def untrained() -> np.ndarray:
    rng = np.random.default_rng(12)
    return np.concatenate([rng.standard_normal(np.prod(s)) * scale for s, scale in zip(SHAPES, (0.1, 0, 0.3))])


class Group(NamedTuple):
    """Findings (before, value, after) to learn from together, their kinds, and those kept for calibration."""

    number: int
    findings: list[tuple[str, str, str]]
    kinds: np.ndarray
    kept: np.ndarray


def learn(start: np.ndarray, group: Group, turn: int) -> np.ndarray | None:
    """The network ``start`` after one of ``ROUNDS`` turns on a group; None if the group lacks secrets or harmless findings.

    As many secrets as harmless findings are read at a time. Over all turns each is read at least once.
    """
    x, owner = windows([f for f, k in zip(group.findings, group.kept) if not k])
    secret = group.kinds[~group.kept][owner] >= 0
    rng = np.random.default_rng([group.number, 7])
    lots = [rng.permutation(np.flatnonzero(secret == s)) for s in (True, False)]
    if not all(map(len, lots)):
        return None
    half, harmless = BATCH // 2, lots[1]
    steps = max(STEPS, -(-max(map(len, lots)) // (half * ROUNDS)))
    rng = np.random.default_rng([group.number, turn])
    changed = start.copy()
    values = _arrays(changed)
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    wanted = np.repeat([1.0, 0.0], half)
    for step in range(1, steps + 1):
        at = (turn * steps + step - 1) * half + np.arange(half)
        seen = x[np.concatenate([lot.take(at, mode="wrap") for lot in lots])]
        alone = rng.permutation(BATCH)[:half]  # by their own look only
        seen[alone, :BEFORE] = x[rng.choice(harmless, half), :BEFORE]
        peaks, at = _peaks(seen, values[0], values[1])
        flat = peaks.reshape(BATCH, 2 * FILTERS)
        error = (sigmoid(flat @ values[2][:-1] + values[2][-1]) - wanted) / half
        back = (error[:, None] * values[2][:-1]).reshape(peaks.shape) * (peaks > 0)
        slope = np.zeros_like(values[0])
        for k in range(WIDTH):
            symbols = np.take_along_axis(seen[:, None, :], at + k, axis=2)
            np.add.at(slope[k], (symbols, np.arange(FILTERS)), back)
        slopes = [slope, back.sum(axis=(0, 1)), np.append(error @ flat, error.sum()) + 1e-3 * values[2]]
        for v, m, s, g in zip(values, mean, square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= 0.01 * (1 - turn / ROUNDS) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return changed


def score_counts(values: np.ndarray, group: Group) -> tuple[np.ndarray, np.ndarray]:
    """How often each kind and rounded score occurs among the kept findings, as they are and in harmless surroundings."""
    x, owner = windows(group.findings)
    harmless = np.flatnonzero(group.kinds[owner] < 0)
    mine = group.kept[owner]
    if not len(harmless) or not mine.any():
        return np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    alone = x[mine]
    alone[:, :BEFORE] = x[np.random.default_rng([group.number, 5]).choice(harmless, len(alone)), :BEFORE]
    raw = np.full((2, len(group.findings)), -np.inf)
    for scores, seen in zip(raw, (x[mine], alone)):
        np.maximum.at(scores, owner[mine], raw_scores(seen, *_arrays(values)))
    marks = np.floor(np.clip(raw[:, group.kept].ravel(), -HIGHEST, HIGHEST) * MARKS).astype(np.int64)
    return np.unique(np.column_stack([np.tile(group.kinds[group.kept], 2), marks]), axis=0, return_counts=True)


def settled(values: np.ndarray, kinds: np.ndarray, marks: np.ndarray, times: np.ndarray, recall: float) -> Network | None:
    """The network with its calibration and threshold, from all ``score_counts``; None if they lack a label."""
    secret = kinds >= 0
    if secret.all() or not secret.any():
        return None
    slope, offset = calibrated(marks / MARKS, secret.astype(float), times)
    chance = sigmoid(slope * marks / MARKS + offset)
    lowest = 1.0
    for kind in np.unique(kinds[secret]):
        order = np.flatnonzero(kinds == kind)[np.argsort(chance[kinds == kind], kind="stable")]
        missed = np.cumsum(times[order])
        lowest = min(lowest, chance[order[np.searchsorted(missed, (1 - recall) * (missed[-1] - 1), side="right")]])
    return Network(*_arrays(values), slope, offset, float(max(lowest, 0.5)))


def fit(findings: list[tuple[str, str, str]], kinds: np.ndarray, recall: float = RECALL) -> Network | None:
    """Train on findings that fit in memory, with kinds below 0 for harmless ones; None without both labels."""
    group, values = Group(0, findings, kinds, np.arange(len(findings)) % 4 == 0), untrained()
    for turn in range(ROUNDS):
        values = learn(values, group, turn)
        if values is None:
            return None
    rows, times = score_counts(values, group)
    return settled(values, rows[:, 0], rows[:, 1], times, recall)


def deal_findings(found: DataFrame) -> DataFrame:
    """Every distinct value of ``find_candidates`` in groups of about ``GROUP``, stored group by group.

    Even groups hold one half of the values, odd groups the other. One value in four is
    kept for calibration. Where one label is rare, its other values are in several
    groups, so that each group has some.
    """
    spark = found.sparkSession
    each = found.select(F.inline("found")).groupBy("value").agg(F.max(F.struct("kind", "before", "after")).alias("f"))
    each = write_table(each.select("f.before", "value", "f.after", "f.kind"), new_output_dir(spark, "secret_findings"))
    sizes = {r.secret: r["count"] for r in each.groupBy((F.col("kind") >= 0).alias("secret")).count().collect()}
    pairs = max(1, -(-sum(sizes.values()) // (2 * GROUP)))
    copies = {s: min(pairs, -(-LEAST * 2 * pairs // sizes.get(s, 1))) for s in (True, False)}
    mark = F.xxhash64("value")
    kept = F.pmod(mark, F.lit(4)) == 0
    times = F.when(kept, 1).when(F.col("kind") >= 0, copies[True]).otherwise(copies[False])
    pair = F.pmod(F.shiftright(mark, 3) + F.col("copy"), F.lit(pairs))
    dealt = each.withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1))).select(
        (2 * pair + F.pmod(F.shiftright(mark, 2), F.lit(2))).alias("group"), "before", "value", "after", "kind", kept.alias("kept")
    )
    return write_table(dealt.repartition(2 * pairs, "group").sortWithinPartitions("group", "value"), new_output_dir(spark, "secret_groups"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Group]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for number, group in groupby(rows, key=itemgetter(0)):
        _, before, value, after, kinds, kept = zip(*group)
        yield Group(number, list(zip(before, value, after)), np.array(kinds), np.array(kept))


def fit_groups(dealt: DataFrame, networks: int, recall: float) -> list[Network | None]:
    """Train one network on all groups of ``deal_findings``, or two on the even and the odd ones.

    In each round every group goes on from the mean of all groups' networks. Sums are
    of whole numbers, so that they do not depend on their order.
    """
    spark, size = dealt.sparkSession, len(untrained())
    values = np.tile(untrained(), (networks, 1))
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(values)

        def train_all(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            total = np.zeros((networks, size + 1), np.int64)
            for group in _groups(batches):
                changed = learn(shared.value[group.number % networks], group, turn)
                if changed is not None:
                    total[group.number % networks] += np.append(np.rint(changed * UNIT), 1).astype(np.int64)
            if total.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        sums = dealt.mapInArrow(train_all, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(networks * (size + 1))
        total[sums["place"].to_numpy()] = sums["total"].to_numpy()
        total = total.reshape(networks, size + 1)
        values = np.where(total[:, -1:] > 0, total[:, :-1] / UNIT / np.maximum(total[:, -1:], 1), values)
    learned, shared = total[:, -1] > 0, spark.sparkContext.broadcast(values)

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            rows, times = score_counts(shared.value[group.number % networks], group)
            columns = [np.full(len(rows), group.number % networks), rows[:, 0], rows[:, 1], times]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["network", "kind", "mark", "times"])

    counts = dealt.mapInArrow(count_all, "network long, kind long, mark long, times long").groupBy("network", "kind", "mark")
    table = counts.agg(F.sum("times").alias("times")).orderBy("network", "kind", "mark").toArrow()
    network, kinds, marks, times = (table[c].to_numpy() for c in ("network", "kind", "mark", "times"))
    of = [network == k for k in range(networks)]
    return [settled(values[k], kinds[m], marks[m], times[m], recall) if learned[k] else None for k, m in enumerate(of)]


def train(found: DataFrame, recall: float = RECALL) -> Network | None:
    """Learn from every distinct secret and harmless candidate of ``find_candidates``.

    Candidates that only lack a pattern are left out: each half is first judged by a
    network of the other half.
    """
    dealt = deal_findings(found)
    judges = dealt.sparkSession.sparkContext.broadcast(fit_groups(dealt, 2, recall))

    def trusted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.ones(len(batch), bool)
            number, kinds = batch.column("group").to_numpy(), batch.column("kind").to_numpy()
            findings = list(zip(*(batch.column(c).to_pylist() for c in ("before", "value", "after"))))
            for half in (0, 1):
                network, judged = judges.value[1 - half], np.flatnonzero((number % 2 == half) & (kinds == -1))
                if network and len(judged):
                    good[judged] = chances([findings[i] for i in judged], network) < network.threshold
            yield batch.filter(pa.array(good))

    return fit_groups(write_table(dealt.mapInArrow(trusted, dealt.schema), new_output_dir(dealt.sparkSession, "secret_trusted")), 1, recall)[0]


def chances(findings: list[tuple[str, str, str]], network: Network) -> np.ndarray:
    """The calibrated probability that each finding (before, value, after) is a secret."""
    x, owner = windows(findings)
    raw = np.full(len(findings), -np.inf)
    np.maximum.at(raw, owner, raw_scores(x, network.filters, network.bias, network.weights))
    return sigmoid(network.slope * raw + network.offset)


def find_secrets(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """All secrets in every whole text of ``docs`` (doc_id, text), one row per row.

    Returns doc_id, ``sure`` (findings of the patterns) and ``learned`` (further
    ones of the network), each as an array of kind, start and end in characters.
    Null and empty texts have none, rows that repeat have the same, and an empty
    table gives an empty one. Without both secrets and harmless candidates to learn
    from, nothing is learned.
    """
    found = write_table(find_candidates(docs), new_output_dir(docs.sparkSession, "secret_candidates"))
    network = train(found, recall)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = []
            for row in batch.column(1).to_pylist():
                new = [f for f in row if f["kind"] == -1] if shared.value else []
                good = chances([(f["before"], f["value"], f["after"]) for f in new], shared.value) if new else []
                learned.append([(3, f["start"], f["end"]) for f, c in zip(new, good) if c >= shared.value.threshold])
            yield pa.RecordBatch.from_arrays([batch.column(0), _rows(learned, _SPAN), batch.column(2)], ["doc_id", "learned", "sure"])

    span = "array<struct<kind: int, start: long, end: long>>"
    return found.select("doc_id", "found", "sure").mapInArrow(run, f"doc_id long, learned {span}, sure {span}")


def span_list(spans: F.Column) -> F.Column:
    """Findings as ``kind:start:end``, by start and then in the order of the kinds, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
