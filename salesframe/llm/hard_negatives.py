"""Hard negatives for contrastive training, found by one-bit codes of rotated vectors.

Every vector is rotated at random and stored as the signs of its components, with
its alignment (how much of the vector lies along its code) and the length of the
rest. Counting common bits with a roughly quantised anchor estimates their inner
product; the Cauchy-Schwarz inequality bounds what the rest can add. A vector whose
interval cannot reach the wanted ranks is dropped, all others are scored exactly in
integers, so the result is that of comparing everything.

Anchors and vectors meet in tiles of bounded size, each anchor once with every part
of the vectors. Only the best of each tile leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.sources.tables import new_output_dir, write_table

#: At most about so many vectors and anchors in a tile, parts of the vectors at least, and
#: anchors that are estimated at once.
TILE_ROWS = 1 << 15
TILE_ANCHORS = 1 << 10
LEAST_PARTS = 12
AT_ONCE = 32
#: Bits of each component of a quantised anchor.
PLANES = 6
_EXACT = float(1 << 53)


class Codes(NamedTuple):
    """One-bit codes (packed in 64-bit words), alignments and lengths of the rest."""

    bits: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(20).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    words = -(-bits.shape[-1] // 64)
    padded = np.zeros((*bits.shape[:-1], 64 * words), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> Codes:
    turned = vectors @ turn
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(len(turn))
    return Codes(_packed(turned >= 0), alignment, np.sqrt(np.maximum((turned**2).sum(axis=1) - alignment**2, 0)))


def intervals(anchors: np.ndarray, codes: Codes, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds between which the inner product of each anchor (row) with each coded vector (column) lies."""
    size = len(turn)
    turned = anchors @ turn
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / ((1 << PLANES) - 1)
    level = np.rint((turned - low) / step).astype(np.int64)
    common = lambda bits: np.bitwise_count(bits[:, None] & codes.bits).sum(axis=2, dtype=np.int64)
    signed = sum(common(_packed((level >> k & 1) == 1)) << (k + 1) for k in range(PLANES)) - level.sum(axis=1, keepdims=True)
    ones = 2 * np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64) - size
    along = (step * signed + low * ones) / np.sqrt(size)
    error = np.abs(turned - low - step * level).sum(axis=1, keepdims=True) / np.sqrt(size)
    length = (turned**2).sum(axis=1, keepdims=True)
    across = np.sqrt(np.maximum(length - np.maximum(np.abs(along) - error, 0) ** 2, 0))
    middle = codes.alignment * along
    reach = codes.alignment * error + codes.rest * across
    reach += 1e-9 * (1 + np.sqrt(length) * (codes.alignment + codes.rest))  # rounding
    return middle - reach, middle + reach


def exact_scores(anchor: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact at any size."""
    most = np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor)
    if float(most) < _EXACT:
        return (vectors.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    return (vectors.astype(object) @ anchor.astype(object)).astype(np.int64)


def can_lead(low: np.ndarray, high: np.ndarray, possible: np.ndarray, certain: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``possible`` ones may be among the ``size`` best, if the ``certain`` ones are there for sure."""
    sure = low[certain]
    if len(sure) > size:
        possible = possible & (high >= np.partition(sure, len(sure) - size)[len(sure) - size])
    return np.flatnonzero(possible)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _in_tiles(index: DataFrame, anchors: DataFrame, turn: np.ndarray, parts: int, best: Callable, schema: str) -> DataFrame:
    """``best(anchor, low, high, vectors, ids, labels)`` for every anchor and part of the vectors.

    It gives rows of whole numbers, to which the anchor's id is added in front.
    """
    blocks = max(1, -(-anchors.count() // TILE_ANCHORS))
    shared = index.sparkSession.sparkContext.broadcast(turn)
    names = [c.split()[0] for c in schema.split(", ")]
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        turn, found = shared.value, [np.zeros((0, len(names)), np.int64)]
        if len(left) and len(right):
            vectors, ids, labels = _matrix(left["vector"], len(turn)), left["vec_id"].to_numpy(), left["label"].to_numpy()
            codes = Codes(_matrix(left["bits"], -(-len(turn) // 64)).view(np.uint64), left["alignment"].to_numpy(), left["rest"].to_numpy())
            wanted, points = right.to_pylist(), _matrix(right["vector"], len(turn))
            for k in range(0, len(wanted), AT_ONCE):
                low, high = intervals(points[k : k + AT_ONCE].astype(np.float64), codes, turn)
                for i, anchor in enumerate(wanted[k : k + AT_ONCE]):
                    rows = best(anchor | {"vector": points[k + i]}, low[i], high[i], vectors, ids, labels)
                    found.append(np.column_stack([np.full(len(rows), anchor["vec_id"]), rows]))
        return pa.Table.from_arrays([pa.array(c) for c in np.concatenate(found).T], names=names)

    rows = index.withColumn("block", each(blocks)).groupBy("block", "part")
    tiled = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", each(parts))
    return rows.cogroup(tiled.groupBy("block", "part")).applyInArrow(run, schema)


def _leaders(scores: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:size]


def _ranked(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def index_vectors(rows: DataFrame, scale: int = 256) -> tuple[DataFrame, np.ndarray, int]:
    """The stored codes of all usable ``rows`` (vec_id, label, embedding), their rotation and number of parts.

    Components become whole numbers, ``floor(scale * x)``. Rows with a null id or
    label, or with a vector that is null or holds a null or non-finite component,
    are left out. Shorter vectors are filled up with zeros.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    count, size = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    size = max(size or 0, 1)
    parts = max(LEAST_PARTS, -(-count // TILE_ROWS))
    turn = rotation(size)
    shared = spark.sparkContext.broadcast(turn)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("embedding")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encode(_matrix(pa.chunked_array([batch["vector"]]), size).astype(np.float64), shared.value)
            bits = pa.array(list(codes.bits.view(np.int64)), pa.list_(pa.int64()))
            columns = [*batch.columns, bits, pa.array(codes.alignment), pa.array(codes.rest)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "bits", "alignment", "rest"])

    kept = usable.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), filled.alias("vector"),
        F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int").alias("part"),
    )
    schema = "vec_id long, label long, vector array<long>, part int, bits array<long>, alignment double, rest double"
    return write_table(kept.mapInArrow(run, schema), new_output_dir(spark, "vector_codes")), turn, parts


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its closest vectors of the same label: the closest of other labels in a band.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on ``vec_id``. Scores are inner products of whole numbers (``index_vectors``, which
    says what is left out) and must fit 64 bits. An anchor's positives are the
    ``positives`` others of its label with the highest score. The negatives of a positive
    are the first ``negatives`` vectors of another label that score from ``least`` to
    ``most`` % of it. Ties go to the smaller vec_id. A row with the anchor's own id is
    no other vector; rows that repeat an id otherwise count each time. An empty table
    gives an empty one. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    index, turn, parts = index_vectors(rows, scale)
    anchors = index.where(is_anchor).select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
    anchors = write_table(anchors, new_output_dir(rows.sparkSession, "anchors"))

    def closest(anchor, low, high, vectors, ids, labels):
        same = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        chosen = can_lead(low, high, same, same, positives)
        scores = exact_scores(anchor["vector"], vectors[chosen])
        first = _leaders(scores, ids[chosen], positives)
        return np.column_stack([ids[chosen][first], scores[first]])

    found = _in_tiles(index, anchors, turn, parts, closest, "vec_id long, other_id long, score long")
    pairs = write_table(_ranked(found, ["vec_id"], positives), new_output_dir(rows.sparkSession, "positives"))
    wanted = pairs.groupBy("vec_id").agg(F.collect_set("score").alias("scores"))

    def in_band(anchor, low, high, vectors, ids, labels):
        other, out = labels != anchor["label"], [np.zeros((0, 3), np.int64)]
        for score in anchor["scores"]:
            bottom, top = least * score / 100, most * score / 100
            slack = 1e-9 * (1 + abs(score))
            possible = other & (high >= bottom - slack) & (low <= top + slack)
            certain = other & (low >= bottom + slack) & (high <= top - slack)
            chosen = can_lead(low, high, possible, certain, negatives)
            exact = exact_scores(anchor["vector"], vectors[chosen])
            inside = (100 * exact >= least * score) & (100 * exact <= most * score)
            chosen, exact = chosen[inside], exact[inside]
            first = _leaders(exact, ids[chosen], negatives)
            out.append(np.column_stack([np.full(len(first), score), ids[chosen][first], exact[first]]))
        return np.concatenate(out)

    found = _in_tiles(
        index, anchors.join(wanted, "vec_id"), turn, parts, in_band,
        "vec_id long, positive_score long, other_id long, score long",
    )
    ranked = _ranked(found, ["vec_id", "positive_score"], negatives)
    known = pairs.select("vec_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return known.join(ranked, ["vec_id", "positive_score"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
