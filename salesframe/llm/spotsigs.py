"""Document fingerprints by SpotSigs, and near copies found with them.

A signature is a common word (an anchor such as "the" or "der") with the chain of
content words that follows it. Running prose is full of them, while menus and
boilerplate hold few. A document's fingerprint is its set of signatures; copies
with other surroundings keep most of it.

Near copies are searched within partitions by set length: sets whose lengths
differ too much cannot be alike, so a set meets only its own partition and the
next. Comparing stops as soon as the rest of two sets cannot reach the wanted
similarity.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm import word_codes as wc
from salesframe.llm.components import connected_components
from salesframe.sources.tables import new_output_dir, write_table

#: Common words of English, German, French and Spanish prose that anchor signatures.
ANCHORS = """
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they
this to was we were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
nach nicht noch oder sich sie sind so über um und uns von vor war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
qui que sa se ses son sont sur un une vous
al como con del el ella en es esta este fue ha la las lo los más mi muy no o para pero por que se ser sin su sus
también te tu un una y ya yo
""".split()
CHAIN = 2


def signatures(texts: list[str], chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signatures of each text as sorted 32-bit hashes, one text after another, and their bounds.

    A text whose words hold no complete signature has one for all of its words.
    """
    words = wc.text_words(texts)
    common = np.isin(words.hashes, wc.hash_words(ANCHORS))
    content = np.flatnonzero(~common)
    following = np.cumsum(~common)  # for an anchor: the number of the next content word
    anchors = np.flatnonzero(common)
    last = following[anchors] + chain - 1
    anchors = anchors[last < len(content)]
    last = last[last < len(content)]
    inside = words.owner[content[last]] == words.owner[anchors] if len(last) else np.zeros(0, bool)
    anchors = anchors[inside]
    marks = words.hashes[anchors]
    for k in range(chain):
        marks = wc.mixed(marks + words.hashes[content[following[anchors] + k]] + np.uint64(1))
    owner = words.owner[anchors]

    bare = np.bincount(owner, minlength=len(texts)) == 0
    whole = np.flatnonzero(bare & (np.bincount(words.owner, minlength=len(texts)) > 0))
    if len(whole):
        place = np.arange(len(words.hashes), dtype=np.uint64)
        edges = np.searchsorted(words.owner, np.arange(len(texts) + 1))
        all_of = [wc.mixed(wc.mixed(words.hashes[s:e] + place[: e - s]).sum(keepdims=True)) for s, e in zip(edges[whole], edges[whole + 1])]
        marks, owner = np.concatenate([marks, *all_of]), np.concatenate([owner, whole])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (marks >> np.uint64(32)))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1))


def likeness(x: np.ndarray, y: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 as soon as it cannot reach ``least``.

    Two empty sets are alike.
    """
    x, y = (x, y) if len(x) <= len(y) else (y, x)
    if not len(x):
        return float(not len(y))
    total, shared, step = len(x) + len(y), 0, max(64, len(x) // 8)
    if len(x) < least * len(y):
        return 0.0
    for s in range(0, len(x), step):
        part = x[s : s + step]
        shared += int((y[np.minimum(np.searchsorted(y, part), len(y) - 1)] == part).sum())
        most = shared + max(0, len(x) - s - step)
        if most < least * (total - most):
            return 0.0
    return shared / (total - shared)


def _hex(marks: np.ndarray) -> str:
    return marks.astype(">u4").tobytes().hex()


def from_hex(fingerprint: str) -> np.ndarray:
    """The signature set that a fingerprint string holds."""
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_signatures and fingerprint (eight hexadecimal digits per signature) of every row.

    Null texts and texts without a word have no signatures and an empty fingerprint.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes, prints = [], []
            for part in wc.chunks([len(t) for t in texts]):
                marks, bounds = signatures(texts[part])
                for s, e in zip(bounds.tolist(), bounds[1:].tolist()):
                    sizes.append(e - s)
                    prints.append(_hex(marks[s:e]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(prints, pa.string())],
                ["doc_id", "n_signatures", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_signatures int, fingerprint string")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, group_id) of every row: the smallest doc_id that chains of near copies reach.

    Near copies are rows of ``docs`` (doc_id, text) whose signature sets have a
    Jaccard similarity of ``least`` or more. Documents with equal fingerprints are
    compared as one. Within a length partition, sets meet over the smallest of
    their hashed signatures, of which two sets this much alike must share one.
    Rows without a signature stand alone.
    """
    spark = docs.sparkSession
    stored = lambda df, name: write_table(df, new_output_dir(spark, f"spotsigs/{name}"))
    prints = stored(fingerprints(docs), "fingerprints").withColumn("key", F.md5("fingerprint"))
    classes = prints.where("n_signatures > 0").groupBy("key").agg(F.min("doc_id").alias("id"))
    sets = prints.alias("p").join(classes.alias("c"), (F.col("p.doc_id") == F.col("c.id")) & (F.col("p.key") == F.col("c.key")))
    sets = sets.select("id", F.col("n_signatures").alias("size"), "fingerprint").dropDuplicates(["id"])

    # partition k holds lengths from least**-k up to least**-(k + 1)
    length_part = F.floor(F.log(F.col("size").cast("double")) / -math.log(least) + 1e-9)
    shown = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    first = F.expr("sequence(1, cast(shown as int))")
    keyed = sets.withColumns({"part": length_part, "shown": shown}).select(
        "id", "size", "part", F.explode(F.transform(first, lambda k: F.substring("fingerprint", k * 8 - 7, F.lit(8)))).alias("mark")
    )
    keyed = stored(keyed, "keys")
    hubs = keyed.groupBy("part", "mark").agg(F.min("id").alias("hub"))
    one = keyed.join(hubs, ["part", "mark"]).where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b"))

    def alike(pairs: DataFrame) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y = batch.column(2).to_pylist(), batch.column(3).to_pylist()
                keep = [likeness(from_hex(p), from_hex(q), least) >= least for p, q in zip(x, y)]
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

        x, y = sets.select("id", "fingerprint").toDF("a", "x"), sets.select("id", "fingerprint").toDF("b", "y")
        both = pairs.distinct().join(x, "a").join(y, "b").select("a", "b", "x", "y")
        return both.mapInArrow(compare, "a long, b long")

    groups = stored(connected_components(alike(one)), "groups").toDF("id", "of")
    placed = keyed.join(groups, "id", "left").withColumn("of", F.coalesce("of", "id"))
    towards = placed.select("*", F.explode(F.array("part", F.col("part") + 1)).alias("meets"))
    apart = towards.alias("x").join(placed.alias("y"), (F.col("x.meets") == F.col("y.part")) & (F.col("x.mark") == F.col("y.mark"))).where(
        (F.col("x.of") != F.col("y.of")) & ((F.col("x.part") != F.col("y.part")) | (F.col("x.id") < F.col("y.id")))
        & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * least)
    )
    more = alike(apart.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    groups = connected_components(groups.toDF("a", "b").unionByName(more)).toDF("id", "group_id")
    return prints.join(classes, "key", "left").join(groups, "id", "left").select(
        "doc_id", F.coalesce("group_id", "id", "doc_id").alias("group_id")
    )


EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, n_signatures int"
)


def edit_stability(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited document from another one.

    Every text is compared with an edited version, whose last half (rounded down)
    is replaced by the first as many characters of the next document in falling
    doc_id order, and with that next document itself; after the last comes the
    first. Columns: ``EDIT_SCHEMA``. Null texts are empty. Rows with one doc_id
    are ordered by text; rows without come last.

    Documents are dealt to ranges of doc_id. Each range also gets the first
    document of the range after it, so every row meets its neighbour in its task.
    """
    spark = docs.sparkSession
    # null ids take the place below all others
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "_order", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1.7e308))
    )
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("_order", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    splits = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    deal = Bucketizer(splits=splits, inputCol="_order", outputCol="_range").transform
    firsts = sorted(deal(rows.select("_order")).groupBy("_range").agg(F.max("_order").alias("_order")).collect(), reverse=True)
    lent = [(row._order, firsts[k - 1]._range) for k, row in enumerate(firsts)]
    dealt = deal(rows).join(F.broadcast(spark.createDataFrame(lent, "_order double, _lent double")), "_order", "left")
    once = F.struct(F.col("_range").alias("range"), F.lit(False).alias("lent"))
    again = F.struct(F.col("_lent").alias("range"), F.lit(True).alias("lent"))
    dealt = dealt.withColumn("_to", F.explode(F.filter(F.array(once, again), lambda x: x.range.isNotNull())))
    dealt = dealt.select("_to.range", "_to.lent", "doc_id", "text").repartition("range").sortWithinPartitions(
        "range", "lent", F.desc_nulls_last("doc_id"), F.xxhash64("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            done = 0
            for part in wc.chunks([len(r[3]) for r in held]):
                if part.stop < len(held):  # the last text's neighbour may be in the next batch
                    yield described(held[part.start : part.stop + 1])
                    done = part.stop
            held = held[done:]
        if held:
            yield described([*held, (None, True, None, "")])

    def described(rows: list[tuple]) -> pa.RecordBatch:
        """All rows but the last, each with the row after it."""
        texts = [r[3] for r in rows]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:])]
        marks, bounds = signatures(texts)
        new_marks, new_bounds = signatures(edited)
        own = [marks[s:e] for s, e in zip(bounds, bounds[1:])]
        new = [new_marks[s:e] for s, e in zip(new_bounds, new_bounds[1:])]
        out = [
            (r[2], len(r[3]), hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest(), _hex(own[i]), _hex(new[i]),
             likeness(own[i], new[i]), likeness(own[i], own[i + 1]), len(own[i]))
            for i, (r, t) in enumerate(zip(rows, edited)) if not r[1]
        ]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32()]
        names = [c.split()[0] for c in EDIT_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, types)], names)

    return dealt.mapInArrow(run, EDIT_SCHEMA)
