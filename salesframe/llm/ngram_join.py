"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

Prefix filtering: with every set sorted rare n-grams first, two similar sets
share an n-gram among their first few. Only these prefixes are joined. Length and
positional filters drop most of the pairs that meet there. A suffix filter
compares a part of the two sets; each pair that is left is verified once on the
whole sets.

Groups of near copies would meet in all pairs, once for every n-gram they share.
So every prefix n-gram first links its documents to one of them, the one with the
fewest rarer n-grams. Pairs that are not yet connected are then compared one by
one, and all pairs within a connected group in blocks, where one matrix product
counts what many pairs share. Together these are all similar pairs. Equal sets are
one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.llm import word_codes as wc
from salesframe.llm.bucket_counts import bucket, bucket_counts
from salesframe.llm.components import connected_components
from salesframe.sources.tables import new_output_dir, write_table

#: Sets of a group that are compared with as many others at once, and n-grams counted at once.
BLOCK = 128
COLUMNS = 4096


def ngram_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, sorted, one text after another, and their bounds.

    Words are separated by space, tab and line breaks; A-Z are lower-cased. A
    text with fewer than ``width`` words has its whole sequence as one n-gram.
    """
    codes, bounds = wc.code_points(texts)
    codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    words = wc.find_words(codes, bounds, wc.blank_separated())
    n = len(words.hashes)
    count = np.bincount(words.owner, minlength=len(texts))
    left = np.cumsum(count)[words.owner] - np.arange(n)  # words from here to the text's end
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        within = np.flatnonzero(left > k)
        grams[within] = wc.mixed(grams[within] + words.hashes[within + k] + np.uint64(1))
    first = np.ones(n, bool)
    np.not_equal(words.owner[1:], words.owner[:-1], out=first[1:])
    kept = (left >= width) | first
    grams, owner = grams[kept], words.owner[kept]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_key(grams: np.ndarray) -> int:
    """A number that equal sets share."""
    position = np.arange(1, len(grams) + 1, dtype=np.uint64)
    return int(wc.mixed(wc.mixed(grams + position).sum(keepdims=True)).view(np.int64)[0])


def _sets_in(batch: pa.RecordBatch, width: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    for ids, texts in wc.text_runs(batch):
        yield (ids, *ngram_sets(texts, width))


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and set_key of every document; no key where the text has no word."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, grams, bounds in _sets_in(batch, width):
                b = bounds.tolist()
                yield _columns([(d, e - s, set_key(grams[s:e]) if e > s else None) for d, s, e in zip(ids, b, b[1:])], schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def prefixes(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The rarest n-grams of each set, as many as a similar set must share one of.

    Per n-gram: ``gram``, ``set_key``, ``size`` and ``position`` in the set's
    rare-first order. Equal sets in one task count once.
    """
    table = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, grams, bounds in _sets_in(batch, width):
                rarity = table.value[bucket(grams)]
                parts, sizes, keys = [], [], []
                for s, e in zip(bounds.tolist(), bounds[1:].tolist()):
                    if s == e or (key := set_key(grams[s:e])) in seen:
                        continue
                    seen.add(key)
                    n = e - s
                    order = np.argsort(rarity[s:e], kind="stable")[: n - -(-n * percent // 100) + 1]
                    parts.append(grams[s:e][order].view(np.int64))
                    sizes.append(n)
                    keys.append(key)
                if parts:
                    lengths = [len(p) for p in parts]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate(parts)),
                            pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                            pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                            pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                        ],
                        ["gram", "set_key", "size", "position"],
                    )

    return docs.select("doc_id", "text").mapInArrow(run, "gram long, set_key long, size int, position int")


def may_match(size: tuple[str, str], position: tuple[str, str], percent: int) -> Column:
    """Length and positional filter for two sets that meet at an n-gram.

    Exact for the rarest n-gram that both sets hold: what stands before it in
    either set is not shared.
    """
    m, n = map(F.col, size)
    p, q = map(F.col, position)
    return (F.least(m, n) * 100 >= F.greatest(m, n) * percent) & (F.least(m - p, n - q) * (100 + percent) >= (m + n) * percent)


def compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int, share: int) -> DataFrame:
    """The pairs (a, b) whose n-grams with hashes in the lowest ``share``-th do not differ too much.

    Two sets of m and n n-grams are similar enough if they differ in at most a
    certain part of m + n. So with share 1 the answer is exact, and with a larger
    one no similar pair is lost. Documents in no pair are left out while reading,
    by a table of fixed size.
    """
    context = docs.sparkSession.sparkContext
    hashed = lambda batch: wc.mixed(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(1))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = context.broadcast(bucket_counts(ends, lambda batch: [hashed(batch)]) > 0)
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int32()), ("grams", pa.binary())])
    limit = np.uint64(((1 << 64) - 1) // share)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[bucket(hashed(batch))]))
            for ids, grams, bounds in _sets_in(batch, width):
                rows = []
                for d, s, e in zip(ids, bounds.tolist(), bounds[1:].tolist()):
                    rows.append((d, e - s, grams[s : s + np.searchsorted(grams[s:e], limit, "right")].tobytes()))
                yield _columns(rows, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for m, n, x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), batch.column(5)):
                x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(y) else 0
                keep.append((100 + percent) * (len(x) + len(y) - 2 * shared) <= (100 - percent) * (m + n))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    read = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sets, "doc_id long, size int, grams binary")
    both = pairs.join(read.toDF("a", "m", "x"), "a").join(read.toDF("b", "n", "y"), "b")
    return both.select("a", "b", "m", "n", "x", "y").mapInArrow(compare, "a long, b long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held > 1  # the others are in one set only
    place = np.cumsum(several) - 1
    owner, column = owner[several[column]], place[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(several.sum()), COLUMNS):
        s, e = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[s:e], column[s:e] - start] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared


def links_within(groups: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n): for each set of ``groups`` (id, group), the documents whose different sets in its group are similar.

    A group is cut into blocks, and every two blocks, or one with itself, meet in
    one place, so no place holds a large group.
    """
    context = docs.sparkSession.sparkContext
    hashed = lambda batch: wc.mixed(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(1))
    wanted = context.broadcast(bucket_counts(groups.select("id"), lambda batch: [hashed(batch)]) > 0)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("grams", pa.binary())])
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[bucket(hashed(batch))]))
            for ids, grams, bounds in _sets_in(batch, width):
                yield _columns([(d, grams[s:e].tobytes()) for d, s, e in zip(ids, bounds.tolist(), bounds[1:].tolist())], schema)

    def count(cell: pa.Table) -> pa.Table:
        ids, first = np.unique(cell["id"].to_numpy(), return_index=True)
        cell = cell.take(pa.array(first))
        block, rows = cell["block"].to_numpy(), cell["rows"].to_numpy()
        grams = [np.frombuffer(x, np.uint64) for x in cell["grams"].to_pylist()]
        size = np.array([len(x) for x in grams])
        shared = shared_counts(grams)
        alike = 100 * shared >= percent * (size[:, None] + size - shared)
        if cell["i"][0] == cell["j"][0]:
            np.fill_diagonal(alike, False)
        else:
            alike &= block[:, None] != block
        return pa.table({"id": ids, "n": alike.astype(np.int64) @ rows})

    # few groups need several blocks: at most one for every BLOCK sets
    large = groups.groupBy("group").count().where(F.col("count") > BLOCK)
    blocks = large.select("group", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(F.broadcast(blocks), "group", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .join(classes.select("id", "rows"), "id")
    )
    read = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sets, "id long, grams binary")
    cells = members.join(read, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "block", "rows", "grams")
    return cells.groupBy("group", "i", "j").applyInArrow(count, "id long, n long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """Documents linked by similar sets of ``width``-word n-grams, and their groups.

    Two documents of ``docs`` (doc_id, text) are linked when their sets' shared
    part is at least ``percent`` % of their union. Returns doc_id, n_shingles
    (the set's size), component_id, the smallest doc_id that links reach, and
    n_links, the number of documents linked with this one, one row per document.
    Groups alone take less work: without ``count_links`` there is no n_links. Null texts and texts without a word have size 0 and are
    linked with nothing. ``doc_id`` names a document; a row without one is linked
    by its text alone and never names a group, unless no row of the group has one.
    """
    spark = docs.sparkSession
    stored = lambda df, name: write_table(df, new_output_dir(spark, f"ngram_join/{name}"))
    pair = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    sets = stored(document_sets(docs, width), "sets")
    classes = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("rows"))
    classes = stored(classes, "classes")
    named = classes.where("id is not null")
    counts = bucket_counts(docs.select("doc_id", "text"), lambda batch: (g for _, g, _ in _sets_in(batch, width)))
    rare = prefixes(docs, width, percent, counts)
    met = rare.groupBy("gram").agg(F.min("set_key").alias("m"), F.max("set_key").alias("n")).where("m <> n").select("gram")
    crowded = stored(
        rare.join(met, "gram").join(named, "set_key").drop("set_key", "rows").distinct(), "shared"
    )

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs.distinct(), f"{name}_pairs")
        # suffix filter: a quarter of the hash values already tells most unlike sets apart
        left = stored(compared(pairs, docs, width, percent, share=4), f"{name}_left")
        return stored(compared(left, docs, width, percent, share=1), f"{name}_links")

    order = F.shiftleft(F.col("position").cast("long"), 40) + F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    hubs = crowded.groupBy("gram").agg(*(F.min_by(c, order).alias(f"hub_{c}") for c in ("id", "size", "position")))
    crowded = crowded.join(hubs, "gram")
    near = (F.col("id") != F.col("hub_id")) & may_match(("size", "hub_size"), ("position", "hub_position"), percent)
    links = verified(crowded.where(near).select(*pair("id", "hub_id")), "hub")
    groups = stored(connected_components(links), "hub_groups")

    placed = (
        crowded.join(groups.toDF("id", "of_id"), "id", "left")
        .join(groups.toDF("hub_id", "of_hub"), "hub_id", "left")
        .withColumns({"of_id": F.coalesce("of_id", "id"), "of_hub": F.coalesce("of_hub", "hub_id")})
    )
    apart = placed.where("of_id <> of_hub").alias("x").join(placed.alias("y"), "gram").where(
        (F.col("x.of_id") != F.col("y.of_id")) & (F.col("y.id") != F.col("x.hub_id"))
        & may_match(("x.size", "y.size"), ("x.position", "y.position"), percent)
    )
    more = verified(apart.select(*pair("x.id", "y.id")), "other")
    linked = connected_components(groups.toDF("a", "b").unionByName(more)).toDF("id", "group")

    # a set's id is its smallest doc_id, and a group is named by its smallest id
    placed = sets.join(classes, "set_key", "left").join(linked, "id", "left")
    columns = ["doc_id", "n_shingles", F.coalesce("group", "id", "doc_id").alias("component_id")]
    if not count_links:
        return placed.select(*columns)
    across = more.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link"))
    across = across.select(F.col("link.a").alias("of"), F.col("link.b").alias("id")).join(named, "id").select(F.col("of").alias("id"), F.col("rows").alias("n"))
    within = links_within(groups.toDF("id", "group"), named, docs, width, percent)
    near = stored(within.unionByName(across).groupBy("id").agg(F.sum("n").alias("near")), "link_counts")
    links = F.coalesce(F.col("rows") - 1, F.lit(0)) + F.coalesce("near", F.lit(0))
    return placed.join(near, "id", "left").select(*columns, links.alias("n_links"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that ``similar_groups`` links to a smaller doc_id.

    Rows without a doc_id stay: nothing names them.
    """
    groups = similar_groups(docs, width, percent, count_links=False)
    linked = write_table(
        groups.where("doc_id <> component_id").select("doc_id").distinct(), new_output_dir(docs.sparkSession, "ngram_join/linked")
    )
    return docs.join(linked, "doc_id", "left_anti").select(docs.columns)
