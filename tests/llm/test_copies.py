import hashlib
import random
import re

from pyspark.sql import functions as F

from salesframe.llm import ngram_join, spotsigs
from salesframe.llm.components import connected_components
from salesframe.llm.exact_dedup import content_groups, drop_copies
from salesframe.llm.ngram_join import one_of_each_group, similar_groups


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_texts_keep_the_wanted_id(odd_documents, no_documents):
    groups = {}
    for r in odd_documents.collect():
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    for keep, choose in (("smallest", min), ("largest", max)):
        for hashed in (F.md5, lambda text: F.length(text) % 3):  # the second one gives different texts one hash
            for r in content_groups(odd_documents, keep, hashed).collect():
                mine = next(g for t, g in groups.items() if r.text_sha256 == hashlib.sha256(t.encode()).hexdigest())
                stays = choose((i for i in mine if i is not None), default=None)
                assert (r.keep_id, r.group_size, r.kept) == (stays, len(mine), r.doc_id == stays)
    kept = drop_copies(odd_documents).collect()
    assert sorted(lower(r.text) for r in kept) == sorted(groups)
    assert content_groups(no_documents).count() == drop_copies(no_documents).count() == 0


def mutated_copies(spark):
    """Invented texts: groups of near copies with a few words changed, among unrelated ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for source in range(4):
        base = [word() for _ in range(150)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), texts


def smallest_reached(sets, alike):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and alike(len(x & sets[j]), len(x | sets[j])):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


def test_ngram_groups_match_all_pairs(spark):
    docs, texts = mutated_copies(spark)
    for width, percent in ((3, 90), (5, 80)):
        sets = []
        for t in texts:
            w = t.split()
            sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or {tuple(w)})
        wanted = smallest_reached(sets, lambda shared, union: 100 * shared >= percent * union)
        links = [sum(100 * len(x & y) >= percent * len(x | y) for y in sets) - 1 for x in sets]
        assert max(links) > 10
        got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_groups(docs, width, percent).collect()}
        assert got == {i: (len(s), wanted[i], links[i]) for i, s in enumerate(sets)}
        assert one_of_each_group(docs, width, percent).count() == len(set(wanted))


def test_ngram_links_in_a_group_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    test_ngram_groups_match_all_pairs(spark)


def test_ngram_groups_of_odd_documents(odd_documents, no_documents):
    rows = similar_groups(odd_documents, 3, 90).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.component_id == r.doc_id for r in rows if r.n_shingles == 0)
    assert similar_groups(no_documents).count() == 0


def test_spotsigs_groups_match_all_pairs(spark):
    docs, texts = mutated_copies(spark)
    docs = docs.withColumn("text", F.regexp_replace("text", r"(\w+ \w+ \w+) ", "$1 the "))
    prints = {r.doc_id: set(spotsigs.from_hex(r.fingerprint).tolist()) for r in spotsigs.fingerprints(docs).collect()}
    wanted = smallest_reached([prints[i] for i in range(len(texts))], lambda shared, union: shared >= 0.8 * union)
    assert {r.doc_id: r.group_id for r in spotsigs.near_copies(docs).collect()} == dict(enumerate(wanted))


def test_edited_texts_take_the_next_documents_beginning(odd_documents, no_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)
    got = {r.doc_id: r for r in spotsigs.edit_stability(docs).collect()}
    assert len(got) == len(rows)
    for r, after in zip(rows, [*rows[1:], rows[0]]):
        text, other = r.text or "", after.text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[r.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        x, y = (set(spotsigs.from_hex(f).tolist()) for f in (got[r.doc_id].fingerprint, got[r.doc_id].edited_fingerprint))
        assert abs(got[r.doc_id].near_edited - (len(x & y) / len(x | y) if x | y else 1)) < 1e-9
    assert spotsigs.edit_stability(odd_documents).count() == odd_documents.count()
    assert spotsigs.edit_stability(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_long_words_built_to_clash_make_different_sets(clashing_words):
    first, second = clashing_words
    grams, bounds = ngram_join.ngram_sets([f"one {first} two", f"one {second} two"], 3)
    assert len(grams) == 2 and grams[0] != grams[1]


def test_dropping_copies_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "_id", "_sha", "_text", "kept_id", "kept_sha", "times", "row", "a.b"]
    docs = spark.createDataFrame([(1, "x", *"abcdefgh"), (2, "X", *"abcdefgh"), (3, None, *"ijklmnop")], names)
    kept = drop_copies(docs)
    assert kept.columns == names and sorted(r.doc_id for r in kept.collect()) == [1, 3]
