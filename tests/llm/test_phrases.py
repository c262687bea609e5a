import random
import re
from collections import Counter

import pytest

from salesframe.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, longest):
    """Counts of all phrases per language, as tuples of words."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts


def brute_force(rows, least, longest, size):
    counts = {k: v for k, v in counted(rows, longest).items() if v >= least}
    found = []
    for (lang, words), a in counts.items():
        if len(words) < 2:
            continue
        around = [v for (g, w), v in counts.items() if g == lang and len(w) > len(words) and v >= a
                  and any(w[i : i + len(words)] == words for i in range(len(w) - len(words) + 1))]
        if around:
            continue
        n = counts[lang, ()]
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= size:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented texts with phrases that recur, odd blanks and marks, and one very long text."""
    rng = random.Random(3)
    words = ["New", "york", "the", "Über", "river", "a", "of", "ÀB", "日本", "x\x00y", "\xa0z"]
    ends = [" ", " ", " ", "\t ", ". ", ",", "\n", "! ?", "  "]

    def text(size):
        return "".join(rng.choice([*words, "new york city hall"]) + rng.choice(ends) for _ in range(size))

    rows = [(rng.choice(["en", "de", None]), text(rng.randrange(60))) for _ in range(150)]
    return [*rows, rows[0], rows[0], ("en", text(20_000)), ("en", "word " * 3000), ("en", None), (None, ""), ("fr", ".,;")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(None if i % 9 == 0 else i // 2, lang, text, "theirs") for i, (lang, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, print string").repartition(3)


def test_counts_match_a_plain_count_even_where_fingerprints_collide(documents, texts):
    expected = {(g, " ".join(w)): v for (g, w), v in counted(texts, 4).items() if v >= 5}
    for bits in (64, 9):
        found = phrases.phrase_counts(documents, least=5, longest=4, bits=bits).collect()
        assert {(r.lang, r.phrase): r.times for r in found} == expected
        assert len(found) == len(expected)


def test_phrases_are_stored_once_however_many_tasks_meet_them(documents, monkeypatch):
    stored, write = [], phrases.write_table
    monkeypatch.setattr(phrases, "write_table", lambda *args: stored.append(write(*args)) or stored[-1])
    found = phrases.phrase_counts(documents.repartition(12), least=20, longest=3).count()
    assert found > 100
    assert sum(table.count() for table in stored) <= 2 * found  # once with its count, once with its text


def test_texts_of_phrases_that_only_one_document_holds_are_found(spark):
    """Invented texts, each of which repeats a word of its own."""
    rows = [("en", f"word{i} " * 30) for i in range(40)]
    found = phrases.phrase_counts(spark.createDataFrame(rows, "lang string, text string"), least=20, longest=2).collect()
    expected = {" ".join([f"word{i}"] * n): 31 - n for i in range(40) for n in (1, 2)} | {"": 1200}
    assert {r.phrase: r.times for r in found} == expected and len(found) == len(expected)


def test_collocations_match_brute_force(documents, texts):
    found = phrases.collocations(documents, least=6, longest=5, size=40)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(texts, 6, 5, 40))


def test_long_texts_are_cut_between_pieces(spark, texts, documents, monkeypatch):
    import pyarrow as pa

    column = pa.array([t or "" for _, t in texts])
    whole = [p for p in phrases.parts(column)]
    monkeypatch.setattr(phrases, "PART_BYTES", 50)
    small = [p for p in phrases.parts(column)]
    assert len(small) > 100 and sum(len(p.words.hashes) for p in small) == sum(len(p.words.hashes) for p in whole)


def test_words_with_one_hash_are_told_apart():
    import numpy as np
    import pyarrow as pa

    part = next(phrases.parts(pa.array(["one two one six"])))
    clash = part._replace(words=part.words._replace(hashes=np.zeros(4, np.uint64)))
    numbers = phrases.word_numbers(clash)
    assert numbers[0] == numbers[2] and len(set(numbers.tolist())) == 3


def test_no_rows(no_documents):
    assert phrases.collocations(no_documents).collect() == []
