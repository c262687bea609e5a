import random
import re

import numpy as np
import pytest

from salesframe.llm import secret_scan as scan

HEX, UPPER = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def plain_spans(text):
    """The sure findings by the patterns as they are defined, with nothing sped up."""
    named = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(0, *m.span()) for m in re.finditer(named, text) if len(m[2]) >= 6]
    spans += [(1, *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(2, *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def made_up_texts(rng, size):
    """Prose with secrets, addresses and file names that are all made up for the test."""
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    kinds = [
        lambda: f"password={some(HEX, 18)}", lambda: f'Token : "{some(HEX, 40)}"', lambda: "AKIA" + some(UPPER, 16),
        lambda: f"{some('abcdefgh', 6)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        lambda: f"report-{rng.randrange(2000, 2030)}-draft.txt", lambda: "the river", lambda: some("abcdefghijkl", 20),
    ]
    return [" ".join(rng.choice(["the", "of", "river", "é🎉", "was", rng.choice(kinds)()]) for _ in range(30)) for _ in range(size)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(random.Random(4), 400)


def test_patterns_find_the_same_as_when_written_out(odd_texts):
    rng = random.Random(8)
    parts = ["token", "Secret", "API_key", "=", ":", " ", '"', "'", "AKIA", "abc", "0123456789abcdef", "Z9", "ſecret", "İ", "-", "\n"]
    for text in [t or "" for t in odd_texts] + ["".join(rng.choice(parts) for _ in range(40)) for _ in range(3000)]:
        assert scan.pattern_spans(text) == plain_spans(text)


def test_learned_secrets_without_a_pattern(spark, texts):
    rng = random.Random(1)
    key = "".join(rng.choice(HEX) for _ in range(20))  # made up; too short for the patterns
    rows = [(i, t, "theirs") for i, t in enumerate(texts)] + [(1000, f"🎉 the river {key} was", None), (None, None, None), (7, texts[7], "")]
    found = scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, sure string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.sure == r.learned == []
        elif r.doc_id < 1000:
            assert [tuple(s) for s in r.sure] == plain_spans(texts[r.doc_id]) and r.learned == []
        else:
            assert [tuple(s) for s in r.learned] == [(3, 12, 32)] and r.sure == []


def test_findings_kept_from_training_are_told_apart(texts):
    findings = {f[4]: f for t in texts for f in scan.candidates(t, scan.pattern_spans(t))}.values()
    network = scan.fit([f[3:] for f in findings], np.array([f[0] for f in findings]))
    fresh = [f for t in made_up_texts(random.Random(9), 200) for f in scan.candidates(t, scan.pattern_spans(t))]
    right = (scan.chances([f[3:] for f in fresh], network) >= network.threshold) == np.array([f[0] >= 0 for f in fresh])
    assert len(fresh) > 300 and right.mean() > 0.98


def test_every_distinct_finding_is_learned_from(spark, texts, monkeypatch):
    monkeypatch.setattr(scan, "GROUP", 150)
    monkeypatch.setattr(scan, "LEAST", 40)
    rows = [(f[4], f[0] >= 0) for t in texts for f in scan.candidates(t, scan.pattern_spans(t))]
    found = scan.find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    dealt = scan.deal_findings(found).collect()
    assert {r.value for r in dealt} == {value for value, _ in rows}
    groups = {r.group for r in dealt}
    assert len(groups) >= 6 and all({r.kind >= 0 for r in dealt if r.group == g and not r.kept} == {True, False} for g in groups)
    kept = [r.value for r in dealt if r.kept]
    assert len(kept) == len(set(kept)) and not set(kept) & {r.value for r in dealt if not r.kept}

    network = scan.train(found)
    fresh = [f for t in made_up_texts(random.Random(9), 200) for f in scan.candidates(t, scan.pattern_spans(t))]
    right = (scan.chances([f[3:] for f in fresh], network) >= network.threshold) == np.array([f[0] >= 0 for f in fresh])
    assert right.mean() > 0.98


def test_a_group_reads_each_finding_whatever_its_size(texts, monkeypatch):
    findings = [f for t in texts for f in scan.candidates(t, scan.pattern_spans(t))]
    group = scan.Group(0, [f[3:] for f in findings], np.array([f[0] for f in findings]), np.zeros(len(findings), bool))
    seen, peaks = set(), scan._peaks
    monkeypatch.setattr(scan, "STEPS", 1)
    monkeypatch.setattr(scan, "_peaks", lambda x, *rest: (seen.update(row[scan.BEFORE :].tobytes() for row in x), peaks(x, *rest))[1])
    for turn in range(scan.ROUNDS):
        scan.learn(scan.untrained(), group, turn)
    assert seen == {row[scan.BEFORE :].tobytes() for row in scan.windows(group.findings)[0]}


def test_long_candidates_are_read_whole():
    x, owner = scan.windows([("a ", "b" * 100 + "Z9", " c"), ("", "d", "")])
    assert set(owner.tolist()) == {0, 1} and any((row == ord("Z")).any() for row in x)


def test_no_rows(no_documents):
    assert scan.find_secrets(no_documents).collect() == []
