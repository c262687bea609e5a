import hashlib
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salesframe.llm.bpe import WordBpe, encode_documents
from salesframe.llm.packing import pack, pack_documents, step_groups


def test_ids_and_decoded_text_match_the_tokenizer(odd_documents, tokenizer, vocabulary):
    expected = []
    for row in odd_documents.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digest = lambda b: hashlib.sha256(b).hexdigest()
        expected.append((row.doc_id or 0, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded.encode())))
    got = [(r.doc_id or 0, *r[1:]) for r in encode_documents(odd_documents, vocabulary).collect()]
    assert sorted(got) == sorted(expected)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab'strevdlm 1²,.éß日\n<|>", max_size=40), min_size=1, max_size=8))
def test_any_text_encodes_like_the_tokenizer(texts, tokenizer, vocabulary):
    global _bpe
    if "_bpe" not in globals():
        _bpe = WordBpe(vocabulary)
    e = _bpe.encode(texts)
    for i, text in enumerate(texts):
        assert e.ids[e.bounds[i] : e.bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(st.integers(0, 9000), max_size=60))
def test_every_token_lies_in_one_full_sequence(lengths):
    sequences = pack(lengths)
    places = defaultdict(list)
    for s in sequences:
        size = sum(p.length for p in s)
        assert 0 < size <= 4096 and size & (size - 1) == 0
        for p in s:
            places[p.doc].append((p.start, p.length))
    for doc, length in enumerate(lengths):
        end = 0
        for start, size in sorted(places[doc]):
            assert start == end
            end += size
        assert end == length


def test_steps_hold_nearly_equal_tokens():
    sizes = [4096] * 40 + [512] * 100 + [1024] * 33
    groups = step_groups(sizes, 16384)
    totals = np.bincount(groups, sizes)
    assert totals.max() - totals.min() <= 4096


def test_pieces_hold_the_documents_tokens(odd_documents, no_documents, tokenizer, vocabulary):
    pieces = pack_documents(odd_documents.dropDuplicates(["doc_id"]), vocabulary, end_id=2).toPandas()
    for row in odd_documents.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = pieces[pieces.doc_id.isna() if row.doc_id is None else pieces.doc_id == row.doc_id]
        assert mine.length.sum() == len(ids)
        for p in mine.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]
    assert pack_documents(no_documents, vocabulary, 2).count() == 0


def test_long_words_built_to_clash_keep_their_own_ids(clashing_words, tokenizer, vocabulary):
    e = WordBpe(vocabulary).encode(list(clashing_words))
    for i, word in enumerate(clashing_words):
        assert e.ids[e.bounds[i] : e.bounds[i + 1]].tolist() == tokenizer.encode(word, add_special_tokens=False).ids
