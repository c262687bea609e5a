import os
import random

import pytest
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: empty, without letters, mixed scripts, very long, and one text three times."""
    rng = random.Random(7)
    words = ["the", "river", "house", "runs", "of", "green", "and", "stone", "Über", "café", "don't", "1984"]
    long_text = " ".join(rng.choice(words) for _ in range(30_000))
    same = "The river runs past the green house and the stone wall of the mill"
    return [
        None, "", "   \n\t ", "!?", "12 34", "one", "two words", same, same, same.upper(), same + " again",
        "ΑΣ ΟΔΟΣ İx 'said 're 日本語 🎉 é", "a<|endoftext|>b <|startoftext|>", "x" * 3000, long_text, long_text + " end",
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as documents, with one row twice and one without any value."""
    rows = [(i * 3 % 17 + 1, t, None, None, None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[7], (None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing_words():
    """Two words of 1,024 letters whose polynomial hashes are equal modulo a power of two."""
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    return a, b
