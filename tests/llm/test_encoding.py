"""Token ids of many texts at once against the tokenizers library."""

import random
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tradeflow.llm import bpe
from tradeflow.llm.bpe import PieceEncoder
from tradeflow.llm.queries import tokenizer_file
from tradeflow.llm.token_files import _slices


def test_texts_encoded_together_get_the_ids_of_the_library():
    rng = random.Random(1)
    texts = [None, "", " ", "  a b", "a ", "a \n b", "a\n b", "a\n\nb c", "x  y z", "<|endoftext|> hi", "é à\tb", "don't I'll 12 3a", "a\x1c b"]
    texts += ["".join(rng.choices([" ", "\n", "a", "Word", "é", "1", ".", "'", "s", "\t", "#", " the", "日"], k=rng.randrange(40))) for _ in range(2000)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoder = PieceEncoder(tokenizer_file())
    for _ in range(2):  # the second time, all words are known
        ids, sizes = encoder.encode_all(pa.array(texts))
        assert sizes.tolist() == list(map(len, expected))
        assert np.array_equal(ids, np.concatenate([np.array(x, np.uint32) for x in expected]))
    assert len(encoder.encode_all(pa.array([], pa.string()))[0]) == 0


def test_long_batches_take_little_memory():
    texts = pa.array(["some words " * 50_000] * 40)  # 22 MB
    encoder = PieceEncoder(tokenizer_file())
    tracemalloc.start()
    for part in _slices([pa.record_batch({"text": texts})]):
        encoder.encode_all(part["text"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHARS", 4_000)
    rng, tokenizer, encoder = random.Random(2), Tokenizer.from_file(tokenizer_file()), PieceEncoder(tokenizer_file())
    first = None
    for _ in range(30):
        text = "so often, " + " ".join("".join(rng.choices("abcdeéß", k=rng.randrange(1, 12))) + rng.choice(["", ".", "?!"]) for _ in range(60))
        ids, _ = encoder.encode_all(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        first = first or encoder.pieces["often"]
        assert encoder.pieces["often"] is first  # new words come and go; this one stays


def test_plain_words_in_use_are_tokenized_once(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHARS", 4_000)
    rng, tokenizer, encoder = random.Random(3), Tokenizer.from_file(tokenizer_file()), PieceEncoder(tokenizer_file())
    tokenized, tokenize = [], encoder.words.tokenize
    monkeypatch.setattr(encoder.words, "tokenize", lambda words: tokenized.extend(words.to_pylist()) or tokenize(words))
    for _ in range(30):
        text = "so often, " + " ".join("".join(rng.choices("abcdeéß", k=rng.randrange(1, 12))) + rng.choice(["", ".", "?!"]) for _ in range(60))
        ids, _ = encoder.encode_all(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenized.count("often") == 1
    assert len(encoder.words.words) < len(set(tokenized))  # others were forgotten


def test_known_words_are_looked_up_together():
    rng = random.Random(4)
    words = {"".join(rng.choices("abcdefgh", k=8)) + rng.choice(["", ",", "."]) for _ in range(20_000)}
    texts, encoder, calls = pa.array([" ".join(words)]), PieceEncoder(tokenizer_file()), 0
    first, _ = encoder.encode_all(texts)

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    again, _ = encoder.encode_all(texts)
    sys.setprofile(None)
    assert np.array_equal(first, again)
    assert calls < 2_000  # not one or more for each word
