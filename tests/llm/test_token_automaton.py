"""Encoding and decoding by automaton, compared with the tokenizers library."""

import json
import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from refinery.llm.token_automaton import TokenAutomaton, decode_documents, encode_documents, run_token_round_trip

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for this test.
ODD_TEXTS = [
    None, "", "   ", "Hello World don't", "x<|endoftext|>Y <|startoftext|> <|ENDOFTEXT|>", "ΌΣΟΣ İstanbul ẞ ﬁ",
    "a b   c\x85d x\x1cy", "é ́ naïve", "\x00 \x07a", "a" * 3000, "'s'S 'LL we'Re 12345", "👩‍👩‍👧 …“”",
]


def ids_of(column: pa.Array) -> list[list[int]]:
    return column.to_pylist()


def made_up_vocabulary(path: str, seed: int) -> str:
    """A vocabulary of random merges over few letters; some merges can never apply."""
    rng = random.Random(seed)
    symbols = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokens = symbols + [s + "</w>" for s in symbols]
    usable, merges = ["a", "b", "c", "a</w>", "b</w>", "c</w>"], []
    while len(merges) < 60:
        left, right = rng.choice(usable), rng.choice(usable)
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
            usable.append(left + right)
    model = {"type": "BPE", "vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges, "end_of_word_suffix": "</w>"}
    with open(VOCABULARY, encoding="utf-8") as file:
        content = json.load(file)
    with open(path, "w", encoding="utf-8") as file:
        json.dump(content | {"model": content["model"] | model, "added_tokens": []}, file)
    return path


@pytest.fixture(scope="module")
def automaton():
    return TokenAutomaton(VOCABULARY)


@pytest.mark.parametrize("seed", range(6))
def test_every_merge_order_gives_the_library_s_tokens(scratch_dir, seed):
    path = made_up_vocabulary(f"{scratch_dir}/vocabulary.json", seed)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("abc ", (5, 3, 2, 1), k=rng.randint(0, 40))) for _ in range(2000)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert ids_of(TokenAutomaton(path).encode(pa.array(texts))) == expected


def test_random_characters_match_the_library(automaton):
    rng = random.Random(7)
    ranges = [(1, 0x2FF), (0x300, 0x36F), (0x400, 0x33FF), (0x1F300, 0x1F6FF), (32, 32), (97, 122)]
    texts = ["".join(chr(rng.randint(*rng.choice(ranges))) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    texts += ODD_TEXTS
    library = Tokenizer.from_file(VOCABULARY)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoded = automaton.encode(pa.array(texts, pa.string()))
    assert ids_of(encoded) == expected
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert automaton.decode(encoded).to_pylist() == decoded


def test_documents_round_trip(spark, automaton):
    # Ids repeat and are null, and other columns bear the names of the results.
    rows = [(i if i else None, text, "x", 1) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[:4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    encoded = encode_documents(docs, automaton)
    library = Tokenizer.from_file(VOCABULARY)
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    found = {row.doc_id: row for row in encoded.collect()}
    assert encoded.count() == len(rows)
    assert {i: np.frombuffer(row.ids, "<i4").tolist() for i, row in found.items()} == expected
    assert {i: row.n_tokens for i, row in found.items()} == {i: len(ids) for i, ids in expected.items()}
    texts = {row.doc_id: row.text for row in decode_documents(encoded, automaton).collect()}
    assert texts == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    assert encode_documents(docs.limit(0), automaton, decoded=True).collect() == []


def test_unsuited_vocabularies_are_refused():
    with pytest.raises(ValueError, match="word ends"):
        TokenAutomaton(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_stored_documents(spark, small):
    library = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = run_token_round_trip(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
