"""Token files against the tokenizer itself, and selective reads."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from refinery.llm.token_files import WordEncoder, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, ids int, start string, file string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER, TOKENIZER = WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
PIECES = st.one_of(
    st.text(max_size=12),
    st.sampled_from([" ", "\n", " ", "<|endoftext|>", "<|startoftext|>.", "It's", "ÀÉ", "é", "́", "...", "a.b,", "İ", "10,000.5", "don't!?"]),
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join)), min_size=1, max_size=5))
def test_encoder_equals_tokenizer(texts):
    found = ENCODER.encode(pa.array(texts, pa.string()), 2).to_pylist()
    assert found == [[*TOKENIZER.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_files_hold_all_ids_in_order(spark, small, scratch_dir, encoding):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id", "text", "1 ids", "'' start", "'' file")
    odd = spark.createDataFrame([(10**6, None, 1, "", ""), (10**6 + 1, "", 1, "", ""), (3, "again", None, None, None)], SCHEMA)
    docs = docs.unionByName(odd)
    path = f"{scratch_dir}/tokens"
    write_token_files(docs, path, VOCABULARY, encoding=encoding)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts: dict[int, list] = {}
    for r in docs.select("doc_id", "text").collect():
        ids = np.array([*TOKENIZER.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        texts.setdefault(r.doc_id, []).append((len(ids), zlib.crc32(ids)))
    assert [r.doc_id for r in found] == sorted(i for i, own in texts.items() for _ in own)
    start = 0
    for r in found:
        assert r.start == start
        assert (r.n_tokens, r.ids_crc32) in texts[r.doc_id]
        start += r.n_tokens
    stored = pq.ParquetFile(glob.glob(f"{path}/*.parquet")[0])
    encodings = stored.metadata.row_group(0).column(2).encodings
    assert ("DELTA_BINARY_PACKED" in encodings) == (encoding == "delta")
    assert stored.metadata.row_group(0).column(2).has_offset_index


def test_empty_table(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/tokens", VOCABULARY)
    assert read_token_files(spark, f"{scratch_dir}/tokens").collect() == []
