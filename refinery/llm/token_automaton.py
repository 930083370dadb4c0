"""Byte-pair encoding and decoding by a finite automaton over the vocabulary's tokens.

The automaton reads tokens and accepts exactly the token sequences that the
merge rules produce. It starts with one state in which every symbol may follow.
Each merge ``(u, v)`` then adds a gadget: after ``u``, ``v`` may no longer
follow, and wherever ``u`` may stand, the new token ``uv`` may stand too and
leads to where ``v`` led. After the last merge, every word has one accepted
sequence. Encoding looks it up in tables, for all different words of a block of
texts at once; decoding emits the labels of the arcs.

States that allow the same tokens are shared, and so are tokens that the same
states allow, until a gadget tells them apart. The tables' size depends on the
vocabulary alone, so the driver builds them once and broadcasts them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.text_hashing import blocks, text_bytes
from refinery.llm.token_files import word_pieces
from refinery.session import read_table

NEVER, ALWAYS = 0, 1  # classes of tokens that no state allows, and that all states allow
BLOCK_BYTES = 5_000_000


class MergeGadgets:
    """The automaton while it is built: for each class of tokens, a bit for every state that allows them."""

    def __init__(self, symbols: list[int], tokens: int, rules: int):
        self.allowed = np.zeros((rules + 2, rules // 8 + 1), np.uint8)
        self.allowed[ALWAYS] = 255
        self.state = np.zeros(tokens, np.int32)  # where a token leads
        self.token_class = np.full(tokens, NEVER, np.int32)
        self.token_class[symbols] = ALWAYS
        self.states, self.classes = 1, 2
        self.state_users, self.class_users = np.zeros(rules + 1, np.int64), np.zeros(rules + 2, np.int64)
        self.state_users[0] = len(symbols) + 1  # the start of a word stays in state 0
        self.class_users[ALWAYS] = len(symbols)

    def _own_state(self, token: int) -> int:
        """The state that ``token`` leads to, as a copy if other tokens lead there too."""
        old = int(self.state[token])
        if self.state_users[old] > 1:
            new, self.states = self.states, self.states + 1
            bits = (self.allowed[: self.classes, old >> 3] >> (old & 7)) & 1
            column = self.allowed[: self.classes, new >> 3]
            column[:] = (column & ~np.uint8(1 << (new & 7))) | (bits << (new & 7))
            self.state_users[old] -= 1
            self.state_users[new], self.state[token] = 1, new
        return int(self.state[token])

    def _own_class(self, token: int) -> int:
        old = int(self.token_class[token])
        if self.class_users[old] > 1:
            new, self.classes = self.classes, self.classes + 1
            self.allowed[new] = self.allowed[old]
            self.class_users[old] -= 1
            self.class_users[new], self.token_class[token] = 1, new
        return int(self.token_class[token])

    def merge(self, left: int, right: int, merged: int) -> None:
        after = int(self.state[left])
        if not self.allowed[self.token_class[right], after >> 3] >> (after & 7) & 1:
            return  # the two never meet, so the rule never applies
        self.state[merged] = self.state[right]
        self.state_users[self.state[right]] += 1
        own, group = self._own_state(left), self._own_class(right)
        self.allowed[group, own >> 3] &= ~np.uint8(1 << (own & 7))
        self.token_class[merged] = self.token_class[left]
        self.class_users[self.token_class[left]] += 1


class TokenAutomaton:
    """Encoder and decoder of one vocabulary file of the ``tokenizers`` library.

    The file must hold byte-level merges with an end-of-word suffix, build each
    token by one merge, drop white space between words and name no decoder;
    other files raise ``ValueError``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, tokenizer = content["model"], Tokenizer.from_file(path)
        vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]]
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        simple = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        keeps_space = any(" " in text for text, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b") if text.strip("ab"))
        built = {left + right for left, right in merges}
        if (
            model["type"] != "BPE" or not simple or not self.suffix or keeps_space or content.get("decoder")
            or len(built) < len(merges) or not all(c in vocabulary and c + self.suffix in vocabulary for c in alphabet)
        ):
            raise ValueError(f"{path} isn't a byte-level vocabulary with word ends whose tokens have one merge each")
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens") or []}
        self._compile(vocabulary, merges, sorted(alphabet))

    def _compile(self, vocabulary: dict[str, int], merges: list[list[str]], alphabet: list[str]) -> None:
        labels = {i: text for text, i in (vocabulary | self.special).items()}
        tokens = max(labels) + 1
        self.labels = pa.array([labels.get(i, "") for i in range(tokens)], pa.string())
        gadgets = MergeGadgets([vocabulary[c + end] for c in alphabet for end in ("", self.suffix)], tokens, len(merges))
        for left, right in merges:
            gadgets.merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.allowed = gadgets.allowed[: gadgets.classes, : gadgets.states // 8 + 1].copy()
        self.state, self.token_class = gadgets.state, gadgets.token_class
        # A tree of the tokens' symbols: the next node by node and symbol, and the tokens that end in a node.
        self.symbol = np.full(max(map(ord, alphabet)) + 1, -1, np.int16)
        self.symbol[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
        nodes: list[dict[str, int]] = [{}]
        inner, final = {}, {}
        self.length = np.zeros(tokens, np.int32)
        for text, token in vocabulary.items():
            ends = text.endswith(self.suffix)
            text, node = text.removesuffix(self.suffix), 0
            for character in text:
                if character not in nodes[node]:
                    nodes.append({})
                    nodes[node][character] = len(nodes) - 1
                node = nodes[node][character]
            (final if ends else inner)[node] = token
            self.length[token] = len(text)
        # Nodes with children are numbered first, so that only they need a row of the table.
        leaf = np.array([not children for children in nodes])
        number = np.argsort(np.argsort(leaf, kind="stable"))
        arcs = [(node, ord(c), child) for node, children in enumerate(nodes) for c, child in children.items()]
        node, character, child = np.array(arcs).T
        self.following = np.zeros((int((~leaf).sum()), len(alphabet)), np.int32)
        self.following[number[node], self.symbol[character]] = number[child]
        self.ending = np.full((2, len(nodes)), -1, np.int32)
        for row, found in enumerate((inner, final)):
            self.ending[row, number[list(found)]] = list(found.values())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words in the byte-level alphabet: all ids end to end, and ids per word."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(lengths)
        word_stop, word_start = np.repeat(stops, lengths), np.repeat(stops - lengths, lengths)
        starts, node, size = np.arange(len(symbols)), np.zeros(len(symbols), np.int32), 0
        arcs = []
        while len(starts):
            node = self.following[node, symbols[starts + size]]
            size += 1
            at_end = starts + size == word_stop[starts]
            token = self.ending[at_end.astype(np.int8), node]
            found = (token >= 0) & (node > 0)
            arcs.append((starts[found], token[found]))
            on = (node > 0) & (node < len(self.following)) & ~at_end
            starts, node = starts[on], node[on]
        start, token = (np.concatenate(column) for column in zip(*arcs, strict=True))
        return self._follow(start, token, start - word_start[start], stops, lengths)

    def _follow(
        self, start: np.ndarray, token: np.ndarray, place: np.ndarray, stops: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Walk the automaton through all words at once, from their starts on, and read the tokens back from their ends."""
        order = np.argsort(place, kind="stable")
        start, token = start[order], token[order]
        cuts = np.append(0, np.cumsum(np.bincount(place)))
        last = np.full(int(stops[-1]) + 1, -1, np.int32)  # the token that ends before a place in its word
        group = self.token_class[token]
        stop = start + self.length[token]
        for step, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            state = self.state[last[start[a:b]]] if step else np.zeros(b - a, np.int32)
            ok = (self.allowed[group[a:b], state >> 3] >> (state & 7)).astype(np.uint8) & 1 > 0
            last[stop[a:b][ok]] = token[a:b][ok]
        counts, at, left = np.zeros(len(stops), np.int64), stops.copy(), stops - lengths
        rows, found = np.arange(len(stops)), []
        while len(rows):
            token = last[at]
            found.append((rows, token))
            counts[rows] += 1
            at = at - self.length[token]
            on = at > left[rows]
            rows, at = rows[on], at[on]
        ids, ends = np.empty(int(counts.sum()), np.int32), np.cumsum(counts)
        for step, (rows, token) in enumerate(found, 1):
            ids[ends[rows] - step] = token
        return ids, counts

    def _split(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Normalised pieces of printable words without special tokens, and the word that each belongs to."""
        text = self.normalizer.normalize_str(" ".join(words)) if self.normalizer else " ".join(words)
        pieces = self.pre_tokenizer.pre_tokenize_str(text)
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        starts = np.fromiter((span[0] for _, span in pieces), np.int64, len(pieces))
        return [piece for piece, _ in pieces], np.searchsorted(gaps, starts)

    def encode_mixed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words as they stand in a text: all ids end to end, and ids per word."""
        marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"\b\B")
        odd = [i for i, word in enumerate(words) if not word.isprintable() or marks.search(word)]
        plain = np.delete(np.arange(len(words)), odd)
        pieces, owner = self._split([words[i] for i in plain] if odd else words)
        owner = plain[owner]
        special = []
        for i in odd:
            # Special tokens are cut out first; white space that only Unicode knows splits what is left.
            at = 0
            for mark in [*marks.finditer(words[i]), None]:
                part = words[i][at : mark.start() if mark else None]
                own = self._split([part])[0] if part else []
                pieces += own
                owner = np.append(owner, np.full(len(own), i))
                if mark:
                    special.append((len(pieces), self.special[mark.group()]))
                    pieces.append("!")
                    owner = np.append(owner, i)
                    at = mark.end()
        distinct = pa.array(pieces, pa.string()).dictionary_encode()
        ids, counts = self.encode_words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        code = np.asarray(distinct.indices, np.int64)
        for place, token in special:
            ids, counts = np.append(ids, np.int32(token)), np.append(counts, 1)
            code[place] = len(counts) - 1
        if odd:
            order = np.argsort(owner, kind="stable")
            owner, code = owner[order], code[order]
        return gather(ids, counts, code), np.bincount(owner, counts[code], len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        pieces, rows = word_pieces(*text_bytes(texts))
        if not len(rows):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
        distinct = pieces.dictionary_encode()
        ids, counts = self.encode_mixed(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        code = np.asarray(distinct.indices)
        cuts = np.append(0, np.cumsum(np.bincount(rows, counts[code], len(texts)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(gather(ids, counts, code)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The labels of each list of ids, one space between them; unknown ids have an empty label."""
        labels = pc.take(self.labels, ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, labels), " ")


def gather(values: np.ndarray, counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Runs of ``values``, ``counts`` long each, in the order of their numbers in ``code``."""
    first = np.cumsum(counts) - counts
    size = counts[code]
    stop = np.cumsum(size)
    if not len(stop) or not stop[-1]:
        return values[:0]
    return values[np.repeat(first[code] - (stop - size), size) + np.arange(int(stop[-1]))]


def encode_documents(docs: DataFrame, automaton: TokenAutomaton, decoded: bool = False) -> DataFrame:
    """``doc_id, text`` to ``doc_id, n_tokens, ids``, and with ``decoded`` the ``text`` that the ids spell.

    ``ids`` is binary: little-endian 32-bit integers end to end, as
    ``numpy.frombuffer`` reads them. One row comes back for each row, in any
    order; null texts count as empty, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                ids = shared.value.encode(part.column("text"))
                cuts = np.asarray(ids.offsets)
                data = pa.py_buffer(np.asarray(ids.values).astype("<i4", copy=False))
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts * np.int32(4)), data])
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(cuts), pa.int64()), "ids": packed}
                if decoded:
                    columns["text"] = shared.value.decode(ids)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids binary" + (", text string" if decoded else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """``doc_id, ids`` as ``encode_documents`` gives them to ``doc_id, text``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(automaton)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.frombuffer(ids or b"", "<i4") for ids in batch.column("ids").to_pylist()]
            cuts = np.append(0, np.cumsum([*map(len, packed)])).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *packed])
            ids = pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": shared.value.decode(ids)})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def run_token_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    automaton = TokenAutomaton(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), automaton, decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
