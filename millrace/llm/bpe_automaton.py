"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that byte-pair
encoding produces. It starts with one state that every byte leads back to, and
each merge ``u + v -> w`` applies one gadget, in merge order:

* after ``u``, the arc for ``v`` goes (the pair would have been merged), and
* wherever ``u`` could be read, an arc for ``w`` appears, which leads to the
  state that ``v`` led to at that moment.

All arcs for one token lead to the same state, so a state is named by the last
token read, and the gadgets are kept as two tables instead of copied states:
the removed arcs, and for each token the earlier state it took over.

Encoding follows the arcs that spell a pre-split word; for every prefix of the
word exactly one path is accepted. Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.llm.sharing import share, shared_value

# How byte-level tokenizers split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A Python worker remembers the encodings of this many different words.
CACHE_WORDS = 250_000
CACHE_WORD_CHARS = 64
# Texts that Spark hands to a Python worker at once. Long texts are common, and each
# worker and its executor hold a batch several times over.
BATCH_TEXTS = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
END = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters stand for themselves, the other bytes follow
    from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton:
    """The transition tables compiled from a tokenizer's merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        as_byte = byte_characters()
        ids = {bytes(as_byte[c] for c in token): number for token, number in vocabulary.items()}
        self.special = special
        self.labels = {number: label for label, number in ids.items()}
        self.labels |= {number: text.encode() for text, number in special.items()}
        self.arcs = {bytes([b]): ids[bytes([b])] for b in range(256)}
        self.removed: dict[tuple[int, int], int] = {}
        # Token: (step of its merge, left part, right part).
        self.made: dict[int, tuple[int, int, int]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        for step, (left, right) in enumerate(merges):
            self.add_merge(step, *(bytes(as_byte[c] for c in part) for part in (left, right)), ids)
        # Every beginning of an arc's label: the arc's token, or -1 if it must go on.
        self.spelled = {label[:n]: -1 for label in self.arcs for n in range(1, len(label))} | self.arcs
        self.words: dict[str, bytes] = {}

    def add_merge(self, step: int, left: bytes, right: bytes, ids: dict[bytes, int]) -> None:
        u, v, label = ids[left], ids[right], left + right
        # Without an arc for v after u the pair never occurs, and nothing changes.
        if left in self.arcs and right in self.arcs and label not in self.arcs and self.has_arc(u, v, step - 1):
            self.removed[u, v] = step
            self.made[ids[label]] = (step, u, v)
            self.arcs[label] = ids[label]

    def removal(self, state: int, token: int) -> int:
        """The step at which the arc for ``token`` left ``state``."""
        until = END
        while True:
            step = self.removed.get((state, token), END)
            if step < until:
                return step
            if state not in self.made:
                return END
            # The state is what the right part's state was at the merge.
            born, _, state = self.made[state]
            until = min(until, born)

    def has_arc(self, state: int, token: int, step: int = END - 1) -> bool:
        """Whether ``state`` has an arc for ``token`` after ``step``."""
        while self.removal(state, token) > step:
            if token not in self.made:
                return True
            # The arc appeared where the left part's arc was still present.
            step, token, _ = self.made[token]
        return False

    def encode_word(self, word: bytes) -> list[int]:
        spelled, known, size = self.spelled, self.known, len(word)
        # The last token of the one accepted path to each position.
        reached = [-1] * (size + 1)
        for start in range(size):
            state = reached[start]
            for stop in range(start + 1, size + 1):
                token = spelled.get(word[start:stop])
                if token is None:
                    break
                if token < 0 or reached[stop] >= 0:
                    continue
                if start:
                    present = known.get((state, token))
                    if present is None:
                        if len(known) >= CACHE_WORDS:
                            known.clear()
                        present = known[state, token] = self.has_arc(state, token)
                    if not present:
                        continue
                reached[stop] = token
        path = []
        while size:
            path.append(reached[size])
            size -= len(self.labels[reached[size]])
        return path[::-1]

    def encoder(self) -> Callable[[str], bytes]:
        """A function giving a text's ids as little-endian 32-bit integers."""
        words = regex.compile(WORDS)
        marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        known = self.words

        def encode_part(text: str) -> bytes:
            found = words.findall(text)
            for word in {w for w in found if w not in known}:
                if len(known) >= CACHE_WORDS + len(found):
                    known.clear()
                    return encode_part(text)
                known[word] = np.array(self.encode_word(word.encode()), "<u4").tobytes()
            packed = b"".join(map(known.__getitem__, found))
            for word in found:
                if len(word) > CACHE_WORD_CHARS:
                    known.pop(word, None)
            return packed

        def encode(text: str) -> bytes:
            if marks is None or not marks.search(text):
                return encode_part(text)
            return b"".join(
                np.array([self.special[part]], "<u4").tobytes() if part in self.special else encode_part(part)
                for part in marks.split(text)
                if part
            )

        return encode


def spell(packed: bytes, labels: dict[int, bytes]) -> str:
    """The text of packed ids: the labels of their arcs, one after another."""
    return b"".join(map(labels.__getitem__, token_ids(packed))).decode("utf-8", "replace")


def load_automaton(path: str) -> Automaton:
    """Compile the byte-level BPE of a tokenizers JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return Automaton(spec["model"]["vocab"], merges, special)


class Codec:
    """Encoding and decoding as column functions.

    The driver compiles the automaton once and broadcasts its tables (a few
    megabytes, fixed by the vocabulary). From then on, the session hands at most
    ``BATCH_TEXTS`` rows at once to Python.
    """

    def __init__(self, spark: SparkSession, path: str):
        most = int(spark.conf.get(BATCH_ROWS))
        if not 0 < most <= BATCH_TEXTS:
            spark.conf.set(BATCH_ROWS, str(BATCH_TEXTS))
        automaton = load_automaton(path)
        self.automaton = share(spark, automaton)
        self.labels = share(spark, automaton.labels)

    def encode(self, text: Column) -> Column:
        """Token ids as binary: little-endian unsigned 32-bit integers. Null
        and empty texts give no ids; special tokens in a text keep their id."""
        shared = self.automaton

        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encode = shared_value(shared).encoder()
            for texts in batches:
                yield texts.map(encode)

        return F.pandas_udf(encoded, "binary")(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text that packed ids spell; null gives an empty text."""
        shared = self.labels

        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            labels = shared_value(shared)
            for packed in batches:
                yield packed.map(lambda ids: spell(ids, labels))

        return F.pandas_udf(decoded, "string")(F.coalesce(ids, F.lit(b"")))


def token_ids(packed: bytes) -> list[int]:
    """Packed ids as a list."""
    return np.frombuffer(packed, "<u4").tolist()
