"""Token counts by heap-and-linked-list byte-pair merging.

A text's symbols form a linked list, and a heap holds every adjacent pair that
the vocabulary can join. Popping the best pair again and again performs the
merges; the count is the number of initial symbols minus the merges, so no
token identifiers are made. Characters outside the vocabulary count as many
tokens as they have UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.llm.sharing import share, shared_value

SPACE = "▁"
LETTER = r"[^\W\d_]"
# A Python worker remembers the counts of this many different words.
CACHE_WORDS = 1_000_000
# Longer words are counted anew each time, which bounds the cache's memory.
CACHE_WORD_CHARS = 64


def count_pieces(text: str, scores: dict[str, float]) -> int:
    """Tokens left after merging ``text``'s characters, best score first and
    leftmost among equals."""
    symbols: list[str] = list(text)
    count = last = len(symbols)
    before = list(range(-1, last - 1))
    after = list(range(1, last + 1))
    heap = []
    for left in range(last - 1):
        joined = text[left : left + 2]
        if joined in scores:
            heap.append((-scores[joined], left, left + 1, joined))
    heapq.heapify(heap)
    while heap:
        _, left, right, joined = heapq.heappop(heap)
        # Either side may have been merged with another neighbour meanwhile.
        if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != joined:
            continue
        symbols[left], symbols[right] = joined, ""
        count -= 1
        right = after[left] = after[right]
        if right < last:
            before[right] = left
            longer = joined + symbols[right]
            if longer in scores:
                heapq.heappush(heap, (-scores[longer], left, right, longer))
        right, left = left, before[left]
        if left >= 0:
            longer = symbols[left] + joined
            if longer in scores:
                heapq.heappush(heap, (-scores[longer], left, right, longer))
    if text.isascii() and text.isprintable():
        return count
    # A character without a piece of its own falls back to its bytes.
    return count + sum(len(s.encode()) - 1 for s in symbols if s and s not in scores)


class PieceCounter:
    """Counts tokens under a serialized SentencePiece BPE model with byte
    fallback. One object serves all tasks of a Python worker, so that words
    are merged once per worker."""

    def __init__(self, model: bytes):
        self.model = model
        self.count: Callable[[str], int] | None = None

    def ready(self) -> Callable[[str], int]:
        self.count = self.count or text_counter(self.model)
        return self.count


def text_counter(model: bytes) -> Callable[[str], int]:
    """A function giving the token count of a text."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores = {
        library.id_to_piece(i): library.get_score(i)
        for i in range(library.get_piece_size())
        if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
    }
    pairs = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
    # Merges never reach over two characters that no piece has side by side.
    # Where that holds for the starts and ends of words, texts are cut there
    # and the parts counted on their own.
    if any(pair[1] == SPACE != pair[0] for pair in pairs):
        words = re.compile(r"(?s).+")
    elif any(re.match(f"{LETTER}(?!{LETTER})", pair) for pair in pairs):
        words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    else:
        words = re.compile(f"{SPACE}*{LETTER}+|{SPACE}*(?:[^\\w{SPACE}]|[\\d_])+{LETTER}*|{SPACE}+")
    known: dict[str, int] = {}

    def count(text: str) -> int:
        total = 0
        for word in words.findall(library.normalize(text)):
            n = known.get(word)
            if n is None:
                n = count_pieces(word, scores)
                if len(word) <= CACHE_WORD_CHARS:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    known[word] = n
            total += n
        return total

    return count


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """The number of tokens (long) of a text column under the SentencePiece
    model at ``model_path``, without begin or end tokens.

    The driver reads the model once and broadcasts it (about half a megabyte).
    Null and empty texts have 0 tokens; texts of any length are counted whole.
    """
    with open(model_path, "rb") as file:
        counter = share(spark, PieceCounter(file.read()))

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = shared_value(counter).ready()
        for texts in batches:
            yield texts.map(count).astype("int64")

    return F.pandas_udf(counts, "long")(F.coalesce(text, F.lit("")))
