"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text recognises every piece
of that text. A new text is parsed against it into longest matches: follow the
automaton as far as it goes, count a phrase, start again. A text in the
automaton's language needs few phrases; the language with the fewest phrases,
normalised by the sizes of both texts, is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.sharing import share, shared_value

# The labelled sample for one language: at most this many texts, and of each a
# passage of this many characters from anywhere in it, so that headers which many
# texts share do not stand for the language. It bounds the automaton (about two
# states a character).
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 1_000
# Letters with a symbol of their own; rarer ones share the last symbol.
SYMBOLS = 62
# Long texts are parsed in pieces of this many letters, side by side. A phrase
# ends where a piece does, which adds one phrase a piece at most.
PIECE = 512
SLICE_CHARS = 2_000_000
UNKNOWN = "und"


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a symbol sequence: row = state,
    column = symbol, 0 = none. The initial state is 1."""
    follow: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for symbol in symbols:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at:
            target = follow[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    table = np.zeros((len(follow), width), np.int32)
    for state, arcs in enumerate(follow):
        for symbol, target in arcs.items():
            table[state, symbol] = target
    return table


class LanguageModel:
    """Suffix automata by language, over one alphabet of lower-case letters."""

    def __init__(self, samples: dict[str, list[str]]):
        letters = pd.Series([c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()], dtype=object)
        common = letters.value_counts()
        common = sorted(sorted(common.index, key=lambda c: (-common[c], c))[:SYMBOLS])
        number = {letter: i + 1 for i, letter in enumerate(common)}
        rest = len(common) + 1
        # Symbol of each code point; 0 for everything but letters.
        self.symbol = np.fromiter(
            (number.get(c.lower(), rest) if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.uint8, 0x110000
        )
        self.languages = sorted(samples)
        self.tables, self.sizes = [], []
        for language in self.languages:
            symbols, _ = self.read(samples[language])
            self.tables.append(suffix_automaton(symbols.tolist(), rest + 1))
            self.sizes.append(len(symbols))

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, each run of other characters as one 0, and
        the number of symbols of each text."""
        code = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
        stops = np.cumsum([len(t) + 1 for t in texts])
        symbols = self.symbol[code]
        keep = (symbols != 0) | np.concatenate(([True], symbols[:-1] != 0))
        kept = np.concatenate(([0], np.cumsum(keep)))[stops]
        return symbols[keep], np.diff(kept, prepend=0)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(phrases by text and language, symbols by text)``."""
        symbols, sizes = self.read(texts)
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(sizes) - sizes)[text] + nth * PIECE
        size = np.minimum(PIECE, sizes[text] - nth * PIECE)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        found = np.zeros((len(texts), len(self.tables)))
        active = len(text) - np.searchsorted(size[::-1], np.arange(PIECE), "right") if len(text) else []
        for k, table in enumerate(self.tables):
            width, flat, first = table.shape[1], table.ravel(), table[1]
            state = np.ones(len(text), np.int32)
            count = np.zeros(len(text), np.int32)
            for step, live in enumerate(active):
                if not live:
                    break
                symbol = symbols[start[:live] + step]
                after = flat[state[:live] * width + symbol]
                missed = np.flatnonzero(after == 0)
                count[missed] += 1
                # The next phrase begins with the symbol that had no match.
                after[missed] = np.maximum(first[symbol[missed]], 1)
                state[:live] = after
            found[:, k] = np.bincount(text, count + 1, len(texts))
        return found, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        found, sizes = self.phrases(texts)
        cost = found * np.log2(np.array(self.sizes) + 1.0) / np.maximum(sizes, 1)[:, None]
        order = np.argsort(cost, axis=1, kind="stable")
        best = np.take_along_axis(cost, order, 1)
        # The runner-up's share: 0.5 for a tie, towards 1 for a clear winner.
        score = best[:, 1] / np.maximum(best[:, :2].sum(axis=1), 1e-9) if best.shape[1] > 1 else np.ones(len(texts))
        named = [self.languages[i] for i in order[:, 0]]
        letters = [any(map(str.isalpha, t)) for t in texts]
        return [n if ok else UNKNOWN for n, ok in zip(named, letters)], np.where(letters, score, 0.0)


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit the automata on a bounded sample of ``labelled`` (columns ``id``,
    ``text``, ``lang``); rows without text or language are passed over. None
    if nothing is left."""
    rows = labelled.where("text is not null and lang is not null and length(trim(text)) > 0")
    # The smallest hash in each of SAMPLE_TEXTS groups: a bounded random choice.
    group = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(SAMPLE_TEXTS))
    order = F.struct(F.xxhash64(F.col("id").cast("string"), F.lit(1)), "id")
    chosen = rows.groupBy("lang", group.alias("group")).agg(F.min(order)["id"].alias("id")).select("id", "lang")
    places = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit(2)), places).cast("int") + 1
    cut = rows.select("id", "lang", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
    samples: dict[str, dict] = {}
    for row in cut.join(F.broadcast(chosen), ["id", "lang"]).collect():
        samples.setdefault(row["lang"], {})[row["id"]] = row["text"]
    return LanguageModel({k: [v[i] for i in sorted(v)] for k, v in samples.items()}) if samples else None


def language(model: LanguageModel | None, df: DataFrame, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and 0, as does every
    text when there is no model.
    """
    shared = share(df.sparkSession, model)

    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared_value(shared)
        for texts in batches:
            names, scores = [], []
            part, size = [], 0
            for i, text in enumerate(texts):
                part.append(text)
                size += len(text)
                if size >= SLICE_CHARS or i == len(texts) - 1:
                    got = known.predict(part) if known else ([UNKNOWN] * len(part), np.zeros(len(part)))
                    names += got[0]
                    scores += list(got[1])
                    part, size = [], 0
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    return F.pandas_udf(predicted, "lang_pred string, score double")(F.coalesce(text, F.lit("")))
