"""Byte-pair encoding of many texts at once, and decoding, for a tokenizer with end-of-word symbols.

The texts of a batch are cut into words and each distinct word is encoded once.
The symbols of all these words lie in one array; every round merges, in each
word, the adjacent pair of lowest rank, which a binary search over the sorted
pair keys finds. A word leaves the rounds when none of its pairs can merge.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from harvestlake.llm.tables import in_pieces

NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes texts as the tokenizer described by ``definition``, the bytes of its JSON file."""

    def __init__(self, definition: bytes):
        described = json.loads(definition)
        vocabulary, end = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        tokens = dict(vocabulary) | self.special
        self.tokens = pa.array([t for t, _ in sorted(tokens.items(), key=lambda x: x[1])], pa.string())
        if sorted(tokens.values()) != list(range(len(tokens))):
            raise ValueError("token ids must run from 0 without gaps")
        self.inner = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        self.last = np.array([vocabulary[s + end] for s in byte_symbols()], np.int64)
        self.width = len(tokens)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(f" [0-9]+ |\\n|{split}")
        self.cut = re.compile("|".join(map(re.escape, self.special))) if self.special else None

    def words_of(self, runs: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The words in all runs of characters, in lower case, and how many each run has.

        A special token is a word of its own, written as its id between two spaces.
        """
        text = b"\n".join(runs).decode()
        if self.cut:
            text = self.cut.sub(lambda found: f" {self.special[found[0]]} ", text)
        # Each character is lowered by itself, so a sigma doesn't depend on its place in the word.
        words = self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        ends = np.flatnonzero(np.fromiter((w == "\n" for w in words), bool, len(words)))
        sizes = np.diff(np.r_[-1, ends, len(words)]) - 1
        return [w for w in words if w != "\n"], sizes

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids begin (and the last one's end)."""
        raw = np.frombuffer("".join(words).encode(), np.uint8)
        lengths = np.fromiter((len(w) if w.isascii() else len(w.encode()) for w in words), np.int64, len(words))
        symbols, ends = self.inner[raw], np.cumsum(lengths)
        symbols[ends - 1] = self.last[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        for i, w in enumerate(words):
            if w[0] == " ":
                at = ends[i] - lengths[i]
                symbols[at] = int(w)
                word[at + 1 : ends[i]] = -1
        if self.special:
            symbols, word = symbols[word >= 0], word[word >= 0]
        done_symbols, done_words = [], []
        best = np.full(len(words), NO_RANK)
        ranks = self.pair_ranks(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            best[word[starts]] = lowest
            target = np.repeat(lowest, np.diff(np.r_[starts, len(word)]))
            active = target != NO_RANK
            if not active.all():
                done_symbols.append(symbols[~active])
                done_words.append(word[~active])
                symbols, word, ranks, target = symbols[active], word[active], ranks[active], target[active]
                if not len(symbols):
                    break
            hit = ranks == target
            # In a run such as "aaa" pairs overlap: the first merges, the next does not.
            places = np.flatnonzero(hit)
            run = np.r_[True, np.diff(places) != 1]
            since = np.arange(len(places)) - np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))
            places = places[since % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[places] = True
            changed[np.maximum(places - 1, 0)] = True
            changed[np.maximum(places - 2, 0)] = True  # if the symbol before has itself just gone
            symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], np.flatnonzero(changed[keep])
            ranks[changed] = self.ranks_at(symbols, word, changed)
        if not done_words:
            return np.empty(0, np.int64), np.zeros(len(words) + 1, np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        symbols = symbols[np.argsort(word, kind="stable")]
        return symbols, np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))]

    def ranks_at(self, symbols: np.ndarray, word: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each place, if both symbols are of one word."""
        after = np.minimum(places + 1, len(symbols) - 1)
        pair = (after > places) & (word[after] == word[places])
        found = np.full(len(places), NO_RANK)
        found[pair] = self.rank(symbols[places[pair]], symbols[after[pair]])
        return found

    def pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.ranks_at(symbols, word, np.arange(len(symbols)))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """A list of ids for each text; a missing or empty text has none."""
        # Nothing is encoded across white space, so each distinct run of other characters is cut only once.
        found = [(t or "").encode().split() for t in texts]
        codes, distinct = pd.factorize(np.array([run for runs in found for run in runs], dtype=object))
        words, sizes = self.words_of(list(distinct))
        ids, begins = self.encode_words(words)
        begins = begins[np.r_[0, np.cumsum(sizes)[: len(distinct)]]]
        lengths = np.diff(begins)[codes]
        stops = np.r_[0, np.cumsum(lengths)]
        flat = ids[np.repeat(begins[codes] - stops[:-1], lengths) + np.arange(stops[-1])]
        offsets = stops[np.r_[0, np.cumsum([len(runs) for runs in found], dtype=np.int64)]]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each list, special ones too, joined by spaces: this tokenizer has no other decoding."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


def encode_documents(docs: DataFrame, definition: bytes, passed_on: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: doc_id, ``token_ids`` and ``decoded``, the text that these ids decode to.

    Needs the columns ``doc_id`` and ``text``; of the others, those in ``passed_on`` follow unchanged. Rows keep their order. A missing text
    counts as empty and has no ids and an empty decoded text. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in in_pieces(batches):
            encoder = encoder or WordEncoder(shared.value)
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, encoder.decode(ids), *(batch.column(c) for c in passed_on)],
                names=["doc_id", "token_ids", "decoded", *passed_on])

    kind = docs.schema["doc_id"].dataType.simpleString()
    others = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in passed_on)
    return (docs.select("doc_id", "text", *passed_on)
            .mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, decoded string{others}"))
