"""Byte-level byte-pair encoding and decoding, as queries of a small database in each task.

A text is cut into words that never share a token, and each distinct word of a
batch is encoded once. The words' tokens are rows that a recursive query joins
with the table of merges: in each step every word contracts its leftmost pair of
lowest rank, until no pair of it can merge. Decoding is an ordered aggregation of
the tokens' bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from harvestlake.llm.tables import in_pieces

# The split pattern that belongs to the rank files.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No word of it reaches beyond a run of other characters with the space before, or a run of white space.
WHITE = r"\t-\r \x85\xa0  -     　"
RUNS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

# Half of it is a multiple of most small numbers, so that repeated patterns are cut in step.
LONGEST_WORD = 240
PAIR = 1 << 32

ENCODE = """
WITH RECURSIVE states(word, ids) AS (
    FROM letters
    UNION ALL
    SELECT word, ids[: chosen % $pair - 1] || [(chosen // $pair)::INTEGER] || ids[chosen % $pair + 2 :]
    FROM states JOIN (
        SELECT word, min(merged * $pair + place) AS chosen
        FROM (SELECT word, unnest(ids[: -2]) AS a, unnest(ids[2 :]) AS b, unnest(range(1, len(ids))) AS place
              FROM states WHERE len(ids) > 1)
        JOIN merges USING (a, b) GROUP BY word) USING (word))
SELECT arg_min(ids, len(ids)) AS ids FROM states GROUP BY word ORDER BY word
"""

DECODE = """
SELECT string_agg(shown, '' ORDER BY place) AS shown FROM tokens JOIN vocabulary USING (id) GROUP BY word ORDER BY word
"""


def members(begins: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the members of ``groups`` lie, one group after the other, and how many each has.

    Members of group i lie from ``begins[i]`` to ``begins[i + 1]``.
    """
    sizes = begins[groups + 1] - begins[groups]
    stops = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(begins[groups] - stops + sizes, sizes), sizes


def begins_of(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def counted() -> defaultdict:
    """Gives each new key the next number."""
    return defaultdict(count().__next__)


def numbered(groups: Iterable[list], numbers: defaultdict) -> tuple[np.ndarray, np.ndarray]:
    """The number of each value in all groups, and where each group begins (and the last one's end)."""
    codes, begins = array("q"), array("q", [0])
    for group in groups:
        codes.extend(map(numbers.__getitem__, group))
        begins.append(len(codes))
    return np.array(codes), np.array(begins)


class ByteEncoder:
    """Encodes and decodes with the tokens of a rank file: one a line, in base64, with its rank, which is its id."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = [len(t) for t in self.ranks]
        merges = [(a, b, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                  if (a := self.ranks.get(token[:cut])) is not None and (b := self.ranks.get(token[cut:])) is not None]
        # Everything fits in memory, so nothing needs a temporary folder.
        self.base = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.load("merges", a=pa.array([m[0] for m in merges], pa.int32()), b=pa.array([m[1] for m in merges], pa.int32()),
                  merged=pa.array([m[2] for m in merges], pa.int64()))
        # A character for each byte, as strings can be aggregated.
        self.load("vocabulary", id=pa.array(self.ranks.values(), pa.int32()), shown=pa.array([t.decode("latin-1") for t in self.ranks]))

    def load(self, name: str, **columns: pa.Array) -> None:
        self.base.register("given", pa.table(columns))
        self.base.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.base.unregister("given")

    def encode_short(self, words: list[bytes]) -> pa.ListArray:
        begins = begins_of(np.fromiter(map(len, words), np.int64, len(words)))
        letters = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        self.load("letters", word=pa.array(range(len(words))), ids=pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(letters)))
        return pa.concat_arrays(self.base.sql(ENCODE, params={"pair": PAIR}).to_arrow_table()["ids"].chunks)

    def encode_words(self, words: list[bytes], longest: int = LONGEST_WORD) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids begin (and the last one's end).

        A word of more than ``longest`` bytes is encoded in windows that overlap by half. Two encodings that share a
        token may be joined there: whether neighbouring tokens can stand side by side depends on them alone, and only
        one sequence has no pair that can't. Where two windows share none, they are doubled.
        """
        step = longest // 2
        cut = [[w] if len(w) <= longest else [w[i : i + longest] for i in range(0, len(w) - step, step)] for w in words]
        codes, first = numbered(cut, parts := counted())
        found = self.encode_short(list(parts)) if parts else pa.array([], pa.list_(pa.int32()))
        ids, begins = found.flatten().to_numpy(), found.offsets.to_numpy().astype(np.int64)
        begins = begins - begins[0]
        if len(codes) == len(words):
            places, sizes = members(begins, codes)
            return ids[places], begins_of(sizes)
        whole, torn = [], []
        for i, parts in enumerate(cut):
            tokens = [ids[begins[c] : begins[c + 1]] for c in codes[first[i] : first[i + 1]]]
            whole.append(tokens[0] if len(parts) == 1 else self.joined(tokens, step))
            if whole[-1] is None:
                torn.append(i)
        if torn:
            more, at = self.encode_words([words[i] for i in torn], 2 * longest)
            for k, i in enumerate(torn):
                whole[i] = more[at[k] : at[k + 1]]
        return np.concatenate(whole), begins_of([len(w) for w in whole])

    def joined(self, windows: list[np.ndarray], step: int) -> np.ndarray | None:
        """One sequence from those of windows that begin ``step`` bytes apart, or None if two of them share no token."""
        done, now, at = [], windows[0], begins_of(self.sizes[windows[0]])[:-1]
        for k, after in enumerate(windows[1:], 1):
            new = k * step + begins_of(self.sizes[after])[:-1]
            _, left, right = np.intersect1d(at, new, assume_unique=True, return_indices=True)
            same = np.flatnonzero(now[left] == after[right])
            if not len(same):
                return None
            done.append(now[: left[same[0]]])
            now, at = after[right[same[0]] :], new[right[same[0]] :]
        return np.concatenate([*done, now])

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> list[bytes]:
        """The bytes of the tokens from each of ``begins`` to the next; each such stretch has at least one token."""
        self.load("tokens", word=pa.array(np.repeat(np.arange(len(begins) - 1), np.diff(begins))), place=pa.array(np.arange(len(ids))), id=pa.array(ids, pa.int32()))
        return [shown.encode("latin-1") for shown in self.base.sql(DECODE).to_arrow_table()["shown"].to_pylist()]

    def encode(self, texts: list[str | None]) -> tuple[pa.BinaryArray, pa.BinaryArray]:
        """Each text's ids as unsigned 32-bit numbers, lowest byte first, and the bytes that they decode to."""
        run_codes, first_run = numbered((RUNS.findall(t or "") for t in texts), runs := counted())
        word_codes, first_word = numbered(map(WORDS.findall, runs), words := counted())
        ids, begins = self.encode_words([w.encode() for w in words])
        places, each = members(first_word, run_codes)
        in_text = word_codes[places]
        words_before = begins_of(each)[first_run]
        tokens, each = members(begins, in_text)
        tokens_before = begins_of(each)[words_before]
        packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * tokens_before).astype(np.int32)), pa.py_buffer(ids[tokens].astype("<u4"))])
        decoded = pa.array(self.decode(ids, begins) if words else [], pa.binary())
        listed = pa.ListArray.from_arrays(pa.array(words_before, pa.int32()), decoded.take(pa.array(in_text)))
        return packed, pc.binary_join(listed, b"")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> ByteEncoder:
    """A worker process keeps the tables for its next task."""
    return ByteEncoder(ranks)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, ``token_ids`` and ``decoded``, the bytes that these ids decode to.

    ``token_ids`` holds unsigned 32-bit numbers, lowest byte first, as training jobs map them into memory; ``ranks``
    is the content of the rank file. No string in a text is a special token. Needs the columns ``doc_id`` and ``text``;
    others are ignored, whatever their names. A missing text counts as empty and has no ids. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, most_bytes=12 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *encoder(shared.value).encode(batch.column("text").to_pylist())],
                names=["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids binary, decoded binary")
