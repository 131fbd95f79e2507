"""Near-duplicate documents by SimHash fingerprints, matched through Golay codewords.

A fingerprint has one bit per hash bit, set where most of the text's word
shingles have it set. Two fingerprints of 64 bits that differ in 3 bits at most
agree up to one bit in at least two of three segments. The binary Golay code
puts every segment of 23 bits within 3 bits of exactly one codeword, so segments
one bit apart share a codeword index if one side also gives the codewords near
each of its neighbours. Those indices are the join keys; every candidate pair is
then verified. All of this runs on distinct fingerprints, whatever the number of
copies. Both sides of every join grow with the corpus, so all of them are merge
joins: broadcast ones would hold such a table in the memory of the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.llm.groups import connected_groups
from harvestlake.llm.tables import row_key, saved

SEED = 42
GENERATOR = 0b101011100011  # x^11+x^9+x^7+x^6+x^5+x+1, which divides x^23+1
MOST_BITS = 3
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits: each is set if it is set in over half of the XXH64 hashes of the shingles, repeats included.

    Words are runs of characters other than the space and ASCII line and tab controls, with A-Z in lower
    case. A text of fewer words than a shingle is one shingle; a text without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(len(words) - shingle_words + 1, 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends.tolist())), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for part in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``fingerprint``, the 64 bits as a long."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(found.view(np.int64))], names=[*kept, "fingerprint"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(add, ", ".join([*fields, "fingerprint long"]))


def remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit words, as polynomials over two elements, divided by the code's generator."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


@cache
def nearest_errors() -> np.ndarray:
    """For each remainder, the bits (3 at most) that lead from a word with it to its codeword."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[remainder(errors)] = errors
    return table


def codeword_indices(words: np.ndarray, width: int) -> np.ndarray:
    """For each segment of ``width`` bits, the codeword indices that stand for it; -1 fills up the rows.

    An index is the 12 message bits of the codeword nearest to a word. Segments one bit apart have one of
    even and one of odd weight. Even ones give their own index, odd ones those of all their neighbours and
    their own, so equal segments and those one bit apart share an index.
    """
    changes = np.array([0, *(1 << bit for bit in range(width))])
    near = words[:, None] ^ changes
    near = (near ^ nearest_errors()[remainder(words)[:, None] ^ remainder(changes)]) >> 11
    near[np.bitwise_count(words) & 1 == 0, 1:] = -1
    near = -np.sort(-near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = -np.sort(-near, axis=1)
    return near[:, : max(1, int((near >= 0).sum(1).max(initial=1)))]


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of all fingerprints (unsigned), each with the position of its fingerprint.

    One key is a pair of segments and a codeword index of either. Fingerprints with 3 different bits at
    most share one: the two segments with the fewest differences have one each at most.
    """
    indices = [codeword_indices((fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1), width)
               for first, width in SEGMENTS]
    keys, places = [], []
    for pair, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = (indices[a][:, :, None] << 12 | indices[b][:, None, :]) + (pair << 24)
        both[(indices[a] < 0)[:, :, None] | (indices[b] < 0)[:, None, :]] = -1
        both = both.reshape(len(fingerprints), -1)
        row, column = np.nonzero(both >= 0)
        keys.append(both[row, column])
        places.append(row)
    return np.concatenate(keys), np.concatenate(places)


def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column("fingerprint").to_numpy()
        if len(fingerprints):
            keys, places = golay_keys(fingerprints.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), pa.array(fingerprints[places])], names=["key", "fingerprint"])


def fingerprint_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints that differ in ``most_bits`` bits at most."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find differences of up to {MOST_BITS} bits")
    keyed = fingerprints.mapInArrow(add_keys, "key int, fingerprint long")
    a, b = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    return (a.join(b.hint("merge"), "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits))
            .select("a", "b").distinct())


def fingerprint_groups(rows: DataFrame, most_bits: int) -> DataFrame:
    """For rows with ``fingerprint``: each distinct one with its group's ``root`` fingerprint."""
    distinct = saved(rows.select("fingerprint").distinct(), "fingerprints")
    roots = connected_groups(fingerprint_links(distinct, most_bits)).withColumnRenamed("item", "fingerprint")
    return distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Per row of ``docs``: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``most_bits`` bits at most; component_id is the
    smallest doc_id that links lead to, the row's own included. Needs the columns ``doc_id`` and ``text``;
    others are ignored, whatever their names. Missing, empty and blank texts have fingerprint 0 and are
    linked like any others. Rows without doc_id are linked too, but name no component unless all its rows
    lack one, and then it is null. Repeated rows stay repeated.
    """
    rows = saved(with_fingerprints(docs.select("doc_id", "text"), shingle_words), "document-fingerprints")
    groups = fingerprint_groups(rows, most_bits)
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(groups.hint("merge"), "fingerprint")
    named = groups.join(smallest.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("merge"), "root")
    return (rows.join(saved(named, "components").hint("merge"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each linked group, the one with the smallest doc_id stays.

    Cases are defined as for ``near_duplicates``. A row without doc_id stays only if no other of its group
    has one; rows equal in doc_id and text count as one document, of which any one stays.
    """
    key = row_key()
    rows = saved(with_fingerprints(docs.select("doc_id", key.alias("key"), "text"), shingle_words), "document-fingerprints")
    first = (rows.join(fingerprint_groups(rows, most_bits).hint("merge"), "fingerprint")
             .groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"))
    return (whole.join(first.select("first.key").hint("merge"), "key", "left_semi")
            .withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
            .where("copy = 1").select("row.*"))
