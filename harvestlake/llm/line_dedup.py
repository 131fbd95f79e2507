"""Removing lines that repeat an earlier line of the corpus, exactly or up to a few edits.

A line cut into one more segment than edits allowed keeps at least one segment
unharmed in every line within that distance. So each line is found by its own
segments and looks for lines of its length, or shorter by up to the allowed
edits, by those of its substrings that can stand for one of their segments.
Lines that meet are compared by edit distance within a band around the diagonal,
a whole column of the band in one machine word. Only groups of similar lines are
wanted: all lines that share a segment are first compared with two of them, and
then only lines that are still in different groups and also agree in one part of
their pairs of neighbouring letters. So a passage that many different lines have
in common does not bring each of them together with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.llm.groups import connected_groups
from harvestlake.llm.tables import in_pieces, row_key, saved, text_or_empty

MOST_EDITS = 2
CHARACTERS_PER_EDIT = 40
CLOSE = 20
SHORTEST_LINE = 20
BROADCAST_LINES = 1_000_000
NEVER = 1 << 40  # characters for a further edit
WIDEST_BAND = 31  # to each side of the diagonal, so that a column of the band fits in one machine word
NARROW_BAND = 8
ODD = 0x9E3779B97F4A7C15


def sure_edits(lengths: np.ndarray, most_edits: int, characters_per_edit: int) -> np.ndarray:
    """One edit for every so many characters, but at least one and at most ``most_edits``."""
    return np.clip(lengths // characters_per_edit, 1, most_edits)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers, as 64-bit numbers that wrap around."""
    return np.cumprod(np.r_[1, np.full(n - 1, base, np.uint64)].astype(np.uint64), dtype=np.uint64)


def segment_keys(most_edits: int, characters_per_edit: int):
    """For lines with their ``id``: the hashes by which a line is found (``own``), and those by which it looks for others.

    For a line longer by d than one that it looks for, segment i (from 0) of the shorter can only begin within i
    places of where it does in the longer, and within (edits - i) of there when counted from the end. The hash of any
    stretch of characters is the difference of two running sums.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "line", 4 << 20):
            ids, first = np.unique(batch.column("id").to_numpy(), return_index=True)
            lines = batch.column("line").take(pa.array(first)).to_pylist()
            lengths = np.fromiter(map(len, lines), np.int64, len(lines))
            starts = np.cumsum(lengths) - lengths
            letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
            sums = np.r_[np.uint64(0), np.cumsum(letters * powers(ODD, len(letters)), dtype=np.uint64)]
            back = powers(pow(ODD, -1, 1 << 64), len(letters) + 1)
            found = []
            for edits in range(1, most_edits + 1):
                for shorter in range(edits + 1):
                    fits = np.flatnonzero(sure_edits(lengths - shorter, most_edits, characters_per_edit) == edits)
                    whole = lengths[fits] - shorter
                    for i in range(edits + 1):
                        begin, end = (whole * j // (edits + 1) + starts[fits] for j in (i, i + 1))
                        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                            key = (sums[end + shift] - sums[begin + shift]) * back[begin + shift]
                            key = (key ^ key >> np.uint64(32)) * np.uint64(ODD) + (whole * (most_edits + 1) + i).astype(np.uint64)
                            key = (key ^ key >> np.uint64(29)) * np.uint64(ODD)
                            found.append((key.view(np.int64), ids[fits], np.full(len(fits), shorter == shift == 0)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["key", "id", "own"])
    return keys


def letter_pair_hashes(most_edits: int):
    """For lines with their ``id``: several ``hashes``, of which lines up to ``most_edits`` apart share at least one.

    An edit takes away up to two pairs of neighbouring letters and adds up to two. All pairs are dealt over one part
    more than edits can change, and each hash stands for the pairs of one part, in any order.
    """
    parts = 4 * most_edits + 1

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "line", 4 << 20):
            lines = [line + "\n" for line in batch.column("line").to_pylist()]
            ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))
            letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            pairs = (letters << np.uint64(32) | np.roll(letters, -1)) * np.uint64(ODD)
            pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(ODD)
            pairs ^= pairs >> np.uint64(29)
            pairs[ends - 1] = 0  # the next letter is another line's
            part = pairs % np.uint64(parts)
            sums = [np.add.reduceat(np.where(part == i, pairs, np.uint64(0)), np.r_[0, ends[:-1]]) + np.uint64(i) for i in range(parts)]
            values = pa.array(np.stack(sums, 1).ravel().view(np.int64))
            offsets = pa.array(np.arange(len(lines) + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, values)], names=["id", "hashes"])
    return hashes


def padded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points, each raised by one, as columns of a table filled up with zeros, and their lengths."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    table = np.zeros((int(lengths.max(initial=0)), len(texts)), np.uint32)
    row = np.repeat(np.arange(len(texts)), lengths)
    table[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = np.frombuffer(
        "".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) + 1
    return table, lengths


def within_distance(a: list[str], b: list[str], most_edits: int) -> np.ndarray:
    """Whether each pair of texts is at most ``most_edits`` insertions, deletions and substitutions apart.

    All pairs advance together by one character of ``b``. Bits of a word stand for the rows of ``a`` from
    ``most_edits`` above the diagonal to as many below.
    """
    first, rows = padded(a)
    second, columns = padded(b)
    width = 2 * most_edits + 1
    around = np.zeros((max(len(first), len(second)) + width, len(a)), np.uint32)
    around[most_edits : most_edits + len(first)] = first
    band = (1 << width) - 1
    up = np.full(len(a), band & ~((1 << most_edits) - 1), np.int64)  # a row has one more edit than that above
    down = np.zeros(len(a), np.int64)  # or one less
    distance = np.full(len(a), most_edits, np.int64)  # in the band's last row, then in the last row of ``a``
    for j in range(1, len(second) + 1):
        equal = np.zeros(len(a), np.int64)
        for k, byte in enumerate(np.packbits(around[j - 1 : j - 1 + width] == second[j - 1], 0, "little")):
            equal |= byte.astype(np.int64) << 8 * k
        level = ((((equal & up) + up) ^ up) | equal | down) & band
        right_up, right_down = (down | ~(level | up)) & band, level & up
        at = rows - j + most_edits  # the last row's place in the band
        running = j <= columns
        below = np.clip(at, 0, width - 1)
        change = np.where(at >= width - 1, 1 - (level >> (width - 1) & 1), (right_up >> below & 1) - (right_down >> below & 1))
        distance += np.where(running, change, 0)
        up = (right_down | ~((level >> 1) | right_up)) & band
        down = (level >> 1) & right_up
    # A first text shorter than the band has its last row inside it from the start.
    distance -= np.maximum(most_edits - rows, 0)
    return (distance <= most_edits) & (np.abs(rows - columns) <= most_edits)


def without_common_ends(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """Pairs of texts without the beginning and the end that both share; their distance stays the same."""
    for _ in range(2):  # the second time, the texts are reversed
        first, second = padded(a)[0], padded(b)[0]
        shorter = min(len(first), len(second))
        same = np.vstack([first[:shorter] != second[:shorter], np.ones((1, len(a)), bool)]).argmax(0).tolist()
        a, b = ([text[n:][::-1] for text, n in zip(texts, same)] for texts in (a, b))
    return a, b


def in_portions(lengths: np.ndarray, allowed: np.ndarray) -> Iterator[np.ndarray]:
    """The places of pairs with equally many edits ``allowed`` and similar lengths, a few million characters at once."""
    order, start = np.lexsort((lengths, allowed)), 0
    while start < len(order):
        stop, edits = start + 1, allowed[order[start]]
        while stop < len(order) and allowed[order[stop]] == edits and (stop - start) * lengths[order[stop]] < 4_000_000:
            stop += 1
        yield order[start:stop]
        start = stop


def verify(most_edits: int, characters_per_edit: int, close: int):
    """Keeps the pairs whose lines are near each other, by the shorter one's length."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("a_line", "b_line"))
            shorter = np.fromiter((min(len(x), len(y)) for x, y in zip(a, b)), np.int64, len(a))
            allowed = np.maximum(sure_edits(shorter, most_edits, characters_per_edit), np.minimum(shorter // close, WIDEST_BAND))
            for part in in_portions(shorter, allowed):
                for i, *rest in zip(part, *without_common_ends([a[i] for i in part], [b[i] for i in part])):
                    a[i], b[i] = rest
            near, longer = np.zeros(len(a), bool), np.fromiter((max(len(x), len(y)) for x, y in zip(a, b)), np.int64, len(a))
            for part in in_portions(longer, allowed):
                edits = int(allowed[part[0]])
                for band in sorted({min(edits, NARROW_BAND), edits}):  # a narrow band is fast and mostly enough
                    part = part[~near[part]]
                    near[part] = within_distance([a[i] for i in part], [b[i] for i in part], band)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return check


def similar_lines(lines: DataFrame, most_edits: int = MOST_EDITS, characters_per_edit: int = CHARACTERS_PER_EDIT,
                  close: int = CLOSE) -> DataFrame:
    """Groups of lines that are near each other, directly or through other lines.

    Lines are found for sure if no more than ``most_edits`` apart, or fewer for short ones: one for every
    ``characters_per_edit`` characters of the shorter line, but at least one. Of many lines that share a segment, the
    first ones compared take in those with up to one edit for every ``close`` characters.

    ``lines`` has ``line`` and its hashes ``id`` and ``check``; a line may come up any number of times. Each
    line of a group of two or more has a row with its ``id``, its ``check`` and the smallest id of the group as ``root``.
    """
    keyed = lines.select("id", "line").mapInArrow(segment_keys(most_edits, characters_per_edit), "key long, id long, own boolean")
    here = Window.partitionBy("key")

    def meeting(rows: DataFrame, purpose: str) -> DataFrame:
        """Rows of segments that lines of different groups share, with the lowest and highest line found by each."""
        ends = F.array(*(end(F.when(F.col("own"), F.struct("id", "root"))).over(here) for end in (F.min, F.max)))
        apart = F.min("root").over(here) < F.max("root").over(here)
        return saved(rows.select("key", "id", "own", "root", ends.alias("ends"), apart.alias("apart"))
                     .where("apart AND ends[0] IS NOT NULL"), purpose)

    met = meeting(keyed.withColumn("root", F.col("id")), "shared-segments")
    wanted = saved(met.select("id").distinct(), "shared-lines")
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)  # else all lines move to where the wanted ids are
    texts = saved(lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.min_by(F.struct("check", "line"), "check").alias("one"))
                  .select("id", "one.*"), "shared-texts")

    def linked(pairs: DataFrame, close: int) -> DataFrame:
        named = lambda side: texts.select(F.col("id").alias(side), F.col("line").alias(f"{side}_line"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
        return saved(pairs.join(named("a"), "a").join(named("b"), "b")
                     .mapInArrow(verify(most_edits, characters_per_edit, close), "a long, b long"), "similar-lines")

    roots = None
    for _ in range(2):
        new = linked(met.select("root", F.col("id").alias("a"), F.explode("ends").alias("end")).where("root <> end.root")
                     .select("a", F.col("end.id").alias("b")), close)
        roots = connected_groups(new if roots is None else new.union(roots))
        # The lowest and the highest are done: all lines that share the segment were compared with them.
        others = met.where("id <> ends[0].id AND id <> ends[1].id").select("key", "id", "own")
        others = others.join(roots.withColumnRenamed("item", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        met = meeting(others, "separate-lines")
    alike = (texts.join(met.select("id").distinct(), "id", "left_semi").select("id", "line")
             .mapInArrow(letter_pair_hashes(most_edits), "id long, hashes array<long>"))
    met = met.join(alike, "id").select("key", "id", "own", "root", F.explode("hashes").alias("hash"))
    met = meeting(met.withColumn("key", F.xxhash64("key", "hash")), "alike-lines")
    left = met.where("own").select("key", F.col("id").alias("a"), F.col("root").alias("a_root"))
    right = met.select("key", F.col("id").alias("b"), F.col("root").alias("b_root"))
    more = linked(left.join(right, "key").where("a_root <> b_root").select("a", "b"), NEVER)
    if not more.isEmpty():
        roots = connected_groups(more.union(roots))
    members = roots.select(F.col("item").alias("id"), "root").union(roots.select("root", "root").distinct())
    return members.join(texts.select("id", "check"), "id")


def repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, shortest: int = SHORTEST_LINE) -> DataFrame:
    """For each distinct document with such lines: its ``key``, and the numbers (from 0) of ``repeated`` lines.

    Lines near each other (see ``similar_lines``), directly or through other lines, are one; all but its first occurrence, by doc_id and line number, are repeated. Lines shorter than ``shortest``
    characters only repeat exact copies: they are too short to tell an edited copy from chance. Blank lines never are
    repeated. Lines end at line feeds. Two hashes, of 128 bits together, tell lines apart.
    """
    split = F.posexplode(F.split(text_or_empty(), "\n", -1)).alias("number", "line")
    lines = (docs.select(F.col("doc_id"), row_key().alias("key"), split).where(F.col("line").rlike(r"\S"))
             .withColumn("id", F.xxhash64("line")).withColumn("check", F.xxhash64(F.length("line"), "line")))
    long = lines.where(F.length("line") >= max(shortest, most_edits + 1))
    similar = similar_lines(long.select("id", "check", "line"), most_edits)
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "number")
    places = saved(lines.select("id", "check", place.alias("place")), "line-places")
    # A line without similar ones is a group of its own, named by both hashes.
    classes = (places.groupBy("id", "check").agg(F.min("place").alias("first"), F.count("*").alias("n")).join(similar, ["id", "check"], "left")
               .withColumn("alone", F.when(F.col("root").isNull(), F.col("check")).otherwise(0)).withColumn("root", F.coalesce("root", "id")))
    firsts = classes.groupBy("root", "alone").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeated = classes.select("id", "check", "root", "alone").join(firsts, ["root", "alone"]).select("id", "check", "first")
    return (places.join(repeated, ["id", "check"]).where("place <> first").groupBy("place.key")
            .agg(F.array_sort(F.collect_set("place.number")).alias("repeated")))


def find_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, shortest: int = SHORTEST_LINE) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_lines`` and the numbers of its ``repeated`` lines; see ``repeated_lines``.

    Needs the columns ``doc_id`` and ``text``; others are ignored, whatever their names. A missing text counts
    as empty, which is one blank line. Rows without doc_id come after all others.
    Rows equal in doc_id and text are one document and have the same result.
    """
    rows = docs.select("doc_id", row_key().alias("key"), F.size(F.split(text_or_empty(), "\n", -1)).alias("n_lines"))
    return (rows.join(repeated_lines(docs, most_edits, shortest), "key", "left")
            .select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, shortest: int = SHORTEST_LINE) -> DataFrame:
    """The rows of ``docs``, with their own columns, without the repeated lines in ``text``.

    Cases are defined as for ``find_repeated_lines``. All rows stay, also those that have no text left.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), row_key().alias("key"))
    left = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return (rows.join(repeated_lines(docs, most_edits, shortest), "key", "left")
            .select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns)))
