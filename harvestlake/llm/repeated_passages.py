"""Removing passages that stand anywhere earlier in the corpus, however they are aligned.

Two equal stretches of ``length`` bytes hold the same anchor: the short string in
them with the smallest hash. Only stretches whose anchor occurs twice or more can
repeat, so only these are cut out, as pieces that begin and end with the stretches
around one anchor, and pieces of one anchor meet in one task. There the pieces lie
side by side with their anchors in one column, and are sorted from the last
column to the first: each round puts one more byte before every piece, sorts the
pieces by it, and updates how many bytes each has in common with its neighbour.
Neighbours with ``length`` bytes in common repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.tables import in_pieces, saved, text_or_empty

LENGTH = 100
ANCHOR = 24
ANCHOR_BITS = 48  # of the hash that anchors are matched by; chance matches only cost time
BATCH_BYTES = 32 << 20
ANCHORED_BYTES = 1 << 18  # of text at once, so that its hashes stay in the processor's cache
MOST_SEEN = 500_000  # pieces that a task remembers
NO_ID = -(1 << 63)


def anchor_hashes(data: np.ndarray, width: int = ANCHOR) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    hashes, done, found = data.astype(np.uint64) + np.uint64(1), 1, None
    base, covered, bits = 0x100000001B3, 0, width
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    while bits:  # doubles the hashed length, and joins the lengths that add up to the width
        if bits & 1:
            if found is None:
                found, covered = hashes, done
            else:
                n = len(data) - covered - done + 1
                found = found[:n] * power(done) + hashes[covered : covered + n]
                covered += done
        bits >>= 1
        if bits:
            hashes = hashes[:-done] * power(done) + hashes[done:]
            done *= 2
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


def anchors(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """For each piece: its text's number, the hash and place of its anchor, and the first and last start of its stretches."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    hashes = anchor_hashes(data)
    place_bits = np.uint64(int(len(data)).bit_length())
    lowest = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    window, span = length - ANCHOR + 1, 1
    while 2 * span <= window:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    if span < window:
        lowest = np.minimum(lowest[: len(lowest) - (window - span)], lowest[window - span :])
    place = (lowest & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    stretches = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), stretches)
    starts = np.repeat(np.cumsum(sizes) - sizes, stretches)
    at = starts + np.arange(len(starts)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    if not len(at):
        return (np.empty(0, np.int64),) * 5
    place = place[at]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[new[1:], len(at)] - 1
    begin = starts[new]
    matched = (hashes[place[new]] >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64)
    return text[new], matched, place[new] - begin, at[new] - begin, at[last] - begin


def repeated_starts(pieces: list[bytes], columns: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which stretches repeat one of an earlier piece: a table by piece and column.

    ``columns`` has the column in which each piece begins, such that equal stretches begin in the same one;
    ``order`` the pieces' rank in the corpus. Equal ranks don't repeat each other.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = int((columns + sizes).max())
    table = np.zeros((width, len(pieces)), np.uint8)
    filled = np.zeros((width, len(pieces)), bool)
    row = np.repeat(np.arange(len(pieces)), sizes)
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - columns, sizes)
    table[column, row] = np.frombuffer(b"".join(pieces), np.uint8)
    filled[column, row] = True
    repeated = np.zeros((max(width - length + 1, 0), len(pieces)), bool)
    ranked = np.arange(len(pieces))
    common = np.zeros(len(pieces), np.int16)  # bytes that a piece has in common with the one before it in ``ranked``
    for c in range(width - 1, -1, -1):
        symbols = table[c, ranked]
        moved = np.argsort(symbols, kind="stable")
        symbols, ranked = symbols[moved], ranked[moved]
        # Between pieces that were further apart, the least in common of all between them counts.
        between = np.stack([moved[:-1], moved[1:]], axis=1).ravel() + 1
        least = np.minimum.reduceat(np.r_[common, np.int16(length)], between)[::2] if len(moved) > 1 else common[:0]
        held = filled[c, ranked]
        same = (symbols[1:] == symbols[:-1]) & held[1:] & held[:-1]
        common = np.r_[np.int16(0), np.where(same, np.minimum(least + 1, length), 0).astype(np.int16)]
        if c < len(repeated):
            groups = np.flatnonzero(common < length)
            first = np.repeat(np.minimum.reduceat(order[ranked], groups), np.diff(np.r_[groups, len(ranked)]))
            repeated[c, ranked] = order[ranked] > first
    return repeated.T


def ranks(*columns: np.ndarray) -> np.ndarray:
    """Each row's rank by the columns, the first of which counts most. Equal rows have equal ranks."""
    sort = np.lexsort(columns[::-1])
    new = np.zeros(len(sort), bool)
    for column in columns:
        new[1:] |= column[sort[1:]] != column[sort[:-1]]
    found = np.empty(len(sort), np.int64)
    found[sort] = np.cumsum(new)
    return found


def spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of true values in each row: row, first column, last column."""
    edges = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, most_bytes=ANCHORED_BYTES):
        text, hashes, *_ = anchors([t.encode() for t in batch.column("text").to_pylist()])
        kept = batch.select(["doc_id", "version"]).take(pa.array(text))
        yield pa.RecordBatch.from_arrays([pa.array(hashes), *kept.columns], names=["anchor", "doc_id", "version"])


PIECES = "anchor long, doc_id long, version long, place long, first long, last long, piece binary"


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces around the anchors that are listed for each text.

    Of equal pieces that one task sees, only the first is passed on. The others repeat it whole: they become
    rows without bytes, one for each unbroken run, and needn't meet at their anchor. So what many documents
    share reaches the next step a few times only.
    """
    seen: dict[int, tuple[int, int, int]] = {}
    for batch in in_pieces(batches, most_bytes=ANCHORED_BYTES):
        if len(seen) > MOST_SEEN:  # forgetting pieces only means that more of them are passed on
            seen.clear()
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        text, hashes, place, first, last = anchors(texts)
        wanted = batch.column("anchors")
        listed = np.repeat(np.arange(len(texts)), np.diff(wanted.offsets.to_numpy()))
        keep = np.isin(hashes + (text << ANCHOR_BITS), wanted.flatten().to_numpy() + (listed << ANCHOR_BITS))
        text, hashes, place, first, last = (x[keep] for x in (text, hashes, place, first, last))
        ids, versions = (batch.column(c).to_numpy()[text] for c in ("doc_id", "version"))
        pieces = [None] * len(text)
        for i in np.lexsort((place, versions, ids)).tolist():
            piece = texts[text[i]][first[i] : last[i] + LENGTH]
            key = xxhash.xxh128_intdigest(piece, int(place[i] - first[i]))
            own = int(ids[i]), int(versions[i]), int(place[i])
            if seen.setdefault(key, own) >= own:  # a repeated row is no earlier than itself
                seen[key], pieces[i] = own, piece
        whole = np.fromiter((p is None for p in pieces), bool, len(pieces))
        begins = np.r_[True, ~whole[:-1] | (text[1:] != text[:-1]) | (first[1:] > last[:-1] + LENGTH)][: len(text)]
        ends = np.r_[begins[1:], True][: len(text)] | np.r_[~whole[1:], True][: len(text)]
        first[whole & ends] = first[whole & begins]
        hashes = np.where(whole, ids, hashes)
        kept = np.flatnonzero(~whole | ends)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x[kept]) for x in (hashes, ids, versions, place, first, last)),
             pa.array([pieces[i] for i in kept], pa.binary())],
            names=[x.split()[0] for x in PIECES.split(", ")])


def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove from each text, for pieces sorted by anchor. All pieces of an anchor are compared together."""
    waiting, size = [], 0

    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids, versions, place, first, last = (rows[c].to_numpy() for c in ("doc_id", "version", "place", "first", "last"))
        whole = rows["piece"].is_null().to_numpy()
        left = np.flatnonzero(~whole)
        row, start, stop = np.flatnonzero(whole), first[whole], last[whole]
        if len(left):
            order = ranks(ids[left], versions[left], place[left])
            columns = first[left] - place[left] + LENGTH - ANCHOR
            piece, a, b = spans(repeated_starts(rows["piece"].drop_null().to_pylist(), columns, order))
            shift = place[left][piece] - LENGTH + ANCHOR
            row, start, stop = np.r_[row, left[piece]], np.r_[start, a + shift], np.r_[stop, b + shift]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[row], versions[row], start, stop + LENGTH)], names=["doc_id", "version", "start", "stop"])

    for batch in batches:
        while batch.num_rows:
            anchor = batch.column("anchor").to_numpy()
            cut = batch.num_rows
            if size > BATCH_BYTES:  # up to the end of the anchor that waits
                before = waiting[-1].column("anchor")[-1].as_py()
                cut = int(np.searchsorted(anchor, before, side="right"))
            if cut:
                waiting.append(batch.slice(0, cut))
                size += waiting[-1].nbytes
            batch = batch.slice(cut)
            if batch.num_rows:
                yield compare(pa.Table.from_batches(waiting))
                waiting, size = [], 0
    if waiting:
        yield compare(pa.Table.from_batches(waiting))


def cut_spans(text: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int]:
    """What is left of the text without the spans, and the number of runs removed."""
    left, done, runs = [], 0, 0
    for start, stop in sorted(zip(starts, stops)):
        if start > done or not runs:
            left.append(text[done:start])
            runs += 1
        done = max(done, stop)
    return b"".join([*left, text[done:]]), runs


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        rows = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw = text.encode()
            kept, runs = cut_spans(raw, [s["start"] for s in found or []], [s["stop"] for s in found or []])
            rows.append((len(raw), len(raw) - len(kept), runs, kept))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left.

    A byte goes if it lies in 100 bytes that also begin earlier: in a document of smaller doc_id, or further
    up in the same one. Texts are compared as UTF-8 and as they came, not as they are after removal.

    Needs the columns ``doc_id`` (a whole number) and ``text``; others are ignored, whatever their names. A
    missing text counts as empty. Rows without doc_id come before all others. Rows that are equal in
    doc_id and text are one document: they lose the same bytes, and none because of each other.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    text = text_or_empty()
    # Both joins below read these same columns, so the texts are shuffled once.
    rows = docs.select(order.alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    listed = rows.select("doc_id", "version", "text").mapInArrow(list_anchors, "anchor long, doc_id long, version long")
    # Written first, so that its size is known: it is broadcast if small, and else frequent anchors are split.
    twice = saved(listed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    by_text = listed.join(twice, "anchor").groupBy("doc_id", "version").agg(F.collect_set("anchor").alias("anchors"))
    pieces = rows.join(by_text, ["doc_id", "version"]).mapInArrow(cut_pieces, PIECES)
    found = (pieces.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare_pieces, "doc_id long, version long, start long, stop long"))
    removed = found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    own_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).cast(kind)
    return (rows.join(removed, ["doc_id", "version"], "left").select(own_id.alias("doc_id"), "text", "spans")
            .mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
