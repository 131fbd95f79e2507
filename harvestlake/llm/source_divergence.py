"""How far the sources of each language differ in the words they use.

Terms are counted in columns: each batch of texts is lowered, split and encoded as
numbers, and grouped by document and term, so a task passes on one row for each
term of a source. A term's counts in all sources of a language then form one row,
and tasks compare whole blocks of such rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.llm.tables import in_pieces, saved

LEAST_DOCUMENTS = 30
MOST_TERMS = 50
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
WHOLE = 1_000_000_000
COUNTS_HELD = 1_000_000
CELLS_AT_ONCE = 4_000_000

GROUP = ["lang", "source", "term"]


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """For each language, source and term of the batch: its occurrences ``n`` and how many documents ``docs`` have it.

    The empty term is in each document and has no occurrences: it stands for the source itself.
    """
    ended = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), "", " ")
    split = pc.split_pattern_regex(ended, NO_TERM)
    terms = split.flatten().dictionary_encode()
    found = (pa.table({"document": pc.list_parent_indices(split), "term": terms.indices})
             .group_by(["document", "term"], use_threads=False).aggregate([([], "count_all")]))
    names = {name: pc.fill_null(batch.column(name), "").dictionary_encode() for name in ("lang", "source")}
    numbers = {name: column.indices.take(found["document"]) for name, column in names.items()} | {"term": found["term"]}
    added = (pa.table(numbers | {"n": found["count_all"]}).group_by(GROUP, use_threads=False)
             .aggregate([("n", "sum"), ([], "count_all")]))
    texts = {name: column.dictionary.take(added[name]) for name, column in (names | {"term": terms}).items()}
    return pa.table(texts | {"n": pc.if_else(pc.equal(texts["term"], ""), 0, added["n_sum"]), "docs": added["count_all"]})


def merge(parts: list[pa.Table]) -> pa.Table:
    """Partial counts of equal groups added up."""
    added = pa.concat_tables(parts).group_by(GROUP, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return added.select([*GROUP, "n_sum", "docs_sum"]).rename_columns([*GROUP, "n", "docs"])


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts, merged as long as no more than ``COUNTS_HELD`` are held."""
    held: list[pa.Table] = []
    for batch in in_pieces(batches):
        held.append(count_terms(batch))
        if sum(t.num_rows for t in held) > COUNTS_HELD:
            held = [merge(held)]
            if held[0].num_rows > COUNTS_HELD // 2:
                yield from held.pop().to_batches()
    if held:
        yield from merge(held).to_batches()


def scaled_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), exactly: three digits at a time, as the product may exceed 64 bits."""
    shares, rest = np.zeros_like(counts), counts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        shares = shares * 1000 + digits
    return shares + 1


def compare_sources(groups: dict[str, tuple[list[str], np.ndarray, int]], most_terms: int):
    """For rows of ``lang``, ``term`` and the term's ``counts`` by source: partial distances between all sources of
    each language, and candidates for each source's most overused terms.

    ``groups`` has each language's sources, their totals over the kept terms, and the number of these terms.
    """
    def rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        same = [pa.array([x] * len(values), pa.string()) for x in (lang, source, part)]
        return pa.RecordBatch.from_arrays([*same, items, pa.array(values)], names=["lang", "source", "part", "item", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances: dict[str, np.ndarray] = {}
        for lang, terms, counts in by_language(batches, {lang: len(x[0]) for lang, x in groups.items()}):
            sources, totals, kept = groups[lang]
            distances.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
            each = counts.value_lengths().to_numpy()
            source = pc.index_in(counts.flatten().field("source"), pa.array(sources, pa.string())).to_numpy()
            table = np.zeros((len(sources), len(terms)), np.int64)
            table[source, np.repeat(np.arange(len(terms)), each)] = counts.flatten().field("n").to_numpy()
            shares = scaled_shares(table + 5, totals[:, None] + 5 * kept)
            excess = np.where(table > 0, shares - scaled_shares(table.sum(0) + 5, totals.sum() + 5 * kept), 0)
            for i, source in enumerate(sources):
                distances[lang][i] += np.abs(shares - shares[i]).sum(1)
                # Terms that tie with the last place may still be wanted.
                last = np.partition(excess[i], -most_terms)[-most_terms] if len(terms) > most_terms else 0
                best = np.flatnonzero(excess[i] >= max(1, last))
                yield rows(lang, source, "term", terms.take(pa.array(best)), excess[i][best])
        for lang, table in distances.items():
            for i, source in enumerate(groups[lang][0]):
                yield rows(lang, source, "pair", pa.array(np.delete(groups[lang][0], i), pa.string()), np.delete(table[i], i))
    return compare


def by_language(batches: Iterator[pa.RecordBatch], sources: dict[str, int]) -> Iterator[tuple[str, pa.Array, pa.Array]]:
    """Terms of one language at a time, with their counts, so many that the table by source stays small.

    Every language comes up, even if it has no terms.
    """
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            found = batch.filter(pc.equal(batch.column("lang"), lang))
            step = max(1, CELLS_AT_ONCE // sources[lang])
            for start in range(0, found.num_rows, step):
                part = found.slice(start, step)
                part = part.filter(pc.not_equal(part.column("term"), ""))
                yield lang, part.column("term"), part.column("counts")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How differently each source of a language writes: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters, in which only A to Z are lowered; a language keeps those in at least
    ``least_documents`` of its documents. A term's share in a source is 1 + floor(10^9 (count + 5) / (N + 5 V)), N being
    the source's occurrences of the V kept terms. Part ``pair`` has the sum of differences between the source's
    shares and those of every other source; part ``term`` the ``most_terms`` terms whose share exceeds the language's
    most. Ties go to the item that comes first in UTF-8.

    Needs the columns ``text``, ``lang`` and ``source``; others are ignored, whatever their names. A missing value counts as
    empty, which is a language or source of its own. Repeated rows count each time. Sources without any kept term
    are compared too; in a language without any, all distances are 0. An empty table gives no rows.
    The list of sources is sent to all tasks: it is as long as the square root of this report.
    """
    counts = (docs.select("text", "lang", "source").mapInArrow(count_batches, "lang string, source string, term string, n long, docs long")
              .groupBy(GROUP).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = saved(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
                  .where((F.col("docs") >= least_documents) | (F.col("term") == "")), "term-counts")
    groups: dict[str, tuple] = {}
    totals = (terms.select("lang", "term", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")))
    kept = terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept"))
    for row in totals.join(kept, "lang").collect():
        groups[row.lang] = [s.source for s in row.sources], np.array([s.n for s in row.sources], np.int64), row.kept
    place = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (terms.mapInArrow(compare_sources(groups, most_terms), "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(place)).where((F.col("part") == "pair") | (F.col("rank") <= most_terms)))
