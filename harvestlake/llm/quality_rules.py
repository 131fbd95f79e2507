"""Filtering documents by quality rules that vote, weighted by how reliable each rule proves to be.

Each rule votes good, bad or abstains on a document. No labels are needed:
expectation-maximisation over the counts of all vote patterns estimates how
often each rule votes each way on good and on bad documents, and a document is
kept when the probability that it is good, given all its votes, is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.tables import saved

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_beyond_ascii", "n_top_word"]
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"

GOOD, BAD, ABSTAIN = "+", "-", "0"


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text. Words are runs of characters other than space and the five ASCII line and tab controls.

    An empty or missing text has zeros.
    """
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines, seen, repeated = raw.split(b"\n"), set(), 0
    filled = 0
    for line in lines:
        if line.strip():
            filled += 1
            repeated += line in seen
            seen.add(line)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    ascii_counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper = int(ascii_counts[65:91].sum())
    return (
        len(words),
        len(text) - sum(text.count(c) for c in SPACES),
        int(ascii_counts[list(SYMBOLS)].sum()),
        repeated,
        repeated_window_words(ids),
        filled,
        upper,
        upper + int(ascii_counts[97:123].sum()),
        len(text) - int(ascii_counts[:128].sum()),
        int(np.bincount(ids).max()) if len(ids) else 0,
    )


def repeated_window_words(ids: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    if len(ids) <= width:
        return 0
    windows = ids[: len(ids) - width + 1]
    for shift in range(1, width):
        windows = windows * (int(ids.max()) + 1) + ids[shift : len(ids) - width + 1 + shift]
        windows = np.unique(windows, return_inverse=True)[1].astype(np.int64)
    often = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(width):
        covered[shift : shift + len(often)] |= often
    return int(covered.sum())


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_counts(t.as_py()) for t in batch.column("text")]
        columns = zip(*rows) if rows else [[]] * len(COUNTS)
        kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(c, pa.int64()) for c in columns)],
            names=[*(n for n in batch.schema.names if n != "text"), *COUNTS])


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (which has ``text`` and no column of COUNTS) with its text replaced by the COUNTS."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(count_texts, ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))


def base_failed() -> Column:
    """Too short, or mostly repeated passages: no vote can save such a document."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> Column:
    """One character per rule, over the COUNTS. Ratios are to words, filled lines or ASCII letters."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    letters = F.greatest("n_letters", F.lit(1))
    mean_length = F.col("word_chars") / words
    word_like = (F.col("n_letters") + F.col("n_beyond_ascii")) / F.greatest("word_chars", F.lit(1))
    return F.concat(
        vote(F.col("n_words") >= 80, F.col("n_words") < 50),
        vote(mean_length.between(3.5, 9), ~mean_length.between(3, 12)),
        vote(F.col("n_symbols") <= 0.02 * words, F.col("n_symbols") > 0.1 * words),
        vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 0.5 * lines),
        vote(F.col("n_repeat_words") <= 0.1 * words, F.col("n_repeat_words") > 0.3 * words),
        vote(F.col("n_upper") <= 0.15 * letters, F.col("n_upper") > 0.4 * letters),
        vote(word_like >= 0.85, word_like < 0.7),
        vote(F.col("n_top_word") <= 0.15 * words, F.col("n_top_word") > 0.25 * words),
    )


def good_probability(patterns: list[str], counts: list[int], steps: int = 500) -> np.ndarray:
    """For each pattern of votes, the probability that a document with these votes is good.

    Expectation-maximisation for two classes in which rules vote independently,
    begun from the share of good among the votes cast. One made-up document per
    class and vote keeps rules that nobody has seen voting from being certain;
    rules are assumed to be right more often than wrong.
    """
    seen = np.array(counts, float)
    cast = np.array([[[c == v for v in GOOD + BAD + ABSTAIN] for c in p] for p in patterns], float).reshape(len(patterns), -1, 3)
    up, down = cast[:, :, 0].sum(1), cast[:, :, 1].sum(1)
    good = (up + 0.5) / (up + down + 1) * 0.98
    # A rule that votes bad is meant to be rare and telling: two such votes are a bad start.
    good = np.where(down >= 2, np.minimum(good, 0.1), good)
    prior_votes = {True: np.array([0.9, 0.02, 0.08]), False: np.array([0.3, 0.5, 0.2])}
    for _ in range(steps):
        log_odds = 0.0
        for is_good, share in ((True, good), (False, 1 - good)):
            weight = seen * share
            rates = np.einsum("p,prv->rv", weight, cast) + 10 * prior_votes[is_good]
            rates /= rates.sum(1, keepdims=True)
            if is_good:
                good_rates = rates
            else:
                # A bad document is never less likely than a good one to get a bad vote.
                rates[:, 1] = np.maximum(rates[:, 1], good_rates[:, 1])
                rates /= rates.sum(1, keepdims=True)
            part = np.log(weight.sum() + 1) + np.einsum("prv,rv->p", cast, np.log(rates))
            log_odds = log_odds + (part if is_good else -part)
        now = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(now - good).max() < 1e-9:
            return now
        good = now
    return good


def judge(counted: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``good_probability`` and ``kept`` to documents that have the COUNTS.

    The votes of all documents are counted by pattern; there are at most
    3 to the power of the number of rules, whatever the corpus, so the counts
    are fitted where the job starts and the probabilities are broadcast.
    ``counted`` is read twice.
    """
    voted = counted.withColumn("votes", votes())
    found = {r["votes"]: r["n"] for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    patterns = sorted(found)
    fitted = good_probability(patterns, [found[p] for p in patterns]) if patterns else []
    table = counted.sparkSession.createDataFrame(
        [(p, float(g)) for p, g in zip(patterns, fitted)], "votes string, good_probability double")
    return (voted.join(F.broadcast(table), "votes", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least_probability)))


def rate_quality(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its doc_id, the COUNTS, its votes, the probability that it is good, and whether it is kept.

    Needs the columns ``doc_id`` and ``text``; all others are ignored, whatever their names.
    A missing text counts as empty and is not kept; repeated rows are rated alike; an empty table gives none.
    """
    return judge(saved(with_text_counts(docs.select("doc_id", "text")), "text-counts"), least_probability)


def keep_good(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``rate_quality`` keeps, with their own columns.

    The same defined cases hold; repeated rows stay repeated.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    rated = judge(saved(with_text_counts(rows), "counted-documents"), least_probability)
    return rated.where("kept").select("row.*")
