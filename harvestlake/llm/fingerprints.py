"""Fingerprints of documents whose agreement estimates how much weighted vocabulary two documents share.

Consistent weighted sampling draws, for each position of the fingerprint, one
word of the document: every word gets random numbers of gamma distribution that
depend on the word and the position alone, its number of occurrences shifts
them, and the smallest result wins. Two documents draw the same at a position
with the probability of their generalised Jaccard similarity: the sum over all
words of the smaller count, over that of the larger.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = 48
TOGETHER = 4  # positions worked out in one row
DIGITS = 8  # hex digits for each position
TABLE_BITS = 12


def gamma_quantiles(bits: int = TABLE_BITS) -> list[float]:
    """Values of the gamma distribution of shape 2 at 2**bits evenly spaced probabilities."""
    found, low = [], 0.0
    for i in range(1 << bits):
        wanted, high = (i + 0.5) / (1 << bits), 60.0
        below = low
        while high - below > 1e-12:
            middle = (below + high) / 2
            below, high = (middle, high) if 1 - exp(-middle) * (1 + middle) < wanted else (below, middle)
        found.append(low := below)
    return found


def table(values: list[float]) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def words_of(text: Column) -> Column:
    """Hashes of a text's words in lower case, sorted. Words end at spaces and ASCII line and tab controls."""
    words = F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != "")
    return F.array_sort(F.transform(words, lambda w: F.xxhash64(w)))


def bid(word: Column, log_count: Column, position: Column, gamma: Column, log_gamma: Column) -> Column:
    """What a word bids for a position; the lowest bid of a document wins.

    With r and c of gamma distribution and b uniform, all from the word and the position, a word that
    occurs n times bids ln c - r (floor(ln n / r + b) - b + 1).
    """
    bits = F.xxhash64(word, position)
    draw = lambda first: F.shiftrightunsigned(bits, first).bitwiseAND((1 << TABLE_BITS) - 1).cast("int")
    rate = F.get(gamma, draw(0))
    offset = (F.shiftrightunsigned(bits, 2 * TABLE_BITS) + 0.5) / float(1 << (64 - 2 * TABLE_BITS))
    return F.get(log_gamma, draw(TABLE_BITS)) - rate * (F.floor(log_count / rate + offset) - offset + 1)


def fingerprint_texts(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """For each distinct combination of ``keys``: the ``fingerprint`` of its text, in hex digits.

    ``keys`` must tell apart rows with different texts; rows equal in them give one. Other columns are ignored,
    whatever their names, and a key may not be called fingerprint. A missing text counts as empty; texts
    without words are like each other and no others. Equal texts have equal fingerprints. If the rows are already
    distributed by some of the keys, they stay where they are.
    """
    if "fingerprint" in keys:
        raise ValueError("a key column can't be called fingerprint")
    names = [f"key{i}" for i in range(len(keys))]
    hashes, firsts = F.col("hashes"), F.col("firsts")
    words = rows.select(*(F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)),
                        words_of(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("hashes"))
    # Equal words lie side by side: where each begins, and where the next one does, gives its count.
    words = words.withColumn("firsts", F.filter(
        F.transform(hashes, lambda h, i: F.when(~h.eqNullSafe(F.get(hashes, i - 1)), i)), lambda i: i.isNotNull()))
    ends = F.concat(F.slice(firsts, F.lit(2), F.size(firsts)), F.array(F.size(hashes)))
    counted = F.zip_with(firsts, ends, lambda a, b: F.struct(F.get(hashes, a).alias("word"), (b - a).alias("n")))
    nothing = F.array(F.struct(F.lit(0).cast("long").alias("word"), F.lit(1).alias("n")))
    words = words.select(*names, F.explode(F.when(F.size(firsts) > 0, counted).otherwise(nothing)).alias("w")).select(
        *names, F.coalesce("w.word", F.lit(0)).alias("word"), F.coalesce(F.log("w.n"), F.lit(0.0)).alias("log_count"),
        F.explode(F.lit(list(range(POSITIONS // TOGETHER)))).alias("part"))

    quantiles = gamma_quantiles()
    gamma, log_gamma = table(quantiles), table([log(q) for q in quantiles])
    lowest = [F.min(bid(F.col("word"), F.col("log_count"), F.col("part") * TOGETHER + i, gamma, log_gamma))
              for i in range(TOGETHER)]
    parts = words.groupBy(*names, "part").agg(*(low.alias(f"low{i}") for i, low in enumerate(lowest)))
    digits = F.concat(*(F.right(F.lpad(F.lower(F.hex(F.xxhash64(f"low{i}"))), 16, "0"), F.lit(DIGITS)) for i in range(TOGETHER)))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", digits.alias("digits")))), lambda p: p["digits"]), "")
    return (parts.groupBy(*names).agg(joined.alias("fingerprint"))
            .select(*(F.col(n).alias(k) for k, n in zip(keys, names)), "fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of positions in which two fingerprints agree, which estimates the generalised Jaccard similarity."""
    places = F.sequence(F.lit(1), F.lit(POSITIONS * DIGITS), F.lit(DIGITS))
    same = F.filter(places, lambda at: F.substring(a, at, F.lit(DIGITS)) == F.substring(b, at, F.lit(DIGITS)))
    return F.size(same) / float(POSITIONS)
