"""Finding credentials in documents: known forms by pattern, unknown ones by how random they look.

A key or token is drawn at random from the alphabet of its encoding; words,
paths and numbers are not. Every long run of encoding characters takes three
tests of randomness: whether it uses its alphabet evenly, whether it switches
between the alphabet's halves as often as chance would, and whether neighbouring
characters are unrelated. Runs that fail are dismissed as ordinary text, with the
share of random strings among the dismissed kept below a bound.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.tables import text_or_empty

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Alphabets that a string may be drawn from, smallest first; the last two are base64 and its form for URLs.
ENCODINGS = [("[0-9]+", DIGITS), ("[0-9a-f]+", DIGITS + "abcdef"), ("[0-9A-F]+", DIGITS + "ABCDEF"),
             ("[A-Z2-7]+", UPPER + "234567"), ("[A-Za-z0-9+/]+", UPPER + LOWER + DIGITS + "+/"),
             ("[A-Za-z0-9+/_-]+", UPPER + LOWER + DIGITS + "-_")]

SPANS = "array<struct<start: int, kind: int, end: int, found: string>>"


# A list that grows span by span: full parts and the last one. An array is copied for each item that is added, so a
# single array would take a time that grows with the square of its length.
PARTS = f"struct<full: array<{SPANS}>, last: {SPANS}>"
PART_SPANS = 200


def no_parts() -> Column:
    return F.struct(F.array(), F.array()).cast(PARTS)


def add_span(parts: Column, span: Column) -> Column:
    full, last = parts["full"], parts["last"]
    more = F.struct(full.alias("full"), F.array_append(last, span).alias("last"))
    return F.when(F.size(last) < PART_SPANS, more).otherwise(
        F.struct(F.array_append(full, last).alias("full"), F.array(span).alias("last")))


def all_spans(parts: Column) -> Column:
    return F.concat(F.flatten(parts["full"]), parts["last"])


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` from the left, with their places in code points, end exclusive."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)),
                        lambda hit, gap: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + piece["gap"]
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["hit"].alias("found"))
        return F.struct(end.alias("end"), add_span(done["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), no_parts().alias("spans"))
    found = F.aggregate(pieces, start, add, lambda done: all_spans(done["spans"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def chance_beyond(z: Column) -> Column:
    """The probability that a standard normal value is over ``z``, to about three digits (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(700.0))))


def surprise_if_random(found: Column) -> Column:
    """The probability of a result as uneven as this string's, were it random: three times the least of three tests'."""
    size = F.length(found).cast("double")

    def under(alphabet: str) -> Column:
        letters, half = len(alphabet), len(alphabet) // 2
        squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0),
                              lambda total, c: total + F.pow(size - F.length(F.replace(found, c, F.lit(""))), F.lit(2.0)))
        uneven = (letters / size * squares - size - (letters - 1)) / F.sqrt(2 * (letters - 1) * (size - 1) / size)
        halves = F.translate(found, alphabet, "0" * half + "1" * (letters - half))
        switches = F.regexp_count(halves, F.lit("0+|1+")) - 1
        runs = F.abs(switches - (size - 1) / 2) / F.sqrt((size - 1) / 4)
        middle, spread = (letters - 1) / 2, (letters**2 - 1) / 12
        values = F.transform(F.filter(F.split(found, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - 1 - middle)
        products = F.zip_with(values, F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
        related = F.abs(F.aggregate(products, F.lit(0.0), lambda total, x: total + x)) / (spread * F.sqrt(size - 1))
        return 3 * F.least(chance_beyond(uneven), 2 * chance_beyond(runs), 2 * chance_beyond(related))

    chosen = F.lit(0.0)
    for pattern, alphabet in reversed(ENCODINGS):
        chosen = F.when(found.rlike(f"^{pattern}$"), under(alphabet)).otherwise(chosen)
    return F.least(chosen, F.lit(1.0))


def apart_from_known(spans: Column) -> Column:
    """The candidates that overlap no span of another kind, found in one walk over all spans in order.

    Candidates never overlap each other, so only the last one met can still turn out to overlap the next known span.
    """
    def step(seen: Column, span: Column) -> Column:
        candidate, last = span["kind"] == KINDS.index("random"), seen["last"]
        cut = ~candidate & (span["start"] < last["end"])
        settled = F.when(candidate & last.isNotNull(), add_span(seen["kept"], last)).otherwise(seen["kept"])
        return F.struct(
            settled.alias("kept"),
            F.when(candidate, F.when(span["start"] >= seen["reach"], span)).when(~F.coalesce(cut, F.lit(False)), last).alias("last"),
            F.when(candidate, seen["reach"]).otherwise(F.greatest(seen["reach"], span["end"])).alias("reach"))

    start = F.struct(no_parts().alias("kept"), F.lit(None).cast(SPANS[len("array<"):-1]).alias("last"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, step, lambda seen: all_spans(F.when(
        seen["last"].isNotNull(), add_span(seen["kept"], seen["last"])).otherwise(seen["kept"])))


def dismiss_ordinary(rows: DataFrame, most_lost: float) -> DataFrame:
    """``rows`` with those of each document's ``candidates`` that are not dismissed as ordinary text.

    Dismissals follow the step-up rule of Benjamini and Hochberg with weights: of all candidates in order of
    their weighted surprise, the first i go for the largest i whose surprise is at most i * most_lost / count.
    Weights fall with length: the tests show less on a short string, so less is asked of it, and a long
    string goes only on strong evidence.
    """
    rated = F.transform("candidates", lambda s: F.struct(
        (surprise_if_random(s["found"]) * F.length(s["found"])).alias("surprise"), s.alias("span")))
    inverse = F.aggregate("candidates", F.lit(0.0), lambda total, s: total + 1 / F.length(s["found"]))

    def step(seen: Column, r: Column) -> Column:
        # surprise * length * (sum of 1 / length) / count is the surprise over its weight; weights average 1.
        i = seen["i"] + 1
        low = r["surprise"] * seen["inverse"] <= i * most_lost
        return F.struct(seen["inverse"].alias("inverse"), i.alias("i"), F.when(low, i).otherwise(seen["dismissed"]).alias("dismissed"))

    start = F.struct(inverse.alias("inverse"), F.lit(0).alias("i"), F.lit(0).alias("dismissed"))
    dismissed = F.aggregate("ranked", start, step, lambda seen: seen["dismissed"])
    kept = F.slice("ranked", dismissed + 1, F.size("ranked"))["span"]
    return rows.withColumn("ranked", F.array_sort(rated)).withColumn("candidates", kept).drop("ranked")


def find_secrets(docs: DataFrame, most_lost: float = 0.01) -> DataFrame:
    """Per row of ``docs``: doc_id and its ``spans``, by start and then in the order of KINDS.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (its place in KINDS) and the text
    ``found``. assign: a value of 12 characters or more given to a password, secret, token or API key; access: an
    access key id of 18 or more; hex: 16 hex digits or more; random: a string outside all of these that looks
    random, where at most ``most_lost`` of the strings dismissed are expected to be random after all.

    Needs the columns ``doc_id`` and ``text``; others are ignored, whatever their names. A missing text counts
    as empty and has no spans. Repeated rows stay repeated.
    """
    text = F.col("text")
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    rows = rows.select(
        "doc_id",
        F.filter(matches(text, ASSIGNMENT, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 1)) >= 12).alias("assign"),
        matches(text, ACCESS_KEY, "access").alias("access"), matches(text, HEX, "hex").alias("hex"),
        matches(text, CANDIDATE, "random").alias("candidates"))
    rows = rows.withColumn("known", F.concat("assign", "access", "hex"))
    rows = rows.withColumn("candidates", apart_from_known(F.concat("known", "candidates")))
    rows = dismiss_ordinary(rows, most_lost)
    return rows.select("doc_id", F.array_sort(F.concat("known", "candidates")).alias("spans"))
