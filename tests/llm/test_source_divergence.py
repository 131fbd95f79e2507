"""Distances between sources against counting in plain Python; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from harvestlake.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, most):
    used, documents, result = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in used}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        counts = {source: {t: n[t] for t in kept} for (of, source), n in used.items() if of == lang}
        counts[None] = {t: sum(n[t] for n in counts.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()} for s, c in counts.items()}
        for source in counts.keys() - {None}:
            own = share[source]
            pairs = [(-sum(abs(own[t] - share[o][t]) for t in kept), o) for o in counts if o not in (None, source)]
            terms = [(share[None][t] - own[t], t) for t in kept if counts[source][t] and own[t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


def test_report_equals_counting_by_hand(spark):
    pick = random.Random(1)
    words = ["The", "the", "Été", "été", "x1y", "under_score", "naïve", "a", "b", "c", "d", "\0nul"]
    rows = [(" ".join(pick.choices(words, range(1, 13), k=pick.randrange(12))), pick.choice(["en", "fr", None]), f"s{pick.randrange(4)}")
            for _ in range(200)] + [(None, "en", None), ("", "de", "s1"), ("only", "de", "s2"), (None, "xx", "s1")]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    for least, most in ((1, 3), (12, 50)):
        got = [tuple(r) for r in source_divergence.source_divergence(docs, least, most).collect()]
        assert len(got) == len(set(got)) and set(got) == by_hand(rows, least, most)
    assert source_divergence.source_divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_beyond_64_bits():
    counts, totals = np.array([5, 3 * 10**14, 10**15]), np.array([10**15 + 7] * 3)
    assert source_divergence.scaled_shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_counts_held_by_a_task_are_bounded(monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTS_HELD", 3)
    batch = pa.record_batch({"text": ["a b", "a c a"], "lang": ["en", "en"], "source": ["s", "s"]})
    found = Counter()
    for part in source_divergence.count_batches([batch, batch]):
        for row in part.to_pylist():
            found[row["term"], "n"] += row["n"]
            found[row["term"], "docs"] += row["docs"]
    assert found == {("a", "n"): 6, ("a", "docs"): 4, ("b", "n"): 2, ("b", "docs"): 2, ("c", "n"): 2, ("c", "docs"): 2, ("", "docs"): 4, ("", "n"): 0}
