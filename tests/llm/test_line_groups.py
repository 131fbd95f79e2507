"""How lines of one group are found without comparing all lines that share a passage. All lines are made up for the tests."""

import random

import pyarrow as pa

from harvestlake.llm import line_dedup


def text(pick: random.Random, length: int) -> str:
    return "".join(pick.choice("abcdefghijklmnoé ") for _ in range(length))


def edited(pick: random.Random, line: str, times: int) -> str:
    letters = list(line)
    for _ in range(times):
        at = pick.randrange(len(letters) + 1)
        letters[at : at + pick.randrange(2)] = pick.choice(["", "a", "é", "😀"])
    return "".join(letters)


def test_lines_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    pick, compared = random.Random(1), []
    passage = text(pick, 300)
    lines = [text(pick, 60) + passage for _ in range(200)]
    copies = [edited(pick, line, 2) for line in lines[:20]]
    table = spark.createDataFrame([(x,) for x in lines + copies], "line string").selectExpr(
        "xxhash64(line) AS id", "xxhash64(length(line), line) AS check", "line")

    def verify(*limits, real=line_dedup.verify):
        check = real(*limits)

        def every_pair(batches):
            for batch in batches:
                near = next(check(iter([batch])))
                yield near
                yield pa.RecordBatch.from_pydict({"a": [-1] * batch.num_rows, "b": [-1] * batch.num_rows}, near.schema)
        return every_pair

    def saved(df, purpose, save=line_dedup.saved):
        rows = save(df, purpose)
        if purpose != "similar-lines":
            return rows
        compared.append(rows.where("a = b").count())
        return rows.where("a <> b")

    monkeypatch.setattr(line_dedup, "verify", verify)
    monkeypatch.setattr(line_dedup, "saved", saved)
    groups = {}
    for row in line_dedup.similar_lines(table).collect():
        groups.setdefault(row.root, set()).add(row.id)
    ids = {row.line: row.id for row in table.collect()}
    assert sorted(map(sorted, groups.values())) == sorted(sorted((ids[a], ids[b])) for a, b in zip(lines, copies) if a != b)
    assert compared[-1] < len(lines)


def test_near_lines_share_a_hash():
    pick = random.Random(2)
    for most in (1, 2, 3):
        lines = [text(pick, pick.randrange(1, 150)) for _ in range(2000)]
        both = lines + [edited(pick, line, most) for line in lines]
        batch = pa.RecordBatch.from_pydict({"id": list(range(len(both))), "line": both})
        hashes = [h for found in line_dedup.letter_pair_hashes(most)(iter([batch])) for h in found.column("hashes").to_pylist()]
        assert all(set(a) & set(b) for a, b in zip(hashes, hashes[len(lines):]))
        long = [set(h) for h, line in zip(hashes, lines) if len(line) > 100]
        assert sum(bool(a & b) for a, b in zip(long, long[1:])) < len(long) / 100


def test_distance_does_not_depend_on_common_ends():
    pick = random.Random(3)
    a = [text(pick, pick.randrange(30)) for _ in range(2000)]
    b = [edited(pick, line, pick.randrange(5)) for line in a]
    short = line_dedup.without_common_ends(a, b)
    assert sum(map(len, short[0])) < sum(map(len, a)) / 2
    for most in range(4):
        assert line_dedup.within_distance(*short, most).tolist() == line_dedup.within_distance(a, b, most).tolist()
