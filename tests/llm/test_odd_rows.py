"""Every operator gives one row for each odd row, and none for an empty table."""

import numpy as np
import pytest

from harvestlake.llm import (
    bpe, byte_bpe, fingerprints, line_dedup, quality_rules, repeated_passages, secret_scan, simhash, source_mixing, token_counts, toxicity,
)
from harvestlake.llm.tables import tokenizer_file

MODEL = toxicity.SubwordModel(np.zeros(1 << toxicity.BUCKET_BITS, np.float32), 0.0)

OPERATORS = {
    "repeated lines": lambda d, _: line_dedup.find_repeated_lines(d),
    "without repeated lines": lambda d, _: line_dedup.drop_repeated_lines(d),
    "mixed": lambda d, _: source_mixing.mix_sources(d, block_rows=2),
    "mixed by weights": lambda d, _: source_mixing.mix_sources(d, {"s0": 1.0, "absent": 2.0}, block_rows=2),
    "toxicity": lambda d, _: toxicity.score(d, MODEL),
    "secrets": lambda d, _: secret_scan.find_secrets(d),
    "repeated passages": lambda d, _: repeated_passages.remove_repeats(d),
    "tokens": lambda d, _: bpe.encode_documents(d, tokenizer_file("word_bpe_49k.json")),
    "byte tokens": lambda d, _: byte_bpe.encode_documents(d, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    "token counts": lambda d, folder: token_counts.count_tokens(d, tokenizer_file("piece_bpe_32k.model"), folder),
    "quality": lambda d, _: quality_rules.rate_quality(d),
    "near duplicates": lambda d, _: simhash.near_duplicates(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each(spark, scratch, odd_docs, no_docs, name):
    got = OPERATORS[name](odd_docs, scratch).select("doc_id").collect()
    key = lambda i: (i is None, i)
    assert sorted((r.doc_id for r in got), key=key) == sorted((r.doc_id for r in odd_docs.collect()), key=key)
    assert OPERATORS[name](no_docs, f"{scratch}/none").collect() == []


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_texts(odd_docs.where("doc_id > 0"), ["doc_id"]).collect()}
    assert got[1] == got[7] and got[5] == got[6] and got[2] == got[3] == got[4] and len(got) == 10
    assert fingerprints.fingerprint_texts(no_docs, ["doc_id"]).collect() == []


def test_filters_pass_rows_on_unchanged(odd_docs, no_docs):
    for keep in (quality_rules.keep_good, simhash.keep_one_of_each_group):
        kept = keep(odd_docs)
        assert kept.columns == odd_docs.columns and keep(no_docs).collect() == []
        assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in odd_docs.collect()}
    kept = [r.doc_id for r in simhash.keep_one_of_each_group(odd_docs).collect()]
    assert {1, 2, 5} <= set(kept) and not {3, 4, 6, 7} & set(kept) and kept.count(8) == 1
