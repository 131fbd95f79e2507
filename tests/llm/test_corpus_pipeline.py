"""The stages of the corpus pipeline, on documents made up for the tests."""

import corpus_pipeline
from harvestlake.llm.tables import saved


def test_encoded_documents_keep_the_mixed_order(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "repeat('word ', int(1 + id % 7 * 40)) AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    # The later a file's rows stand in the mix, the larger it is, so that it is read first.
    files = saved(mixed.repartitionByRange(6, "position").selectExpr(
        "doc_id", "repeat(text, int(1 + position / 150)) AS text", "source", "position"), "mixed")
    encoded = corpus_pipeline.encode(spark, files, "")
    assert [r.doc_id for r in encoded.collect()] == order
    assert [r.doc_id for r in saved(encoded, "encoded").orderBy("position").collect()] == order
