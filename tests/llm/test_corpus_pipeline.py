"""The corpus pipeline from end to end, stage by stage, on the smallest tables."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    handed_on = []
    stages = [
        (name, lambda s, docs, folder, stage=stage: handed_on.append(docs) or stage(s, docs, folder)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    out = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert all(d.columns == docs.columns for d in handed_on)
    counts = [d.count() for d in handed_on]
    assert counts[0] == docs.count() and counts == sorted(counts, reverse=True)
    assert counts[1] >= 0.97 * counts[0]  # all texts are in the learned languages
    assert out.count() == counts[-1] > 0 and out.where("piece_ids is null and text is not null").isEmpty()
    # Made-up text in a language that no labelled document has.
    foreign = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "lang": F.lit(None).cast("string")})
    foreign = foreign.withColumn("text", F.lit("stary dom stoi nad rzeką i dzieci często się tam bawią latem"))
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(foreign), tables)
    assert kept.where("doc_id = -1").isEmpty() and kept.count() == counts[1]
