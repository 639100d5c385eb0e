"""All stages of the corpus pipeline on a small corpus that the test makes up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    rng = random.Random(5)
    text = lambda words: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(words))
    clean = [text(60) for _ in range(80)]
    item = text(25)
    bad = {"copy": clean[0], "leak": f"{text(40)} {item} {text(40)}", "short": "too few words", "repeated": "buy this now today " * 30}
    texts = clean + list(bad.values())
    rows = [(i, t, "en", "news", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.collect()
    # The mixture stops a document short of its budget at most.
    assert {r.text for r in rows} <= set(clean) and len({r.text for r in rows}) == len(rows) >= len(clean) - 1
    assert sorted((r.shard, r.slot) for r in rows) == [(i % 16, i // 16) for i in sorted(range(len(rows)), key=lambda i: (i % 16, i // 16))]

    own = corpus_pipeline.assign_shards(spark, found.limit(5), scratch)
    assert own.columns == [*docs.columns, "own_shard", "own_slot", "shard", "slot"] and own.count() == 5
