"""The whole pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once_or_more(spark, scratch):
    rng = random.Random(12)

    def prose(size):
        return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 7))) for _ in range(size))

    passage, copied = prose(40), prose(90)
    texts = [prose(80) for _ in range(30)]
    odd = [None, "", " \n", "123 456", f"{prose(20)} {passage} {prose(20)}", copied, copied, copied.replace(" ", "\n")]
    rows = [(i, text, "xx", f"s{i % 3}" if i % 5 else None, i, i) for i, text in enumerate(texts + odd)]
    schema = "doc_id long, text string, lang string, source string, _bucket int, _lang_pred int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/full/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    for name in ("full", "none"):
        spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/{name}/benchmark.parquet")

    out = corpus_pipeline.run(spark, f"{scratch}/full")
    assert out.columns == ["doc_id", "text", "lang", "source", "_bucket", "_lang_pred", "shard", "slot"]
    found = out.collect()
    assert {r.doc_id for r in found} == {*range(30), 35}
    assert all((r.text, r._bucket, r._lang_pred) == (rows[r.doc_id][1], r.doc_id, r.doc_id) for r in found)
    assert max(Counter(r.doc_id for r in found).values()) <= 2
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
