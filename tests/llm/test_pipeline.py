"""The corpus pipeline over a small corpus with planted documents. The planted texts and addresses are made up for the test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from terrastat.sources.tables import read_table


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, small, tmp_path):
    docs = read_table(spark, small, "documents")
    items = read_table(spark, small, "benchmark")
    long = docs.where("lang = 'en' and size(split(text, ' ')) between 60 and 200").orderBy("doc_id").limit(3).collect()
    item = items.where("size(split(text, ' ')) > 30").orderBy("item_id").first()["text"]
    words = long[0]["text"].split()
    copy = " ".join([*words[:-1], "altered"])
    half = long[1]["text"].split()[::-1]
    leak = " ".join(half[:30]) + " " + item + " " + " ".join(half[30:])
    person = " ".join(long[2]["text"].split()[::-1]) + " write to jo.doe@mail.example soon"
    base = docs.where(F.col("doc_id") == long[0]["doc_id"])
    planted = [base.withColumn("doc_id", F.lit(i).cast(docs.schema["doc_id"].dataType)).withColumn("text", F.lit(text))
               for i, text in ((900_001, copy), (900_002, leak), (900_003, person), (900_004, None), (900_005, "12 34"))]
    for row in planted:
        docs = docs.unionByName(row)
    docs = docs.withColumn("_found", F.lit(1)).withColumn("_id", F.lit("x"))
    folder = str(tmp_path)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    items.write.parquet(os.path.join(folder, "benchmark.parquet"))

    kept, gone = read_table(spark, folder, "documents"), {}
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, kept, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        left = {r["doc_id"] for r in kept.select("doc_id").collect()}
        gone[name], ids = ids - left, left
    assert {900_004, 900_005} <= gone["language"]
    assert 900_001 in gone["near duplicates"] and 900_002 in gone["benchmark items"]
    assert not gone["personal data"] and long[0]["doc_id"] in ids
    text = kept.where("doc_id = 900003").first()["text"]
    assert "[EMAIL]" in text and "jo.doe" not in text

    name, pack = corpus_pipeline.STAGES[-1]
    packed = pack(spark, kept, folder).groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert packed <= 2048
