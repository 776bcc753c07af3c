import os

import pyarrow.parquet as pq

import corpus_pipeline
from ledgerlake.llm import mixing, near_dedup


def test_stages_keep_columns_and_drop_copies(spark, sf01):
    docs = spark.read.parquet(os.path.join(os.path.dirname(sf01), "sf0.001", "documents.parquet"))
    folder = os.path.join(os.path.dirname(sf01), "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    ids = [row["doc_id"] for row in result.select("doc_id").collect()]
    assert 0.5 * docs.count() < len(ids) == len(set(ids))
    kept = docs.where(docs["doc_id"].isin(ids))
    assert near_dedup.find_near_copies(kept).where("class_size > 1").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_encoded_documents_are_in_mix_order(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # for several files
    rows = [(i, f"s{i % 3}", f"word{i} " * (500 + 37 * i % 900)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    try:
        corpus_pipeline.encode(spark, docs, "").write.parquet(str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "out").glob("part-*.parquet"))
    found = [tuple(row.values()) for file in files for row in pq.read_table(file, columns=["mix_slot", "mix_offset", "doc_id"]).to_pylist()]
    mixed = mixing.mix_sources(docs, size_power=mixing.DAMPED).select("mix_slot", "mix_offset", "doc_id").collect()
    assert len(files) > 1 and found == sorted(map(tuple, mixed))
