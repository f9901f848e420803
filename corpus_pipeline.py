"""Training-corpus pipeline: from raw documents to a weighted mix of clean text.

Each stage takes the documents that the one before has kept and is written to
Parquet before the next begins, so a lost executor costs at most one stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/corpus-mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.decontamination import drop_leaked
from demand_engine.llm.jaccard_join import jaccard_groups
from demand_engine.llm.mixture import fair_mix
from demand_engine.llm.quality import corpus_model, score_quality
from demand_engine.llm.suffix_dedup import remove_repeats
from demand_engine.llm.texts import read_table, settle, word_count
from demand_engine.session import scratch_dir

QUALITY_THRESHOLD = 0.3
#: Bytes of the shortest passage that may not repeat; about fifty short words.
PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below the threshold."""
    model = corpus_model(spark, docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates; rows without an id stay.

    Different texts under one id are separate documents.
    """
    keyed = docs.where("doc_id is not null").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_groups(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = (groups.distinct().join(keyed.select("_row", "doc_id").distinct(), "_row").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_row")).alias("_first")).select("_first._row"))
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns).union(
        docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once; documents with no words left go."""
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    rest = remove_repeats(docs, PASSAGE_BYTES).where(~cut | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    return rest.withColumns(changed).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the weighted mix; ``copies`` says how often each one is to be used.

    Rows go through the mix whole, so missing and repeated ids do no harm.
    """
    docs = docs.drop("copies")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
                       F.struct(*docs.columns).alias("row"))
    sizes = settle(rows.drop("row"))
    return fair_mix(rows, sizes=sizes).where("copies > 0").select("row.*", "copies")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the stages' tables go to the shared scratch folder."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
