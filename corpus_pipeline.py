"""From raw documents to token ids, in five stages.

Each stage takes what its predecessor kept; ``run`` writes every stage's result
as Parquet and reads it again for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import jobs, line_dedup, mixing, pieces, quality_rules, similarity_join
from refinery.llm.scratch import Scratch


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    judged = quality_rules.judge(docs, result="__judged")
    return judged.where("__judged.rejected_by IS NULL").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; emptied ones go."""
    kept = line_dedup.drop_repeated_lines(docs, spark, result="__lines")
    text = F.col("__lines.kept_text")
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return kept.where(F.length(F.btrim(text, F.lit(" \t\n\v\f\r"))) > 0).select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Rows are told apart by a number stored with them, since documents can be
    delivered repeatedly or lack an id."""
    rows = Scratch(spark, "near-duplicates").keep(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    groups = similarity_join.alike_groups(rows.select(F.col("__row").alias("doc_id"), "text"), spark)
    members = groups.select(F.col("doc_id").alias("__row"), "group_id").join(rows.select("__row", "doc_id"), "__row")
    first = members.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources reads them, to the nearest whole time."""
    mixed = mixing.mix(docs, jobs.source_weights, result="__mix")
    times = F.when(F.col("__mix.size") > 0, F.round(F.col("__mix.taken") / F.col("__mix.size"))).otherwise(0).cast("int")
    return mixed.withColumn("__again", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text."""
    coded = pieces.encode(docs.select("doc_id", "source", "lang", "text"), jobs.read_model())
    return coded.select("doc_id", "source", "lang", F.size("ids").alias("n_pieces"), "ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("source mix", mix),
    ("pieces", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage-{k}")
    return docs
