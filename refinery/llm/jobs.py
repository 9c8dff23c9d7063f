"""One job per task over a folder of Parquet tables: ``documents``, ``pages``,
``embeddings`` and ``labels``.  Each takes the session and the folder and returns
a DataFrame; the operators in the other modules do the work."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (
    compression_quality,
    credentials,
    decontamination,
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    pieces,
    quality_rules,
    similarity_join,
    url_filter,
    vector_search,
)

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = main_text.add_main_text(pages)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address, by rule or by its host's neighbourhood."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors of every fiftieth embedding, by inner product of
    components in steps of 1/256."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.scaled(F.col("embedding"), 256).alias("vector"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def source_weights(sources: list[str | None]) -> list[int]:
    """3, 1, 2, repeating along the sorted sources."""
    return [SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, source_weights).select("doc_id", "mix.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = compression_quality.add_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    groups = similarity_join.alike_groups(docs, spark, size=3, percent=90)
    return groups.select("doc_id", F.col("n_shingles").cast("long"), F.col("group_id").alias("component_id"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines that many documents share are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, spark)
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept_text").cast("binary"), 256).alias("kept_sha256"))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and random tokens, live or copied by how many hold them."""
    found = credentials.find_credentials(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = credentials.written_spans
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        written(F.concat("found", "live", "copied")).alias("spans"), F.size("live").cast("long").alias("n_live"), "n_copied",
        F.size("copied").cast("long").alias("n_copied_tokens"),
    )


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text.
    The model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless given."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = read_model(model_file)
    coded = pieces.decode(pieces.encode(docs, model), model, result="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), same.alias("restored"), "ids")


def read_model(model_file: str | None = None) -> bytes:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document passes all rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(docs, measures=counts)
    failed = F.expr("judged.n_words < 50 OR 100 * judged.n_repeat_words > 50 * judged.n_words")
    return judged.select(
        "doc_id", *(f"judged.{c}" for c in counts), failed.alias("base_failed"),
        F.col("judged.rejected_by").isNull().alias("kept"), "judged.rejected_by",
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark").select("item_id", "text"), spark)
    listed = F.sha2(F.array_join("hits.items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        listed.alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"), "hits.starts", "hits.ends",
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by shared rare terms."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return lexical_search.rank_documents(docs, _table(spark, folder, "benchmark").select("item_id", "text"), spark)
