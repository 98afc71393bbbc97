"""The text jobs over a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import conversation_trie, decontaminate, likelihood, packing, pages, periodic, shared_passages, toxicity, urls, vectors, warc
from orderloom.llm.near_duplicates import near_duplicate_groups
from orderloom.session import new_output_dir
from orderloom.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, table))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    found = decontaminate.mark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), packing.tokenizer_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and whether it would stay."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def third(id_col: str = "doc_id") -> Column:
    """A fixed share of ids, by checksum: 0, 1 or 2."""
    return F.crc32(F.col(id_col).cast("string")) % 3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels"), third() != 1)
    scored = docs.select("doc_id", (third() == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


URL_RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
             urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or through its aliases."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    text = pages.extract_main_text(F.col("html"))
    return read(spark, folder, "pages").select("page_id", "url", text.alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return likelihood.text_likelihood(read(spark, folder, "documents"), held_out)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vectors.link_vectors(read(spark, folder, "embeddings"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How each document repeats itself: its longest run and digests of all runs and of the
    text without the repetition."""
    found = periodic.mark_repetition(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversation openings, with a digest of the conversations that end at each node."""
    nodes, ends = conversation_trie.prefix_trie(turns, conversations)
    digests = conversation_trie.end_digests(ends)
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        *nodes.columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    kept = shared_passages.remove_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
