"""Named corpus jobs: each takes a session and the folder of the tables and
returns one result table over all their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm import archives, decontamination, language, main_text, mixing, near_duplicates, quality_model, quality_rules, scoring, secrets, shards
from caselens.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: stable, and independent of its content."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: per document the size
    of its set of word pairs, its group and whether it is the copy to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters
    of the labelled ones; the others are marked as held out."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.filter(_fold(4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, of which items,
    and whether that is enough to remove it; the items' ids as a digest."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by
    weight, with no source more than three times over, and into which shards."""
    mix = mixing.mixed_amounts(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "shards")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, with every document's shard and its
    place in it."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", shards.byte_size("text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "text", "source", "lang")
    placed = shards.with_shards(rows, shards.fit_tree(docs, shards=8))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a reader finds a document good, learned from four
    fifths of the labelled ones; the others are marked as held out."""
    docs = _table(spark, folder, "documents")
    rows = quality_model.measured(docs)
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    found = quality_model.scored(rows, quality_model.fit(rows.filter(~held_out).join(labels, "id")))
    return found.select(F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: long enough, not mostly repetition, and good
    by the combined votes of the quality rules."""
    found = quality_rules.judged(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each pattern, all spans, and a
    digest of those found by pattern."""
    found = secrets.secrets(_table(spark, folder, "documents"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")], F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model and to plain word
    counts, both learned from four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    training = docs.filter(F.coalesce(_fold(5) != 1, F.lit(True)))
    counts = scoring.token_counts(training)
    words = scoring.frequent_words(counts)
    found = scoring.scored(docs, counts, words, scoring.fit_network(training, words))
    return found.select("doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                        F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extracted(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page and read the archives back: each page's payload,
    and the page it repeats, if any."""
    pages, place = _table(spark, folder, "pages"), scratch_dir(spark, "archives")
    found = archives.read_archives(archives.write_archives(pages, place, date="2024-01-01T00:00:00Z"), place)
    key = lambda name: F.col(name).cast(pages.schema["page_id"].dataType)
    return found.select(key("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to"))
