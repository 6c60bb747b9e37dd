"""The operators applied to whole tables of a folder.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    decontamination, language, license_notices, mixing, ngram_model, quality_classifier, quality_rules, repeated_lines, similar_documents, source_divergence,
    token_files, warc,
)
from chartlake.session import materialize, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
QUALITY_THRESHOLD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(doc_id: Column, parts: int) -> Column:
    """Which of so many parts of the documents an id falls in."""
    return F.crc32(doc_id.cast("string")) % parts


def source_targets(sized: DataFrame, max_repeats: int = 3, most: int = 10_000) -> dict[str | None, tuple[int, float]]:
    """Size and target of each source: weights 1, 2, 3, 1, ... in code point order, null last."""
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(most + 1).collect()
    if len(sums) > most:
        raise ValueError(f"more than {most} sources")
    sizes = {r.source: r.size for r in sorted(sums, key=lambda r: (r.source is None, r.source or ""))}
    targets = mixing.share_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(sizes)}, max_repeats)
    return {s: (sizes[s], targets[s]) for s in sizes}


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's size and target."""
    docs = table(spark, folder, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = source_targets(sized)
    mix = mixing.plan_mix(sized, {s: t for s, (_, t) in targets.items()}, F.array("source")).copies(sized, F.array("source"))
    known = spark.createDataFrame([(s, *x) for s, x in targets.items()], "name string, source_size long, target double")
    return mix.join(known, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = table(spark, folder, "documents")
    held_out = _share(F.col("doc_id"), 3) == 1
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def encode_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns where each one is in them."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = file.read()
    files = token_files.write_token_files(table(spark, folder, "documents"), scratch_path(spark, "tokens"), rules)
    return token_files.read_documents(spark, files)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    phrases, notices = license_notices.PHRASES, license_notices.NOTICES
    wanted = {label: phrases.get(label, []) + notices.get(label, []) for label in {**phrases, **notices}}
    base = [p for some in phrases.values() for p, _ in some]
    found = table(spark, folder, "documents").select("doc_id", license_notices.find_notices(wanted).alias("f")).select("doc_id", "f.*")
    found = found.withColumn("base", F.filter("matches", lambda m: m["notice"].isin(base)))
    starts = F.transform("base", lambda m: m["first_word"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"), "matches",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_classifier.fit(docs, labels.where(_share(F.col("doc_id"), 4) != 2))
    scored = docs.select("doc_id", (_share(F.col("doc_id"), 4) == 2).alias("held_out"), quality_classifier.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier place."""
    return repeated_lines.remove_repeated_lines(table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    items = decontamination.load_items(table(spark, folder, "benchmark"))
    found = table(spark, folder, "documents").select("doc_id", F.explode(decontamination.find_items(spark, items)).alias("m"))
    return found.select("doc_id", "m.*")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    measured = materialize(docs.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("stats")), "text-statistics")
    labelled = measured.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    rules = quality_rules.learn_rules(labelled)
    rule = quality_rules.rejected_by(rules)
    failed = (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))
    return measured.select(
        "doc_id", *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"), "stats.n_capitals", "stats.n_lines",
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents.similar_documents(table(spark, folder, "documents"), percent=90, width=3)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and returns what the archives' records say."""
    archives = warc.write_archives(table(spark, folder, "pages"), scratch_path(spark, "warc"))
    number = lambda name: F.expr(f"nullif(substring({name}, {len(warc.RECORD_ID) + 1}), '')").cast("long")
    return warc.read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"),
        number("refers_to").alias("refers_to"), "url",
    )


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document by a language model of those that aren't held out."""
    docs = table(spark, folder, "documents")
    held_out = _share(F.coalesce("doc_id", F.lit(0)), 7) == 2
    model = ngram_model.fit(docs.where(~held_out))
    return ngram_model.score_texts(model, docs).withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
