"""Turns documents into token files for training, stage by stage.

Each stage takes a session, the documents so far and the folder of the tables.
All but the last return documents with the same columns; the last writes the
token files and returns where each document is in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import decontamination, mixing, quality_classifier, similar_documents, token_files
from chartlake.llm.queries import WORD, source_targets, table
from chartlake.session import materialize, scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad. Null and empty texts score as empty ones."""
    model = quality_classifier.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(quality_classifier.quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % the same."""
    return similar_documents.keep_one_of_each(docs, percent=80, width=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = decontamination.load_items(table(spark, folder, "benchmark"))
    return docs.where(F.size(decontamination.find_items(spark, items, text=F.col("text"))) == 0)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them: rows repeat or go."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    quotas = {s: target for s, (_, target) in source_targets(sized).items()}
    sources, row = F.array("source"), F.struct("*").alias("row")
    rows = docs.select(row, "doc_id", "source", size.alias("size"))
    mixed = mixing.plan_mix(sized, quotas, sources).copies(rows, sources)
    return mixed.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, and where each document is in them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = file.read()
    # Workers still hold memory of earlier stages, so they remember fewer words. Later jobs need that memory again.
    files = token_files.write_token_files(docs, scratch_path(spark, "tokens"), rules, max_words=700_000, kept_words=100_000)
    return token_files.read_documents(spark, files)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of the folder. Each result is stored before the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
