"""Prepare the documents of a corpus for training a language model.

Each stage takes ``(spark, docs, root)``: the documents that the stage before it
left, and the folder with the tables ``labels`` and ``benchmark``. All but the last
return documents again, with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.llm import decontaminate, neardup, packing, quality, repeats
from sonicat.llm.frames import unused
from sonicat.llm.jobs import KEEP_SCORE, table
from sonicat.llm.tokens import tokenizer_file
from sonicat.workspace import materialize, run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds to be of poor quality."""
    score = unused(docs, "quality_score")
    scored = quality.score(docs, quality.train(docs, table(spark, root, "labels")), name=score)
    return scored.where(F.col(score) >= KEEP_SCORE).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, linked from a similarity of 0.8 on, keep the document with the smallest id."""
    return neardup.drop_near_duplicates(docs, similarity=(80, 100))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove strings of 100 bytes and more that also start earlier in the corpus."""
    return repeats.remove_repeats(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of benchmark items."""
    return decontaminate.remove_contamination(docs, table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts' tokens into sequences, with every source in its share of each window."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is stored before the next begins."""
    docs = table(spark, root, "documents")
    work = run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{work}/{name}")
    return docs
