"""Text-corpus jobs: each reads whole tables below ``root`` and returns one row per document or piece."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicat.llm import decontaminate, hamming, language, licenses, markov, neardup, packing, personal, quality, repeats, tokenfiles
from sonicat.llm.tokens import tokenizer_file
from sonicat.workspace import run_dir


#: Documents whose quality score is lower are rejected.
KEEP_SCORE = 0.3


def _remainder(parts: int):
    """Which of ``parts`` equal shares a document falls into, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


#: Rows that Spark hands to Python at a time; its own default suits short rows, not texts.
BATCH_ROWS = 1500


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table below ``root``. Also limits the session's Arrow batches to ``BATCH_ROWS`` rows, to keep texts in memory few."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting)) > BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items'."""
    found = decontaminate.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    ends = F.filter("hit_runs", lambda x, i: i % 2 == 1)
    starts = F.filter("hit_runs", lambda x, i: i % 2 == 0)
    total = lambda a: F.aggregate(a, F.lit(0).cast("bigint"), lambda s, x: s + x)
    return found.select(
        "doc_id",
        "n_words",
        (total(ends) - total(starts)).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_runs") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to memory-mappable files and describe what they hold."""
    docs = table(spark, root, "documents")
    listed = tokenfiles.write_token_files(docs, run_dir(spark, "tokens"), tokenizer_file())
    read = tokenfiles.read_token_files(spark, listed, id_type=docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document's text is of good quality, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = _remainder(5) == 0
    model = quality.train(docs, labels.where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of those that name theirs."""
    docs = table(spark, root, "documents")
    held_out = _remainder(4) == 2
    model = language.train(docs.where(~held_out))
    named = language.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, word for word or in a notice with typing errors."""
    found = licenses.find_notices(table(spark, root, "documents"))
    sure = F.transform("notices", lambda x: 1 - x["errors"] / (x["end"] - x["start"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined("phrases.label").alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(sure), F.lit(0.0))).alias("score"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors whose binary codes are nearest to those of every hundredth vector."""
    codes = hamming.binary_codes(table(spark, root, "embeddings"))
    return hamming.nearest_codes(codes, codes.where(F.col("vec_id") % 100 == 0))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, word by word and under a hidden Markov model of nine tenths of the documents."""
    docs = table(spark, root, "documents")
    scored = markov.score_texts(docs, _remainder(10) != 0)
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return neardup.near_duplicates(table(spark, root, "documents"), similarity=(85, 100))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats strings of 100 bytes from earlier in the corpus, and what is left of it."""
    found = repeats.repeated_spans(table(spark, root, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The e-mail and IP addresses, card and phone numbers in each document: sure ones by kind, and all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.train(docs))
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("personal", lambda s: s["sure"])
    counts = [F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(place(sure), 256).alias("base_sha256"), place(F.col("personal")).alias("spans"))
