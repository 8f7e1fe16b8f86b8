"""From raw documents to training sequences: the stages of corpus preparation, in order.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with their columns; the
last one returns the packed pieces. The stages lower the session's Arrow batch size, see ``with_small_batches``.
``run`` writes every stage's result as Parquet to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm import languages, minhash, packing, phrases, secrets
from stressline.llm.storage import stored
from stressline.sources.tables import read_table

# Whole texts go to Python in batches of so many documents; Spark's default of 10,000 holds tens of megabytes at
# once in the executor and again in each of its Python workers.
BATCH_DOCUMENTS = 1000
# Batches also end at so many bytes: long texts and rows of the passage index take megabytes each, and tasks that read
# large files would gather dozens of them.
BATCH_BYTES = 4_000_000


def with_small_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batches to ``BATCH_DOCUMENTS`` rows and ``BATCH_BYTES``; smaller settings stay."""
    for name, most in (("maxRecordsPerBatch", BATCH_DOCUMENTS), ("maxBytesPerBatch", BATCH_BYTES)):
        setting = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(spark.conf.get(setting).removesuffix("b")) <= most:
            spark.conf.set(setting, most)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: NULL texts and texts without a letter.

    The languages are learned from the labelled documents. A document without a ``lang`` gets the predicted one.
    """
    with_small_batches(spark)
    rows = docs.select(F.struct("*").alias("document"), F.col("text"))
    labelled = languages.label_languages(rows, languages.learn_languages(docs))
    document = F.col("document")
    fields = {c: document[c] for c in docs.columns} | {"lang": F.coalesce(document["lang"], F.col("lang_pred"))}
    return labelled.where(F.col("lang_pred") != languages.UNKNOWN).select(*[value.alias(c) for c, value in fields.items()])


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest doc_id."""
    with_small_batches(spark)
    dropped = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which at least one word in twenty lies in a benchmark passage."""
    with_small_batches(spark)
    found = phrases.with_contamination(phrases.find_passages(docs, read_table(spark, tables_dir, "benchmark")))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by labels; every document stays."""
    with_small_batches(spark)
    return secrets.mask_secrets(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenised pieces of the documents and their places in training sequences."""
    with_small_batches(spark)
    return packing.pack(packing.tokenize(docs, packing.read_tokenizer()))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed training sequences of all documents under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
