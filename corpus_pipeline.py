"""A training corpus from the ``documents`` table: cleaned, deduplicated, mixed and encoded.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)`` and
returns a DataFrame; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import jobs, mixing, pieces, secrets, simhash, toxicity
from martlake.llm.text import word_count
from martlake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.drop_toxic(docs, jobs.learned_toxicity(spark, docs, tables_dir), jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates one row stays, that with the smallest id; one without an id only if none has any.

    Rows are told apart by a number of their own, as ids can repeat or be missing.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(numbered, shingle_words=3, distance=3, id_column="_row").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = groups.groupBy("component").agg(first.alias("first")).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets are masked in the text; every document stays."""
    return secrets.redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document comes as often as the mix takes it: never, once or twice."""
    sized = materialize(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    plan = mixing.plan_mix(sized, F.array("source"), sized["size"], sized["doc_id"], jobs.mixed_sources)
    mixed = mixing.with_copies(docs, plan, F.array("source"), docs["doc_id"], "_copies")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, as a trainer reads them."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written and read again before the next stage."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
