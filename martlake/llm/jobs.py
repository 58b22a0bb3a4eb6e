"""The operators applied to the whole tables of a folder, one function per job.

Every job is a function of ``(spark, tables_dir)``.  It reads the tables it
needs from ``<tables_dir>/<name>.parquet``, runs its operator over all rows
and returns the operator's result in compact columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import balltree, hilbert, mixing, multiindex, ngrams, passages, periodic, pieces, secrets, simhash, toxicity
from martlake.llm.text import word_count
from martlake.session import materialize

TOXIC_FROM = 0.7  # score from which a document counts as toxic


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its piece ids, and the digest of the text decoded from them."""
    encoded = pieces.encode_texts(table(spark, tables_dir, "documents"), piece_model(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: findings of each pattern, a digest of them, and all spans as ``kind:start:end``."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS),
        F.sha2(joined(of(*secrets.PATTERN_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents with equal row counts, close in language, source and length."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    sharded = hilbert.hilbert_shards(docs, ["lang", "source", "n_chars"], 8, ["text_crc32", "doc_id", "size"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "curve")


def learned_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out for testing."""
    labels = table(spark, tables_dir, "labels")
    return toxicity.learn_toxicity(docs, labels.where(toxicity.id_share(labels["doc_id"], 3) != 1))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its toxicity score and verdict, and whether its label was kept from training."""
    docs = table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, learned_toxicity(spark, docs, tables_dir))
    return scored.select("doc_id", (toxicity.id_share(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its SimHash in hexadecimal digits and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def mixed_sources(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Target words: half as many again as there are, shared 3, 1, 2 in turn over the sources, none more than doubled."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    return mixing.shared_out(1.5 * sum(sizes.values()), weights, {s: 2.0 * n for s, n in sizes.items()})


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and how many words the mix takes from it."""
    docs = table(spark, tables_dir, "documents")
    docs = materialize(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    targets = []

    def quotas(sizes):
        wanted = mixed_sources(sizes)
        targets.extend((source, size, wanted[source]) for source, size in sizes.items())
        return wanted

    sources = F.array("source")
    plan = mixing.plan_mix(docs, sources, docs["size"], docs["doc_id"], quotas)
    mixed = mixing.with_copies(docs, plan, sources, docs["doc_id"], "copies")
    known = spark.createDataFrame(targets, "_source string, source_size long, target double")
    return mixed.join(F.broadcast(known), mixed["source"].eqNullSafe(known["_source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the greatest inner product, in steps of 1/256 per component."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = vectors.where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    steps = sound.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    found = balltree.top_inner_products(steps, F.col("vec_id") % 50 == 0, 5, "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector about the twenty others with the greatest inner product."""
    found = multiindex.nearest_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its log10 probability under a word model of the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = toxicity.id_share(F.col("doc_id"), 7) == 2
    model, counts = ngrams.learn_ngrams(docs.where(~F.coalesce(held_out, F.lit(False))))
    scores = ngrams.score_texts(docs, model, counts)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) the number of its runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    found = periodic.find_runs(docs, "doc_id")
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    # Lengths over periods are compared crosswise, so that no rounding decides; runs come by start and period, and the first of equals stays.
    most = F.reduce("runs", none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, with small changes at most."""
    return passages.shared_passages(table(spark, tables_dir, "documents"), least_words=50, least_alike=0.8)
