"""The corpus operators over a folder of landed tables, with production settings.

Every function takes the session and a folder and returns the full result for all rows.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostlake.llm import benchmarks, credentials, licences, neighbours, personal, quality, toxicity, urls
from roostlake.llm.clustering import cluster_vectors
from roostlake.llm.jaccard import similar_texts
from roostlake.llm.pieces import PieceCodec, with_token_counts
from roostlake.llm.resampling import resample
from roostlake.sources.tables import table_path

#: Hosts and paths that are always let in or kept out; the longest that fits wins.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Longest text that a training batch takes, in tokens.
TOKEN_LIMIT = 4096
#: Share of a licence notice that a text must hold to carry its label.
NOTICE_SHARE = 0.8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    codec = PieceCodec(docs, piece_model())
    coded = docs.withColumn("ids", codec.encode(F.col("text")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                        codec.decode(F.col("ids")).eqNullSafe(F.col("text")).alias("restored"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawler may keep each page, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return personal.personal_data_summary(personal.find_personal_data(docs, model=personal.fit_candidate_model(docs)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the batch limit."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = with_token_counts(docs.withColumn("n_bytes", F.octet_length("text").cast("long")), piece_model())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many of them look live."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return credentials.credential_summary(credentials.find_credentials(docs, ["doc_id"]))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and which are toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, table(spark, folder, "labels"))
    return toxicity.with_severity(docs, model).select("doc_id", "toxicity.severity", "toxicity.toxic")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document.

    A fifth of the ids, by their checksum, never serves for learning, so accuracy can be measured there.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text")
    vote = quality.fit_vote(docs, table(spark, folder, "labels").where(~held_out))
    scored = quality.with_quality(docs, vote)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document contains, with its similarity and place."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = benchmarks.with_leaks(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts(table(spark, folder, "documents")).drop("text_key", "group_key")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes.

    ``base_labels`` come from the four names that most texts use; ``labels`` adds other names and
    notices that are quoted nearly whole.  ``score`` is the share of the best covered name or notice.
    """
    docs = licences.with_licences(table(spark, folder, "documents").select("doc_id", "text"))
    usual = F.filter("licences.names", lambda n: n["label"].isin(*licences.NAMES.values()))
    found = docs.select("doc_id", "licences", usual.alias("usual"))
    labels = lambda hits: F.transform(hits, lambda h: h["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    quoted = F.filter("licences.notices", lambda n: n["share"] >= NOTICE_SHARE)
    starts = F.transform("usual", lambda n: n["start"])
    shares = F.transform("licences.notices", lambda n: n["share"])
    return found.select(
        "doc_id", F.col("licences.words").alias("n_words"), F.size("usual").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), listed(labels("usual")).alias("base_labels"),
        listed(F.concat(labels("licences.names"), labels(quoted))).alias("labels"),
        F.when(F.size("licences.names") > 0, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they read like the benchmark's texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors."""
    return cluster_vectors(table(spark, folder, "embeddings"))
