"""From raw documents to training ids: filter, deduplicate, decontaminate, redact and encode.

Each stage reads all that the one before kept, and is written before the next one starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostlake.llm import benchmarks, credentials, toxicity
from roostlake.llm.catalog import piece_model, table
from roostlake.llm.jaccard import similar_texts
from roostlake.llm.pieces import PieceCodec
from roostlake.llm.spans import redact
from roostlake.session import discard, stage


def _free(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not use; names do not tell small and capital letters apart."""
    used = {column.lower() for column in docs.columns}
    while name.lower() in used:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic.  Null and empty texts are not; repeated rows are judged alike."""
    verdict = _free(docs, "toxicity")
    model = toxicity.fit_severity(docs, table(spark, sf_dir, "labels"))
    return toxicity.with_severity(docs, model, out=verdict).where(~F.col(verdict)["toxic"]).drop(verdict)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    A row that is repeated with the same id and text is one document.  Documents without words
    have no copies; all of them stay.
    """
    key = _free(docs, "text_key")
    rows = stage(similar_texts(docs), "copies")
    same = rows.groupBy("doc_id", "text_key", "group_key").agg(F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    chosen = (same.where("group_key IS NOT NULL").groupBy("group_key").agg(first).select("group_key", "first.doc_id", "first.text_key")
              .join(same.select("group_key", F.col("doc_id").alias("id"), F.col("text_key").alias("text"), "times"), "group_key")
              .where(F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("text")))
              .select("doc_id", "text_key", "times").union(same.where("group_key IS NULL").select("doc_id", "text_key", "times")))
    own_id, own_text, number = (_free(docs, name) for name in ("chosen_id", "chosen_text", "times"))
    chosen = stage(chosen.select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_text), F.col("times").alias(number)), "chosen")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    match = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(key) == F.col(own_text))
    once = keyed.join(chosen.where(F.col(number) == 1), match, "left_semi")
    repeated = keyed.join(chosen.where(F.col(number) > 1), match, "left_semi").dropDuplicates(["doc_id", key])
    discard(rows)
    return once.union(repeated).drop(key)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy, also an edited one, of any benchmark item.  Null and empty texts hold none."""
    leaks = _free(docs, "leaks")
    found = benchmarks.with_leaks(docs, table(spark, sf_dir, "benchmark"), out=leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that look live replaced by their kind in brackets.

    Null texts stay null, and repeated rows are all kept.
    """
    own_text, live = _free(docs, "found_text"), _free(docs, "live_spans")
    found = credentials.find_credentials(docs, []).where(F.size("live") > 0)
    spans = found.select(F.col("text_key").alias(own_text), F.col("live").alias(live)).dropDuplicates([own_text])
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    joined = docs.join(spans, key == F.col(own_text), "left")
    cleaned = F.when(F.col(live).isNotNull(), redact(F.col("text"), F.col(live))).otherwise(F.col("text"))
    result = joined.withColumn("text", cleaned)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(F.col(live).isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return result.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids (column ``ids``, which replaces one of that name) in place of the texts; null for null."""
    return docs.withColumn("ids", PieceCodec(docs, piece_model()).encode(F.col("text"))).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("credentials", redact_credentials),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        before, docs = docs, stage(step(spark, docs, sf_dir), name)
        discard(before)
    return docs
