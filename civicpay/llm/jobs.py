"""The text operators applied to the whole tables of a data folder.

Every job takes ``(spark, folder)``, reads the tables it needs from the folder and returns one
row per document, page, query vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpay.llm import (
    alignment, exact_copies, language_models, main_text, near_copies, packing, pieces, secrets, token_files, top_k,
    toxicity, trie, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files and return each as the files hold it."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, folder, "documents")))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that is kept of its group of equal texts."""
    return exact_copies.mark_copies(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    docs = _table(spark, folder, "documents").select("doc_id", near_copies.fingerprint().alias("fingerprint"))
    return near_copies.link_near_copies(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of pieces, digests of their ids and of the decoded text, and their places.

    Piece i stands for bytes ``bounds[i]`` to ``bounds[i + 1]`` of the text.
    """
    return pieces.encode_pieces(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "bounds")


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, _table(spark, folder, "labels")).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: their number by format, and all places in order."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda span: span["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, _, _ in secrets.FORMATS),
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to those labelled as good, by cross-entropy difference.

    Labels of held-out documents are not used, so that the scores can be judged on them.
    """
    good = _table(spark, folder, "labels").filter((F.col("quality") == 1) & ~toxicity.held_out()).select(
        F.col("doc_id").cast("long"))
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return language_models.score_likeness(docs, targets=good).select(
        "doc_id", toxicity.held_out().alias("held_out"), "n_tokens", "target_loss", "background_loss", "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how usual their links are."""
    return alignment.score_alignment(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to WARC archives and return each as the archives hold it."""
    return warc.whole_records(warc.read_warc(warc.write_warc(_table(spark, folder, "pages")))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of all conversations' common beginnings, with a digest of those that end at each."""
    nodes, endings = trie.build_trie(turns, conversations)
    return trie.add_ending_digests(nodes, endings).drop("node")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every vector whose id is divisible by 50."""
    return top_k.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
