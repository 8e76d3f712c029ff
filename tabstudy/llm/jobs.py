"""The corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.llm import decontamination, mixing, packing, page_text, quality, sharding, simhash, token_files, toxicity, vectors
from tabstudy.llm.labels import labelled_sample
from tabstudy.sources.tables import read_table
from tabstudy.storage import checkpointed, new_version_id, shared_root

# Labelled documents of each class that a toxicity model is fitted to.
TOXICITY_ROWS = 1500
# Labelled documents of each class that a quality model is fitted to.
QUALITY_ROWS = 1000
# Documents that score this much are toxic.
TOXIC_FROM = 0.7
# Token id that closes each document.
END_ID = 2
# Token id that closes each document in packed sequences, and the tokens of a sequence.
PACKED_END_ID = 1
PACKED_TOKENS = 2048
# The mix: source weights by turns, its words as a share of all words, and the most a document repeats.
MIX_PATTERN = (5, 2, 1)
MIX_SCALE = 1.5
MIX_REPEATS = 2
SHARDS = 40
# Vectors with this cosine are near-duplicates.
VECTOR_COSINE = 0.93


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id it links to, directly or through others."""
    classes = simhash.near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def _learnable(labels: DataFrame) -> DataFrame:
    """The labels a classifier may see: two thirds of the ids, the rest is held out."""
    return labels.where(~held_out("doc_id"))


def held_out(id_col: str) -> Column:
    """True for the third of ids that classifiers are judged on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def fitted_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model fitted to about ``TOXICITY_ROWS`` labelled documents of each class at most."""
    labels = _learnable(read_table(spark, folder, "labels"))
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", TOXICITY_ROWS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and whether it reaches the rejection threshold."""
    docs = read_table(spark, folder, "documents")
    model = fitted_toxicity(spark, folder, docs)
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the place and extent."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files, then list what the files hold of each."""
    return tokenized(spark, read_table(spark, folder, "documents"), folder)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents: its place in document and sequence, and a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, tokenizer, PACKED_END_ID, PACKED_TOKENS)
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_digest(tokens: DataFrame) -> DataFrame:
    """Each document's place in the token stream, and a checksum of its ids."""
    return tokens.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, against its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(checkpointed(docs), MIX_PATTERN, MIX_SCALE, MIX_REPEATS, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; shards match the sources' mixture."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.interleaved_shards(docs, SHARDS, "source", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model fitted to at most about ``QUALITY_ROWS``
    labelled documents of each class."""
    docs = read_table(spark, folder, "documents")
    labels = _learnable(read_table(spark, folder, "labels"))
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", QUALITY_ROWS))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near-duplicates with its label, and whether it stands for its group."""
    found = vectors.near_vectors(read_table(spark, folder, "embeddings"), VECTOR_COSINE)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below the rejection threshold."""
    model = fitted_toxicity(spark, folder, docs)
    return docs.where(toxicity.toxicity(model, "text") < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that repeat no benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's word budget takes it."""
    columns = docs.columns
    sized = docs.withColumn("__size", mixing.word_count("text"))
    taken = mixing.mix_sources(sized, MIX_PATTERN, MIX_SCALE, MIX_REPEATS, "__size", prefix="__").where(F.col("__times") > 0)
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token files and list what they hold of each."""
    files = f"{shared_root(spark)}/tabstudy/tokens/{new_version_id()}"
    token_files.write_token_files(docs, files, default_tokenizer(), END_ID)
    return token_digest(token_files.read_token_files(spark, files))
