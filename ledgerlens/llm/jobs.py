"""Corpus jobs: each applies one operator, with production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.errors import MissingInputError
from ledgerlens.llm import bpe
from ledgerlens.llm.html_extraction import extract_main_text
from ledgerlens.llm.inputs import read_table, tokenizer_path
from ledgerlens.llm.language_id import LanguageFilters, identify_languages
from ledgerlens.llm.line_dedup import remove_repeated_lines
from ledgerlens.llm.packing import assemble_sequences, pack
from ledgerlens.llm.pitman_yor import score_documents
from ledgerlens.llm.quality_classifier import (
    DocumentFeatures,
    QualityClassifier,
    score_quality,
)
from ledgerlens.llm.quality_rules import QualityRules, apply_quality_rules
from ledgerlens.llm.simhash import group_near_duplicates
from ledgerlens.llm.token_pieces import DocumentTokenizer, split_into_token_chunks
from ledgerlens.llm.top_k import top_k_inner_products

SEQUENCE_TOKENS = 4096
DOCUMENT_END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Scale factor for quantizing embeddings to integers before searching.
QUANTIZATION = 256


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k matches by inner product among all quantized embeddings.

    The queries are the rows whose id is divisible by ``query_every``.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(QUANTIZATION * value))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_k_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return the token ids of each sequence."""
    chunks = _tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return assemble_sequences(pack(chunks, SEQUENCE_TOKENS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a third of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = QualityClassifier.fit(docs, labels, DocumentFeatures(metadata=["n_chars"]))
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a third of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = LanguageFilters.fit(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and count removed characters per document."""
    docs = read_table(spark, data_dir, "documents")
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", n_chars.alias("before"))
    )
    n_removed = F.col("before") - n_chars
    return deduplicated.withColumns(
        {"n_chars": n_chars, "removed_chars": n_removed}
    ).drop("before")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document and report whether it passes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, build_quality_rules(docs, data_dir)).drop(
        "text", "content_lines"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.load(spark, tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a corpus language model, holding a seventh out of training."""
    return score_documents(read_table(spark, data_dir, "documents"), _in_fold(2, of=7))


def build_quality_rules(docs: DataFrame, data_dir: str) -> QualityRules:
    """Return quality rules fitted to ``docs``, or the defaults if there is no labels table."""
    try:
        labels = read_table(docs.sparkSession, data_dir, "labels")
    except MissingInputError:
        return QualityRules()
    return QualityRules().fit(docs, labels)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks = (
        _tokenize_and_chunk(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack(chunks, SEQUENCE_TOKENS)


def _tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    tokenizer = DocumentTokenizer.load(
        docs.sparkSession, path, DOCUMENT_END_ID, by_word=True
    )
    return split_into_token_chunks(docs, tokenizer, SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Flag rows where ``crc32(str(doc_id)) % of == fold``. Null ids belong to no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % of
    return assigned_fold.eqNullSafe(fold).alias("held_out")
