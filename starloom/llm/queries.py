"""Queries that run the corpus operators with production settings on the tables in a folder.

The folder contains the `documents`, `labels`, `benchmark`, `embeddings` and `conversations`
tables, each stored as a Parquet file or directory named `<table>.parquet`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, when

from starloom.llm.chat import format_conversations
from starloom.llm.decontamination import find_contamination
from starloom.llm.domains import fit_domains
from starloom.llm.jaccard_join import near_duplicate_groups
from starloom.llm.language_id import fit_languages, identify_languages
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.mixing import Mixture, fit_mixture, with_rates
from starloom.llm.pseudonyms import CAUTIOUS_FORMATS, pseudonymize
from starloom.llm.sentence_dedup import remove_repeated_passages
from starloom.llm.token_counts import count_section_tokens
from starloom.llm.vector_dedup import near_duplicate_vectors
from starloom.llm.vocabularies import get_tokenizer_path

TOKENIZER = "byte_bpe_50k.tiktoken"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

PSEUDONYM_SECRET_CONF = "spark.starloom.pseudonym.secret"
_DEMO_KEY = "public key for trial runs"

# Target token proportions: high-quality text by language, plus some low-quality and toxic text.
DOMAIN_WEIGHTS = {
    "en": 0.48,
    "de": 0.16,
    "fr": 0.16,
    "es": 0.13,
    "low_quality": 0.04,
    "toxic": 0.03,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def paragraph_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the total and per-paragraph token counts for each document."""
    docs = read_table(spark, folder, "documents")
    counts_df = count_section_tokens(docs, get_tokenizer_path(TOKENIZER, tokenizer_dir))
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "sections")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate runs of lines removed, along with the removed runs."""
    deduped_df = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed", "runs")


def document_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_languages(
        docs.filter(~is_held_out),
        get_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir),
    )
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with their original offsets."""
    deduped_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduped_df.select("doc_id", "text", "n_sentences", "n_removed", "removed")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return format_conversations(read_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        *("longest_match", "matches"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document, including mistyped card numbers, with pseudonyms.

    The key is read from `spark.starloom.pseudonym.secret`. If unset, a publicly known demo key is
    used. That is only suitable for trial runs, since anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, _DEMO_KEY)
    masked_df = pseudonymize(
        read_table(spark, folder, "documents"), key, CAUTIOUS_FORMATS
    )
    return masked_df.select("doc_id", "text", "n_replaced", "replaced")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def fit_labelled_mixture(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] = DOMAIN_WEIGHTS
) -> Mixture:
    """Fit sampling rates for domains learned from `labels`: toxic, low quality, else language."""
    toxic = col("labels.toxic")
    quality = col("labels.quality")
    domain = (
        when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((toxic == 0) & (quality == 1), col("docs.lang"))
    )
    classifier = fit_domains(docs, labels.select("doc_id", "quality", "toxic"), domain)
    return fit_mixture(docs, classifier, weights)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document domain posteriors, sampling rate and copy count for `DOMAIN_WEIGHTS`."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    rates_df = with_rates(docs, fit_labelled_mixture(docs, labels))
    return rates_df.select(
        "doc_id", "source", "n_words", "posteriors", "rate", "n_copies"
    )
