"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is written as Parquet to the cluster's shared storage and read back, so losing an executor
recomputes at most part of one stage.

Stages keep `DOCUMENT_COLUMNS` and drop any other input columns. All columns are nullable, texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starloom.llm.decontamination import decontaminate
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.language_id import calibrate_languages, fit_languages, keep_languages
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.mixing import resample
from starloom.llm.queries import LANGUAGE_VOCABULARY, fit_labelled_mixture, read_table
from starloom.llm.vocabularies import get_tokenizer_path
from starloom.sources.files import scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` labels and keep confidently classified documents.

    Drops texts that are null or contain no letters, and those that score far worse on their best
    language than that language's held-out texts. Documents with a null `lang` are classified like
    any other, and duplicate rows get the same result.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_languages(docs, get_tokenizer_path(LANGUAGE_VOCABULARY))
    return keep_languages(docs, calibrate_languages(model, docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    `n_chars` is recomputed for modified texts. Null and empty texts pass through, and rows with the
    same id and text are not deduplicated against each other.
    """
    deduped_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Null ids sort last. Texts with no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a `benchmark` item. Null and empty texts are kept."""
    return decontaminate(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that the domains learned from `labels` match their target weights.

    Adds `rate` and `copy_no`. Texts with no words are dropped, and duplicate rows count separately.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    mixture = fit_labelled_mixture(docs, read_table(spark, sf_dir, "labels"))
    return resample(docs, mixture).select(*DOCUMENT_COLUMNS, "rate", "copy_no")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized result."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
