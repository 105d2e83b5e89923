"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own piece probabilities, fitted by expectation maximisation (EM). A text's
likelihood is marginalised over all its segmentations with the forward algorithm, so no language
benefits from the segmentation of one particular tokenizer.

Texts are normalized to lower-case runs of letters, each prefixed with a space. Pieces never cross a
word boundary, so the likelihood factorises by word and each distinct word is scored once per batch.

The posterior only compares the trained languages with each other. Out-of-distribution text is
detected by its gain: the per-byte log-likelihood ratio of its best language to a uniform baseline.
Unlike the raw likelihood, the gain is not biased towards scripts with long pieces.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    percentile,
)

from starloom.llm.arrays import records
from starloom.llm.documents import (
    broadcast_model,
    make_text_udf,
    text_slices,
    uniform,
    unique_column_name,
    with_struct_fields,
)
from starloom.llm.lattice import Lattice, PieceTrie
from starloom.llm.vocabularies import parse_piece_ranks
from starloom.llm.words import ALPHABETIC, Words, encode_utf8
from starloom.operators.joins import lookup
from starloom.operators.lineage import checkpoint

UNDETERMINED = "und"

# A lattice uses a few hundred bytes of memory per input byte.
_LATTICE_BYTES = 128 * 1024

# Fraction of each language's probability mass that is spread uniformly to cover unseen pieces.
_SMOOTHING = 0.001

# A language's gain threshold is this fraction of the 25th-percentile gain of its held-out texts.
_GAIN_SHARE = 0.25
_HELD_OUT_EVERY = 5

# Offset the penalty of two unseen pieces, so a short text is not rejected because of a rare name.
_ALLOWANCE = -2 * np.log(_SMOOTHING)

_USAGE_SCHEMA = "cell long, uses double"
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log-probabilities, with one row per trie piece and one column per language.

    `min_gains` maps each language to the minimum gain required to accept a text (0 if missing).
    """

    languages: list[str]
    trie: PieceTrie
    log_probabilities: np.ndarray
    min_gains: dict[str, float] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior under a uniform prior."""
        return records(**self._likeliest(*self._totals(texts, self.log_probabilities)))

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the fields of `predict` plus each text's `gain` over the uniform baseline."""
        uniform_log_probs = np.full(
            (len(self.trie.pieces), 1), -np.log(len(self.trie.pieces))
        )
        byte_counts, log_likelihoods = self._totals(
            texts, np.hstack([self.log_probabilities, uniform_log_probs])
        )
        gain = (
            log_likelihoods[:-1].max(axis=0) - log_likelihoods[-1] + _ALLOWANCE
        ) / np.maximum(byte_counts, 1)
        return records(**self._likeliest(byte_counts, log_likelihoods[:-1]), gain=gain)

    def _totals(
        self, texts: pa.Array, log_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's scored byte count and its log-likelihood per `log_probs` column."""
        words = Words(encode_utf8(texts), ALPHABETIC)
        normalized_words = _normalize_words(words.vocabulary)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.text_of, word_values[words.ids], len(texts))

        byte_counts = sum_by_text(pc.binary_length(normalized_words).to_numpy())
        if not (self.languages and byte_counts.any()):
            return byte_counts, np.zeros((log_probs.shape[1], len(texts)))
        lattices = (
            lattice for _, lattice in _build_lattices(normalized_words, self.trie)
        )
        word_scores = np.vstack(
            [lattice.log_likelihoods(log_probs) for lattice in lattices]
        )
        return byte_counts, np.array([sum_by_text(column) for column in word_scores.T])

    def _likeliest(self, byte_counts: np.ndarray, log_likelihoods: np.ndarray) -> dict:
        has_letter = byte_counts > 0
        best_index = np.full(len(byte_counts), len(self.languages))
        score = np.zeros(len(byte_counts))
        if self.languages and has_letter.any():
            log_likelihoods = log_likelihoods[:, has_letter]
            best_index[has_letter] = log_likelihoods.argmax(axis=0)
            score[has_letter] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            ).sum(axis=0)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_index),
            "score": score,
        }

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute expected (piece, language) counts from per-language word counts (the E-step)."""
        flat_log_probs = self.log_probabilities.ravel()
        counts = np.zeros(len(flat_log_probs))
        for batch in batches:
            language_ids = pc.index_in(
                batch["lang"], pa.array(self.languages)
            ).to_numpy()
            for rows, lattice in _build_lattices(batch["spelling"], self.trie):
                cell_ids = (
                    lattice.piece * len(self.languages)
                    + language_ids[rows][lattice.word]
                )
                edge_counts = lattice.expected_uses(
                    flat_log_probs[cell_ids], batch["count"].to_numpy()[rows]
                )
                counts += np.bincount(cell_ids, edge_counts, len(flat_log_probs))
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "uses": counts[nonzero_cells]})


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Normalize words to space-prefixed, lower-case letter runs; empty if a word has no letters."""
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    prefixed = pc.binary_join_element_wise("", lowercased, " ")
    normalized = pc.utf8_rtrim(
        pc.replace_substring_regex(prefixed, r"[^\pL\pM]+", " "), " "
    )
    return pc.if_else(pc.match_substring_regex(lowercased, r"\pL"), normalized, "")


def _build_lattices(
    words: pa.Array, trie: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    for rows in text_slices(words, _LATTICE_BYTES):
        yield rows, Lattice(encode_utf8(words[rows]), trie)


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in text_slices(texts):
                words = Words(encode_utf8(texts[rows]), ALPHABETIC)
                counts = np.bincount(words.ids)
                columns = [
                    pa.repeat(language, len(counts)),
                    _normalize_words(words.vocabulary),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "spelling", "count"])


def fit_languages(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language piece probabilities on the `text` and `lang` columns.

    `vocabulary_path` is a `.tiktoken` file. Languages with more than `texts_per_language` rows are
    downsampled to about that size by text hash. Texts are deduplicated, and rows with a null
    language or no letters are ignored. Only the model, a pieces-by-languages matrix, is collected
    to the driver.
    """
    word_counts = checkpoint(
        _aggregate_word_counts(_sample_per_language(labelled_docs, texts_per_language))
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    pieces = parse_piece_ranks(Path(vocabulary_path).read_bytes())
    trie = PieceTrie([piece for piece in pieces if _is_valid_piece(piece)])
    uniform_log_probs = np.full(
        (len(trie.pieces), len(languages)), -np.log(len(trie.pieces))
    )
    model = LanguageModel(languages, trie, uniform_log_probs)
    for _ in range(iterations if languages else 0):
        model = _reestimate_model(model, word_counts)
    return model


def calibrate_languages(
    model: LanguageModel, labelled_docs: DataFrame, texts_per_language: int = 2000
) -> LanguageModel:
    """Return the model with `min_gains` set well below each language's held-out gains.

    Pass the same `labelled_docs` and `texts_per_language` used for fitting. A fifth of the sample
    is held out and scored with probabilities re-estimated on the rest. The returned model keeps
    its original probabilities.
    """
    if not model.languages:
        return model
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(md5("text")))
    sample = _sample_per_language(labelled_docs, texts_per_language).filter(
        col("text").rlike(r"\p{L}")
    )
    sample = checkpoint(
        sample.withColumn("held_out", row_number % _HELD_OUT_EVERY == 0)
    )
    calibration_model = _reestimate_model(
        model, _aggregate_word_counts(sample.filter("not held_out"))
    )
    quartiles = (
        with_struct_fields(
            sample.filter("held_out"),
            _assess_language(labelled_docs.sparkSession, calibration_model),
        )
        .filter(col("lang_pred") == col("lang"))
        .groupBy("lang")
        .agg(percentile("gain", 0.25))
        .collect()
    )
    min_gains = {lang: gain - (1 - _GAIN_SHARE) * abs(gain) for lang, gain in quartiles}
    return replace(model, min_gains=min_gains)


def _sample_per_language(
    labelled_docs: DataFrame, texts_per_language: int
) -> DataFrame:
    docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    fractions = docs.groupBy("lang").agg(
        (texts_per_language / count("*")).alias("share")
    )
    return (
        lookup(docs, fractions, "lang", "inner")
        .filter(uniform("text") < col("share"))
        .select("lang", make_valid_utf8("text").alias("text"))
        .distinct()
    )


def _aggregate_word_counts(sample: DataFrame) -> DataFrame:
    return (
        sample.mapInArrow(
            _count_words_in_batches, "lang string, spelling string, count long"
        )
        .filter(col("spelling") != "")
        .groupBy("lang", "spelling")
        .agg(F.sum("count").alias("count"))
    )


def _is_valid_piece(piece: bytes) -> bool:
    return piece.translate(ALPHABETIC) == piece and b" " not in piece[1:]


def _reestimate_model(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    model_bc = broadcast_model(word_counts.sparkSession, model)
    totals = (
        word_counts.mapInArrow(
            lambda batches: model_bc.value.expected_counts(batches), _USAGE_SCHEMA
        )
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    model_bc.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)
    return replace(model, log_probabilities=np.log(smoothed))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = broadcast_model(spark, model)
    predict_udf = make_text_udf(
        lambda texts: model_bc.value.predict(texts), _PREDICTION_SCHEMA
    )
    return predict_udf(make_valid_utf8("text"))


def _assess_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = broadcast_model(spark, model)
    assess_udf = make_text_udf(
        lambda texts: model_bc.value.assess(texts), f"{_PREDICTION_SCHEMA}, gain double"
    )
    return assess_udf(make_valid_utf8("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior `score`, using the full `text` as the only input.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Rows, including duplicates, are scored
    independently without a shuffle. Other columns are preserved unless an output column has the
    same name. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Filter to rows predicted to be in one of `languages` with a score of at least `min_score`.

    Rows are returned unchanged, and `languages` defaults to all of the model's languages. Texts
    with no letters are always dropped, as are those below the model's `min_gains`, such as
    gibberish or unseen languages. If the model has no languages, every text with a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    temp_col = unique_column_name(docs)
    prediction = col(temp_col)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    min_gains = lit([float(model.min_gains.get(lang, 0)) for lang in model.languages])
    min_gain = map_from_arrays(lit(model.languages), min_gains)[prediction["lang_pred"]]
    is_confident = (
        (prediction["score"] >= min_score)
        & (prediction["score"] > 0)
        & (prediction["gain"] >= min_gain)
    )
    scored_docs = docs.withColumn(temp_col, _assess_language(docs.sparkSession, model))
    return scored_docs.filter(is_allowed & is_confident).drop(temp_col)
