"""A text classifier that predicts a posterior distribution over domains for each document.

The model is a multinomial logistic regression on binary features from hashed word prefixes and
suffixes. It is trained with AdaGrad on a bounded sample of labelled documents and scores the full
corpus in a single scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from starloom.llm.arrays import (
    to_list_array,
    offsets_to_parent_indices,
    records,
    mark_run_starts,
    from_list_array,
)
from starloom.llm.documents import broadcast_model, make_text_udf
from starloom.llm.words import NON_WHITESPACE, Words, hash_bytes, encode_utf8
from starloom.operators.grouping import first_per_key

FEATURE_BITS = 18

_STEM_BYTES, _ENDING_BYTES = 8, 2
_BATCH, _LEARNING_RATE, _LEAST_STEPS = 32, 15, 400
_MARGIN, _DOUBT, _LEAST_EVIDENCE = 3, 10, 0.001


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as offsets and values, including bias feature 0."""
    n_texts = len(words.counts)
    keys = [np.arange(n_texts) << FEATURE_BITS]
    for start, stop in ((0, _STEM_BYTES), (-_ENDING_BYTES, 2**31)):
        affixes = pc.binary_slice(words.vocabulary, start, stop).dictionary_encode()
        hashes = (hash_bytes(affixes.dictionary).view(np.int64) + start) & (
            2**FEATURE_BITS - 1
        )
        keys.append(
            words.text_of << FEATURE_BITS
            | hashes[affixes.indices.to_numpy()][words.ids]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[mark_run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(n_texts + 1) << FEATURE_BITS)
    return offsets, (keys & (2**FEATURE_BITS - 1)).astype(np.int32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(*_extract_features(Words(encode_utf8(texts), NON_WHITESPACE)))


def _compute_posteriors(
    weights: np.ndarray, offsets: np.ndarray, features: np.ndarray
) -> np.ndarray:
    logits = np.add.reduceat(weights.take(features, axis=0), offsets[:-1])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier whose weight matrix has one row per feature and one column per domain."""

    domains: list[str]
    weights: np.ndarray

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = Words(encode_utf8(texts), NON_WHITESPACE)
        posteriors = _compute_posteriors(self.weights, *_extract_features(words))
        offsets = np.arange(len(texts) + 1) * len(self.domains)
        return records(
            n_words=words.counts, posteriors=to_list_array(offsets, posteriors.ravel())
        )

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct of `n_words` and `posteriors` (in `domains` order) for column `text`."""
        model_broadcast = broadcast_model(spark, self)
        return_ddl = "n_words long, posteriors array<double>"
        return make_text_udf(
            lambda texts: model_broadcast.value._predict(texts), return_ddl
        )("text")


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domain: Column | str = "domain",
    max_examples: int = 10_000,
    epochs: int = 3,
) -> DomainClassifier:
    """Train a classifier to predict `domain` from text, joining `docs` to `labels` on `doc_id`.

    `domain` is a column of `labels`, or an expression over both tables using the aliases `docs` and
    `labels`. Only the `max_examples` labels with the lowest hash are sampled, with one text each.
    Their features, not the texts, are collected to the driver. Examples with a null id, text or
    domain are ignored.
    """
    doc_id = col("doc_id")
    distinct_labels = (
        labels.filter(doc_id.isNotNull()).select(struct("*").alias("row")).distinct()
    )
    sampled_labels = (
        distinct_labels.orderBy(xxhash64("row")).limit(max_examples).select("row.*")
    )
    labelled_docs = docs.alias("docs").join(
        broadcast(sampled_labels.alias("labels")), "doc_id"
    )
    domain_col = (col(f"labels.{domain}") if isinstance(domain, str) else domain).cast(
        "string"
    )
    examples = labelled_docs.select(
        doc_id, domain_col.alias("domain"), "docs.text"
    ).dropna()
    features_udf = make_text_udf(_extract_feature_lists, "array<int>")
    sample = (
        first_per_key(examples, ["doc_id"], ["domain"])
        .select(doc_id, "domain", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    domains = sorted(sample["domain"].unique().to_pylist())
    class_ids = pc.index_in(sample["domain"], pa.array(domains, pa.string())).to_numpy()
    return DomainClassifier(
        domains, _fit_weights(sample["features"], class_ids, len(domains), epochs)
    )


def _compute_step_sizes(
    examples: pa.ChunkedArray, class_ids: np.ndarray, n_classes: int
) -> np.ndarray:
    """Compute a step size per weight based on how strongly its feature predicts its domain.

    The evidence is the fraction of texts with the feature that belong to the domain, in excess of
    the expected fraction and a margin for sampling noise (after Wang and Manning, 2012). It is
    normalized to sum to 1 over a typical text of the domain, so that a domain with one predictive
    word is not outweighed by a domain in which every word is predictive.
    """
    step_sizes = np.zeros((2**FEATURE_BITS, n_classes))
    for domain in range(n_classes):
        domain_features = from_list_array(examples.filter(class_ids == domain))[1]
        step_sizes[:, domain] = np.bincount(domain_features, minlength=len(step_sizes))
    doc_freq = step_sizes.sum(axis=1)
    for domain, observed in enumerate(step_sizes.T):
        expected = doc_freq * observed.sum() / doc_freq.sum()
        excess = observed - expected - _MARGIN * np.sqrt(expected)
        evidence = np.maximum(excess / (doc_freq - expected + _DOUBT), _LEAST_EVIDENCE)
        step_sizes[:, domain] = (
            _LEARNING_RATE
            * evidence
            * np.sum(class_ids == domain)
            / (evidence @ observed)
        )
    return step_sizes


def _fit_weights(
    examples: pa.ChunkedArray, class_ids: np.ndarray, n_classes: int, epochs: int
) -> np.ndarray:
    weights, squared_grad_sum = np.zeros((2, 2**FEATURE_BITS, n_classes))
    step_sizes = _compute_step_sizes(examples, class_ids, n_classes)
    rng, steps = np.random.default_rng(0), 0
    while len(class_ids) and (epochs > 0 or steps < _LEAST_STEPS):
        order = rng.permutation(len(class_ids))
        for batch_indices in np.split(order, range(_BATCH, len(order), _BATCH)):
            offsets, features = from_list_array(examples.take(batch_indices))
            errors = (
                _compute_posteriors(weights, offsets, features)
                - np.eye(n_classes)[class_ids[batch_indices]]
            )
            active_ids, inverse_indices = np.unique(features, return_inverse=True)
            errors_by_domain = errors[offsets_to_parent_indices(offsets)].T
            gradient = np.array(
                [
                    np.bincount(inverse_indices, domain_errors)
                    for domain_errors in errors_by_domain
                ]
            ).T
            squared_grad_sum[active_ids] += gradient**2
            weights[active_ids] -= (
                step_sizes[active_ids]
                * gradient
                / np.sqrt(squared_grad_sum[active_ids] + 1)
            )
            steps += 1
        epochs -= 1
    return weights
