"""Fit sampling rates that give a corpus a target domain mixture, using soft domain assignments.

A document with t tokens, posteriors p and rate r contributes r * t * p tokens to the domains in
expectation. Projected gradient descent fits the rates to minimise the squared error between these
totals and the targets. Each step runs one aggregation over the documents, updates every rate by
the dot product of its posteriors with a per-domain step vector, and clips it to its bounds.

A document's rate can therefore be computed from its posteriors and the list of steps. Texts are
never shuffled or joined, and new documents can be assigned rates without refitting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from starloom.llm.documents import bind, document_key, uniform, with_struct_fields
from starloom.llm.domains import DomainClassifier
from starloom.operators.lineage import checkpoint

_STEPS_PER_CHECKPOINT = 10

# Each domain's squared error is divided by its size. This bounds the curvature by 1, so any step
# size below 2 converges.
_STEP_SIZE = 1.4


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (`wanted`) and `expected` token counts per domain."""

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: list[list[float]]
    wanted: dict[str, float]
    expected: dict[str, float]


def _apply_gradient_steps(
    rate: Column, posteriors: Column, steps: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Apply the gradient steps to `rate`, clipping it to [0, `max_rate`] after each one."""
    if not steps:
        return rate

    def apply_step(current_rate: Column, step: Column) -> Column:
        updated_rate = sum(
            (posteriors[i] * step[i] for i in range(len(steps[0]))), current_rate
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    sql_rows = (", ".join(f"{value!r}D" for value in step) for step in steps)
    return aggregate(
        expr(f"array({', '.join(f'array({row})' for row in sql_rows)})"),
        rate,
        apply_step,
    )


def _sum_tokens_by_domain(
    features: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    weighted = features.select("posteriors", (rate * col("tokens")).alias("drawn"))
    totals = array(
        *(F.sum(col("drawn") * col("posteriors")[i]) for i in range(n_domains))
    )
    return np.array([total or 0.0 for total in weighted.agg(totals).first()[0]])


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float | None = None,
    tokens: str | None = None,
    max_rate: float = 4.0,
    max_steps: int = 60,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit rates in [0, `max_rate`] that allocate `budget` tokens across domains by `weights`.

    `budget` defaults to the corpus size. Token counts come from the column named by `tokens`, with
    null and negative values treated as 0, and default to word counts. Domains without a weight get
    a target of 0, and weights of domains unknown to the classifier are redistributed to the rest.
    If no known domain has a weight, or there are no tokens, all rates are equal.

    Fitting stops once a step changes no total by more than `tolerance * budget`. Infeasible targets
    are approximated as closely as the bounds allow; compare the result's `expected` with `wanted`.
    """
    if min([max_rate, budget or 0, *weights.values()]) < 0:
        raise ValueError("weights, budget and max_rate cannot be negative")
    domains = classifier.domains
    token_cols = (
        [] if tokens is None else [greatest(docs[tokens], lit(0)).alias("given")]
    )
    scored_docs = docs.select(
        classifier.prediction(docs.sparkSession).alias("scored"), *token_cols
    )
    token_count = col("given" if token_cols else "scored.n_words").alias("tokens")
    features = checkpoint(scored_docs.select(token_count, "scored.posteriors"))

    available = _sum_tokens_by_domain(features, lit(1.0), len(domains))
    budget = available.sum() if budget is None else budget
    initial_rate = float(
        min(budget / available.sum() if available.any() else 1, max_rate)
    )
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    expected = initial_rate * available
    target = (
        budget * domain_weights / domain_weights.sum()
        if domain_weights.any() and available.any()
        else expected
    )

    steps: list[list[float]] = []
    rate = lit(initial_rate)
    n_applied = 0
    delta = target - expected
    while len(steps) < max_steps and np.abs(delta).max(initial=0) > tolerance * budget:
        steps.append(
            (_STEP_SIZE * (target - expected) / np.maximum(available, 1)).tolist()
        )
        current_rate = _apply_gradient_steps(
            rate, col("posteriors"), steps[n_applied:], max_rate
        )
        if len(steps) % _STEPS_PER_CHECKPOINT == 0:
            features = checkpoint(features.withColumn("rate", current_rate))
            n_applied = len(steps)
            rate = current_rate = col("rate")
        totals = _sum_tokens_by_domain(features, current_rate, len(domains))
        delta, expected = totals - expected, totals

    target, expected = (
        dict(zip(domains, x.tolist(), strict=True)) for x in (target, expected)
    )
    return Mixture(classifier, initial_rate, max_rate, steps, target, expected)


def with_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_words`, per-domain `posteriors`, the sampling `rate` and `n_copies` to each row.

    `n_copies` is the rate stochastically rounded using a hash of id, text and `seed`, so it equals
    the rate in expectation. Texts that are null or have no words get rate 0. Texts are never
    truncated. Duplicate rows each count and get the same result, and null ids get no special
    handling. Other columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    initial_rate = lit(mixture.first_rate)
    domains = mixture.classifier.domains

    def build_result(prediction: Column) -> Column:
        fitted_rate = _apply_gradient_steps(
            initial_rate, prediction["posteriors"], mixture.steps, mixture.max_rate
        )
        domain_names = lit(domains).cast("array<string>")
        return struct(
            prediction["n_words"].alias("n_words"),
            map_from_arrays(domain_names, prediction["posteriors"]).alias("posteriors"),
            when(prediction["n_words"] > 0, fitted_rate).otherwise(0.0).alias("rate"),
        )

    docs_with_rates = with_struct_fields(
        docs, bind(mixture.classifier.prediction(docs.sparkSession), build_result)
    )
    random_offset = uniform(document_key(), lit(seed))
    return docs_with_rates.withColumn("n_copies", floor(col("rate") + random_offset))


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus: emit each `with_rates` row `n_copies` times, with a 1-based `copy_no`."""
    sampled_docs = with_rates(docs, mixture, seed).filter(col("n_copies") > 0)
    return sampled_docs.withColumn("copy_no", explode(sequence(lit(1), "n_copies")))
