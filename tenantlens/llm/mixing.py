"""Mixing a corpus to target weights when a document's domain is only probable.

A naive Bayes classifier, learned from a table of labelled documents, gives every document a
posterior over the domains. Projected gradient descent then fits one sampling rate per document,
so that the expected tokens of each domain match its target. Everything is built-in expressions:
a step is one aggregate of a few sums, and no document is shuffled.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_repeat,
    broadcast,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tenantlens.functions.expressions import nested_literal, let
from tenantlens.llm.corpus import (
    temp_column_name,
    deterministic_uniform,
    with_struct_fields,
    words,
)
from tenantlens.scratch import Scratch

FEATURES = 4096
LOW_QUALITY = "low_quality"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """Per domain: its name, its log prior, and the log likelihood of each hashed word."""

    domains: list[str]
    priors: list[float]
    likelihoods: list[list[float]]


def label_quality_domains(
    docs: DataFrame, ratings: DataFrame, column: str
) -> DataFrame:
    """Label rated documents (doc_id, quality) by their `column`, or `LOW_QUALITY` if rated 0."""
    domain = when(col("quality") == 0, LOW_QUALITY).when(col("quality") > 0, col("own"))
    return (
        docs.select("doc_id", col(column).cast("string").alias("own"))
        .join(ratings.select("doc_id", "quality").distinct(), "doc_id")
        .select("doc_id", domain.alias("domain"))
    )


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainModel:
    """Learn the domains of `labels` (doc_id, domain) from the words of those documents.

    At most `max_examples` distinct labels are used, chosen by a hash of the id. Labels with a
    null, or without a document, teach nothing. A document with two labels counts for both. The
    model has `FEATURES` numbers for each domain among the labels used.
    """
    chosen = (
        labels.select("doc_id", col("domain").cast("string"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "domain")
        .limit(max_examples)
    )
    # One extra feature per document counts the documents.
    features = explode(array_append(_hashed_word_features(), FEATURES)).alias("feature")
    tallies = (
        docs.select("doc_id", "text")
        .join(broadcast(chosen), "doc_id")
        .select("domain", features)
        .groupBy("domain", "feature")
        .count()
        .groupBy("domain")
        .agg(map_from_entries(collect_list(struct("feature", "count"))))
        .collect()
    )
    counts = {domain: Counter(tally) for domain, tally in sorted(tallies)}
    documents = [tally.pop(FEATURES) for tally in counts.values()]
    return DomainModel(
        list(counts),
        [math.log(number / sum(documents)) for number in documents],
        [_smoothed_log_likelihoods(tally) for tally in counts.values()],
    )


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add `n_tokens` (words) and `posteriors`, one for each of the model's domains.

    Naive Bayes takes words for independent and so is far too sure of long texts. Dividing the
    evidence by the root of the length keeps mixed texts mixed. Without words, the priors stand.
    """
    priors = nested_literal(model.priors, "array<double>")
    tables = nested_literal(model.likelihoods, "array<array<double>>")

    def score(features: Column, prior: Column, table: Column) -> Column:
        evidence = aggregate(
            features, lit(0.0), lambda total, feature: total + table[feature]
        )
        return prior + evidence / sqrt(greatest(size(features), lit(1)))

    def fields(features: Column) -> Column:
        scores = zip_with(
            priors, tables, lambda prior, table: score(features, prior, table)
        )
        return struct(
            size(features).cast("long").alias("n_tokens"),
            let(scores, _softmax).alias("posteriors"),
        )

    return with_struct_fields(docs, let(_hashed_word_features(), fields))


def fit_sampling_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add `n_tokens`, `posteriors` (a map by domain), `rate` and `copies` to documents.

    The mix is to hold `budget` times the corpus's tokens. A domain that `targets` does not name
    keeps its present share, with a warning, and the named ones divide the rest in proportion. A
    target that the model does not know is left out, also with a warning. Rates lie between 0 and
    `max_rate` and minimise the sum of each domain's squared miss over its supply, so a target
    beyond reach is approached as far as they allow. The descent stops when a step moves no total
    by `tolerance` of the corpus, or with a warning after `max_steps`. `copies` is the rate rounded
    up or down by a hash of the row.

    A null or empty text has no tokens and follows the priors; long texts count whole. Repeated
    rows each count and get the same result. A null `doc_id` is no obstacle, and an empty table
    stays empty. Input columns named like the results are replaced.
    """
    if min(budget, max_rate, *targets.values()) < 0:
        raise ValueError("Targets, budget and max_rate must not be negative.")
    if unknown := sorted(
        name for name in targets.keys() - set(model.domains) if targets[name]
    ):
        _log.warning(
            "No labelled document belongs to %s, so the mix leaves them out.", unknown
        )
    if unnamed := [domain for domain in model.domains if domain not in targets]:
        _log.warning(
            "The domains %s have no target, so they keep their share.", unnamed
        )
    weights = [targets.get(domain) for domain in model.domains]
    scored = with_posteriors(docs, model)
    steps: list[list[float]] = []
    if len(unnamed) < len(weights):
        with Scratch(docs.sparkSession) as scratch:
            memberships = scratch.write(scored.select("n_tokens", "posteriors"))
            steps = _run_gradient_descent(
                memberships, weights, budget, max_rate, tolerance, max_steps
            )
    names = nested_literal(model.domains, "array<string>")
    return with_struct_fields(
        scored,
        let(
            _sampling_rate(steps, budget, max_rate),
            lambda rate: struct(
                map_from_arrays(names, "posteriors").alias("posteriors"),
                rate.alias("rate"),
                floor(rate + deterministic_uniform("doc_id", "text"))
                .cast("int")
                .alias("copies"),
            ),
        ),
    )


def resample(rated: DataFrame) -> DataFrame:
    """Repeat every row `copies` times, which drops those with none."""
    name = temp_column_name(rated)
    return rated.withColumn(name, explode(array_repeat(lit(0), "copies"))).drop(name)


def _run_gradient_descent(
    memberships: DataFrame,
    weights: Sequence[float | None],
    budget: float,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> list[list[float]]:
    """The steps of the descent: for each, every domain's miss divided by its supply.

    Dividing by the supply bounds the curvature by 1, so a step of length 1 never overshoots.
    """
    supply = _expected_tokens(memberships, lit(1.0), len(weights))
    domains = list(zip(weights, supply, strict=True))
    named_tokens = sum(tokens for weight, tokens in domains if weight is not None)
    unit = named_tokens / (sum(filter(None, weights)) or 1.0)
    wanted = [
        budget * (tokens if weight is None else weight * unit)
        for weight, tokens in domains
    ]
    totals = [min(budget, max_rate) * tokens for tokens in supply]
    steps = []
    while len(steps) < max_steps:
        misses = zip(totals, wanted, supply, strict=True)
        steps.append(
            [(have - want) / max(tokens, 1.0) for have, want, tokens in misses]
        )
        before = totals
        totals = _expected_tokens(
            memberships, _sampling_rate(steps, budget, max_rate), len(weights)
        )
        if math.dist(totals, before) <= tolerance * sum(supply):
            break
    else:
        _log.warning("The rates had not settled after %d steps.", max_steps)
    _log.info(
        "After %d steps the mix expects %s tokens for %s.", len(steps), totals, wanted
    )
    return steps


def _sampling_rate(steps: list[list[float]], start: float, max_rate: float) -> Column:
    """A document's rate, replayed from the steps so that no step has to rewrite the table."""

    def projected_step(rate: Column, misses: Column) -> Column:
        gradient = _sum(
            zip_with("posteriors", misses, lambda share, miss: share * miss)
        )
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    first = lit(float(min(start, max_rate)))
    return aggregate(
        nested_literal(steps, "array<array<double>>"), first, projected_step
    )


def _expected_tokens(memberships: DataFrame, rate: Column, domains: int) -> list[float]:
    sampled = memberships.select("posteriors", (rate * col("n_tokens")).alias("tokens"))
    sums = [F.sum(col("tokens") * col("posteriors")[n]) for n in range(domains)]
    return [total or 0.0 for total in sampled.agg(*sums).first()]


def _hashed_word_features() -> Column:
    return transform(words(), lambda word: pmod(F.hash(word), lit(FEATURES)))


def _smoothed_log_likelihoods(tally: Counter) -> list[float]:
    total = tally.total() + FEATURES
    return [
        round(math.log((tally[feature] + 1) / total), 3) for feature in range(FEATURES)
    ]


def _softmax(scores: Column) -> Column:
    def shares(odds: Column) -> Column:
        return let(_sum(odds), lambda total: transform(odds, lambda one: one / total))

    best = array_max(scores)
    return let(
        let(best, lambda top: transform(scores, lambda one: exp(one - top))), shares
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
