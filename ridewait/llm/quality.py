"""Score document quality from text and source site using hierarchical empirical Bayes.

Each defect has a corpus-wide rate. Host rates are distributed around the corpus rate, and path
rates around their host's rate. The variance at each level is estimated from all documents. Sites
with few documents are shrunk toward the parent level, while large sites rely on their own data.
The resulting rate is the prior, which is then updated with the text classifier's evidence.
"""

import operator
from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.classifier import MAX_TRAINING_ROWS, DefectModel, fit_classifier
from ridewait.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_columns,
    text_or_empty,
    join_sparse_results,
    join_results,
)
from ridewait.llm.expressions import temp_column_name
from ridewait.llm.kernels.features import extract_text_features
from ridewait.llm.tasks import map_texts, build_result_batch
from ridewait.primitives.skew import salted_join
from ridewait.sources.scratch import Materializer, scratch_tables, stored

MAX_RISK = 0.5

# Lower and upper bounds on a level's prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e9)
_RATE_MARGIN = 1e-4


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> dict[str, DefectModel]:
    """Fit ``junk`` and ``toxic`` models on up to ``max_rows`` ``quality`` and ``toxic`` labels."""
    defects = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return fit_classifier(docs, labels, defects, max_rows)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory. Each is null if absent."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    directory = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)
    return host, F.nullif(directory, F.lit(""))


def score_quality(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    host: Column,
    path: Column,
    max_risk: float = MAX_RISK,
) -> DataFrame:
    """Add a ``keep`` flag, plus ``<defect>_risk`` and site-level ``<defect>_prior`` columns.

    Risk is the defect's posterior probability, and a row is kept if no risk exceeds ``max_risk``.
    Priors are leave-one-out. A document with no path falls back to its host's prior, and one with
    no host to the corpus prior. Text with no words is scored but never kept. If rows with the same
    id and text come from several sites, one site is chosen deterministically.
    See :mod:`.documents` for the remaining rules.
    """
    return join_results(docs, _scores(docs, models, host, path, max_risk))


def drop_low_quality(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    host: Column,
    path: Column,
    max_risk: float = MAX_RISK,
) -> DataFrame:
    """Return the rows that :func:`score_quality` would keep, with all their original columns."""
    keep_col = temp_column_name()
    scores = _scores(docs, models, host, path, max_risk)
    rejected = stored(
        scores.where(~F.col("keep")).select(*KEY_COLUMNS, F.col("keep").alias(keep_col))
    )
    return (
        join_sparse_results(docs, rejected)
        .where(F.col(keep_col).isNull())
        .drop(keep_col)
    )


def with_site_priors(
    df: DataFrame, defects: list[str], store: Materializer
) -> DataFrame:
    """Add each ``<defect>_prior``, given ``<defect>_chance`` and numeric ``host`` and ``path`` ids.

    Path ids must be unique across hosts, and either id may be null. A single aggregation over the
    input computes per-path sums, from which all other statistics are derived.
    """
    df = df.withColumn("site", F.xxhash64("host", "path"))
    sum_exprs = {"n": F.lit(1)}
    for name in defects:
        probability = F.col(f"{name}_chance")
        sum_exprs |= {f"{name}_sum": probability, f"{name}_squares": probability**2}
    path_stats = store(
        df.groupBy("site", "host", "path").agg(
            *(F.sum(value).alias(f"path_{name}") for name, value in sum_exprs.items())
        )
    )
    host_stats = store(
        path_stats.groupBy("host").agg(
            F.count("*").alias("paths"),
            *(F.sum(f"path_{name}").alias(f"host_{name}") for name in sum_exprs),
        )
    )
    n_docs = F.sum("host_n")
    means = host_stats.agg(
        *(F.coalesce(F.sum(f"host_{name}_sum") / n_docs, F.lit(0)) for name in defects)
    )
    corpus_rates = {name: F.lit(mean) for name, mean in zip(defects, means.first())}

    host_strengths = _estimate_prior_strengths(host_stats, "host", corpus_rates)
    site_stats = store(
        salted_join(
            path_stats, host_stats, "host", row_id="site", how="left", counted="paths"
        )
    )
    host_rates = {
        name: _smoothed_rate("host", name, corpus_rates[name], host_strengths[name])
        for name in defects
    }
    path_strengths = _estimate_prior_strengths(site_stats, "path", host_rates)

    priors = {}
    for name in defects:
        doc_probability = F.col(f"{name}_chance")
        host_rate = _smoothed_rate(
            "host",
            name,
            corpus_rates[name],
            host_strengths[name],
            without=doc_probability,
        )
        path_rate = _smoothed_rate(
            "path", name, host_rate, path_strengths[name], without=doc_probability
        )
        floored_rate = F.greatest(path_rate, F.lit(_RATE_MARGIN))
        priors[f"{name}_prior"] = F.least(floored_rate, F.lit(1 - _RATE_MARGIN))
    joined = salted_join(
        df,
        site_stats.drop("host", "path"),
        "site",
        row_id=KEY_COLUMNS[0],
        counted="path_n",
    )
    return joined.withColumns(priors).select(*df.drop("site").columns, *priors)


def _scores(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    host: Column,
    path: Column,
    max_risk: float,
) -> DataFrame:
    keyed_docs = docs.select(
        *key_columns(),
        F.when(host.isNotNull(), F.xxhash64(host)).alias("host"),
        F.when(host.isNotNull() & path.isNotNull(), F.xxhash64(host, path)).alias(
            "path"
        ),
        text_or_empty(),
    )
    columns = [KEY_SCHEMA, "host bigint, path bigint, has_words boolean"]
    schema = ", ".join([*columns, *(f"{name}_evidence double" for name in models)])
    text_scores = map_texts(
        keyed_docs, partial(_score_batch, models=dict(models)), schema
    )
    deduplicated = text_scores.groupBy(*KEY_COLUMNS).agg(
        F.min(F.struct(*text_scores.columns)).alias("row")
    )

    probabilities = {
        f"{name}_chance": _posterior(F.lit(models[name].base_rate), name)
        for name in models
    }
    risks = {
        f"{name}_risk": _posterior(F.col(f"{name}_prior"), name) for name in models
    }
    keep = reduce(
        operator.and_, (risk <= max_risk for risk in risks.values()), F.col("has_words")
    )
    with scratch_tables(docs.sparkSession) as store:
        evidence = store(deduplicated.select("row.*")).withColumns(probabilities)
        scored = with_site_priors(evidence, list(models), store).withColumns(
            risks | {"keep": keep}
        )
        return stored(
            scored.select(
                *KEY_COLUMNS, "keep", *risks, *(f"{name}_prior" for name in models)
            )
        )


def _score_batch(
    batch: pa.RecordBatch, models: dict[str, DefectModel]
) -> pa.RecordBatch:
    features = extract_text_features(batch["text"])
    evidence = {
        f"{name}_evidence": model.evidence(features) for name, model in models.items()
    }
    return build_result_batch(
        batch, has_words=features.offsets[1:] > features.offsets[:-1], **evidence
    )


def _posterior(prior: Column, defect: str) -> Column:
    """Return the posterior probability of ``defect`` by applying Bayes' rule in log-odds space."""
    return 1 / (1 + F.exp(-F.log(prior / (1 - prior)) - F.col(f"{defect}_evidence")))


def _smoothed_rate(
    level: str,
    defect: str,
    parent_rate: Column,
    strength: float,
    without: Column | None = None,
) -> Column:
    """Return a host or path's posterior mean rate under a beta prior with mean ``parent_rate``."""
    total = F.col(f"{level}_{defect}_sum")
    count = F.col(f"{level}_n")
    if without is not None:
        total, count = total - without, count - 1
    posterior = (total + strength * parent_rate) / (count + strength)
    return F.when(F.col(level).isNotNull(), posterior).otherwise(parent_rate)


def _estimate_prior_strengths(
    stats: DataFrame, level: str, rates: Mapping[str, Column]
) -> dict[str, float]:
    """Estimate each defect's prior strength at one level using the method of moments.

    Under a beta prior of strength *s*, the intraclass correlation around the parent rate is
    1 / (*s* + 1). Groups are weighted by document count rather than by pair count.
    """
    count, correlations = F.col(f"{level}_n"), []
    for defect, rate in rates.items():
        total = F.col(f"{level}_{defect}_sum")
        sum_squares = F.col(f"{level}_{defect}_squares")
        cross_products = (total - count * rate) ** 2 - (
            sum_squares - 2 * rate * total + count * rate**2
        )
        weighted_variance = (count - 1) * rate * (1 - rate)
        correlations.append(
            F.try_divide(F.sum(cross_products / count), F.sum(weighted_variance))
        )
    estimates = stats.where(F.col(level).isNotNull()).agg(*correlations).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    return {
        defect: max(min_strength, 1 / max(correlation or 0, 1 / max_strength) - 1)
        for defect, correlation in zip(rates, estimates)
    }
