"""Test the quality classifier on held-out labels and the site priors against known true rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewait.llm import quality
from ridewait.llm.classifier import DefectModel
from ridewait.llm.kernels.features import SHAPE_FEATURES
from ridewait.llm.tables import TABLE_SCHEMAS, read_table
from ridewait.primitives import skew
from ridewait.sources.scratch import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    sort_null_safe,
    with_conflicting_columns,
    words,
)
from tests.samples import table

JUNK_PROBABILITY_SCHEMA = (
    "doc_order bigint, host bigint, path bigint, junk_chance double"
)


def score(docs, models):
    return quality.score_quality(docs, models, F.col("source"), F.col("lang"))


def compute_junk_priors(spark, rows):
    indexed_df = table(
        spark,
        JUNK_PROBABILITY_SCHEMA,
        [(index, *row) for index, row in enumerate(rows)],
    )
    priors_df = quality.with_site_priors(indexed_df, ["junk"], stored).orderBy(
        "doc_order"
    )
    return priors_df.toArrow()["junk_prior"].to_numpy()


def test_predictions_match_held_out_labels(spark, data_dirs):
    docs, labels = (
        read_table(spark, data_dirs["sf0.1"], name) for name in ("documents", "labels")
    )
    labeled_df = labels.join(docs, "doc_id").withColumn(
        "is_held_out", F.hash("text") % 3 == 0
    )
    models = quality.fit_quality_classifier(docs, labeled_df.where("NOT is_held_out"))
    held_out_df = labeled_df.where("is_held_out").select(*labels.columns)
    scored = score(docs, models).join(held_out_df, "doc_id").drop("text").toPandas()

    assert ((scored.junk_risk > 0.5) == (scored.quality == 0)).mean() > 0.98
    assert ((scored.toxic_risk > 0.5) == (scored.toxic == 1)).mean() > 0.98
    assert scored.keep[(scored.quality == 1) & (scored.toxic == 0)].mean() > 0.99
    assert scored.keep[scored.quality == 0].mean() < 0.05
    assert scored.keep[scored.toxic == 1].mean() < 0.05


def test_shrinkage_priors_have_lower_mse_than_pooled_or_raw_rates(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    rng, rows, true_rates, raw_rates = np.random.default_rng(0), [], [], []
    for host, host_rate in enumerate(rng.beta(0.3 * 6, 0.7 * 6, 120)):
        for path, rate in enumerate(rng.beta(host_rate * 15, (1 - host_rate) * 15, 6)):
            is_junk = rng.random(rng.integers(2, 14)) < rate
            rows += [(host, host * 10 + path, float(flag)) for flag in is_junk]
            true_rates += [rate] * len(is_junk)
            raw_rates += [is_junk.mean()] * len(is_junk)

    def mse(estimates):
        return np.mean((np.array(true_rates) - estimates) ** 2)

    assert mse(compute_junk_priors(spark, rows)) < 0.6 * min(
        mse(raw_rates), mse(np.mean(true_rates))
    )


def test_sparse_sites_fall_back_to_parent_prior(spark):
    sparse_rows = [
        (1, 19, 0.0),
        (1, None, 0.0),
        (2, 29, 0.0),
        (3, 30, 1.0),
        (None, None, 1.0),
    ]
    rows = (
        sparse_rows + [(1, 10 + n % 2, 0.9) for n in range(100)] + [(2, 20, 0.1)] * 300
    )
    new_path, no_path, good_host, single_doc_host, no_host, *_ = compute_junk_priors(
        spark, rows
    )
    assert new_path == pytest.approx(no_path) and no_path > 0.85 and good_host < 0.11
    assert [single_doc_host, no_host] == pytest.approx(
        [np.mean([row[2] for row in rows])] * 2
    )


def test_site_prior_decides_borderline_documents(spark):
    weights = 10.0 * (
        np.arange(len(SHAPE_FEATURES) + 2) == SHAPE_FEATURES.index("capital")
    )
    uppercase_model = DefectModel(0.5, -5.0, weights)
    borderline_text = "SOME loud AND some calm bits"
    rows = [(0, borderline_text, "en", "noisy"), (1, borderline_text, "en", "quiet")]
    for n in range(2, 40):
        text = " ".join(words(n, 20))
        rows.append(
            (n, text.upper(), "en", "noisy") if n % 2 else (n, text, "en", "quiet")
        )
    docs = table(spark, "doc_id bigint, text string, lang string, source string", rows)
    scored = score(docs, {"junk": uppercase_model}).collect()
    assert all(row.keep == (row.source == "quiet") for row in scored)


@pytest.mark.parametrize(
    "labels", [[], [(None, 0, 1), (905, 1, None), (905, None, 0), (77, 0, 1)]]
)
def test_rejects_only_blank_documents_when_no_labels_are_usable(spark, labels):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    models = quality.fit_quality_classifier(
        docs, table(spark, TABLE_SCHEMAS["labels"], labels)
    )
    scored = score(docs.withColumn("keep", F.lit("mine")), models).collect()
    assert sort_null_safe((row.doc_id, row.keep) for row in scored) == sort_null_safe(
        (doc_id, doc_id not in (901, 902, 903)) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(scored)
    assert score(docs.limit(0), models).collect() == []


def test_parses_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://WWW.Example.com:80/news/a/b?x=/y/",
        "http://example.org/page",
        "no url",
        None,
    ]
    sites_df = table(spark, "url string", zip(urls)).select(
        *quality.parse_host_and_path(F.col("url"))
    )
    expected = [
        ("example.com", "news"),
        ("example.org", None),
        (None, None),
        (None, None),
    ]
    assert [*map(tuple, sites_df.collect())] == expected
