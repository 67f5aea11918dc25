"""Every job with reference SQL equals that SQL on the smallest tables and on the odd copy
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from riskframe.plans import links, loan_risk, loans, scores, screening, streams, txns
from tests.oracle import compare

CASES = [
    (links, ["clean_edges", "value_degree", "shared_values", "edges_as_of", "status_as_of",
             "link_pairs", "link_counts", "link_features"]),
    (scores, ["regression_metrics", "accuracy", "roc_curve", "roc_auc", "two_class_summary",
              "ranking_score", "compare_models", "precision_at_rank", "compare_rankings",
              "fold_auc_summary", "threshold_curve", "value_at_threshold", "quantile_bands",
              "threshold_bands", "threshold_tradeoff", "assign_blocks"]),
    (loan_risk, ["category_risk_scores"]),
    (loans, ["clean_strings", "parse_numeric", "drop_incomplete", "row_missing_count",
             "stack_balances", "label_bins", "loan_features", "top_loans", "ingest_loans",
             "missing_profile", "column_profile", "column_modes", "group_means", "group_counts",
             "crosstab_margins", "crosstab_rates", "box_stats", "group_histogram", "one_hot",
             "label_encode", "variance_filter", "tokenize", "impute_constant", "impute_mode",
             "tfidf"]),
    (txns, ["min_max_scale", "standardize", "impute_median", "impute_knn", "mask_values",
            "bernoulli_split", "holdout_split", "stratified_split", "downsample_class",
            "repeated_folds", "bootstrap_samples"]),
    (screening, ["infer_manifest", "override_manifest", "validate_manifest", "eligible_predictors",
                 "manifest_roundtrip"]),
    (streams, ["merge_edge_batches"]),
]
PARAMS = [(m, n) for m, names in CASES for n in names]


@pytest.mark.parametrize("module,name", PARAMS, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in PARAMS])
def test_matches_reference_sql(spark, sf001, module, name):
    ok, msg = compare(getattr(module, name)(spark, sf001), getattr(module, f"{name.upper()}_SQL"), sf001)
    assert ok, msg


ODD = ["link_counts", "link_pairs", "clean_edges", "status_as_of"]


@pytest.mark.parametrize("name", ODD)
def test_links_on_odd_rows(spark, odd, name):
    ok, msg = compare(getattr(links, name)(spark, odd), getattr(links, f"{name.upper()}_SQL"), odd)
    assert ok, msg


@pytest.mark.parametrize("name", ["missing_profile", "column_profile", "clean_strings", "top_loans",
                                  "crosstab_margins", "group_histogram"])
def test_loans_on_odd_rows(spark, odd, name):
    ok, msg = compare(getattr(loans, name)(spark, odd), getattr(loans, f"{name.upper()}_SQL"), odd)
    assert ok, msg


def test_category_risk_on_odd_rows(spark, odd):
    ok, msg = compare(loan_risk.category_risk_scores(spark, odd), loan_risk.CATEGORY_RISK_SCORES_SQL, odd)
    assert ok, msg
