"""Each training query scans its rows once per tree level, regardless of how many models it fits."""

import pytest

from keepline.model.boosting import TrainingSettings
from keepline.model.histograms import BinnedRows
from keepline.queries import training

MODELS_FITTED = {
    "saved_model_metrics": 6,
    "train_churn_model": 6,
    "retrain_and_promote": 1,
    "retention_report": 1,
    "reload_and_score": 1,
    "boosting_progress": 1,
    "trained_feature_importance": 1,
    "refresh_from_exports": 1,
}


@pytest.mark.parametrize("query", MODELS_FITTED)
def test_models_share_each_pass_and_aggregate_at_most_half_the_rows_below_root(
    spark, awkward_tables, monkeypatch, query
):
    pass_counts, original_sums = [], BinnedRows.sums

    def spy_on_sums(rows, requested):
        sums = original_sums(rows, requested)
        pass_counts.append(
            {model: histogram[:, 0].sum() for model, histogram in sums.items()}
        )
        return sums

    monkeypatch.setattr(BinnedRows, "sums", spy_on_sums)
    assert getattr(training, query)(
        spark, awkward_tables, TrainingSettings(trees=2, max_depth=2)
    ).collect()
    assert [len(counts) for counts in pass_counts] == [MODELS_FITTED[query]] * 4
    for root_counts, child_counts in (pass_counts[:2], pass_counts[2:]):
        assert all(
            0 < 2 * child_counts[model] <= root_counts[model] == pass_counts[0][model]
            for model in root_counts
        )
