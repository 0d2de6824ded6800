"""The search over model settings, with small models."""

from __future__ import annotations

from ballotlake.operators import learning as ml
from ballotlake.plans import modeling

SMALL = ml.ModelSettings(lr_max_iter=20, rf_trees=5, rf_max_depth=3, gbt_rounds=2, gbt_depth=2, max_bins=16)
TRIED = {"Logistic Regression": [(10.0,), (1.0,)], "Random Forest": [(2, 1)], "Boosted Trees": [(1, 0.1, 1)]}


def test_each_model_has_one_best_and_one_default_setting(spark, small):
    rows = modeling.tune_models(spark, small, settings=SMALL, tried=TRIED).collect()
    assert len(rows) == 6 == len({(r.model, r.setting) for r in rows})
    for model in ml.MODEL_NAMES:
        own = [r for r in rows if r.model == model]
        assert [r.setting for r in own if r.best] == [min(own, key=lambda r: (-r.f1_weighted, -r.accuracy, r.setting)).setting]
        assert sum(r.is_default for r in own) == 1
    assert {r.setting for r in rows if r.is_default} == {"penalty=1", "trees=5, depth=3", "rounds=2, rate=0.05, depth=2"}


def test_default_settings_give_at_least_four_per_model():
    tried = [model for model, _, _ in ml.settings_to_try(ml.ModelSettings())]
    assert all(tried.count(model) >= 4 for model in ml.MODEL_NAMES)
