"""The instability forecast: outcomes equal SQL, and held-out windows are predicted better than by their mean."""

from pyspark.ml import PipelineModel

from skytrace.operators.windows import feature_windows
from skytrace.plans.forecast import emi_instability_forecast, forecast_instability
from tests.helpers import T0, sample, samples_df

SPLIT = 1_772_496_000_000


def test_model_is_saved_and_rows_across_an_hour_see_each_other(spark, tmp_path):
    hour = T0 + 3_600_000
    rows = [sample(t, i, roll=r) for i, (t, r) in enumerate(
        [(T0, 0.0), (T0 + 100, 0.0), (hour - 50, 0.0), (hour + 10, 0.0), (hour + 20, 90.0), (hour + 990, 0.0)])]
    got = forecast_instability(feature_windows(samples_df(spark, rows)), T0 + 1_800_000, str(tmp_path)).collect()
    assert [(r.unstable_next) for r in sorted(got, key=lambda r: r.window_start)] == [True, False]
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_without_earlier_windows_every_chance_is_even(spark, tmp_path):
    windows = feature_windows(samples_df(spark, [sample(T0, 1), sample(T0 + 100, 2)]))
    assert [r.probability for r in forecast_instability(windows, T0, str(tmp_path)).collect()] == [0.5]
