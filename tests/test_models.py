"""Tests for models on held-out data and with little or no training data."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rankdrift import models, plans
from rankdrift.sources.feeds import PRICE_CHARTS, PROTOCOL_SNAPSHOTS, TVL_HISTORIES
from tests.comparison import assert_rows, load_profiled_returns, collect_sorted_rows
from tests.feeds import march_time, make_chart, make_history, march_date, make_protocol


def test_clusters_are_compact_and_coins_match_nearest_centroid(spark, mixed_dir):
    returns = load_profiled_returns(mixed_dir)
    profiles = ((returns - returns.mean()) / returns.std()).T
    clusters = pd.Series(
        dict(collect_sorted_rows(models.coin_return_clusters(spark, mixed_dir)))
    )
    assert set(clusters.index) == set(profiles.index) and set(clusters) == set(range(5))

    centroids = profiles.groupby(clusters).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assigned_distances = pd.Series(
        {coin: distances[coin][cluster] for coin, cluster in clusters.items()}
    )
    assert assigned_distances.le(distances.min()).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_single_coin_forms_one_cluster_without_neighbours(spark, feeds):
    prices = [(march_time(day), 2.0 + day % 3) for day in range(-30, 15)]
    feeds.deliver(
        PRICE_CHARTS,
        [
            make_chart("only", march_time(20), prices),
            make_chart("new", march_time(20), prices[20:]),
        ],
    )
    assert_rows(models.coin_return_clusters(spark, feeds.path), [("only", 0)])
    assert_rows(plans.approx_coin_neighbours(spark, feeds.path), [])


def test_classifier_held_out_accuracy_under_class_imbalance(spark, samples, feeds):
    sample = pq.read_table(PROTOCOL_SNAPSHOTS.path(samples / "sf0.1"))
    protocols = (
        sample.select(["id", "category", "description"])
        .to_pandas()
        .drop_duplicates("id")
    )
    majority_class = protocols[
        (protocols["category"] == "Swap Venues")
        & ~protocols["id"].str.endswith(("0", "5"))
    ]
    oversampled_rows = [
        make_protocol(
            f"fork{i}-{original_id}",
            march_time(1),
            category=category,
            description=description,
        )
        for i in range(5)
        for original_id, category, description in majority_class.dropna().itertuples(
            index=False
        )
    ]
    feeds.deliver(PROTOCOL_SNAPSHOTS, sample)
    feeds.deliver(PROTOCOL_SNAPSHOTS, oversampled_rows)

    predictions = models.category_classifier(spark, feeds.path).toPandas()
    held_out = predictions.dropna(subset="category")
    assert held_out["id"].str.endswith(("0", "5")).all()
    assert predictions["predicted_category"].notna().all()
    assert (held_out["category"] == held_out["predicted_category"]).mean() >= 0.7


def test_classifier_fits_only_on_latest_training_rows(spark, feeds):
    feeds.deliver(
        PROTOCOL_SNAPSHOTS,
        [make_protocol(10, march_time(1), category="Secret", description="loans")],
    )
    assert_rows(models.category_classifier(spark, feeds.path), [("10", "Secret", None)])

    second_batch = [
        make_protocol(1, march_time(1), category="Outdated", description="loans"),
        make_protocol(1, march_time(2), category="", description="Swaps"),
        make_protocol(2, march_time(2), category="Credit", description="Loans"),
        make_protocol(3, march_time(2), description="filler " * 50_000 + "swaps"),
        make_protocol(4, march_time(2)),
    ]
    feeds.deliver(PROTOCOL_SNAPSHOTS, second_batch)
    expected = [("10", "Secret", "Credit"), ("3", None, "")]
    assert_rows(models.category_classifier(spark, feeds.path), expected)


def test_forecast_outperforms_last_value_baseline(spark, samples):
    forecasts = models.tvl_forecast(spark, str(samples / "sf0.1")).toPandas().dropna()
    errors = (
        np.log(
            forecasts[["forecast_tvl", "last_tvl"]].div(forecasts["actual_tvl"], axis=0)
        )
        .abs()
        .mean()
    )
    assert len(forecasts) >= 1_000
    assert errors["forecast_tvl"] < 0.9 * errors["last_tvl"]


def test_forecast_ignores_data_after_cutoff(spark, feeds):
    def run_forecast(fetch_day: int, shock: float) -> pd.DataFrame:
        def make_points(rate: float) -> list[tuple]:
            return [
                (march_time(day), rate**day * (shock if day > 12 else 1))
                for day in range(-40, 20)
            ]

        growth_rates = [0.98, 1.0, 1.01, 1.03]
        feeds.deliver(
            TVL_HISTORIES,
            [
                make_history(str(r), march_time(fetch_day), make_points(r))
                for r in growth_rates
            ],
        )
        return models.tvl_forecast(spark, feeds.path).toPandas().sort_values("slug")

    baseline = run_forecast(30, shock=1)
    shocked = run_forecast(31, shock=50)
    assert np.allclose(baseline["forecast_tvl"], baseline["actual_tvl"], rtol=0.02)
    assert np.allclose(shocked["actual_tvl"], baseline["actual_tvl"] * 50)
    assert np.allclose(shocked["forecast_tvl"], baseline["forecast_tvl"])


def test_forecast_falls_back_to_last_value_without_history(spark, feeds):
    points = [
        (march_time(12), 5.0),
        (march_time(12, hours=1), 0.0),
        (march_time(12, hours=2), float("nan")),
    ]
    feeds.deliver(
        TVL_HISTORIES,
        [
            make_history("new", march_time(20), points),
            make_history("failed", march_time(20), None),
        ],
    )
    assert_rows(models.tvl_forecast(spark, feeds.path), [("new", 5.0, None, 5.0)])


def test_rank_rise_probability_defaults_to_half_without_training_data(spark, feeds):
    protocols_by_day = {
        13: [("A", 1.0), ("A", 2.0), ("A", 3.0)],
        20: [("A", 5.0), ("A", 2.0), ("B", 3.0)],
    }
    rows = [
        make_protocol(protocol_id, march_time(day), category=category, tvl=tvl)
        for day, protocols in protocols_by_day.items()
        for protocol_id, (category, tvl) in enumerate(protocols)
    ]
    predictions_df = models.rank_riser_prediction(
        spark, feeds.deliver(PROTOCOL_SNAPSHOTS, rows)
    )
    assert_rows(
        predictions_df,
        [("0", march_date(13), "A", True, 0.5), ("1", march_date(13), "A", False, 0.5)],
    )
