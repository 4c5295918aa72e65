"""Figures merged from hourly moments against a scan of all snapshots in the same hours."""

import pytest

from moodtick.operators import dashboard as dash, moments
from moodtick.plans import dashboard


@pytest.mark.parametrize("start, end", [(None, None), ("2025-09-03 05:00:00", "2025-09-03 05:00:00"), ("2025-09-20 00:00:00", "2025-09-02 07:00:00"), ("2030-01-01 00:00:00", None)])
def test_any_range_of_hours_equals_a_full_scan(spark, data_dir, tmp_path, start, end):
    snapshots = dashboard.typed(spark, f"{data_dir}/sf0.01")
    moments.write_moments(snapshots, f"{tmp_path}/moments")
    stored = moments.read_moments(spark, f"{tmp_path}/moments")
    found = {r.coin_key: r for r in moments.kpis_of_hours(stored, start, end).collect()}
    bounds = sorted(filter(None, (start, end)))
    last = f"{bounds[-1][:13]}:59:59.999999" if end else None
    expected = {r.coin_key: r for r in dash.coin_kpis(snapshots, bounds[0] if bounds else None, last).collect()}
    assert found.keys() == expected.keys()
    for coin, row in expected.items():
        assert found[coin][:6] == row[:6]
        assert list(found[coin][6:]) == [value if value is None else pytest.approx(value, abs=1e-9) for value in row[6:]]


def test_a_day_is_replaced_alone(spark, tmp_path):
    rows = [("btc", "a", f"2025-09-0{day} 10:00:00", float(day), 1, "x", 0.5, "Btc") for day in (1, 2)]
    table = (spark.createDataFrame(rows, "coin string, current_ts string, ts string, price_usd double, price_sample_count long, sentiment_label string, sentiment_score double, coin_display string")
             .selectExpr("*", "coin AS coin_key").selectExpr("* EXCEPT (ts)", "CAST(ts AS TIMESTAMP) AS ts"))
    moments.write_moments(table, f"{tmp_path}/m")
    moments.write_moments(table.where("price_usd = 2").unionAll(table.where("price_usd = 2")), f"{tmp_path}/m")
    found = moments.kpis_of_hours(moments.read_moments(spark, f"{tmp_path}/m")).first()
    assert found.snapshot_count == 3 and found.price_sentiment_corr is None
