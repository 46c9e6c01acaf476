"""The go-live delay model on made-up deals whose delays follow a known rule."""

import datetime as dt
import random

import pytest

from onramp.plans.learning import golive_delay_model

SCHEMA = ("deal_id string, close_date timestamp, customer_size_cohort string, days_close_to_golive int, "
          "daily_routes long, deal_amount double, implementation_cost double")


@pytest.fixture(scope="module")
def learned(spark):
    """Large customers take about 200 days, small ones 40; deals are seen until the end of 2024."""
    rng, end = random.Random(12), dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1500):
        cohort, typical = (("large", 200), ("small", 40))[i % 2]
        waited = rng.randint(1, 400)
        delay = round(rng.weibullvariate(typical, 2))
        rows.append((str(i), end - dt.timedelta(days=waited), cohort, delay if delay <= waited else None, None, 1000.0, None))
    # Odd rows: live before the close, no close date, closed in the future, an unknown cohort.
    rows += [("x1", end, "small", -300, 5, None, 1.0)] * 50 + [("x2", None, None, None, None, None, None),
             ("x3", end + dt.timedelta(days=9), "small", None, None, None, None), ("x4", end, None, None, None, None, None)]
    journey = spark.createDataFrame(rows, SCHEMA)
    _, predictions, metrics = golive_delay_model(journey, "2024-12-31T00:00:00Z")
    return rows, end, {r["deal_id"]: r for r in predictions.collect()}, metrics


def test_waiting_deals_go_live_later_than_now(learned):
    rows, end, found, _ = learned
    assert set(found) == {r[0] for r in rows if r[3] is None and r[1]}
    closed = {r[0]: r[1] for r in rows}
    assert all(r["predicted_days"] >= (end - closed[i]).days for i, r in found.items())


def test_predictions_depend_on_the_wait_and_the_customer(learned):
    rows, end, found, _ = learned
    fresh = {cohort: [found[r[0]]["predicted_days"] for r in rows if r[0] in found and r[2] == cohort and 0 <= (end - r[1]).days < 15]
             for cohort in ("large", "small")}
    # Medians of the two distributions are 167 and 33 days.
    assert all(130 < days < 210 for days in fresh["large"][:50]) and all(25 < days < 45 for days in fresh["small"][:50])
    long = [found[r[0]]["predicted_days"] for r in rows if r[0] in found and r[2] == "large" and (end - r[1]).days > 200]
    assert long and min(long) > max(fresh["large"])


def test_held_out_error_is_below_that_of_the_median(learned):
    metrics = learned[3]
    assert metrics["holdout_deals"] > 100
    assert metrics["holdout_mae_days"] < 0.8 * metrics["holdout_mae_days_of_median"]


def test_no_deal_gone_live(spark):
    with pytest.raises(ValueError, match="gone live"):
        golive_delay_model(spark.createDataFrame([], SCHEMA), "2024-12-31T00:00:00Z")
