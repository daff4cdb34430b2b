"""Bodies that are not one whole JSON value fail their load and leave the slice as it was."""
from datetime import date, datetime

import pytest

from agrolens.sources import price_feed, production_feed, weather_feed

# Made up for the test: truncated, a web page, plain text, text after a complete value, nothing, and several values.
BROKEN = ["", " \n", "1,2", "{},{}", "[],", "<html>busy</html>", "not json", '{"daily": {"time": ["2012-01-01', '{"value": []} trailing', "[{}] trailing"]


def _feed(spark, name, good):
    bodies = [good, *BROKEN]
    when = [datetime(2024, 1, 1, hour) for hour in range(len(bodies))]
    if name == "weather":
        rows = [(k, 1, date(2012, 1, 1), date(2012, 1, 2), at, 200, body) for k, (at, body) in enumerate(zip(when, bodies))]
        return weather_feed, weather_feed.attempts(spark.createDataFrame(
            rows, "body_id long, municipality_id int, start_date date, end_date date, fetched_at timestamp, "
                  "http_status int, body string"))
    if name == "prices":
        series = spark.createDataFrame([("s", 1, 60)], "series_id string, crop_id int, kg_per_bag int")
        rows = [(k, "s", at, 200, body) for k, (at, body) in enumerate(zip(when, bodies))]
        return price_feed, price_feed.attempts(spark.createDataFrame(
            rows, "body_id long, series_id string, fetched_at timestamp, http_status int, body string"), series)
    rows = [(k, 2020, 1, "u", at, 200, body) for k, (at, body) in enumerate(zip(when, bodies))]
    return production_feed, production_feed.attempts(spark.createDataFrame(
        rows, "body_id long, requested_year int, batch_id long, request_url string, fetched_at timestamp, "
              "http_status int, body string"))


@pytest.mark.parametrize("name, good", [
    ("weather", '{"daily": {"time": ["2012-01-01"], "precipitation_sum": [1.5], "et0_fao_evapotranspiration": [2]}}'),
    ("prices", '{"value": [{"VALDATA": "2020-01-01", "VALVALOR": 5}]}\n'),
    ("production", '[{"V": "Value"}, {"D1C": "1", "D1N": "A - RS", "D2C": "214", "D3C": "2020", "D4C": "1", "V": "7"}]')])
def test_broken_body_fails_and_keeps_the_slice(spark, name, good):
    feed, timeline = _feed(spark, name, good)
    reasons = {r.body_id: r.reason for r in timeline.select("body_id", "reason").collect()}
    assert reasons == {0: None} | {k: "invalid_json" for k in range(1, len(BROKEN) + 1)}
    kept = feed.rows(timeline)
    ends = [r.loaded_at for r in timeline.select("loaded_at").collect()]
    assert [r.valid_until in ends for r in kept.collect()] == [False]  # no later load has replaced it
