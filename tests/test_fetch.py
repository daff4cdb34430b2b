"""The fetch job with a transport made up for the test, and answers from saved responses."""

import datetime as dt

from agrolens.sources import fetch


class Answers:
    """Answers addresses that end in an even digit; each instance counts its own calls."""

    def __init__(self):
        self.calls = 0

    def get(self, url):
        self.calls += 1
        return (200, f"call {self.calls}") if int(url[-1]) % 2 == 0 else (503, "busy")


def test_each_task_uses_one_transport(spark):
    requests = spark.createDataFrame([(str(k), f"u{k}") for k in range(10)], "request_id string, url string")
    rows = fetch.fetch(requests, Answers, tasks=1).collect()
    assert {r.url: r.http_status for r in rows} == {f"u{k}": 503 if k % 2 else 200 for k in range(10)}
    assert all((r.body is None) == (r.http_status == 503) for r in rows)
    assert len({r.body for r in rows if r.body}) == 5  # one transport counted them all


def test_saved_responses_answer_with_the_latest_body(spark):
    at = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c"), ("4", "a")], "request_id string, url string")
    responses = spark.createDataFrame([("a", "old", at), ("a", "new", at + dt.timedelta(1)), ("b", None, at)],
                                      "url string, body string, fetched_at timestamp")
    found = fetch.fetch_saved(requests, responses)
    assert sorted((r.request_id, r.http_status, r.body) for r in found.collect()) == [
        ("1", 200, "new"), ("2", 200, None), ("3", 404, None), ("4", 200, "new")]
    assert found.columns == [field.split()[0] for field in fetch.FETCHED_SCHEMA.split(", ")]
