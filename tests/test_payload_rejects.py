"""Request bodies that must be quarantined. All bodies are made up for these tests."""

import datetime as dt
import json

import pytest

from cardwatch.sources.ingest import parse_payloads

BODY = {"transaction_id": "t", "user_id": "u", "card_id": "c", "amount": 12.5, "merchant_category_code": 5411,
        "merchant_id": "m", "timestamp": 1772323200.5, "device_id": "d", "ip_address": "[::1]", "location_lat": 1.0,
        "location_lon": 2.0, "distance_from_home_km": 3.0, "is_international": 0}
GOOD = json.dumps(BODY)


def reasons(spark, bodies):
    rows = [(i, dt.datetime(2026, 3, 1), body) for i, body in enumerate(bodies)]
    parsed = parse_payloads(spark.createDataFrame(rows, "request_id long, received_at timestamp, body string"))
    found = {r.request_id: r.reason for r in parsed.rejected.collect()}
    accepted = {r.request_id for r in parsed.accepted.collect()}
    assert accepted.isdisjoint(found) and len(accepted) + len(found) == len(bodies)
    return [found.get(i) for i in range(len(bodies))]


def test_accepted_bodies(spark):
    text = {**BODY, "amount": "12.50", "merchant_category_code": "0742", "timestamp": "1772323200"}
    assert reasons(spark, [GOOD, f" \n{GOOD}\t ", json.dumps(text)]) == [None] * 3


def test_texts_that_look_like_json_and_short_numbers_are_accepted(spark):
    bodies = [{**BODY, "user_id": "[7]", "transaction_id": "{}"}, {**BODY, "user_id": '{"a": 1}', "device_id": "[x"},
              *({**BODY, "amount": amount} for amount in (".5", "+5", "5."))]
    assert reasons(spark, [json.dumps(body) for body in bodies]) == [None] * len(bodies)


def test_bodies_that_are_not_one_object(spark):
    bodies = [GOOD + " xyz", GOOD + GOOD, GOOD + "]", GOOD + "],[" + GOOD, GOOD + "," + GOOD, f"[{GOOD}]", GOOD[:-1], "", "5"]
    assert reasons(spark, bodies) == ["invalid_json"] * len(bodies)


@pytest.mark.parametrize(("field", "values"), [
    ("timestamp", [1e30, "NaN", "1e999", -1e15]), ("amount", ["NaN", "12.5d", "Infinity", " 1", "N/A", [1]]),
    ("user_id", [{"a": 1}, [1, 2]]), ("merchant_category_code", [54.5, 1e12]), ("is_international", ["yes", 2])])
def test_values_that_cannot_become_their_type(spark, field, values):
    bodies = [json.dumps({**BODY, field: value}) for value in values]
    assert reasons(spark, bodies) == [f"invalid:{field}"] * len(values)
