"""The payload stream reads and parses each request body once."""

import datetime as dt

from cardwatch.sources.schemas import TXN_PAYLOADS
from cardwatch.streaming.payloads import PayloadStream


def test_each_body_is_parsed_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # bodies made up for this test: one complete, one not JSON
    bodies = ['{"transaction_id": "t1", "user_id": "u", "card_id": "c", "amount": 5, "merchant_id": "m", "device_id": "d", '
              '"merchant_category_code": 1, "ip_address": "i", "location_lat": 0, "location_lon": 0, '
              '"distance_from_home_km": 1}', "{broken"]
    rows = [(i, dt.datetime(2026, 3, 1), "api", body) for i, body in enumerate(bodies)]
    stream = PayloadStream(spark, str(tmp_path))
    stream.handle(spark.createDataFrame(rows, TXN_PAYLOADS).mapInArrow(counted, TXN_PAYLOADS), 0)
    assert read.value == 2
    assert stream.table("accepted").count() == 1
    assert [row.reason for row in stream.table("quarantine").collect()] == ["invalid_json"]
