"""Prices in time: ties, the end of a day, later prices, records that name no price."""

from __future__ import annotations

from quayside.operators.revenue import item_prices, monthly_revenue


def test_purchases_take_the_last_price_of_their_day(spark):
    payloads = [
        '{"id": 1, "price": 10, "updated": "2019-03-02T23:59:59Z"}', '{"id": 1, "price": 20.5, "updated": "2019-03-03T00:00:00Z"}',
        '{"id": 1, "price": 30, "updated": "2019-03-03T00:00:00Z"}', '{"id": "1", "price": 99, "updated": "2019-03-01T00:00:00Z"}',
        '{"id": 1, "price": "99", "updated": "2019-03-01T00:00:00Z"}', '{"id": 1, "price": 99, "updated": "2019-03-01"}',
        '{"id": 1, "price": 99, "updated": "2019-02-30T00:00:00Z"}', '{"id": 1, "price": 99', "[]", '{"id": 3, "price": 1, "updated": null}',
    ]
    records = [(k, "inventory", p) for k, p in enumerate(payloads)] + [(99, "purchases", payloads[0]), (2, "inventory", payloads[2])]
    prices = item_prices(spark.createDataFrame(records, "record_id long, resource string, payload string"))
    assert sorted(r["price"] for r in prices.distinct().collect()) == [10, 20.5, 30]
    rows = [(1, 2, "2019-03-01"), (1, 2, "2019-03-02"), (1, 2, "2019-03-02"), (1, 1, "2019-03-03"), (1, 1, "2019-04-30"),
            (1, 5, "2019-3-02"), (1, 5, None), (2, 1, "2019-03-03")]
    got = monthly_revenue(spark.createDataFrame(rows, "inventory_id long, quantity long, date string"), prices)
    assert sorted(map(tuple, got.collect())) == [(1, "2019-03", 4, 1, 70.0), (1, "2019-04", 1, 0, 30.0), (2, "2019-03", 1, 1, None)]
