"""Past homes equal the home found from the days up to each day."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from geomarts.operators.mobility import home_city, home_city_history, presence_streaks


def test_history_equals_the_home_as_of_every_day(spark):
    rng, start = random.Random(5), date(2022, 4, 1)
    rows = []
    for user in range(12):
        for n in range(30):
            for zone in range(3):
                if rng.random() < 0.6:
                    day = start + timedelta(n)
                    rows.append((user, zone, f"city {zone}", day, datetime(day.year, day.month, day.day, rng.randrange(3))))
    daily = spark.createDataFrame(rows, "user_id bigint, zone_id int, city string, day date, last_ts timestamp_ntz")
    days = spark.createDataFrame([(start + timedelta(n),) for n in range(30)], "as_of date")
    known = daily.join(F.broadcast(days), F.col("day") <= F.col("as_of"))
    plain = home_city(presence_streaks(known, ["as_of"]), 3, ["as_of"]).collect()
    history = home_city_history(daily, 3).collect()
    last = start + timedelta(29)
    spread = [
        (h["from_day"] + timedelta(n), h["user_id"], h["home_zone_id"], h["home_city"])
        for h in history
        for n in range(((h["to_day"] or last) - h["from_day"]).days + 1)
    ]
    assert sorted(spread) == sorted(map(tuple, plain)) and len(history) > 12
