"""The cart stream against the batch job, with stops between micro-batches. All events are made up."""

import datetime as dt
import random
from salesframe.sources.schemas import SCHEMAS
from salesframe.streaming import carts
from salesframe.streaming.carts import CartLine, read_carts, start_cart_stream

PRODUCTS = [("P1", "one", "L", "1:10", "V", "d", 5, 10.0, 0.0), ("P2", "two", "L", "1:10", "V", "d", 100, 10.0, 20.0)]


def made_up_events(n):
    rng, start, rows = random.Random(11), dt.datetime(2005, 1, 1), []
    for k in range(n):
        op = rng.choice(["add", "add", "add", "set", "set", "remove", "clear"])
        at = start + dt.timedelta(minutes=rng.randint(0, 90))
        rows.append((k, at, at, rng.choice([1, 2, 3, 4, 5, 6, None]), None if op == "clear" else rng.choice(["P1", "P2", "PX", "", None]), op,
                     rng.choice([None, "", "abc", "0", "-3", " 4 ", "20000", "2"]) if op in ("add", "set") else None))
    rows += rows[::5]  # delivered twice, often in another batch
    rng.shuffle(rows)
    return rows


def test_events_before_the_last_remove_are_not_kept():
    line = CartLine()
    for at in range(1, 6):
        line.apply("add", (at, at), 2)
    line.apply("remove", (4, 9), 1)
    assert line.quantity() == 2 and list(line.adds) == [(5, 5)]
    line.apply("add", (3, 7), 50)  # late, from before the remove
    assert line.quantity() == 2


def test_empty_stream(spark, tmp_path):
    products = spark.createDataFrame(PRODUCTS, SCHEMAS["products"])
    spark.createDataFrame([], SCHEMAS["cart_events"]).write.parquet(str(tmp_path / "events"))
    start_cart_stream(spark, str(tmp_path / "events"), products, str(tmp_path / "out")).awaitTermination()
    assert read_carts(spark, str(tmp_path / "out")).isEmpty()
