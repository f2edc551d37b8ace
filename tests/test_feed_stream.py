"""The feed's stored state and price history over batches, repeats, stops and restarts. All feed rows are made up."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from terrastat.streaming import feed as S
from terrastat.streaming.state import StoredState, process_new_files

FEED = ("listing_id string, feed_time timestamp_ntz, price_text string, area_text string, longitude_text string, "
        "latitude_text string, is_sale_text string")
START = datetime(2022, 1, 1)


def feed_rows(n=400):
    rng = random.Random(7)
    rows = [(rng.choice("abcdefgA"), START + timedelta(hours=i), rng.choice(("100", "100 €", "120,5", "0", "n/a", None, "x")),
             "50", "-9.1", "38.7", "t") for i in range(n)]
    return sorted(rows + rng.sample(rows, 40), key=lambda r: r[1])


def expected_history(rows):
    value = {"100": 100.0, "100 €": 100.0, "120,5": 120.5, "0": 0.0}
    out, last = [], {}
    for listing, time, text, *_ in rows:
        price = value.get(text)
        spell = last.get(listing)
        if price is None or spell and spell[3] == price:
            continue
        change = None
        if spell:
            spell[2] = time
            change = 100 * (price / spell[3] - 1) if spell[3] else None
        last[listing] = [listing, time, None, price, change]
        out.append(last[listing])
    return sorted(map(tuple, out), key=lambda r: r[:2])


def stored(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def write_files(spark, rows, place, parts):
    """One file per part, delivered one after the other."""
    for i in range(parts):
        part = rows[len(rows) * i // parts:len(rows) * (i + 1) // parts]
        spark.createDataFrame(part, FEED).coalesce(1).write.mode("append").parquet(place)
        for name in os.listdir(place):
            if name.endswith(".parquet") and name not in write_files.seen:
                write_files.seen.add(name)
                os.utime(os.path.join(place, name), (1_700_000_000 + 60 * len(write_files.seen),) * 2)


write_files.seen = set()


@pytest.mark.parametrize("parts", [1, 4])
def test_history_is_the_same_for_any_batches(spark, tmp_path, parts):
    rows, place, root = feed_rows(), str(tmp_path / "feed"), str(tmp_path / "state")
    write_files(spark, rows, place, parts)
    process_new_files(spark, place, root, S.merge_prices, files_per_batch=1)
    assert stored(S.price_history(StoredState(spark, root))) == expected_history(rows)


def test_a_stop_and_a_restart_change_nothing(spark, tmp_path):
    rows, place, root = feed_rows(), str(tmp_path / "feed"), str(tmp_path / "state")
    write_files(spark, rows[:300], place, 3)
    calls = []

    def stops(batch, state):
        calls.append(1)
        if len(calls) == 2:  # the rows are merged, but the end of the batch is never noted
            S.merge_prices(batch, state)
            raise RuntimeError("stopped for the test")
        S.merge_prices(batch, state)

    with pytest.raises(Exception, match="stopped for the test"):
        process_new_files(spark, place, root, stops, files_per_batch=1)
    process_new_files(spark, place, root, S.merge_prices, files_per_batch=1)
    assert stored(S.price_history(StoredState(spark, root))) == expected_history(rows[:300])

    write_files(spark, rows[200:], place, 1)  # a third of the earlier rows come again
    for _ in range(2):
        process_new_files(spark, place, root, S.merge_prices)
        assert stored(S.price_history(StoredState(spark, root))) == expected_history(rows)


def test_latest_state_goes_on_from_the_stored_one(spark, tmp_path):
    rows, folder, root = feed_rows(), str(tmp_path), str(tmp_path / "state")
    write_files(spark, rows[:200], f"{folder}/listing_feed.parquet", 1)
    first = S.feed_latest_state(spark, folder, root).agg(F.sum("revisions")).first()[0]
    write_files(spark, rows[150:], f"{folder}/listing_feed.parquet", 1)
    found = {r["listing_id"]: r for r in S.feed_latest_state(spark, folder, root).collect()}
    assert first == len(set(rows[:200])) and sum(r["revisions"] for r in found.values()) == len(set(rows))
    for listing in {r[0] for r in rows}:
        times = [r[1] for r in rows if r[0] == listing]
        assert (found[listing]["first_seen"], found[listing]["last_seen"]) == (min(times), max(times))
