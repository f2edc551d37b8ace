"""Group effects against dense regressions with one column per group. All listings are made up for the tests."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from terrastat.plans.price_index import CHARACTERISTICS, price_index_of


def test_price_index_equals_dense_least_squares(spark):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        year = rng.randint(2018, 2022)
        zone = rng.randint(0, 20)
        kind = [rng.choice(("a", "b", None)), rng.choice("xy"), "same", rng.choice((None, "p", "q"))]
        area = rng.uniform(30, 200)
        u = math.exp(7 + 0.1 * (year - 2018) + zone / 50 + (kind[0] == "a") / 5 + rng.gauss(0, 0.1))
        rows.append((datetime(year, 5, 1), zone, area * u, area, *kind))
    rows.append((datetime(2018, 5, 1), 77, 200_000.0, 50.0, "only", "x", "same", "p"))
    rows += [(datetime(2030, 5, 1), 99, 100_000.0 + i, 50.0 + i, "a", "x", "same", "p") for i in range(5)]  # compared with nothing
    schema = "listing_date timestamp_ntz, zone_id long, price_eur double, area_living_m2 double, " + ", ".join(
        f"{c} string" for c in CHARACTERISTICS)
    found = {r["year"]: r for r in price_index_of(spark.createDataFrame(rows, schema)).collect()}

    columns = [np.array([r[3] for r in rows])]
    for k in (0, 1, 4, 5, 6, 7):
        values = [r[k].year if k == 0 else r[k] for r in rows]
        columns += [np.array([v == level for v in values], float) for level in sorted(set(values), key=str)]
    coef = np.linalg.lstsq(np.column_stack(columns), np.log([r[2] / r[3] for r in rows]), rcond=None)[0]
    for i, year in enumerate((2018, 2019, 2020, 2021, 2022)):
        assert found[year]["adjusted_index"] == pytest.approx(100 * math.exp(coef[1 + i] - coef[1]), rel=1e-8)
        prices = [r[2] / r[3] for r in rows if r[0].year == year]
        assert (found[year]["n"], found[year]["median_unit_price"]) == (len(prices), pytest.approx(np.median(prices)))
    assert found[2030]["adjusted_index"] is None and found[2018]["raw_index"] == 100
