import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chartlake.operators.availability import availability

T0 = dt.datetime(2026, 1, 1)


def plain(states, end):
    """Totals of one object's states (seq, second, state), one after the other."""
    observed = ready = outages = 0
    before = None
    order = sorted(states)
    for (_, at, state), (_, until, _) in zip(order, [*order[1:], (None, end, None)]):
        if state != "gone":
            observed += max(until - at, 0)
            ready += max(until - at, 0) if state == "ready" else 0
        outages += state == "down" and before != "down"
        before = state
    return observed, ready, outages


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_blocks_do_not_change_totals(spark, block):
    rng, states = random.Random(block), {}
    for seq in range(300):  # made-up histories: late replays go back in time, some keys end deleted
        states.setdefault(rng.choice("aaaab"), []).append((seq, rng.randrange(1000), rng.choice(["ready", "down", "down", "gone"])))
    states["only gone"] = [(400, 5, "gone")]
    states["equal times"] = [(401, 5, "down"), (402, 5, "ready"), (403, 5, "down")]
    rows = [(k, q, T0 + dt.timedelta(seconds=t), s) for k, some in states.items() for q, t, s in some]
    df = spark.createDataFrame(rows + rows[::9], "name string, seq long, received_at timestamp, state string")
    got = availability(df, F.lit(T0 + dt.timedelta(seconds=900)), ["name"], block).collect()
    assert {r.name: tuple(r)[1:] for r in got} == {k: plain(some, 900) for k, some in states.items()}
