"""The keyed state of repositories, with a stand-in for the state store."""

import random

import pytest
from pyspark.sql import Row

from chartlake.streaming.repo_changes import RepositoryActions, action_of


class Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Map(dict):
    reads = 0

    def keys(self):
        self.reads += 1
        return iter(list(super().keys()))

    def getValue(self, key):
        return self[key]

    def updateValue(self, key, value):
        self[key] = value

    def containsKey(self, key):
        return key in self


class Store:
    def getValueState(self, name, schema):
        return Value()

    def getMapState(self, name, key, value):
        return Map()


def plain(events):
    found, before = {}, None
    for seq, event in sorted(events.items()):
        if action := action_of(event, before):
            found[seq] = action
        before = event
    return found


def run(batches):
    """Actions after all batches, and the processor."""
    one, told = RepositoryActions(), {}
    one.init(Store())
    for batch in batches:
        rows = [Row(seq=s, event_type=e[0], url=e[1], resync=e[2]) for s, e in batch]
        for r in one.handleInputRows(("c", "n", "r"), rows, None):
            told[r.seq] = r.action
    return {s: a for s, a in told.items() if a}, one


@pytest.mark.parametrize("seed", range(40))
def test_late_events_correct_earlier_actions(seed):
    rng = random.Random(seed)
    events = {s: (rng.choice(["ADDED", "MODIFIED", "MODIFIED", "MODIFIED", "DELETED", "OTHER"]), rng.choice(["u", "v", None]), rng.choice([0, 1])) for s in rng.sample(range(100), 25)}
    feed = [*events.items(), *rng.sample(list(events.items()), 6)]  # some are delivered twice
    rng.shuffle(feed)
    cuts = sorted(rng.sample(range(1, len(feed)), 6))
    assert run([feed[a:b] for a, b in zip([0, *cuts], [*cuts, len(feed)])])[0] == plain(events)


def test_events_in_order_read_no_earlier_ones():
    events = {s: ("MODIFIED", f"u{s // 3}", 0) for s in range(60)}
    feed = list(events.items())
    told, one = run([feed[i : i + 7] for i in range(0, 60, 7)])
    assert told == plain(events) and one.events.reads == 0
