import itertools
from random import Random

import pytest

from feedtally.operators.sessions import with_session_start
from tests.builders import HOUR, make_df, timestamp_at
from tests.compare import collect_rows


def reference_sessions(arrivals, gap):
    for key, group in itertools.groupby(sorted(arrivals), lambda row: row[0]):
        session_start = previous_arrival = None
        for _, arrived_at in group:
            if (
                previous_arrival is None
                or (arrived_at - previous_arrival).total_seconds() > gap
            ):
                session_start = arrived_at
            previous_arrival = arrived_at
            yield key, arrived_at, session_start


def collect_sessions(spark, arrivals, gap):
    arrivals_df = make_df(spark, arrivals, "key", "arrived_at")
    return collect_rows(
        with_session_start(arrivals_df, ["key"], gap),
        "key",
        "arrived_at",
        "session_start",
    )


def test_events_exactly_one_gap_apart_share_a_session(spark):
    arrivals = [("a", timestamp_at(seconds)) for seconds in (0, 5, 10.000001)]
    assert [start for *_, start in collect_sessions(spark, arrivals, 5)] == [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(10.000001),
    ]


@pytest.mark.parametrize("gap", [5, 7, 600, 2 * HOUR])
def test_sessions_match_reference_across_hour_boundaries(spark, any_limits, gap):
    rng = Random(gap)
    intervals = [0, gap / 4, gap / 2] + [gap] * 20 + [gap + 0.000001, 3 * HOUR]
    arrivals = [
        (key, timestamp_at(seconds))
        for key, size in {"hot": 600, "cold": 20, "single": 1}.items()
        for seconds in itertools.accumulate(
            rng.choices(intervals, k=size), initial=HOUR - 4 * gap
        )
    ]
    arrivals += [arrivals[0]] * 300 + [
        ("endless", timestamp_at(i * gap)) for i in range(2_000)
    ]
    assert collect_sessions(spark, arrivals, gap) == list(
        reference_sessions(arrivals, gap)
    )
