"""Property tests: the episode chain against a direct Python loop on random fills.

The fills are generated by hypothesis (made up for the test): a few persons
and drugs, dates in a short range so that same-day fills and fills on the
supply end occur often, and pack sizes that give odd supplies.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxpersist.operators import episodes as ep

BASE = dt.date(2020, 1, 1)

fill = st.tuples(
    st.sampled_from(["P1", "P2", "P3"]),
    st.sampled_from(["A", "B"]),
    st.integers(min_value=0, max_value=200),
    st.integers(min_value=1, max_value=3),
    st.sampled_from([1, 7, 60, 61, 100, 168]),
)


def direct_episodes(rows, grace, units_per_day=2):
    """Episodes by the rule, one history at a time, in plain Python."""
    daily = {}
    for person, drug, day, packs, units in rows:
        key = (person, drug, day)
        daily[key] = daily.get(key, 0) + packs * units
    out = set()
    for person, drug in {(p, d) for p, d, _ in daily}:
        days = sorted(day for p, d, day in daily if (p, d) == (person, drug))
        epi, prev_end, start, end = 0, None, None, None
        for day in days:
            this_end = day + math.ceil(daily[(person, drug, day)] / units_per_day) + grace
            if prev_end is None or day > prev_end:
                if epi:
                    out.add((person, drug, epi, start, end))
                epi, start, end = epi + 1, day, this_end
            else:
                end = max(end, this_end)
            prev_end = this_end
        out.add((person, drug, epi, start, end))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(fill, min_size=1, max_size=40), grace=st.sampled_from([0, 3, 30]))
def test_episodes_match_direct_loop(spark, rows, grace):
    data = [(i + 1, p, BASE + dt.timedelta(days=day), d, n, u, 1) for i, (p, d, day, n, u) in enumerate(rows)]
    fills = spark.createDataFrame(
        data, "dispensing_id long, person_id string, disp_date date, drug string, num_pack int, "
              "units_pack int, ddd_pack int")
    daily = ep.daily_totals(fills)
    assert daily.agg(F.sum("total_tab")).first()[0] == sum(n * u for _, _, _, n, u in rows)
    eps = ep.build_episodes(daily, grace)
    got = {(r.person_id, r.drug, r.epi_id, (r.start_date - BASE).days, (r.end_date - BASE).days)
           for r in eps.collect()}
    assert got == direct_episodes(rows, grace)
    together = ep.episodes_for_graces(daily, [grace, grace + 10]).where(F.col("grace_days") == grace)
    assert {(r.person_id, r.drug, r.epi_id, (r.start_date - BASE).days, (r.end_date - BASE).days)
            for r in together.collect()} == got
    for person, drug in {(p, d) for p, d, *_ in got}:
        ids = sorted(e[2] for e in got if (e[0], e[1]) == (person, drug))
        assert ids == list(range(1, len(ids) + 1))
