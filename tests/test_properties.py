"""Property tests: silver's survivor rule against a direct Python reading, on random made-up reports."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rows import report, reports

from vessel_lake.plans import layers
from vessel_lake.schemas import LABEL_COLUMNS, REPORT_KEY, SURVIVOR_ORDER

TIMES = ["05/03/2026 07:08:09", "05/03/2026 07:08:10", "junk", None]
STATUSES = ["moored", " Moored", "MOORED ", "\tmoored", None]
SPEEDS = [0.0, 5.0, 6.0, None]
LATS = [55.0, 55.5, None, 91.0]
MMSIS = [1, 2, None]

row_strategy = st.fixed_dictionaries(
    {
        "timestamp": st.sampled_from(TIMES),
        "mmsi": st.sampled_from(MMSIS),
        "latitude": st.sampled_from(LATS),
        "navigational_status": st.sampled_from(STATUSES),
        "sog": st.sampled_from(SPEEDS),
        "cog": st.sampled_from(SPEEDS),
        "ship_type": st.sampled_from(["70", " 70", None, "Cargo"]),
    }
)


def _sort_key(values):
    return tuple((v is not None, v) for v in values)


def _expected(rows):
    def parse(t):
        try:
            return dt.datetime.strptime(t, "%d/%m/%Y %H:%M:%S") if t else None
        except ValueError:
            return None

    groups = {}
    for r in rows:
        full = report(**r)
        full["timestamp"] = parse(full["timestamp"])
        if full["mmsi"] is None or full["timestamp"] is None:
            continue
        key = tuple(full[c] for c in REPORT_KEY)
        groups.setdefault(key, []).append(full)
    out = set()
    for members in groups.values():
        best = min(members, key=lambda f: _sort_key([f[c] for c in SURVIVOR_ORDER]))
        norm = {c: (best[c].strip(" ").lower() if c in LABEL_COLUMNS and best[c] is not None else best[c]) for c in best}
        out.add((norm["timestamp"], norm["mmsi"], norm["latitude"], norm["navigational_status"], norm["sog"], norm["cog"], norm["ship_type"]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_survivor_rule(spark, rows, partitions):
    got = layers.silver_from_reports(reports(spark, [report(**r) for r in rows], partitions))
    cols = ["timestamp", "mmsi", "latitude", "navigational_status", "sog", "cog", "ship_type"]
    assert {tuple(r) for r in got.select(*cols).collect()} == _expected(rows)
    assert got.count() == len(_expected(rows))
