"""The store of all formats and the state by second, against plain walks over the tables."""

import os
import tempfile
from collections import defaultdict

import pytest

from logweave import queries


def merged(rows):
    """Per key, the last value by (source, seq, pos), and how many values others replaced."""
    last, n = {}, defaultdict(int)
    for key, order in rows:
        n[key] += 1
        last[key] = max(last.get(key, order), order)
    return last, n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_state_timeline(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    seconds, cells = defaultdict(set), defaultdict(list)
    for r in queries.message_log_conversion(spark, folder).collect():
        seconds[r.source].add(r.log_time // 10**9)
        if r.column:
            cells[r.source].append((r.log_time, r.seq, r.column, (r.value_long, r.value_double, r.value_bool, r.value_text)))
    want = set()
    for source, found in seconds.items():
        state, rest = {}, sorted(cells[source], key=lambda c: c[:2])[::-1]
        for second in sorted(found):
            while rest and rest[-1][0] < (second + 1) * 10**9:
                log_time, _, column, value = rest.pop()
                state[column] = (*value, log_time)
            want |= {(source, second, c, *v[:4], (second + 1) * 10**9 - v[4]) for c, v in state.items()}
    assert {tuple(r) for r in queries.state_timeline(spark, folder).collect()} == want
