"""Streaming flow assembly cuts the flows of many conversations at once."""

import numpy as np

from netvigil.operators import flows
from netvigil.streaming import capture


def test_flows_of_many_conversations_are_cut_together():
    rng = np.random.default_rng(5)
    packets = np.zeros(4000, capture.HELD)
    packets["conversation"], packets["t"] = rng.integers(0, 40, 4000), rng.integers(0, 90_000, 4000)
    packets["packet_id"] = np.arange(4000)
    ordered, starts = capture._with_starts(np.concatenate([packets, packets[:500]]), 3000, 9000)
    assert len(ordered) == 4000
    expected = []
    for c in range(40):
        own = np.flatnonzero(ordered["conversation"] == c)
        expected += list(own[flows.flow_starts(ordered["t"][own], 3000, 9000)])
    assert starts.tolist() == expected
