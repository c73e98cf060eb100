"""The streaming replay guard judges all nonces of a lane in one call."""

import pandas as pd

from netvigil.operators import auth
from netvigil.streaming import ingest


class State:
    """Stands in for the keyed state of one lane."""

    exists, hasTimedOut, get, timeout = False, False, None, None

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def test_nonces_of_one_lane_do_not_mix():
    """Made-up requests: a nonce used twice is a replay, also in a later batch; other nonces are not."""
    state, use = State(), ingest._use_nonces(["request_id", "replay"], 60_000_000)
    batch = lambda *rows: iter([pd.DataFrame([(i, k, s * 1_000_000, k != "none", auth.NEVER) for i, k, s in rows], columns=["request_id", "key", "received_us", "uses_nonce", "stored_until"])])
    first = pd.concat(use((1,), batch((1, "a", 100), (2, "b", 100), (3, "a", 110), (4, "none", 100)), state))
    assert dict(zip(first.request_id, first.replay)) == {1: False, 2: False, 3: True, 4: None}
    later = pd.concat(use((1,), batch((5, "b", 120), (6, "c", 120)), state))
    assert dict(zip(later.request_id, later.replay)) == {5: True, 6: False}
    assert set(state.get[0]) == {"a", "b", "c"} and state.timeout == 160_001
