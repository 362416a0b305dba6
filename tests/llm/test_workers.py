"""What a worker keeps between tasks: shared while it is used, given up afterwards."""

from __future__ import annotations

import time

from tablescope.llm.workers import Kept


def test_kept_while_used_and_given_up_when_idle():
    made = []
    kept = Kept(lambda key: made.append(key) or [key], idle=0.2)
    for _ in range(3):
        with kept.using("a") as value:
            assert value == ["a"]
    assert made == ["a"]
    with kept.using("a"):
        time.sleep(0.5)  # longer than the idle time, but in use
        assert kept.held
    time.sleep(1)
    assert not kept.held
    with kept.using("a"), kept.using("b") as value:
        assert value == ["b"]
    assert made == ["a", "a", "b"]
