import random

import pytest

from splitline.operators import hints


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable size-based broadcast hints so that joins use the same plan as on a large corpus."""
    monkeypatch.setattr(hints, "MAX_BROADCAST_BYTES", -1)
