"""Bounds of the per-step recurrences over arbitrary inputs."""
from collections import namedtuple

from hypothesis import given, settings
from hypothesis import strategies as st

from roostlake.operators.mold import mold_step
from roostlake.params import MoldParams

temps = st.floats(min_value=-30, max_value=60, allow_nan=False)
hums = st.floats(min_value=-20, max_value=140, allow_nan=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(temps, hums), min_size=1, max_size=60), st.sampled_from([58.0, 30.0]),
       st.floats(min_value=0, max_value=6))
def test_mold_index_stays_in_range(steps, p_c, start):
    p = MoldParams(p_c=p_c)
    m, minutes = start, 0
    for t, rh in steps:
        m, minutes, rate, _, mmax, fav = mold_step(m, minutes, t, rh, p)
        assert 0.0 <= m <= 6.0
        assert minutes == 0 if fav else minutes > 0
        assert mmax >= 0.0


Cycle = namedtuple("Cycle", "emergency cold co2_floor steady drying boost")
