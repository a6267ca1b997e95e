"""Properties of the zone operators over generated landing rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from consentlake.operators.relational import semi_join
from consentlake.plans import zones
from consentlake.schemas import ACCELEROMETER_LANDING, CUSTOMER_LANDING, STEP_TRAINER_LANDING

emails = st.sampled_from(["a@x", "b@x", "A@x", "c@x ", None])
serials = st.sampled_from(["S1", "S2", "s1", None])
consents = st.sampled_from([None, -1, 0, 1, 1000])
times = st.sampled_from([None, 1, 2, 3])

customer_rows = st.lists(
    st.tuples(emails, serials, consents).map(
        lambda t: ("n", t[0], None, None, t[1], None, None, t[2], None, None)
    ),
    max_size=8,
)
accel_rows = st.lists(st.tuples(emails, times).map(lambda t: (t[0], t[1], 0.5, 0.0, -0.5)), max_size=10)
step_rows = st.lists(st.tuples(times, serials).map(lambda t: (t[0], t[1], 7)), max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(customer_rows, accel_rows, step_rows)
def test_zone_laws(spark, customers, accel, steps):
    c = spark.createDataFrame(customers, CUSTOMER_LANDING)
    a = spark.createDataFrame(accel, ACCELEROMETER_LANDING)
    s = spark.createDataFrame(steps, STEP_TRAINER_LANDING)
    built = zones.all_zones(c, a, s)
    trusted = [tuple(r) for r in built["customer_trusted"].collect()]
    curated = [tuple(r) for r in built["customer_curated"].collect()]
    # curated rows minus user are trusted rows, with user = email
    assert not (Counter(r[:-1] for r in curated) - Counter(trusted))
    assert all(r[-1] == r[1] for r in curated)
    # device readings are a sub-multiset of the input
    assert not (Counter(tuple(r) for r in built["step_trainer_trusted"].collect()) - Counter(steps))
    # every training row consents and is self-consistent
    for r in built["machine_learning_curated"].collect():
        assert r.shareWithResearchAsOfDate > 0
        assert r.serialNumber == r.customer_serialNumber and r.user == r.email
        assert r.sensorReadingTime == r.timestamp
    # a semi join never adds rows
    assert semi_join(s, c, "serialNumber", "serialNumber").count() <= len(steps)
