"""Property tests: random small link tables against the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from idweave import resolve_identities
from tests import brute
from tests.links_data import links_df

# Made-up identifiers from a small pool, so links often collide and chain.
ENDPOINT = st.one_of(
    st.none(),
    st.tuples(st.sampled_from(["id", "phone", "Email", "email"]), st.sampled_from(["1", "2", "10", "a", "b", "NULL"])),
)
LINKS = st.lists(st.tuples(ENDPOINT, ENDPOINT), min_size=0, max_size=25)


def specs(pairs):
    out = []
    for a, b in pairs:
        left = None if a is None else f"{a[0]}:{a[1]}"
        right = None if b is None else f"{b[0]}:{b[1]}"
        out.append(f"{left or 'id:NULL'}~{right or 'id:NULL'}")
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=LINKS, threshold=st.sampled_from([0, 20]))
def test_resolution_matches_rules(spark, pairs, threshold):
    df = links_df(spark, specs(pairs))
    rows = df.collect()
    want = brute.profiles(rows, threshold)
    assert brute.as_profiles(resolve_identities(df, threshold, run_date="20261231")) == want
    assert brute.as_profiles(resolve_identities(df, threshold, simplify=True, run_date="20261231")) == want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=LINKS)
def test_raising_the_threshold_only_splits(spark, pairs):
    df = links_df(spark, specs(pairs))
    low = brute.as_profiles(resolve_identities(df, 0, run_date="20261231"))
    high = brute.as_profiles(resolve_identities(df, 20, run_date="20261231"))

    def groups(profiles):
        return [{(t, v) for t, vs in m.items() for v in vs} for m in profiles.values()]

    for part in groups(high):
        assert any(part <= whole for whole in groups(low))
