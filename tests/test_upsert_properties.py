"""Property: a series of keyed upserts equals a dictionary where the last write wins."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of
from paddock import lake as lk
from paddock.lake import Lakehouse
from paddock.operators.tables import upsert

SPEC = lk.TableSpec("silver", "kv", "race_id BIGINT, k BIGINT, v STRING", "race_bucket", "race_id", 4)

batch = st.dictionaries(
    keys=st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(0, 3))),
    values=st.text(alphabet="abc", max_size=2),
    max_size=6)

_runs = itertools.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(batch, min_size=1, max_size=3), replay=st.booleans())
def test_upserts_match_last_write_wins(spark, tmp_path, batches, replay):
    lake = Lakehouse(spark, str(tmp_path / f"lake{next(_runs)}"))
    model = {}
    for b in batches + (batches[-1:] if replay else []):
        rows = [(race, k, v) for (race, k), v in b.items()]
        upsert(lake, SPEC, spark.createDataFrame(rows, SPEC.ddl), ["race_id", "k"])
        model.update(b)
    got = rows_of(lake.read(SPEC)) if lake.exists(SPEC) else []
    want = sorted(((race, k, v) for (race, k), v in model.items()),
                  key=lambda t: tuple((x is not None, x) for x in t))
    assert got == want
