"""Generic operators against brute-force Python models on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curio.operators.top import first_per_key
from curio.operators.upsert import upsert

KEYS = st.sampled_from([1, 2, 3, None])
VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES, st.sampled_from(["a", "b", None])), max_size=30)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def sort_key(value, nulls_last):
    # Python model of Spark's ordering: NULL first or last, then the value.
    return (value is None) if nulls_last else (value is not None), value if value is not None else 0


def model_first(rows, descending, nulls_last):
    best = {}
    for r in rows:
        k = r[0]
        key = tuple(sort_key(v, nulls_last if not descending else not nulls_last) for v in r[1:])
        if k not in best:
            best[k] = (key, r)
            continue
        better = key > best[k][0] if descending else key < best[k][0]
        if better:
            best[k] = (key, r)
    return best


@SETTINGS
@given(rows=ROWS, descending=st.booleans(), nulls_last=st.booleans(), partitions=st.sampled_from([1, 3]))
def test_first_per_key_matches_model(spark, rows, descending, nulls_last, partitions):
    df = spark.createDataFrame(rows, "k int, a int, b int, c string").repartition(partitions)
    got = {r.k: (r.a, r.b, r.c) for r in
           first_per_key(df, ["k"], ["a", "b", "c"], descending=descending, nulls_last=nulls_last).collect()}
    model = model_first(rows, descending, nulls_last)
    assert set(got) == set(model)
    for k, (_, row) in model.items():
        # Ties on the whole sort key are whole-row ties, so the values agree.
        assert got[k] == row[1:]


@SETTINGS
@given(target=st.lists(st.tuples(KEYS, VALUES), max_size=15), updates=st.lists(st.tuples(KEYS, VALUES), max_size=15))
def test_upsert_matches_model(spark, target, updates):
    t = spark.createDataFrame(target, "id int, v int")
    u = spark.createDataFrame(updates, "id int, v int")
    merged = upsert(t, u, ["id"], order_by=["v"], descending=True)
    got = sorted(merged.collect(), key=repr)
    winners = {}
    for k, v in updates:
        if k is None:
            continue
        if k not in winners or sort_key(v, False) > sort_key(winners[k], False):
            winners[k] = v
    model = [(k, v) for k, v in target if k is None or k not in winners] + list(winners.items())
    assert [tuple(r) for r in got] == sorted(model, key=lambda r: repr(tuple(r)))
    assert sorted(upsert(merged, u, ["id"], order_by=["v"]).collect(), key=repr) == got


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.text(alphabet="abcxyz", max_size=3)), max_size=40, unique=True),
       partitions=st.sampled_from([1, 2, 5]))
def test_distributed_keys_match_single_task(spark, keys, partitions):
    from curio.operators.upsert import assign_keys
    df = spark.createDataFrame([(k,) for k in keys], "code string")
    single = {r.code: r.id for r in assign_keys(df, ["code"]).collect()}
    spread = {r.code: r.id for r in assign_keys(df, ["code"], distributed=True, partitions=partitions).collect()}
    assert spread == single
    assert sorted(single.values()) == list(range(1, len(keys) + 1))
