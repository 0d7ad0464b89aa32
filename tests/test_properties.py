"""Properties of the core operators on generated tables (values made up by Hypothesis)."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows
from tierline.operators.merge import latest_per_key, upsert
from tierline.plans import gold
from tierline.plans.silver import merge_lines

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

money = st.decimals(min_value=Decimal("-50"), max_value=Decimal("500"), places=2)
keyed_rows = st.lists(
    st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.text(max_size=3))),
    max_size=12, unique_by=lambda r: r[0],
)


@SETTINGS
@given(target=keyed_rows, source=keyed_rows)
def test_upsert_is_idempotent_and_never_deletes(spark, target, source):
    schema = "k bigint, a int, b string"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    once = upsert(t, s, ["k"], update=["a"]).cache()
    twice = upsert(once, s, ["k"], update=["a"])
    assert rows(once.collect()) == rows(twice.collect())
    got = {r.k: (r.a, r.b) for r in once.collect()}
    assert set(got) == {r[0] for r in target} | {r[0] for r in source}
    old = {r[0]: r for r in target}
    for k, a, b in source:
        assert got[k][0] == a
        assert got[k][1] == (old[k][2] if k in old else b)


lines_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(1, 3), st.integers(1, 9), money,
              st.one_of(st.none(), money)),
    min_size=1, max_size=15,
)
LINES = ("cart_id bigint, product_id bigint, user_id bigint, quantity int, unit_price decimal(10,2), "
         "discount_percentage decimal(5,2), line_total decimal(12,2), line_discounted_total decimal(12,2)")


def make_lines(spark, data):
    return spark.createDataFrame(
        [(c, p, u, q, Decimal("1.00"), None, t, d) for c, p, u, q, t, d in data], LINES)


@SETTINGS
@given(data=lines_rows)
def test_merging_lines_conserves_sums_and_keys(spark, data):
    lines = make_lines(spark, data)
    merged = merge_lines(lines)
    sums = [F.sum("quantity"), F.sum("line_total"), F.sum("line_discounted_total")]
    assert tuple(lines.agg(*sums).collect()[0]) == tuple(merged.agg(*sums).collect()[0])
    assert merged.count() == len({(c, p) for c, p, *_ in data})


@SETTINGS
@given(data=lines_rows, known=st.sets(st.integers(1, 4), max_size=4))
def test_category_revenue_adds_up_to_non_orphan_lines(spark, data, known):
    lines = make_lines(spark, data)
    products = spark.createDataFrame(
        [(p, f"t{p}", f"c{p % 2}", None) for p in known], "product_id bigint, title string, category string, brand string")
    mart = gold.sales_by_category(lines, products).agg(F.sum("ca_brut")).collect()[0][0]
    kept = [t for c, p, u, q, t, d in data if p in known]
    assert (mart or Decimal(0)) == sum(kept, Decimal(0))


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9), st.text(max_size=2)), min_size=1, max_size=15))
def test_latest_per_key_matches_python(spark, data):
    df = spark.createDataFrame([(k, i, o, v) for i, (k, o, v) in enumerate(data)], "k bigint, i bigint, o bigint, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["o", "i"], ["v"]).collect()}
    want = {}
    for i, (k, o, v) in enumerate(data):
        if k not in want or (o, i) > want[k][0]:
            want[k] = ((o, i), v)
    assert got == {k: v for k, (_, v) in want.items()}


def test_upsert_collapses_copies_and_rejects_conflicts(spark):
    import pytest

    schema = "k bigint, a int, b string"
    copies = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 2, "x")], schema)
    source = spark.createDataFrame([(2, 5, "y")], schema)
    assert rows(upsert(copies, source, ["k"]).collect()) == rows([(1, 1, None), (2, 5, "y")])
    conflict = spark.createDataFrame([(1, 1, "p"), (1, 1, "q")], schema)
    with pytest.raises(Exception, match="holds different rows"):
        upsert(conflict, source, ["k"]).collect()


history_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), st.sampled_from(["a", "b", None]), st.sampled_from([1, 2])),
    min_size=1, max_size=14, unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(data=history_rows, size=st.sampled_from([1, 5, 30]))
def test_history_matches_a_sequential_scan(spark, data, size):
    from tierline.operators.history import scd2

    df = spark.createDataFrame([(*r, r[1] // size) for r in data], "k bigint, t bigint, a string, b int, run bigint")
    got = {(r.k, r.version): (r.a, r.b, r.valid_from, r.valid_to, r.is_current)
           for r in scd2(df, "k", ["run", "t"], ["a", "b"], "t").collect()}
    want = {}
    for k in {r[0] for r in data}:
        recs = sorted((r for r in data if r[0] == k), key=lambda r: r[1])
        starts = [r for i, r in enumerate(recs) if i == 0 or (r[2], r[3]) != (recs[i - 1][2], recs[i - 1][3])]
        for v, r in enumerate(starts, 1):
            nxt = starts[v][1] if v < len(starts) else None
            want[(k, v)] = (r[2], r[3], r[1], nxt, v == len(starts))
    assert got == want


@SETTINGS
@given(data=history_rows, at=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-2, 22))), max_size=8))
def test_version_in_force_matches_brute_force(spark, data, at):
    from tierline.operators.history import scd2, version_in_force

    versions = scd2(spark.createDataFrame(data, "k bigint, t bigint, a string, b int"), "k", ["t"], ["a", "b"], "t")
    facts = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(at)], "id bigint, k bigint, at bigint")
    got = {r["id"]: r["__version"] for r in version_in_force(facts, versions, "k", "at").collect()}
    vs = versions.collect()
    for i, (k, t) in enumerate(at):
        hits = [v.version for v in vs if v.k == k and t is not None and v.valid_from <= t
                and (v.valid_to is None or t < v.valid_to)]
        assert got[i] == (hits[0] if hits else None)


def test_overlapping_versions_give_one_row_per_fact(spark):
    from tierline.operators.history import version_in_force

    versions = spark.createDataFrame(
        [(1, 1, 10, 50), (1, 2, 30, 20), (1, 3, 20, None)], "k int, version int, valid_from int, valid_to int"
    )
    facts = spark.createDataFrame([(1, 1, 25), (2, 1, 25), (3, 1, 15), (4, 1, 5), (5, 1, None), (6, None, 25)], "id int, k int, at int")
    got = sorted((r["id"], r["__version"]) for r in version_in_force(facts, versions, "k", "at").collect())
    assert got == [(1, 3), (2, 3), (3, 1), (4, None), (5, None), (6, None)]
