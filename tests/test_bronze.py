"""Envelope checks, record splitting and bronze loads on small landed files.

All bodies below are made up for the tests, including the broken ones.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows
from tierline.plans import bronze
from tierline.plans.model import BRONZE_CARTS, BRONZE_PRODUCTS, FILES_SET_ASIDE, LANDING
from tierline.session import warehouse_root
from tierline.sources import envelopes
from tierline.sources.envelopes import classify, envelope_violations, file_rows, run_counts, split_records
from tierline.sources.tables import Warehouse

RUN1, RUN2 = "scheduled__2026-01-01T05:00:00+00:00", "scheduled__2026-01-02T05:00:00+00:00"


def landing(spark, files):
    rows_ = [(i + 1, e, r, f"{e}/{i}.json", datetime(2026, 1, 1, 5, i), b) for i, (e, r, b) in enumerate(files)]
    return spark.createDataFrame(rows_, LANDING.schema)


CASES = [
    ("products", RUN1, "", "blank"),
    ("products", RUN1, "  \n\t", "blank"),
    ("products", RUN1, '{"products": [{"id": 1}', "invalid_json"),
    ("products", RUN1, '{"products": []} trailing', "invalid_json"),
    ("products", RUN1, '{"products": []}{"x": 1}', "invalid_json"),
    ("products", RUN1, '{"products": []}, "x": 1', "invalid_json"),
    ("products", RUN1, '{"products": [{"id": 1}, NaN]}', "invalid_json"),
    ("products", RUN1, "{'products': []}", "invalid_json"),
    ("products", RUN1, "123 abc", "invalid_json"),
    ("products", RUN1, "123", "missing_key"),
    ("products", RUN1, '{"products": "[1]"}', "missing_key"),
    ("products", RUN1, '{"carts": []}', "missing_key"),
    ("products", RUN1, "[1, 2]", "missing_key"),
    ("products", RUN1, '{"products": {"id": 1}}', "missing_key"),
    ("products", RUN1, '{"products": []}', None),
    ("products", RUN1, '{"products": null, "total": 0}', None),
    ("carts", RUN1, '{"carts": [{"id": 5}], "total": 1}', None),
]


def test_envelope_verdicts(spark):
    df = landing(spark, [(e, r, b) for e, r, b, _ in CASES])
    got = {r.file_id: r.reason for r in classify(df).collect()}
    assert [got[i + 1] for i in range(len(CASES))] == [c[3] for c in CASES]
    assert envelope_violations(df).count() == sum(1 for c in CASES if c[3])


def test_split_keeps_records_whole_and_flags_bad_ids(spark):
    body = {"products": [
        {"id": 1, "title": "Lampe à poser", "extra": {"x": [1, 2]}, "price": "12.340"},
        {"id": "2"}, {"id": 2.5}, {"title": "no id"}, {"id": 1, "title": "again"},
    ]}
    df = landing(spark, [("products", RUN1, json.dumps(body, ensure_ascii=False))])
    out = split_records(df, "products", "product_id").orderBy("position").collect()
    assert [r.position for r in out] == [0, 1, 2, 3, 4]
    assert [r.product_id for r in out] == [1, None, None, None, 1]
    assert json.loads(out[0].record) == {"id": 1, "title": "Lampe à poser", "extra": {"x": [1, 2]}, "price": "12.340"}


def test_run_counts_count_files_records_and_distinct_ids(spark):
    df = landing(spark, [
        ("products", RUN1, '{"products": [{"id": 1}, {"id": 1}, {"id": 2}]}'),
        ("products", RUN1, ""),
        ("products", RUN1, '{"products": []}'),
        ("carts", RUN2, '{"carts": [{"id": 9}]}'),
    ])
    got = rows(run_counts(file_rows(classify(df))).collect())
    assert got == rows([(RUN1, "products", 3, 1, 3, 2), (RUN2, "carts", 1, 0, 1, 1)])


def test_ingest_last_record_wins_keeps_loaded_at_and_is_idempotent(spark):
    wh = Warehouse(spark, warehouse_root(spark) + "/bronze-test")
    current = spark.createDataFrame(
        [(1, '{"id": 1, "v": "old"}', datetime(2025, 1, 1)), (7, '{"id": 7}', None)],
        "product_id bigint, content string, loaded_at timestamp_ntz")
    files = landing(spark, [
        ("products", RUN1, '{"products": [{"id": 1, "v": "a"}, {"id": 2, "v": "b"}, {"id": 1, "v": "c"}]}'),
        ("products", RUN1, '{"products": [{"id": 2, "v": "d"}]}'),
        ("carts", RUN1, '{"carts": [{"id": 3}]}'),
    ])
    first = {r.product_id: (json.loads(r.content)["v"] if "v" in r.content else None, r.loaded_at)
             for r in bronze.ingest_run(spark, files, current, "products", RUN1, "2026-01-01 06:00:00", wh).collect()}
    assert first == {1: ("c", datetime(2025, 1, 1)), 2: ("d", datetime(2026, 1, 1, 6)), 7: (None, None)}
    again = bronze.ingest_run(spark, files, current, "products", RUN1, "2026-01-01 06:00:00", wh).collect()
    assert len(again) == 3


def test_bad_run_fails_and_writes_no_bronze(spark):
    wh = Warehouse(spark, warehouse_root(spark) + "/bronze-bad")
    current = spark.createDataFrame([], "product_id bigint, content string, loaded_at timestamp_ntz")
    files = landing(spark, [("products", RUN2, '{"products": [{"id": 1}]}'), ("products", RUN2, '{"products": [{"x": 1}]}')])
    with pytest.raises(bronze.BronzeLoadFailed):
        bronze.ingest_run(spark, files, current, "products", RUN2, "2026-01-02 06:00:00", wh)
    assert not wh.exists("bronze_products", RUN2)
    assert not wh.exists("bronze_staging", "products", RUN2) and not wh.exists("landing_archive", "products", RUN2)


def test_rebuild_skips_failing_runs(spark):
    current = spark.createDataFrame([], "cart_id bigint, content string, loaded_at timestamp_ntz")
    files = landing(spark, [
        ("carts", RUN1, '{"carts": [{"id": 1, "v": 1}]}'),
        ("carts", RUN2, '{"carts": [{"id": 1, "v": 2}]}'),
        ("carts", RUN2, " "),
    ])
    table, skipped = bronze.rebuild(files, current, "carts", "2026-01-03 00:00:00")
    assert [json.loads(r.content)["v"] for r in table.collect()] == [1]
    assert [r.run_id for r in skipped.collect()] == [RUN2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (bronze.envelope_violations_job, bronze.ENVELOPE_VIOLATIONS_SQL),
    (bronze.run_record_counts, bronze.RUN_RECORD_COUNTS_SQL),
    (bronze.late_files, bronze.LATE_FILES_SQL),
])
def test_landing_reports_match_check_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert rows(job(spark, base).collect()) == rows(duck(base).execute(sql).fetchall())


def test_volume_gate_flags_empty_and_drift(spark):
    counts = spark.createDataFrame(
        [("r1", "carts", 10), ("r2", "carts", 0), ("r3", "carts", 16), ("r4", "carts", 20)],
        "run_id string, entity string, distinct_ids bigint")
    got = {r.run_id: (r.reason, r.previous_volume, r.drift) for r in bronze.volume_gate(counts, 0.5).collect()}
    assert got == {"r2": ("empty", 10, 1.0)}
    # r3 follows an empty run, so it has no drift; r4 drifts by 25%.
    got = {r.run_id: (r.reason, r.drift) for r in bronze.volume_gate(counts, 0.2).collect()}
    assert got == {"r2": ("empty", 1.0), "r4": ("drift", 0.25)}


def test_late_files_uses_scheduled_instant(spark):
    df = landing(spark, [("carts", RUN1, "{}"), ("carts", "manual__x", "{}")]).withColumn(
        "landed_at", F.lit(datetime(2026, 1, 2, 5, 0, 1)))
    got = bronze.late_files_of(df, 86_400).collect()
    assert [(r.run_id, r.delay_seconds) for r in got] == [(RUN1, 86_401)]


def test_read_envelopes_keeps_zero_byte_files(spark, tmp_path):
    # Made-up landed files, one of them empty.
    folder = tmp_path / "products"
    folder.mkdir()
    (folder / "a.json").write_text('{"products": [{"id": 1, "title": "Lampe à poser"}]}', encoding="utf-8")
    (folder / "empty.json").write_text("")
    (folder / "note.txt").write_text("not landed data")
    from tierline.sources.envelopes import read_envelopes

    df = read_envelopes(spark, str(folder), "products", RUN1)
    got = {r.file_name: r.body for r in df.collect()}
    assert got == {"a.json": '{"products": [{"id": 1, "title": "Lampe à poser"}]}', "empty.json": ""}
    verdicts = {r.file_name: r.reason for r in classify(df).collect()}
    assert verdicts == {"a.json": None, "empty.json": "blank"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_gate_matches_check_sql(spark, scale):
    base = data_dir(scale)
    got = bronze.bronze_volume_gate(spark, base).collect()
    assert rows(got) == rows(duck(base).execute(bronze.BRONZE_VOLUME_GATE_SQL).fetchall())


@pytest.mark.parametrize("body", [
    '{"products": []}], "x": [1', '{"products": []}], [{"products": []}', '{"products": []}, {"products": []}', '{"products": []}]',
    '{"products": []}],"body":[{"products": []}', '{"products": []},', '{"products": []} {"end": "1"}', "1, 2",
])
def test_bodies_that_close_the_list_around_them_are_invalid(spark, body):
    # Made up: each is more than one JSON value.
    df = spark.createDataFrame([(1, "products", RUN1, body)], "file_id long, entity string, run_id string, body string")
    assert [r.reason for r in envelopes.classify(df).collect()] == ["invalid_json"]


def write_landed(folder, entity, run, file_id, body):
    from urllib.parse import quote

    path = folder / entity / quote(run, safe="") / f"{file_id}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body, encoding="utf-8")


def test_load_landing_folder(spark, tmp_path):
    # Made-up files, one of them of 200 MB.
    folder, run2 = tmp_path / "in", "scheduled__2026-01-02T05:00:00+00:00"
    filler = "é" * 1_000_000
    huge = json.dumps({"carts": [{"id": i, "note": filler} for i in range(100)]}, ensure_ascii=False)
    assert len(huge.encode()) > 200_000_000
    for run, file_id, entity, body in [
        (RUN1, 1, "products", '{"products": [{"id": 1, "v": 1}, {"id": 1, "v": 2}, {"id": 2, "neu": "ü"}]}'),
        (run2, 2, "products", '{"products": [{"id": 2, "v": 3}]}'),
        (RUN1, 9, "products", '{"products": [{"id": 2, "v": 4}]}'),
        (run2, 3, "products", ""), (run2, 4, "products", '{"products": [{"id": 5}, {"id": "6"}]}'),
        (run2, 5, "carts", '{"products": []}'), (run2, 6, "carts", '{"carts": null}'), (run2, 7, "carts", huge),
    ]:
        write_landed(folder, entity, run, file_id, body)
    (folder / "notes.json").write_text("{}")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loaded = bronze.load_folder(spark, str(folder), wh, "2026-01-03 00:00:00")
    products = loaded.where("entity = 'products'").collect()
    assert sorted((r.record_id, r.file_id, r.position, r.content) for r in products) == [
        (1, 1, 1, '{"id":1,"v":2}'), (2, 2, 0, '{"id":2,"v":3}')]
    assert loaded.where(f"entity = 'carts' AND length(content) > {len(filler)}").count() == 100
    assert wh.read(BRONZE_PRODUCTS, str(folder)).count() == 2 and wh.read(BRONZE_CARTS, str(folder)).count() == 100
    aside = wh.read(FILES_SET_ASIDE, str(folder)).collect()
    assert sorted((r.file_id, r.run_id, r.reason) for r in aside) == [(3, run2, "blank"), (4, run2, "bad_id"), (5, run2, "missing_key")]


def test_files_are_set_aside_once(spark, tmp_path, sf001, odd):
    wh = Warehouse(spark, str(tmp_path))
    files = [(1, "carts", RUN1, "a", None, '{"carts": [3]}'), (2, "carts", RUN1, "b", None, '{"carts": [{"id": 3}]}'), (3, "carts", RUN1, "c", None, " ")]
    landing = spark.createDataFrame(files, LANDING.schema)
    for _ in range(2):
        found = bronze.set_aside(wh, envelopes.judge(landing), landing, "v")
        assert sorted((r.file_id, r.reason) for r in found.collect()) == [(1, "bad_id"), (3, "blank")]
    for base in (sf001, odd):
        want = rows(duck(base).execute(bronze.ENVELOPE_QUARANTINE_SQL).fetchall())
        assert want and rows(bronze.envelope_quarantine(spark, base).collect()) == want == rows(bronze.envelope_quarantine(spark, base).collect())
