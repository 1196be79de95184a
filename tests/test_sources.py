import glob
import os

from pyspark.sql import functions as F

from cellscope.operators import usage
from cellscope.sources import schemas, sinks, tables
from helpers import frame


def test_registry_csv_is_read_as_text(spark, scratch):
    path = os.path.join(scratch, "registry.csv")
    with open(path, "w") as fh:
        # Made-up registry rows: one padded id, one exponent-notation junk id.
        fh.write("IMSI,device_category,activated_on,apn\n")
        fh.write(" 999701000000001 ,meter,2025-01-02,iot.test\n")
        fh.write("9.99701E+14,,,\n")
        fh.write("000999701000001,sensor,2025-01-03,iot.test\n")
    df = tables.read_csv_text(spark, path, schemas.IOT_REGISTRY)
    assert all(t == "string" for _, t in df.dtypes)
    devices, rejected = usage.registry_load(df)
    assert sorted(r.imsi for r in devices.collect()) == [999701000001, 999701000000001]
    assert [r.raw_imsi for r in rejected.collect()] == ["9.99701E+14"]


def test_dated_snapshot_csv_headers_are_normalised(spark, scratch):
    with open(os.path.join(scratch, "cells_20260511.csv"), "w") as fh:
        # A made-up one-cell inventory delivery with the delivered header names.
        fh.write("ECGI,Cell_ID,SAP_ID,service_centre,eNB_Name,jc_sapid,state,Sector,EARFCN DL,enb_id,city,Latitude,Longitude\n")
        fh.write("405874256016,256016,I-MU-CTYA-ENB-0001,SC,NODE1,JC,ST,5,39150,1000,City,18.5,73.5\n")
    df = tables.dated_snapshot_scan(spark, os.path.join(scratch, "cells_{yyyymmdd}.csv"), "2026-05-11")
    assert df.columns == ["ecgi", "cell_id", "sap_id", "service_centre", "enb_name", "jc_sapid", "state", "sector",
                          "earfcn_dl", "enb_id", "city", "latitude", "longitude"]
    assert df.first().earfcn_dl == "39150"


def test_partitioned_append_writes_one_file_per_partition(spark, scratch):
    df = spark.createDataFrame(
        [(i, i * 10, c, d) for i, (c, d) in enumerate([("AA", "2026-05-11")] * 5 + [("BB", "2026-05-11")] * 3)],
        "imsi long, total_usage_bytes long, circle_lsr string, day string",
    )
    path = os.path.join(scratch, "usage")
    sinks.append_partitioned(df, path, ["day", "circle_lsr"], fmt="orc")
    files = glob.glob(os.path.join(path, "day=*", "circle_lsr=*", "*.orc"))
    assert len(files) == 2
    back = tables.read_partitioned(spark, path, schemas.DEVICE_USAGE, fmt="orc")
    assert back.count() == 8 and dict(back.dtypes)["day"] == "string"
    sinks.append_partitioned(df, path, ["day", "circle_lsr"], fmt="orc")
    assert tables.read_partitioned(spark, path, schemas.DEVICE_USAGE, fmt="orc").count() == 16


def test_partition_read_keeps_text_values(spark, scratch):
    rows = [dict(circle="alpha", partition_date="2026-05-11", imsi=1, hour="07"),
            dict(circle="beta", partition_date="2026-05-12", imsi=2, hour="08")]
    df = frame(spark, schemas.HOURLY_SESSIONS, rows)
    root = os.path.join(scratch, "hourly")
    df.write.partitionBy("circle", "partition_date").parquet(root)
    back = tables.hourly_partition(tables.read_partitioned(spark, root, schemas.HOURLY_SESSIONS), "alpha", "2026-05-11")
    got = back.collect()
    assert [(r.circle, r.partition_date, r.hour) for r in got] == [("alpha", "2026-05-11", "07")]
    assert "PartitionFilters: [isnotnull(circle" in back._jdf.queryExecution().executedPlan().toString()


def test_unknown_circle_code_is_an_error(spark, sf0001):
    import pytest

    from cellscope.plans import network

    with pytest.raises(ValueError):
        network.circle_day_sessions(spark, sf0001, circles=["ZZ"])


def test_versioned_table_replaces_scope(spark, scratch):
    root = os.path.join(scratch, "v")
    a = spark.createDataFrame([(1, 10, "AA", "d1"), (2, 20, "AA", "d1"), (3, 30, "BB", "d1")],
                              "imsi long, total_usage_bytes long, circle_lsr string, day string")
    sinks.write_version(a, root, 1, a, ["day", "circle_lsr"])
    b = spark.createDataFrame([(1, 11, "AA", "d1")], "imsi long, total_usage_bytes long, circle_lsr string, day string")
    sinks.write_version(b, root, 2, b, ["day", "circle_lsr"])
    cur = sinks.read_current(spark, root, schemas.DEVICE_USAGE, ["day", "circle_lsr"])
    assert sorted((r.imsi, r.total_usage_bytes) for r in cur.collect()) == [(1, 11), (3, 30)]
    # Writing a version again (a retried batch) changes nothing.
    sinks.write_version(b, root, 2, b, ["day", "circle_lsr"])
    again = sinks.read_current(spark, root, schemas.DEVICE_USAGE, ["day", "circle_lsr"])
    assert again.agg(F.sum("total_usage_bytes")).first()[0] == 41


def test_compacted_table_reads_the_same(spark, scratch):
    root, target = os.path.join(scratch, "v"), os.path.join(scratch, "c")
    for version, rows in [(1, [(1, 10, "AA", "d1"), (2, 20, "BB", "d1")]), (2, [(1, 11, "AA", "d1")])]:
        df = spark.createDataFrame(rows, "imsi long, total_usage_bytes long, circle_lsr string, day string")
        sinks.write_version(df, root, version, None, ["day", "circle_lsr"])
    sinks.compact(spark, root, target, schemas.DEVICE_USAGE, ["day", "circle_lsr"], partition_by=["day"])
    before = sorted(map(tuple, sinks.read_current(spark, root, schemas.DEVICE_USAGE, ["day", "circle_lsr"]).collect()))
    after = sorted(map(tuple, sinks.read_current(spark, target, schemas.DEVICE_USAGE, ["day", "circle_lsr"]).collect()))
    assert before == after == [(1, 11, "AA", "d1"), (2, 20, "BB", "d1")]
