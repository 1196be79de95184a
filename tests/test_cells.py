from cellscope.operators import cells
from helpers import circles, counters, inventory

DAY = "2026-05-11"


def _cell(ecgi, cell_id, sap="I-AA-CTYA-ENB-0000001", enb="NODE1", sector="1", **kw):
    # Made-up inventory rows.
    return dict(ecgi=ecgi, cell_id=cell_id, sap_id=sap, enb_name=enb, sector=sector, snapshot_date="20260511",
                jc_sapid="JC-1", latitude="18.5", longitude="73.5", **kw)


def test_decoders(spark):
    rows = [
        _cell("405874256016", "256016"),
        _cell("405874256041", "256041"),
        _cell("405874256106", "256106"),
        _cell("405874", "#N/A"),
        _cell("405874", None),
        _cell("405874", "1234567890"),
    ]
    got = [(r.end_cell_id, r.local_id, r.cnum, r.band, r.coarse_band)
           for r in cells.decode(inventory(spark, rows)).collect()]
    assert got[0] == ("405874000256016", 16, "cNum0", "2300c1", "2300")
    assert got[1][1:] == (41, "NA", "1800c1", "1800")
    assert got[2][1:] == (106, "cNum49", "unmapped", "unmapped")
    assert got[3][1:] == (None, "NA", "unmapped", "unmapped")
    assert got[4] == (None, None, "NA", "unmapped", "unmapped")
    assert got[5][0] == "405874123456789"


def test_names(spark):
    rows = [
        _cell("405874256016", "256016", sap="I-MU-CTYA-ENB-0001", sector="5"),
        _cell("405874256017", "256017", sap="I-MU-CTYA-ESC-0003", enb="SMC01", sector=None),
        _cell("405874256018", "256018", sap="I-MU-CTYA-ESC-0004", enb="NODE1", sector="3"),
        _cell("405874256019", "256019", sap="I-MU-CTYA-ISC-0005", enb=None, sector="2"),
        _cell("405874256020", "256020", sap="I-MU-CTYA-XYZ-0006", sector="02"),
        _cell("405874256021", "256021", sap=None),
    ]
    decoded = cells.decode(inventory(spark, rows)).collect()
    got = [(r.ne_name, r.sectorName) for r in decoded]
    assert [r.city_code for r in decoded[:2]] == ["CTYA", "CTYA"] and decoded[5].city_code is None
    assert got[0] == ("I-MU-CTYA-ENB-0001", "I-MU-CTYA-0001-MACRO-beta")
    assert got[1] == ("I-MU-CTYA-ESC-0003-SMC01", "I-MU-CTYA-ESC-0003-SMC01-ESC-alpha")
    assert got[2] == ("I-MU-CTYA-ESC-0004", "I-MU-CTYA-ESC-0004-ESC-gamma")
    assert got[3] == (None, None)
    assert got[4] == ("I-MU-CTYA-XYZ-0006", "I-MU-CTYA-XYZ-0006-alpha")
    assert got[5] == (None, None)


def test_dimension_keeps_the_circle_and_day(spark):
    rows = [_cell("999701256016", "256016"), _cell("999702256016", "256016"),
            dict(_cell("999701256017", "256017"), snapshot_date="20260512")]
    dim = cells.cell_dimension(inventory(spark, rows), circles(spark), "AA", DAY).collect()
    assert [r.end_cell_id for r in dim] == ["999701000256016"]


def test_hourly_throughput(spark):
    base = dict(partition_date=DAY, qci="QCI9", ne_id="1", ne_name="NE", cnum="cNum0")
    rows = [
        dict(base, event_time=f"{DAY} 10:00:00", ipthruthpvodlbyte_kbytes=100, ipthruthpdltime_ms=500),
        dict(base, event_time=f"{DAY} 10:15:00", ipthruthpvodlbyte_kbytes=28, ipthruthpdltime_ms=500),
        dict(base, event_time=f"{DAY} 11:00:00", ipthruthpvodlbyte_kbytes=28, ipthruthpdltime_ms=0),
        dict(base, event_time=f"{DAY} 12:00:00", qci="qci9", ipthruthpvodlbyte_kbytes=28, ipthruthpdltime_ms=10),
        dict(base, event_time=f"{DAY} 13:00:00", cnum=None, ipthruthpvodlbyte_kbytes=28, ipthruthpdltime_ms=10),
    ]
    got = [(r.hour, r.ipthruavg_kbps) for r in cells.hourly_throughput(counters(spark, rows), DAY).collect()]
    assert got == [("10", 1024.0)]


def test_change_log_and_history(spark):
    a = _cell("999701256016", "256016")
    b = _cell("999701256017", "256017")
    rows = [a, a, b, dict(a, snapshot_date="20260512", sector="2"), dict(_cell("999701256018", "256018"), snapshot_date="20260512"),
            dict(a, snapshot_date="20260513", sector="2"), dict(b, snapshot_date="20260513")]
    inv = inventory(spark, rows)
    log = {r.ecgi: (r.change, list(r.changed_columns)) for r in cells.change_log(inv, "20260511", "20260512").collect()}
    assert log == {"999701256016": ("changed", ["sector"]), "999701256017": ("removed", []),
                   "999701256018": ("added", [])}
    hist = sorted((r.ecgi, r.valid_from, r.valid_to, r.sector) for r in cells.dimension_history(inv).collect())
    assert hist == [
        ("999701256016", "20260511", "20260512", "1"),
        ("999701256016", "20260512", None, "2"),
        ("999701256017", "20260511", "20260512", "1"),
        ("999701256017", "20260513", None, "1"),
        ("999701256018", "20260512", "20260513", "1"),
    ]


def test_cell_jobs_match_sql_at_sf001(spark, sf001):
    from sqlcheck import diff

    from cellscope.plans import cells as jobs

    for fn, sql in [(jobs.decode_cell_bands, jobs.DECODE_CELL_BANDS_SQL),
                    (jobs.network_element_name, jobs.NETWORK_ELEMENT_NAME_SQL),
                    (jobs.cell_dimension, jobs.CELL_DIMENSION_SQL),
                    (jobs.cell_throughput, jobs.CELL_THROUGHPUT_SQL),
                    (jobs.counter_inventory_match, jobs.COUNTER_INVENTORY_MATCH_SQL),
                    (jobs.cell_dimension_history, jobs.CELL_DIMENSION_HISTORY_SQL),
                    (jobs.cell_throughput_history, jobs.CELL_THROUGHPUT_HISTORY_SQL)]:
        assert diff(fn(spark, sf001), sql, sf001) is None, fn.__name__


def test_throughput_quantiles_rank_error(spark, sf001):
    from cellscope.plans import cells as jobs
    from cellscope.plans.feeds import Feeds, latest_day

    f = Feeds(spark, sf001)
    tp = cells.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, latest_day(f.cell_counters))
    values = {}
    for r in tp.select("band", "ipthruavg_kbps").collect():
        values.setdefault(r.band, []).append(r.ipthruavg_kbps)
    for r in jobs.approx_throughput_quantiles(spark, sf001).collect():
        vals = sorted(values[r.band])
        n = len(vals)
        assert r.cell_hours == n
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_incremental_merge_equals_rebuild(spark, scratch):
    from cellscope.plans import cells as jobs

    a = _cell("999701256016", "256016")
    b = _cell("999701256017", "256017")
    rows = [a, a, b, dict(a, snapshot_date="20260512", sector="2"), dict(_cell("999701256018", "256018"), snapshot_date="20260512"),
            dict(a, snapshot_date="20260513", sector="2"), dict(b, snapshot_date="20260513")]
    inv = inventory(spark, rows)
    history = None
    for d in ["20260511", "20260512", "20260513"]:
        history = cells.merge_snapshot(history, inv, d)
    rebuilt = cells.dimension_history(inv)
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, rebuilt.select(*cells.HISTORY_COLUMNS).collect()))

    # The job merges only new snapshots; an older snapshot arriving late is merged in order.
    folder = f"{scratch}/feeds"
    inv.where("snapshot_date <> '20260512'").write.parquet(f"{folder}/cell_inventory.parquet")
    table = f"{scratch}/history"
    jobs.cell_dimension_history(spark, folder, history_table=table)
    inv.where("snapshot_date = '20260512'").write.mode("append").parquet(f"{folder}/cell_inventory.parquet")
    late = jobs.cell_dimension_history(spark, folder, history_table=table)
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, rebuilt.select(*cells.HISTORY_COLUMNS).collect()))
