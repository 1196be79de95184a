"""A small set of feeds made up for the tests, with few enough rows to work results out by hand.

Two circles, two cells in Alpha and one in Beta, and three subscribers: 999701...1
(home Alpha, seen in both circles), 999702...2 (home Beta) and 999701...3.
"""

from __future__ import annotations

from helpers import circles, cohort, counters, events, hourly, inventory, registry, sessions, utc

DAY, NEXT = "2026-05-11", "2026-05-12"
ONE, TWO, THREE = 999701000000001, 999702000000002, 999701000000003
A1, A2, B1 = "999701000256016", "999701000256017", "999702000512016"


def _cell(mnc, cell, town, lat, snapshot="20260511", **more):
    base = dict(ecgi=f"999{mnc}{cell}", cell_id=str(cell), enb_name="NODE1", sector="1", city=town, service_centre=f"{town} centre", latitude=lat, longitude="77.0")
    return base | dict(sap_id=f"I-{'AA' if mnc == 701 else 'BB'}-{town}-ENB-0000001", snapshot_date=snapshot) | more


INVENTORY = [_cell(701, 256016, "TOWN", "28.00"), _cell(701, 256017, "TOWN", "28.20"), _cell(702, 512016, "PORT", "19.00")]
INVENTORY += [c | {"snapshot_date": "20260512"} for c in INVENTORY]


def _session(i, imsi, circle, cell, start, end, up, down, day=DAY, **more):
    base = dict(session_id=i, partition_date=day, circle=circle, imsi=imsi, end_cell_id=cell, start_time=utc(f"{day} {start}"), end_time=utc(f"{day} {end}"))
    base |= dict(s1_u_upload_data_volume=up, s1_u_download_data_volume=down, end_latitude=28.0, end_longitude=77.0, last_cqi=10, rsrp=-85)
    return base | dict(environment="indoor", confidence="high") | more


MIB = 1 << 20
SESSIONS = [
    _session(1, ONE, "AA", A1, "09:00:00", "09:10:00", MIB, 2 * MIB),
    _session(1, ONE, "AA", A1, "09:00:00", "09:10:00", MIB, 2 * MIB),  # delivered twice
    _session(2, ONE, "BB", B1, "12:00:00", "12:30:00", MIB, MIB, last_cqi=5, rsrp=-115),
    _session(3, TWO, "BB", B1, "12:10:00", "12:20:00", 0, 4 * MIB, environment="mobile"),
    _session(4, THREE, "AA", A2, "20:00:00", "20:01:00", None, MIB, rsrp=None),
    _session(5, ONE, "AA", A1, "07:00:00", "07:10:00", 0, MIB, day=NEXT),
    _session(6, None, "AA", A1, "08:00:00", "08:10:00", MIB, MIB, last_cqi=None),
]


def _counter(at, name, cnum, kb, ms=8000, qci="QCI9", day=DAY):
    return dict(partition_date=day, event_time=f"{day} {at}", qci=qci, ne_id="7", ne_name=name, cnum=cnum, ipthruthpvodlbyte_kbytes=kb, ipthruthpdltime_ms=ms)


def _hour(imsi, circle, cell, hour, seconds, env="indoor", day=DAY, bad_voice="0", **more):
    base = dict(circle=circle, partition_date=day, imsi=imsi, end_cell_id=cell, hour=hour, environment=env, service_type="data", confidence="high", cnt_sessions=1)
    base |= dict(tot_duration=seconds, voice_duration=60, rsrp_data_good_duration=seconds - 100, rsrp_data_average_duration=60, rsrp_data_poor_duration=40)
    return base | dict(misc="0;video", misc1=f"a;b;c;d;{bad_voice}") | more


HOURS = [
    _hour(ONE, "alpha", A1, "09", 600, bad_voice="30"),
    _hour(ONE, "alpha", A1, "10", 400, "mobile"),
    _hour(ONE, "alpha", A2, "10", 900, "outdoor stationary"),
    _hour(TWO, "alpha", A1, "09", 200, bad_voice="x"),
    _hour(TWO, "beta", B1, "09", 5000, day=DAY),
]


def _event(i, partner, procedure, reason=None, at="10:01:00", **more):
    return dict(partition_date=DAY, event_time=f"{DAY} {at}", received_at=utc(f"{DAY} {at}"), priority=1, plmn_operator=partner, imsi=i, roamingprocedure=procedure, failure_reason=reason) | more


EVENTS = [_event(1, "P", "2"), _event(1, "P", "2"), _event(2, "P", "23", "SYSTEM FAILURE"), _event(3, "P", "2", priority=0), _event(4, "Q", "9")]


def write_feeds(spark, folder: str) -> str:
    """Write all feeds below ``folder`` as Parquet; counters carry the names that the decoded cells have."""
    from cellscope.operators.cells import decode

    names = {r.end_cell_id: (r.ne_name, r.cnum) for r in decode(inventory(spark, INVENTORY)).collect()}
    rows = [
        _counter("09:00:00", *names[A1], 500), _counter("09:15:00", *names[A1], 1500), _counter("10:00:00", *names[A1], 4000),
        _counter("09:00:00", *names[A2], 3000), _counter("09:00:00", *names[A2], 1000, qci="QCI1"), _counter("09:00:00", "LOST", "cNum1", 100),
        _counter("09:00:00", *names[B1], 700, day=NEXT),
    ]
    feeds = dict(
        circle_registry=circles(spark), cell_inventory=inventory(spark, INVENTORY), radio_sessions=sessions(spark, SESSIONS), cell_counters=counters(spark, rows),
        hourly_sessions=hourly(spark, HOURS), roaming_lu_events=events(spark, EVENTS), cohort=cohort(spark, [f"{ONE} ", str(ONE), "none"]),
        iot_registry=registry(spark, [str(ONE), str(ONE), f" {TWO}", "999701000000009", "N/A"]),
    )
    for name, df in feeds.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
