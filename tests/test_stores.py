"""Feeds read from catalog tables, partitioned ORC folders and CSV files give what was put there."""

import os
import uuid

from cellscope.plans.cells import cell_dimension
from cellscope.plans.feeds import Feeds
from cellscope.sources.stores import Stores
from cellscope.sources.tables import CSV_OPTIONS
from helpers import circles, hourly, registry, sessions


def test_every_kind_of_store(spark, scratch):
    # Made-up feeds with outer spaces, empty text and NULL.
    tag = uuid.uuid4().hex[:8]
    calls = sessions(spark, [dict(session_id=1, circle="AA", imsi=5, partition_date="2026-05-11"), dict(session_id=2, circle="BB")])
    hours = hourly(spark, [dict(circle="alpha", partition_date="2026-05-11", hour="07", misc=""), dict(circle="beta", partition_date="2026-05-12", hour="08")])
    devices = registry(spark, [" 999701000000001", "", None, 'a "b", \\c '])
    for code in ("AA", "BB"):
        calls.where(calls.circle == code).drop("circle").write.option("path", f"{scratch}/{code}").saveAsTable(f"calls_{tag}_{code}")
    circles(spark).write.option("path", f"{scratch}/circles").saveAsTable(f"circles_{tag}")
    hours.write.partitionBy("circle", "partition_date").orc(f"{scratch}/hours")
    devices.write.options(**CSV_OPTIONS, quoteAll="true").csv(f"{scratch}/devices.csv")
    for day, sector in (("20260511", "1"), ("20260512", "2")):
        with open(os.path.join(scratch, f"cells_{day}.csv"), "w") as f:
            f.write(f"Sector,ECGI,Cell_ID,EARFCN DL,SAP_ID\n{sector},999701256016,256016,1300, I-AA \n")
    stores = Stores(
        tables={"circle_registry": f"circles_{tag}"}, circle_tables={"radio_sessions": f"calls_{tag}_{{circle}}"}, circles=["AA", "BB"],
        orc={"hourly_sessions": f"{scratch}/hours"}, csv={"iot_registry": f"{scratch}/devices.csv"},
        inventory=scratch + "/cells_{yyyymmdd}.csv", inventory_days=["20260511", "20260512"],
    )
    feeds = Feeds(spark, stores)
    for name, put in (("radio_sessions", calls), ("hourly_sessions", hours), ("iot_registry", devices), ("circle_registry", circles(spark))):
        assert sorted(map(repr, getattr(feeds, name).collect())) == sorted(map(repr, put.collect())), name
    cells = feeds.cell_inventory.select("snapshot_date", "sector", "cell_id", "earfcn_dl", "sap_id", "city").collect()
    assert sorted(map(tuple, cells)) == [("20260511", "1", "256016", "1300", " I-AA ", None), ("20260512", "2", "256016", "1300", " I-AA ", None)]
    assert [r.end_cell_id for r in cell_dimension(spark, stores, "AA", "2026-05-12").collect()] == ["999701000256016"]
