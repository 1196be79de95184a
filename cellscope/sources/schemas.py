"""Declared schemas of the input feeds.

Every reader passes one of these to Spark so that no job depends on schema
inference, and a streaming read (which requires a schema) sees the same types
as the batch read.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CIRCLE_REGISTRY = _schema(
    ("circle_code", S), ("circle_name", S), ("circle_slug", S), ("mcc", S), ("mnc", S)
)

RADIO_SESSIONS = _schema(
    ("session_id", L), ("partition_date", S), ("circle", S), ("imsi", L),
    ("start_time", TS), ("end_time", TS), ("end_cell_id", S),
    ("s1_u_upload_data_volume", L), ("s1_u_download_data_volume", L),
    ("end_latitude", D), ("end_longitude", D), ("last_cqi", I), ("rsrp", I),
    ("environment", S), ("confidence", S),
)

# The registry is delivered as CSV: every column is text.
IOT_REGISTRY = _schema(("IMSI", S), ("device_category", S), ("activated_on", S), ("apn", S))

COHORT = _schema(("imsi", S), ("msisdn", S))

# Inventory snapshots are CSV-born: every column is text.
CELL_INVENTORY = _schema(
    ("ecgi", S), ("cell_id", S), ("sap_id", S), ("service_centre", S), ("enb_name", S),
    ("jc_sapid", S), ("state", S), ("sector", S), ("earfcn_dl", S), ("enb_id", S),
    ("city", S), ("latitude", S), ("longitude", S), ("snapshot_date", S),
)

CELL_COUNTERS = _schema(
    ("partition_date", S), ("event_time", S), ("qci", S), ("ne_id", S), ("ne_name", S),
    ("cnum", S), ("ipthruthpvodlbyte_kbytes", L), ("ipthruthpdltime_ms", L),
)

HOURLY_SESSIONS = _schema(
    ("circle", S), ("partition_date", S), ("imsi", L), ("end_cell_id", S), ("hour", S),
    ("environment", S), ("service_type", S), ("confidence", S), ("cnt_sessions", L),
    ("tot_duration", L), ("voice_duration", L), ("rsrp_data_good_duration", L),
    ("rsrp_data_average_duration", L), ("rsrp_data_poor_duration", L),
    ("misc", S), ("misc1", S),
)

ROAMING_LU_EVENTS = _schema(
    ("partition_date", S), ("event_time", S), ("received_at", TS), ("priority", I),
    ("country", S), ("plmn_operator", S), ("imsi", L), ("imsi_circle", S),
    ("event_tag", S), ("event_tag_updated", S), ("roamingprocedure", S),
    ("failure_reason", S),
)

TABLES = {
    "circle_registry": CIRCLE_REGISTRY,
    "radio_sessions": RADIO_SESSIONS,
    "iot_registry": IOT_REGISTRY,
    "cohort": COHORT,
    "cell_inventory": CELL_INVENTORY,
    "cell_counters": CELL_COUNTERS,
    "hourly_sessions": HOURLY_SESSIONS,
    "roaming_lu_events": ROAMING_LU_EVENTS,
}

# Output of the IoT usage job, also the layout of the usage table.
DEVICE_USAGE = _schema(("imsi", L), ("total_usage_bytes", L), ("circle_lsr", S), ("day", S))
