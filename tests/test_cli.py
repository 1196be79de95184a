import os

from cellscope.__main__ import _value, jobs, main


def test_every_job_is_listed_with_a_description():
    registry = jobs()
    assert "roaming_alerts" in registry and "daily_network_run" in registry
    assert all((fn.__doc__ or "").strip() for fn in registry.values())


def test_parameters_are_typed_from_the_signature():
    registry = jobs()
    assert _value(registry["iot_daily_usage"], "circles", "AR,BL") == ["AR", "BL"]
    assert _value(registry["roaming_alerts"], "min_attempts", "5") == 5
    assert _value(registry["roaming_alerts"], "current_slot", "2026-05-12 08:00:00") == "2026-05-12 08:00:00"


def test_run_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    main(["run", "circle_daily_kpis", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0
