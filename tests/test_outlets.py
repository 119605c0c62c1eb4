"""Test district blending and document export on small inputs with hand-computed results."""

import json
from datetime import date, datetime
from decimal import Decimal

from skyledger.cli import main
from skyledger.jobs.districts import district_hours
from skyledger.queries.landing import blend_district_forecasts
from skyledger.queries.marts import export_forecast_documents
from skyledger.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.tables import write_inputs

DAY = date(2024, 3, 4)


def test_blend_deduplicates_districts_by_latest_capture(spark, tmp_path, root):
    def make_line(district, captured_at, temperature, rain):
        forecast = f"10:00;04-03-2024;{temperature};30;Sunny;NE;12;70;3;20;40;{rain}"
        return f"{district}, Doi Gio;{captured_at};{forecast}\n"

    # The lines are synthetic. Later dates have smaller keys in this test's date dimension.
    files = {
        "a.csv": make_line("\N{BYTE ORDER MARK}Town", "01:00:00;04-03-2024", 20, 1),
        "b.csv": make_line("Town", "23:00:00;03-03-2024", 99, 9) + "short\n",
        "c.csv": make_line("town", "01:00:00;04-03-2024", 23, 0) * 3,
        "d.csv": make_line("", "01:00:00;04-03-2024", 17, 0)
        + make_line("Hill", "01:00:00;never", 5, 0),
    }
    landing_rows = [(name, datetime(2024, 3, 4), text) for name, text in files.items()]
    data_dir = write_inputs(
        tmp_path / "data", **awkward.tables(1) | {"landing_files": landing_rows}
    )
    (blended_row,) = blend_district_forecasts(spark, data_dir, root).collect()
    assert blended_row == (1, DAY, "10:00", 3, 20, 30, 70, 20, 40, 1 / 3, 17, 23, 1)
    warehouse = Warehouse(spark, data_dir, root)
    assert sorted(district_hours(warehouse).read().toPandas().district) == [
        "",
        "Town",
        "town",
    ]
    assert warehouse.rejected_lines.read().first().reason == "short"
    assert warehouse.rejected_rows.read().first().reason == "unresolved_date_record"


def test_export_writes_plain_json_and_replaces_previous_export(spark, tmp_path, root):
    base_row = {"province": 'Đồi "Gió"\n', "date_forecast": DAY, "is_available": True}
    hourly_rows = [
        base_row
        | {"time_forecast": "7:00", "description": "", "accumulation": Decimal("0.10")},
        base_row | {"time_forecast": "10:00"},
        base_row | {"time_forecast": "11:00", "is_available": None},
    ]
    data_dir = write_inputs(tmp_path / "data", hourly_mart=hourly_rows)
    export_dir = tmp_path / "site"
    main(["export", str(export_dir), "--data", data_dir, "--warehouse", root])
    (document,) = (
        json.loads(file.read_bytes())
        for file in export_dir.glob("export-000001/*.json")
    )
    assert (document["province"], document["summary"]) == (base_row["province"], None)
    exported_hours = [
        (hour["time_forecast"], hour["description"]) for hour in document["hours"]
    ]
    assert exported_hours == [("10:00", None), ("7:00", "")]

    write_inputs(tmp_path / "data", daily_mart=[base_row | {"province": ""}])
    (entry,) = export_forecast_documents(
        spark, data_dir, root, str(export_dir)
    ).collect()
    assert (entry.province, entry.position, entry.has_summary) == ("", 0, True)
