"""End-to-end tests of the three stages on the hand-calculated example, with failures and reruns."""

import json
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from tests import example
from tests.support import SimulatedJobFailure, rows_by_key, stop, collect_tuples
from touchledger.cli import main
from touchledger.errors import InputError
from touchledger.operators.attribution import single_model
from touchledger.operators.credit import credit_from_journeys
from touchledger.operators.profiling import row_counts, touches_by_channel
from touchledger.operators.star import align_channels
from touchledger.plans import attribute, refresh
from touchledger.plans.clean import read_clean, run_cleaning
from touchledger.plans.publish import run_publishing
from touchledger.plans.refresh import OutputLayout, run_refresh

EXPECTED_ROW_COUNTS = {
    "touchpoints": 10,
    "conversions": 7,
    "ad_spend": 7,
    "attribution_models": 21,
    "kpi_master": 7,
    "dim_channel": 6,
    "dim_campaign": 10,
    "dim_date": 3,
    "fact_attribution": 10,
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")
    reports = run_refresh(
        spark, example.write_raw_exports(base_dir / "raw"), str(base_dir / "out")
    )
    return OutputLayout(spark, str(base_dir / "out")), reports


def test_attribution_models_match_hand_calculation(finished):
    models = rows_by_key(
        finished[0].stored_outputs()["attribution_models"], "channel", "model"
    )
    expected = {
        "Email": (1, (300, 54.55), (0, 0), (100, 19.61)),
        "Search Ads": (3, (100, 18.18), (0, 0), (150, 29.41)),
        "Social Media": (1, (0, 0), (300, 75), (100, 19.61)),
        "Display Ads": (1, (80, 14.55), (0, 0), (40, 7.84)),
        "Referral": (1, (50, 9.09), (0, 0), (50, 9.8)),
        "Direct Traffic": (2, (0, 0), (100, 25), (50, 9.8)),
        "Podcast": (1, (20, 3.64), (0, 0), (20, 3.92)),
    }
    actual = {
        key: (r.conversions, r.attributed_revenue, r.pct_credit)
        for key, r in models.items()
    }
    assert actual == {
        (channel, model): (conversions, *credit)
        for channel, (conversions, *credits) in expected.items()
        for model, credit in zip(("First Touch", "Last Touch", "Linear"), credits)
    }


def test_channel_kpis_match_hand_calculation(finished):
    assert {row[0]: row[4:] for row in collect_tuples(finished[0].kpi_master())} == {
        "Social Media": (2.5, 2.0, 100, 1, 0.5, 200, 1.25),
        "Search Ads": (2.0, 5.0, 150, 3, 1.5, 33.33, 6.0),
        "Affiliate": (5.0, 2.0, None, None, None, None, None),
        "Display Ads": (2.0, 0.5, 40, 1, 2.0, 20, 10.0),
        "Email": (0.4, 5.0, 100, 1, 10.0, 10, 4.0),
        "Direct Traffic": (None, None, 50, 2, None, 0, None),
        "Referral": (None, None, 50, 1, None, 0, None),
    }


def test_each_stage_reports_metrics(finished):
    layout, reports = finished
    expected_touch_metrics = {"raw_rows": 11, "clean_rows": 10, "missing_values": 0}
    assert reports["clean"]["data_sets"]["touchpoints"] == expected_touch_metrics
    assert reports["clean"]["data_sets"]["ad_spend"]["missing_values"] == 4
    assert reports["clean"]["duplicates_removed"] == 1
    loaded_row_counts = reports["attribute"]["table_rows"]
    assert loaded_row_counts == {"touchpoints": 10, "conversions": 7, "ad_spend": 7}
    headline_kpis = reports["publish"]["headline"]
    assert (headline_kpis["total_spend"], headline_kpis["total_revenue"]) == (
        "360.00",
        "640.00",
    )
    assert (headline_kpis["avg_order_value"], headline_kpis["overall_roas"]) == (
        91.43,
        1.778,
    )
    assert len(reports["publish"]["exported_rows"]) == 5
    assert reports["publish"]["exported_rows"].items() <= EXPECTED_ROW_COUNTS.items()
    assert row_counts(layout.stored_outputs()) == EXPECTED_ROW_COUNTS


def test_clean_timestamps_preserve_offset_and_star_schema_uses_utc_dates(finished):
    layout, _ = finished
    csv_text = "".join(
        part.read_text() for part in Path(layout.clean_dir).glob("touchpoints/*.csv")
    )
    assert "5,2,2025-02-10 02:00:00.000000+05:30,Referral,unknown,1,1,first" in csv_text
    outputs = layout.stored_outputs()
    assert outputs["fact_attribution"].where("log_id = 5").first().date_value == date(
        2025, 2, 9
    )
    assert outputs["conversions"].where("conversion_id = 102").first().date == date(
        2025, 2, 10
    )


def test_warehouse_tables_and_view_are_queryable_with_sql(finished):
    warehouse = finished[0].open_for_sql()
    journeys_df = warehouse.sql(
        "SELECT * FROM user_journeys WHERE user_id = :user", user=1
    )
    assert {row.linear_weight for row in journeys_df.collect()} == {Decimal("0.333333")}
    ranked_df = single_model(credit_from_journeys(journeys_df, "channel"), "last_touch")
    assert rows_by_key(ranked_df, "revenue_rank")[1].channel == "Social Media"


def test_align_channels_drops_channels_missing_from_dimension(finished):
    outputs = finished[0].stored_outputs()
    counts_df = touches_by_channel(outputs["touchpoints"].where("user_id > 4"))
    aligned_df = align_channels(counts_df, outputs["dim_channel"])
    assert collect_tuples(aligned_df) == [(1, "Email", "Owned", "CRM", 1)]


def test_refresh_resumes_after_failure_and_restarts_after_success(
    spark, tmp_path, monkeypatch
):
    raw_dir = example.write_raw_exports(tmp_path / "raw")
    layout = OutputLayout(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(attribute, "write_csv", stop)
        run_refresh(spark, raw_dir, layout.root)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "run_cleaning", stop)
        run_refresh(spark, raw_dir, layout.root)
    assert row_counts(layout.stored_outputs()) == EXPECTED_ROW_COUNTS

    example.write_raw_exports(
        tmp_path / "raw", touches="\n".join(example.TOUCHES.splitlines()[:2])
    )
    run_refresh(spark, raw_dir, layout.root)
    reduced_counts = dict.fromkeys(
        ["touchpoints", "dim_campaign", "dim_date", "fact_attribution"], 1
    )
    assert row_counts(
        layout.stored_outputs()
    ) == EXPECTED_ROW_COUNTS | reduced_counts | {"attribution_models": 3}


def test_failed_refresh_restarts_when_exports_change(spark, tmp_path, monkeypatch):
    layout = OutputLayout(spark, str(tmp_path / "out"))
    monkeypatch.setattr(refresh, "run_attribution", stop)
    for n_lines, expected_count in ((12, 10), (3, 2)):
        touches = "\n".join(example.TOUCHES.splitlines()[:n_lines])
        with pytest.raises(SimulatedJobFailure):
            run_refresh(
                spark, example.write_raw_exports(tmp_path / "raw", touches), layout.root
            )
        assert (
            read_clean(spark, layout.clean_dir, "touchpoints").count() == expected_count
        )


def test_refresh_accepts_text_ids_float_numbers_and_extra_columns(
    spark, finished, tmp_path
):
    def add_text_ids_and_extra_column(csv_text):
        header, *records = csv_text.splitlines()
        records = (
            re.sub(r"(\d+),(\d+),(.*)", r"X-\1,U\2,\3,phone \1", line)
            for line in records
        )
        return "\n".join([f"{header},Device (v1.2)", *records])

    orders = add_text_ids_and_extra_column(example.ORDERS).replace("300.00", "299.999")
    raw_dir = example.write_raw_exports(
        tmp_path, add_text_ids_and_extra_column(example.TOUCHES), orders
    )
    out_dir = tmp_path / "out"
    (tmp_path / "ad_spend_summary.csv").write_text(
        example.SPEND.replace(",4000,", ",4000.0,")
    )
    main(
        [
            "refresh",
            raw_dir,
            str(out_dir),
            "--text-ids",
            "--float-numbers",
            "--extra-columns",
        ]
    )

    outputs = OutputLayout(spark, str(out_dir)).stored_outputs()
    expected_outputs = finished[0].stored_outputs()
    for name in ("attribution_models", "kpi_master"):
        assert set(collect_tuples(outputs[name])) == set(
            collect_tuples(expected_outputs[name])
        )
    assert (
        rows_by_key(outputs["touchpoints"], "log_id")["X-1"].extra_device_v1_2_
        == "phone 1"
    )
    assert (
        outputs["fact_attribution"].where("conversion_id = 'X-102'").first().user_id
        == "U2"
    )


def test_output_without_success_marker_is_treated_as_incomplete(
    spark, tmp_path, monkeypatch
):
    raw_dir = example.write_raw_exports(tmp_path / "raw")
    layout = OutputLayout(spark, str(tmp_path / "out"))
    monkeypatch.setattr(refresh, "run_attribution", stop)
    with pytest.raises(SimulatedJobFailure):
        run_refresh(spark, raw_dir, layout.root)
    Path(layout.clean_dir, "conversions", "_SUCCESS").unlink()
    with pytest.raises(InputError, match="only partly written"):
        attribute.run_attribution(layout.clean_dir, layout.warehouse, layout.models_dir)

    with pytest.raises(SimulatedJobFailure):
        run_refresh(spark, raw_dir, layout.root)
    assert read_clean(spark, layout.clean_dir, "conversions").count() == 7


def test_each_stage_raises_error_naming_missing_input(spark, tmp_path):
    layout = OutputLayout(spark, str(tmp_path))
    with pytest.raises(InputError, match="web_touch_logs export is missing"):
        run_refresh(spark, str(tmp_path / "nowhere"), layout.root)
    with pytest.raises(InputError, match="clean/touchpoints is missing"):
        attribute.run_attribution(layout.clean_dir, layout.warehouse, layout.models_dir)
    with pytest.raises(InputError, match="warehouse/touchpoints is missing"):
        run_publishing(layout.warehouse, layout.export_dir)


def test_malformed_export_does_not_overwrite_existing_output(spark, finished, tmp_path):
    # The timestamp is deliberately malformed.
    raw_dir = example.write_raw_exports(
        tmp_path, orders=example.ORDERS.replace("11:00:00", "eleven")
    )
    with pytest.raises(
        InputError, match="unreadable conversion_timestamp '2025-02-10 eleven'"
    ):
        run_cleaning(spark, raw_dir, finished[0].clean_dir)
    assert read_clean(spark, finished[0].clean_dir, "conversions").count() == 7


def test_header_only_exports_produce_empty_fact_table(spark, tmp_path):
    headers = (
        csv_text.splitlines()[0] for csv_text in (example.TOUCHES, example.ORDERS)
    )
    reports = run_refresh(
        spark, example.write_raw_exports(tmp_path, *headers), str(tmp_path / "out")
    )
    assert reports["publish"]["exported_rows"]["fact_attribution"] == 0
    assert reports["publish"]["exported_rows"]["kpi_master"] == 7


@pytest.mark.usefixtures("spark")
def test_cli_runs_stages_individually(tmp_path, capsys):
    raw_dir = example.write_raw_exports(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    with pytest.raises(SystemExit, match="is missing"):
        main(["attribute", out_dir])
    main(["clean", raw_dir, out_dir])
    assert json.loads(capsys.readouterr().out)["duplicates_removed"] == 1
    main(["attribute", out_dir])
    main(["publish", out_dir, "--format", "csv"])
    assert list(Path(out_dir, "export", "kpi_master").glob("*.csv"))
    main(["sql", out_dir, "SELECT sum(first_touch_revenue) FROM fact_attribution"])
    assert "550.00" in capsys.readouterr().out


def test_report_save_to_rejects_existing_directory(spark, small_dir, tmp_path):
    command = ["report", "overall_kpis", small_dir, "--save-to", str(tmp_path / "kpis")]
    main(command)
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1
    with pytest.raises(SystemExit, match="exists already"):
        main(command)


@pytest.mark.usefixtures("spark")
def test_report_store_in_writes_files_to_given_directory(small_dir, tmp_path):
    main(["report", "ordered_touch_export", small_dir, "--store-in", str(tmp_path)])
    parts = [pd.read_csv(part) for part in sorted(tmp_path.glob("range=000000/*.csv"))]
    assert pd.concat(parts).export_position.is_monotonic_increasing
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["report", "overall_kpis", small_dir, "--store-in", str(tmp_path)])
