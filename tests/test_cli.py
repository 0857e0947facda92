"""Tests for the command-line interface, using CSV input files."""

import pytest

from millrace import cli
from tests.support import collect_sorted_rows, write_lines


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: millrace" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, tmp_path):
    views_by_item = {1: 2, 2: 5, 3: 2, 4: 2}
    write_lines(
        tmp_path / "log.csv",
        [
            f"9,{item},1,pv,30"
            for item, count in views_by_item.items()
            for _ in range(count)
        ],
    )
    assert (
        cli.main(
            [
                "hot_items",
                str(tmp_path / "log.csv"),
                str(tmp_path),
                "--size",
                "60",
                "--slide",
                "60",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "hot_items"))) == [
        (60, 1, 2, 5),
        (60, 2, 1, 2),
        (60, 3, 3, 2),
    ]
    assert (tmp_path / "log.csv").exists()


def test_paid_and_timed_out_orders_go_to_separate_outputs(spark, tmp_path):
    events = [
        "1,create,,0",
        "1,pay,a,900",
        "2,create,,0",
        "2,pay,b,901",
        "3,create,,0",
        "4,pay,c,0",
    ]
    write_lines(tmp_path / "order_log.csv", events)
    cli.main(["order_timeout", str(tmp_path), str(tmp_path / "out")])
    main_df, timeout_df = (
        spark.read.parquet(str(tmp_path / f"out/orders/route={route}"))
        for route in ("main", "timeout")
    )
    assert collect_sorted_rows(main_df, "order_id", "status") == [(1, "paid")]
    assert collect_sorted_rows(timeout_df, "order_id", "status") == [
        (2, "paid_late"),
        (3, "unpaid"),
        (4, "pay_without_create"),
    ]


def test_writes_blacklist_and_window_counts(spark, tmp_path):
    write_lines(tmp_path / "log.csv", [f"7,31,north,alba,{ts}" for ts in range(5)])
    cli.main(
        ["capped_click_windows", str(tmp_path / "log.csv"), str(tmp_path), "--cap", "2"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "blacklist")), "user_id", "ad_id", "seq"
    ) == [(7, 31, 3)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "click_counts")), "click_count"
        )
        == [(2,)] * 12
    )


def test_rejected_file_loads_no_rows_and_exits_nonzero(spark, tmp_path, capsys):
    write_lines(tmp_path / "raw/sensor/good.csv", ["s,1,2"])
    command = ["ingest_log_files_strict", str(tmp_path / "raw"), str(tmp_path / "out")]
    assert cli.main(command) == 0
    write_lines(tmp_path / "raw/sensor/torn.csv", ["t,1,2", "t,1", ""])
    assert cli.main(command) == 1
    assert "1 files were refused" in capsys.readouterr().err
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/sensor_readings")), "id"
    ) == [("s",)]
    report = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/load_report")))
    assert report == [
        ("sensor", "good.csv", 1, 0, None, 1),
        ("sensor", "torn.csv", 3, 2, 2, 0),
    ]


def test_streaming_job_with_custom_state_folder(tmp_path, capsys):
    write_lines(tmp_path / "feed/1.txt", ["red red"])
    path_args = [
        str(tmp_path / "feed"),
        str(tmp_path / "out"),
        "--state",
        str(tmp_path / "saved"),
    ]
    assert (
        cli.main(["word_count_stream", *path_args, "--mode", "drain", "--show", "5"])
        == 0
    )
    assert "|red |2 " in capsys.readouterr().out
    assert (tmp_path / "saved/checkpoint").is_dir()
