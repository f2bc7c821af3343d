"""End-to-end CLI tests, from raw CSV files to the dashboard."""

from tests.support import day, collect_sorted
from tillwatch.cli import main
from tillwatch.schemas import SOURCE_COLUMN_NAMES
from tillwatch.streaming.transactions import daily_counts


def test_stream_processes_available_data_and_exits(warehouse, tiny_dir):
    main(["stream", warehouse.root, "counts", f"{tiny_dir}/transaction_log*"])
    assert not daily_counts(warehouse).read().isEmpty()


def test_closes_and_lists_days(warehouse, tiny_dir, capsys):
    main(
        ["close", warehouse.root, f"{tiny_dir}/transaction_log*", "--delay-hours", "0"]
    )
    main(["days", warehouse.root])
    assert capsys.readouterr().out.count("false") == 1


def test_builds_warehouse_from_csv_files(warehouse, tmp_path, capsys):
    # Two days of synthetic transactions; every fourth one is large and fraudulent.
    lines = [
        f"{i},DEBIT,{10 if i % 4 else 900},C1,,,C2,,,{i % 4 == 0:d},0"
        for i in range(1, 49)
    ]
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "log.csv").write_text(
        "\n".join([",".join(SOURCE_COLUMN_NAMES.values()), *lines])
    )

    main(["partition", warehouse.root, str(input_dir)])
    main(["train", warehouse.root, "--trees", "20", "--max-depth", "2"])
    main(["daily", warehouse.root, "--date", str(day(1))])
    main(["audit", warehouse.root, "--export"])
    dashboard_df = warehouse.report("dashboard").read()
    assert collect_sorted(dashboard_df, "total_predictions", "predicted_frauds") == [
        (24, 6)
    ]
    capsys.readouterr()
    for command, *args, expected_count in (
        ("queue", 6),
        ("page", "2", 8),
        ("lookup", "1", "99", 1),
    ):
        main([command, warehouse.root, *args])
        assert capsys.readouterr().out.count("DEBIT") == expected_count
    main(["try", warehouse.root, "--formula", "amount / 1000", "--force"])
    main(["lineage", warehouse.root])
    assert warehouse.models.serving().version == 1
    assert (
        collect_sorted(warehouse.report("lineage").read(), "model_version")
        == [(0,)] * 24
    )
    main(["tables", warehouse.root, "--buckets", "2"])
    main(["tables", warehouse.root, "--renew", str(day(1))])
    main(
        [
            "sql",
            warehouse.root,
            "SELECT concat(count(*), ' rows') FROM audit.predictions",
        ]
    )
    assert "24 rows" in capsys.readouterr().out
    for command, *args, expected_count in (("queue", 6), ("lookup", "1", "99", 1)):
        main([command, warehouse.root, *args, "--published"])
        assert capsys.readouterr().out.count("DEBIT") == expected_count
    main(["delete", warehouse.root, str(day(1))])
    assert warehouse.predictions.read().isEmpty()
