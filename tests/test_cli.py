"""Tests that invoke each CLI command as a scheduler would."""

import shlex

import pytest

from ordersift import cli
from ordersift.cli.queries import discover_queries
from tests.builders import feed, write_csv, make_csv_line, notices, make_order


@pytest.fixture
def run(spark, tmp_path, database, capsys, monkeypatch):
    """Provide a CLI runner that expands ``~`` to the test's temp directory and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    write_csv(
        tmp_path / "raw" / "orders" / "a.csv",
        make_csv_line(),
        make_csv_line(),
        make_csv_line(order_id="2", email="x"),
    )

    def run_command(command: str, status: int = 0) -> str:
        assert (
            cli.main(
                shlex.split(
                    command.replace("~", str(tmp_path)).replace("DB", database.name)
                )
            )
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_cleanse_crawl_and_report_commands(run):
    run("last-run --published ~/clean", status=1)
    run(
        "cleanse --job-name nightly --input ~/raw/orders --output ~/clean --layout position --database DB"
    )
    assert "nightly" in run("last-run --published ~/clean")
    assert "Ann Lee" in run("sql 'SELECT * FROM clean_orders' --database DB")
    assert "top_countries" in run(
        "report --published ~/clean --database DB --results ~/results"
    )
    assert "top_countries" in run(
        "run-all --input ~/raw/orders --output ~/clean --database DB --results ~/results"
    )
    assert "status=pending" in run("manifest --published ~/clean")
    assert "order_total" in run("crawl-clean --published ~/clean --database DB")
    assert "raw_orders" in run("crawl-raw --root ~/raw --database DB")
    assert "Ann Lee" in run(
        "sql 'SELECT * FROM raw_orders' --database DB --raw-root ~/raw"
    )
    assert "a.csv" in run("audit --input ~/raw/orders")


def test_ingest_upsert_and_maintenance_commands(run):
    run("ingest --root ~ --feed ~/feed")
    run("quarantine --feed ~/feed --output ~/clean --rejects ~/rejects")
    assert "'replaced_rows': 1" in run("upsert --feed ~/feed --published ~/clean")
    run("compact --published ~/clean")
    assert "'untouched_rows': 1" in run("backfill --published ~/clean --rejects ~/old")
    assert "erased_rows" in run("erase ~/feed ~/clean --name 'ann lee'")
    assert "Ann Lee" not in run(
        "sql 'SELECT * FROM clean_orders' --database DB --published ~/clean"
    )


def test_watch_commands_stream_csv_files(run):
    for mode in ("refresh", "append"):
        run(
            f"watch-{mode} --input ~/raw/orders --output ~/{mode} --checkpoint ~/{mode}.progress"
        )
        assert "Ann Lee" in run(
            f"sql 'SELECT * FROM clean_orders' --database DB --published ~/{mode}"
        )
    assert "20.0" in run(
        "watch-revenue --input ~/raw/orders --output ~/revenue --checkpoint ~/revenue.progress"
    )
    assert "a.csv" in run("refreshes --published ~/refresh")
    assert "a.csv" in run(
        "watch-rows --input ~/raw/orders --output ~/rows --checkpoint ~/rows.progress"
    )
    run("watch-ingest --root ~ --feed ~/feed --checkpoint ~/feed.progress")
    assert "20.0" in run(
        "watch-revenue --feed ~/feed --output ~/fed --checkpoint ~/fed.progress"
    )


def test_watch_commands_stream_feed_and_notices(run, spark, tmp_path):
    feed(spark, make_order(), key="raw/orders/silent.csv").write.parquet(
        str(tmp_path / "feed")
    )
    notices(spark, ("a.csv", 0)).write.parquet(str(tmp_path / "notices"))

    def run_watch(name: str, options: str) -> str:
        return run(
            f"watch-{name} {options} --output ~/{name}.table --checkpoint ~/{name}.progress"
        )

    assert "Ann Lee" in run_watch("orders", "--feed ~/feed")
    assert "2025-03-09 00:00:00" in run_watch("quality", "--feed ~/feed")
    assert "shop" in run_watch("bursts", "--notices ~/notices")
    assert "silent.csv" in run_watch(
        "missed", "--feed ~/feed --notices ~/notices --close"
    )
    run(
        "watch-deletions --notices ~/notices --feed ~/feed --published ~/clean --checkpoint ~/deletions.progress"
    )
    run_watch("notices", "--notices ~/notices")
    assert spark.read.parquet(str(tmp_path / "notices.table")).count() == 1


def test_query_parameters_are_exposed_as_cli_options(run, spark, odd_dir):
    result_path = run(
        f"query lookup_customer --data {odd_dir} --name Anne --results ~/results"
    ).strip()
    names_df = (
        spark.read.csv(result_path, header=True, multiLine=True)
        .select("customer_name")
        .distinct()
    )
    assert [row[0] for row in names_df.collect()] == ["Anne"]
    assert {"quality_funnel", "segment_customers"} <= set(discover_queries())
    assert not {"load_feed", "publish_archive"} & set(discover_queries())
