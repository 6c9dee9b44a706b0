"""Test the corpus report CLI and the query plans that report performance depends on."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from ordersift.llm import __main__ as command_line
from ordersift.llm import queries


def test_cli_writes_report(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    command_line.main(
        ["source_mix", "--data", sample_dir, "--output", str(tmp_path / "mix")]
    )
    mix = spark.read.parquet(str(tmp_path / "mix")).collect()
    assert all(row.taken <= 3 * row.size for row in mix)
    assert sum(row.taken for row in mix) == pytest.approx(
        sum(row.size for row in mix), rel=0.1
    )


@pytest.mark.parametrize(
    "report", [queries.line_dedup, queries.secret_scan, queries.quality_rules]
)
def test_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, tmp_path, monkeypatch, capsys, report
):
    def explain_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **options
    ):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    report(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not any(
        node in plans
        for node in ("Python", "Pandas", "Arrow", "CartesianProduct", "NestedLoop")
    )
