"""Tests that the reports have scalable physical plans and run from the command line."""

import re

import pytest

from spokecast.catalog import discover_jobs
from spokecast.cli import main
from spokecast.llm import quality_rules, queries
from spokecast.llm.decontamination import (
    DecontaminationConfig,
    find_contamination,
    remove_contamination,
)
from spokecast.llm.frames import read_table
from tests.builders import collect_sorted


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [queries.packed_pieces, queries.word_piece_counts, queries.benchmark_contamination],
)
def test_report_uses_single_column_pruned_scan_without_shuffle(
    spark, sample_dir, report
):
    plan = get_executed_plan(report(spark, sample_dir))
    assert len(re.findall("ArrowEvalPython|MapInArrow|Exchange", plan)) == 1
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


@pytest.mark.parametrize("operator", [find_contamination, remove_contamination])
def test_multi_block_benchmark_scans_documents_once(spark, sample_dir, operator):
    docs, benchmark = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    block_bytes = benchmark.selectExpr("sum(octet_length(text)) DIV 4").first()[0]
    multi_block_df = operator(
        docs, benchmark, DecontaminationConfig(benchmark_block_bytes=block_bytes)
    )
    assert multi_block_df.inputFiles() == docs.inputFiles()
    assert re.findall(
        "ArrowEvalPython|Exchange", get_executed_plan(multi_block_df)
    ) == ["ArrowEvalPython"]
    assert collect_sorted(multi_block_df) == collect_sorted(operator(docs, benchmark))


def test_conversations_render_without_shuffle_after_aggregation(
    strained_spark, sample_dir
):
    plan = get_executed_plan(queries.rendered_conversations(strained_spark, sample_dir))
    assert "Exchange" not in plan[: plan.index("functions=[collect_set")]


def test_quality_rules_scan_documents_once_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    staged_plans = []
    original_stage = quality_rules.stage_as_table
    monkeypatch.setattr(
        quality_rules,
        "stage_as_table",
        lambda df: staged_plans.append(get_executed_plan(df)) or original_stage(df),
    )
    plan = get_executed_plan(queries.quality_verdicts(spark, sample_dir)) + "".join(
        staged_plans
    )
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
    assert plan.count("FileScan parquet [doc_id") == 1


def test_cli_runs_report(spark, sample_dir, capsys):
    assert len(reports := discover_jobs(queries)) == 13
    assert main(["word_piece_counts", sample_dir, "--show", "1"], reports) == 0
    assert "|n_tokens|" in capsys.readouterr().out
