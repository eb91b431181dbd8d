"""Physical plan checks that matter at scale: column pruning, predicate pushdown, scan counts and joins."""

import re

import pytest

from quadrangle import StagedTables
from quadrangle.jobs import JOBS
from quadrangle.model.tables import FEEDBACK
from quadrangle.plans import intake, integrity, reports, tickets
from quadrangle.plans.loading import judging
from tests.support.rows import make_feedback, parents


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable auto-broadcast to simulate large tables, and AQE so the plan is final before execution."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str, table: str) -> list[str]:
    """Return the read schema of each scan of the table in the plan."""
    return re.findall(
        rf"/{table}\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: struct<(.*)>", plan
    )


def test_ranking_scans_two_feedback_columns_once(
    spark, messy, plan_of, as_on_a_cluster
):
    assert get_scanned_columns(
        plan_of(reports.event_ranking(spark, messy)), "feedback"
    ) == ["event_id:bigint,rating:int"]


def test_ranking_shuffles_only_out_of_range_averages(
    spark, messy, capsys, as_on_a_cluster
):
    reports.event_ranking(spark, messy).explain()
    in_range_plan, out_of_range_plan = re.split(
        r"SortMergeJoin \[coalesce\(average_rating", capsys.readouterr().out
    )
    assert "BroadcastHashJoin [coalesce(band" in in_range_plan
    assert "hashpartitioning(coalesce(band" not in in_range_plan + out_of_range_plan
    assert "hashpartitioning(coalesce(average_rating" not in in_range_plan
    assert re.search(
        r"Filter .* < 1\) OR .* > 5\)", out_of_range_plan.split("HashAggregate")[0]
    )


def test_load_sorts_only_rows_with_duplicate_keys(spark, stage, monkeypatch):
    flag_repeats = judging.flag_repeats
    sorted_row_counts = []

    def flag_repeats_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return flag_repeats(df, *args, **kwargs)

    monkeypatch.setattr(judging, "flag_repeats", flag_repeats_spy)
    staged = StagedTables(
        spark,
        stage(
            **parents(1, 50),
            feedback=[make_feedback(i, 1, max(i, 1), 5) for i in range(50)],
        ),
    )
    assert (
        judging.validate_rows(staged["feedback"], FEEDBACK, staged)
        .filter("rejection IS NULL")
        .count()
        == 49
    )
    assert sorted_row_counts == [2]


def test_foreign_key_check_scans_child_table_once(
    spark, messy, plan_of, as_on_a_cluster
):
    assert get_scanned_columns(
        plan_of(integrity.check_foreign_key(spark, messy)), "registration"
    ) == ["event_id:bigint,student_id:bigint"]


def test_profile_joins_tickets_to_events_once(spark, messy, plan_of, as_on_a_cluster):
    plan = plan_of(reports.student_profile(spark, messy))
    assert plan.count("SortMergeJoin LeftOuter") == 1
    assert "description" not in plan and "external_name" not in plan


def test_ticket_scan_is_pruned_when_total_is_not_selected(spark, messy, plan_of):
    durations_df = reports.event_computed_columns(spark, messy).select(
        "event_id", "duration_minutes"
    )
    assert get_scanned_columns(plan_of(durations_df), "registration") == []


def test_filters_are_pushed_down_to_file_scans(spark, messy, plan_of):
    assert "EqualTo(event_id,7)" in plan_of(
        tickets.filter_by_event(spark, messy, event_id=7)
    )
    assert "LessThan(price,0.00)" in plan_of(integrity.check_value_ranges(spark, messy))
    assert "In(target_table" in plan_of(intake.coerce_types(spark, messy))
    assert "EqualTo(kind,volunteer)" in plan_of(
        StagedTables(spark, messy)["event_volunteer"]
    )


@pytest.mark.parametrize("name", [*reports.__all__, *integrity.__all__])
def test_reports_and_checks_use_equi_joins_and_no_python_udfs(
    spark, messy, plan_of, as_on_a_cluster, name
):
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop", plan_of(JOBS[name](spark, messy))
    )
