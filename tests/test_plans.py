"""Physical-plan properties: JVM-side hot paths, pushed-down scans, bounded exchanges."""

from cellforge.models import design
from cellforge.operators import features, health
from cellforge.sources import samples
from cellforge.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_time_domain_features_have_no_python(spark):
    plan = _plan(features.time_domain_features(samples.curated_samples(spark, data_dir()),
                                               ("moments", "power", "time_steps", "capacity", "change_rate")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = read_table(spark, data_dir(), "cell_samples").where("cycle IS NOT NULL").select("cell_id", "capacity")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(cycle)]" in plan
    assert "ReadSchema: struct<cell_id:string,cycle:bigint,capacity:double>" in plan


def test_health_report_shuffles_only_small_tables(spark):
    plan = _plan(health.health_report(samples.curated_samples(spark, data_dir())))
    # Dedup by sample_id, per-cycle aggregate, per-cell window: partial aggregation
    # before the first two exchanges, and no sort-merge join on samples.
    assert "SortMergeJoin" not in plan
    assert plan.count("partial_") >= 2


def test_design_rows_curate_the_samples_once(spark):
    plan = _plan(design.model_inputs(samples.curated_samples(spark, data_dir())))
    assert plan.count("FileScan") == 1 and "Join" not in plan
