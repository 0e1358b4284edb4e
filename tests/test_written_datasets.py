"""What the writing jobs leave on disk: the rows, their order, and that a rerun replaces them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brewchain.plans import jobs
from brewchain.plans import queries as q
from brewchain.plans.stages import Stages

NORMALIZED = ("normalize_transactions", "normalize_round_states", "normalize_market_demand", "normalize_contract_events", "created_contracts")


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def text(rows):
    return sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in rows)


@pytest.mark.parametrize("job, datasets, functions", [(jobs.normalize_run_exports, jobs.NORMALIZED_DATASETS, NORMALIZED)])
def test_written_rows(spark, base, tmp_path, job, datasets, functions):
    for _ in range(2):  # the second run replaces the first
        counts = job(spark, Stages.from_folder(spark, base), str(tmp_path)).collect()
    for name, function in zip(datasets, functions, strict=True):
        written = spark.read.parquet(f"{tmp_path}/{name}")
        expected = getattr(q, function)(spark, base).select(*written.columns)
        assert written.dtypes == expected.dtypes
        assert text(written.collect()) == text(expected.collect()), name
        assert sum(r["row_count"] for r in counts if r[1] == name) == written.count() > 0


def test_reports_are_written_in_order(spark, base, tmp_path):
    jobs.write_analysis_reports(spark, Stages.from_folder(spark, base), str(tmp_path))
    ordinals = {(r["run_id"], r["contract_id"]): r["ordinal"] for r in q.contract_timeline(spark, base).collect()}
    for name in jobs.REPORT_DATASETS:
        rows = [r for file in sorted(Path(tmp_path, name).glob("part-*")) for r in pq.read_table(file).to_pylist()]
        keys = [(r["run_id"], r["round"] if "round" in r else ordinals[r["run_id"], r["contract_id"]]) for r in rows]
        assert keys and keys == sorted(keys), name
