"""Every batch report equals its independent SQL statement run by DuckDB."""

import pytest

from skytrace.plans import episodes, ingest
from tests.compare import assert_same_rows, duck


def test_link_dropouts_at_larger_scale(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    n = assert_same_rows(ingest.link_dropouts(spark, folder), duck(folder), ingest.LINK_DROPOUTS_SQL)
    assert n > 0


def test_dropouts_across_chunks(spark):
    from skytrace.operators.sequence import dropouts
    from tests.helpers import T0, sample, samples_df

    rows = [sample(T0 + o, s) for o, s in [(0, 1), (10, 2), (2500, 3), (2510, 4), (6000, 0)]]
    got = sorted((r.gap_ms, r.seq_jump) for r in dropouts(samples_df(spark, rows), chunk_ms=7).collect())
    assert got == [(2490, 1), (3490, -4)]


@pytest.mark.parametrize("job,sql", [
    (ingest.late_sample_windows, ingest.LATE_WINDOWS_SQL),
    (ingest.sequence_loss_summary, ingest.SEQUENCE_LOSS_SQL),
], ids=["late_sample_windows", "sequence_loss_summary"])
def test_ordering_reports_at_larger_scale(spark, job, sql):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert assert_same_rows(job(spark, folder), duck(folder), sql) > 0
