"""A made-up transfer whose sequence numbers wrap several times."""
import pytest
from test_edge_cases import FRAME, frame

from tracelab.operators.wrapping import latency_across_wraps


@pytest.mark.parametrize("ranges", [None, 7])
def test_numbers_continue_over_every_wrap(spark, ranges):
    whole, step = 1 << 32, 600_000_000
    true = [4_000_000_000 + i * step for i in range(30)]             # four wraps
    sent = [frame(i, 10.0 + i, dsn=n % whole) for i, n in enumerate(true)]
    sent += [frame(50, 14.5, dsn=true[3] % whole), sent[5]]          # a segment sent again, a repeated row
    got = [frame(i, 10.1 + i, dsn=n % whole) for i, n in enumerate(true) if i not in (0, 7)]
    got[2], got[3] = got[2][:2] + (got[3][2],) + got[2][3:], got[3][:2] + (got[2][2],) + got[3][3:]  # out of order
    rows = latency_across_wraps(spark.createDataFrame(sent, FRAME), spark.createDataFrame(got, FRAME), ranges=ranges).collect()
    assert len({r.seq for r in rows}) == len(rows)
    late = {r.seq: round(r.latency, 6) for r in rows}
    assert late == {n: 1.1 if i == 3 else 0.1 for i, n in enumerate(true) if i not in (0, 4, 7)}
