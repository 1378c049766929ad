import pyarrow as pa
import pytest

from strongroom.llm.batches import TRANSFER_BYTES, TRANSFER_SETTING, map_batches

TEXT_BYTES = 2**18
TEXTS = 100


@pytest.mark.parametrize("own_limit", [None, 2**20, 2**24])
def test_batch_size_uses_session_limit_or_default(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(TRANSFER_SETTING, own_limit)

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    df = session.range(TEXTS, numPartitions=1).selectExpr(
        f"lpad(id, {TEXT_BYTES}) AS text"
    )
    batch_sizes = [
        row.rows for row in map_batches(df, count_rows, "rows bigint").collect()
    ]
    assert sum(batch_sizes) == TEXTS
    assert max(batch_sizes) == (own_limit or TRANSFER_BYTES) // TEXT_BYTES
