"""Models travel to executors in little space."""

import numpy as np

from millrace.llm.sharing import share, shared_value


def test_sparse_tables_are_sent_compressed(spark):
    table = np.zeros(5_000_000, np.int32)
    table[::50_000] = 7
    shared = share(spark, table)
    assert len(shared.value[0]) < table.nbytes / 50
    assert (shared_value(shared) == table).all()
