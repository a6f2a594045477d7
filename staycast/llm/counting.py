"""Map-side aggregation of counts, so that a task emits one row for a frequent key."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

MAX_BUFFERED_ROWS = 1_000_000


def aggregate_partial_sums(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of all non-key columns by `keys`, flushing early when too many distinct keys are buffered."""
    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(_sum_by([table], keys))
        if sum(map(len, buffer)) > MAX_BUFFERED_ROWS:
            buffer = [_sum_by(buffer, keys)]
            if 2 * len(buffer[0]) > MAX_BUFFERED_ROWS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_by(buffer, keys).to_batches()


def _sum_by(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    value_cols = [name for name in tables[0].column_names if name not in keys]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([(name, "sum") for name in value_cols])
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_cols}).select(
        tables[0].column_names
    )
