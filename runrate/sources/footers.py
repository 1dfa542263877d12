"""Per-file schema validation using Parquet footers.

Spark infers a table's schema from one file and reads columns missing from other files as null. For
``cancel_date``, that would silently reactivate cancelled subscriptions.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from runrate.operators.frames import repartition_evenly
from runrate.sources.schemas import SchemaMismatch, TableSpec

_MAX_REPORTED_MISMATCHES = 10


def validate_file_schemas(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Validate each input file's schema against ``spec`` and return ``df``.

    Raises :class:`SchemaMismatch` listing files with missing columns or mismatched types.
    """
    expected_types = dict(spec.columns)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            filesystem, path = FileSystem.from_uri(uri)
            schema = pq.read_schema(path, filesystem=filesystem)
            for name, expected_type in expected_types.items():
                actual_type = "missing"
                if name in schema.names:
                    arrow_type = schema.field(name).type
                    actual_type = from_arrow_type(
                        arrow_type, prefer_timestamp_ntz=True
                    ).simpleString()
                # Partition columns are encoded in directory names rather than in the file.
                if actual_type != expected_type and f"/{name}=" not in path:
                    message = f"{name} should be {expected_type} but is {actual_type} in {uri}"
                    yield pa.record_batch({"problem": [message]})

    # With a single input file, Spark has already read its footer to infer the schema.
    if len(files := df.inputFiles()) > 1:
        files_df = repartition_evenly(
            df.sparkSession.createDataFrame(pa.table({"file": files}))
        )
        if mismatches := files_df.mapInArrow(find_mismatches, "problem string").take(
            _MAX_REPORTED_MISMATCHES
        ):
            raise SchemaMismatch(
                f"{spec.name}: {'; '.join(row.problem for row in mismatches)}"
            )
    return spec.verified(df)
