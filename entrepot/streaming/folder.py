"""Monitor a release directory and ingest each flow file as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from entrepot.plans.folder_load import MAX_BATCH_BYTES, FolderLoad
from entrepot.sources.dataset import MAX_FILE_AGE
from entrepot.sources.pieces import is_scannable
from entrepot.storage.files import literal_path
from entrepot.streaming.runner import StreamTarget

FILE_SOURCE_DDL = "path string, modificationTime timestamp, length long, content binary"


def ingest_folder(
    loader: FolderLoad,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Validate, enrich and append the flow files in ``loader.input_dir`` in arrival order.

    Files must appear atomically, for example by being renamed into the directory. The stream
    carries only paths, because a whole file must be validated before any of its rows is written.
    ``loader`` reads files in parallel, records rejected ones in its ledger, and makes batch
    replays idempotent. See :class:`StreamTarget` for ``interval``. Files whose names Spark cannot
    scan are loaded when the stream starts, or with the next file that arrives.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_paths = {row.path for row in batch_df.collect()}
        pending = loader.pending()
        # An empty file triggers a batch but produces no row.
        files = [
            f
            for f in pending
            if f.path in batch_paths or not (f.size_bytes and is_scannable(f))
        ]
        if files:
            loader.settle(files)

    if unscannable_files := [
        file for file in loader.pending() if not is_scannable(file)
    ]:
        loader.settle(unscannable_files)
    paths_df = (
        loader.spark.readStream.format("binaryFile")
        .schema(FILE_SOURCE_DDL)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .option("maxFileAge", MAX_FILE_AGE)
        # Disable partition discovery for subdirectories such as "year=2020".
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{literal_path(loader.flow_marker)}*.csv")
        .load(literal_path(loader.input_dir))
        .select("path")
    )
    return StreamTarget(loader.output_dir, interval).start(
        paths_df.writeStream.foreachBatch(process_batch)
    )
