"""Write price-feed payloads as text files, one file per payload group."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.sinks.text_files import open_store, write_text_files


def write_feed_files(payloads: DataFrame, target: str, group_col: str) -> None:
    """Write each row's ``value`` as the whole text of one file under
    ``<target>/<group_col>=<id>/``.

    Every payload ends with ``;`` and the file holds exactly the payload, with no newline
    added.  The files are written to a folder beside ``target``, which is renamed when all
    are there: the write fails, and nothing is published, when ``target`` already exists
    or a task fails.
    """
    store, path = open_store(target)
    if store.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{target} already exists")
    content = F.when(F.col("value").endswith(";"), F.col("value")) \
        .otherwise(F.raise_error(F.lit("feed payload must end with ';'")).cast("string"))
    unfinished = f"{target.rstrip('/')}_unfinished-{uuid.uuid4().hex[:12]}"
    write_text_files(payloads.select(
        F.concat(F.lit(f"{group_col}="), F.col(group_col).cast("string"), F.lit("/part-0.txt")).alias("path"),
        content.alias("content")), unfinished)
    _, written = open_store(unfinished)
    store.create_dir(written, recursive=True)  # there is none yet without payloads
    store.move(written, path.rstrip("/"))
