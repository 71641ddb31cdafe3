"""Lines of a named member inside many zip archives.

Archives are read with Spark's ``binaryFile`` source, one row per archive, and
expanded by ``mapInPandas``: each task opens its archives in memory, streams the
named member line by line and emits the lines in batches. Archives are
processed in parallel across tasks; one archive cannot be split, so its size is
bounded by the binary-file limit of 2 GB. Lines are split on ``\\n`` only and
keep any carriage return, which the line parsers remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ARCHIVE_LINES_SCHEMA = "archive string, member string, line_no long, line string"
BATCH_LINES = 50_000


def _member_lines_function(member: str, encoding: str):
    """Built here so that it travels to the Python workers by value."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io
        import zipfile

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    if member not in archive.namelist():
                        continue
                    with archive.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding=encoding, newline="\n")
                        numbers, lines = [], []
                        n = 0
                        for line in text:
                            n += 1
                            numbers.append(n)
                            lines.append(line[:-1] if line.endswith("\n") else line)
                            if len(lines) >= BATCH_LINES:
                                yield pd.DataFrame({"archive": path, "member": member,
                                                    "line_no": numbers, "line": lines})
                                numbers, lines = [], []
                        if lines:
                            yield pd.DataFrame({"archive": path, "member": member,
                                                "line_no": numbers, "line": lines})

    return expand


def read_archive_lines(spark: SparkSession, archives: str, member: str, encoding: str = "utf-8") -> DataFrame:
    """``archive, member, line_no, line`` for every line of ``member`` in each
    archive matched by the path or glob ``archives``. Archives without the
    member yield nothing."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    return files.mapInPandas(_member_lines_function(member, encoding), ARCHIVE_LINES_SCHEMA)
