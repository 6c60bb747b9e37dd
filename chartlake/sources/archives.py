"""Chart archives: take the readme, default values and values schema from each
fetched ``.tgz`` in memory.

Archives are read as a stream with a cap on decompressed bytes; nothing is
unpacked to disk. A damaged or truncated archive becomes an error row.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.functions.partitioning import spread
from chartlake.functions.yamltext import PARSE_ERRORS, as_text, load_text_yaml

CORRUPT = "corrupt archive"
MAX_DECOMPRESSED = 256 * 1024 * 1024
WANTED = {"readme.md": "readme", "values.yaml": "values", "values.schema.json": "schema", "chart.yaml": "chart"}

FILES_SCHEMA = StructType(
    [
        StructField("readme", StringType()),
        StructField("values", StringType()),
        StructField("schema", StringType()),
        StructField("chart_name", StringType()),
        StructField("chart_version", StringType()),
        StructField("error", StringType()),
    ]
)


class _Capped(io.RawIOBase):
    """Read-only stream that fails once more than ``limit`` bytes were read."""

    def __init__(self, inner, limit: int):
        self.inner = inner
        self.left = limit

    def readable(self) -> bool:
        return True

    def readinto(self, b) -> int:
        data = self.inner.read(len(b))
        self.left -= len(data)
        if self.left < 0:
            raise ValueError("archive too large")
        b[: len(data)] = data
        return len(data)


def package_files(content: bytes | None) -> dict:
    """Texts of ``<top>/README.md``, ``values.yaml`` and ``values.schema.json``.

    File names compare case-insensitively, only directly under the top folder
    (the first path segment of the first member); the last match wins; a
    missing file is ''. ``chart_name`` and ``chart_version`` are what ``Chart.yaml`` says.
    """
    found = dict.fromkeys(WANTED.values(), "")
    if content is None:
        return {**dict.fromkeys(FILES_SCHEMA.fieldNames()), "error": CORRUPT}
    try:
        raw = gzip.GzipFile(fileobj=io.BytesIO(bytes(content)))
        stream = io.BufferedReader(_Capped(raw, MAX_DECOMPRESSED))
        top = None
        with tarfile.open(fileobj=stream, mode="r|") as tar:
            for member in tar:
                name = member.name
                if top is None:
                    top = name.split("/", 1)[0]
                if not member.isfile():
                    continue
                head, _, leaf = name.rpartition("/")
                if head.lower() != top.lower():
                    continue
                key = WANTED.get(leaf.lower())
                if key is None:
                    continue
                f = tar.extractfile(member)
                found[key] = f.read().decode("utf-8", errors="replace") if f is not None else ""
    except (tarfile.TarError, OSError, EOFError, zlib.error, ValueError):
        return {**dict.fromkeys(FILES_SCHEMA.fieldNames()), "error": CORRUPT}
    return {**_chart_of(found.pop("chart")), **found, "error": None}


def _chart_of(text: str) -> dict:
    try:
        told = load_text_yaml(text)
    except PARSE_ERRORS:
        told = None
    told = told if isinstance(told, dict) else {}
    return {"chart_name": as_text(told.get("name")), "chart_version": as_text(told.get("version"))}


def __package_files_udf_impl(content: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([package_files(c) for c in content], columns=FILES_SCHEMA.fieldNames())


# Marked non-deterministic so the optimizer never copies the call into a
# pushed-down filter, which would run the Python code twice.
_package_files_udf = F.pandas_udf(__package_files_udf_impl, FILES_SCHEMA).asNondeterministic()


def extract_package_files(asset_fetches: DataFrame) -> DataFrame:
    """One row per successfully downloaded archive with its texts or an error."""
    archives = spread(asset_fetches.where((F.col("asset") == "archive") & (F.col("http_status") == 200)))
    return archives.select("fetch_id", "url", "fetched_at", "repo_namespace", "repo_name", _package_files_udf("content").alias("f")).select(
        "fetch_id", "url", "fetched_at", "repo_namespace", "repo_name", "f.*"
    )
