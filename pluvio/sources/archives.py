"""Yearly ZIP archives of station files: member inventory and extraction.

Catalyst cannot look inside a ZIP, so the archive is opened in Python on the
executors (`mapInPandas`), one archive row at a time. A member belongs to the catalog
station whose code stands between two underscores of its name. The codes (one letter
and three digits, so 26,000 at most) go to the tasks, which inflate only the members
that are wanted, where the archive was read: no archive bytes are ever shuffled.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.cells import bronze_file_name

# The executor-side functions below travel with the task by value, so executors
# need only pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive string, member_index int, member_name string, size bigint"
CONTENT_SCHEMA = (
    "archive string, member_index int, member_name string, station_id string, municipio string, content binary"
)
# Extracted members are emitted in batches of this many rows to bound task memory.
EMIT_BATCH = 16


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for i, info in enumerate(z.infolist()):
                    rows.append((path, i, info.filename, info.file_size))
        yield pd.DataFrame(rows, columns=["archive", "member_index", "member_name", "size"])


def _read_members(municipios: Broadcast, every: bool):
    columns = ["archive", "member_index", "member_name", "station_id", "municipio", "content"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = municipios.value
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                taken = set()
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for i, info in enumerate(z.infolist()):
                        stations = sorted(known.keys() & info.filename.split("_")[1:-1])
                        wanted = stations[:1] if every else [s for s in stations if s not in taken]
                        taken.update(wanted)
                        data = z.read(info) if wanted else b""
                        rows += [(path, i, info.filename, s, known[s], data) for s in wanted]
                        if len(rows) >= EMIT_BATCH:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return read


def station_members(archives: DataFrame, catalog: DataFrame, every: bool = False) -> DataFrame:
    """Inflated members of catalog stations: (archive, member_index, member_name, station_id,
    municipio, content).

    The first member of each station in each archive or, with `every`, each member that
    names a station, under the smallest code it names.
    """
    names = {r.station_id: r.municipio for r in catalog.groupBy("station_id").agg(F.min("municipio").alias("municipio")).collect()}
    municipios = archives.sparkSession.sparkContext.broadcast(names)
    return archives.select("path", "content").mapInPandas(_read_members(municipios, every), CONTENT_SCHEMA)


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive: (archive, member_index, member_name, size)."""
    return archives.select("path", "content").mapInPandas(_list_members, MEMBER_SCHEMA)


def member_stations(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """(archive, member_index, station_id) for every catalog station whose
    `_<station_id>_` occurs in the member name.

    Such a code is a whole token between two underscores, so the tokens strictly
    inside the name are joined to the catalog by equality (station codes carry no
    underscore).
    """
    parts = F.split("member_name", "_")
    inner = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    tokens = members.select("archive", "member_index", F.explode(F.array_distinct(inner)).alias("station_id"))
    return tokens.join(catalog.select("station_id"), "station_id", "inner")


def chosen_members(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """The member taken per (archive, catalog station): the first in archive order."""
    return (
        member_stations(members, catalog)
        .groupBy("archive", "station_id")
        .agg(F.min("member_index").alias("member_index"))
    )


def archive_member_inventory(archives: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every member with its catalog station (smallest code if several) and whether
    extraction takes it."""
    members = archive_members(archives)
    station = member_stations(members, catalog).groupBy("archive", "member_index").agg(
        F.min("station_id").alias("station_id")
    )
    taken = chosen_members(members, catalog).select("archive", "member_index", F.lit(True).alias("taken")).distinct()
    return (
        members.join(station, ["archive", "member_index"], "left")
        .join(taken, ["archive", "member_index"], "left")
        .select("archive", "member_name", "station_id", F.coalesce("taken", F.lit(False)).alias("taken"), "size")
    )


def extract_archives(archives: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog station's file from each archive, bytes unchanged.

    Returns (archive, station_id, member_name, file_name, content); file_name is
    `<station_id>_<municipio>_raw.csv` with spaces and '/' as '_'.
    """
    return station_members(archives, catalog).select(
        "archive", "station_id", "member_name", bronze_file_name("station_id", "municipio").alias("file_name"), "content"
    )


def _write_files(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        uri = folder
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + "/" + uri[len("file:"):].lstrip("/")
        filesystem, base = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            out = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                target = f"{base.rstrip('/')}/{name}"
                if "/" in name:
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as f:
                    f.write(content)
                out.append((name, f"{folder.rstrip('/')}/{name}", len(content)))
            yield pd.DataFrame(out, columns=["file_name", "path", "length"])

    return write


def land_bronze_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each (file_name, content) row as a file in `folder` from the executors; a name
    may lead through subfolders.

    Returns (file_name, path, length) of what was written; writing the same rows
    again replaces the files with the same bytes.
    """
    return files.select("file_name", "content").mapInPandas(
        _write_files(folder), "file_name string, path string, length bigint"
    )


def latest_per_file_name(extracted: DataFrame) -> DataFrame:
    """One bronze file per file_name: the archive with the greatest path wins."""
    best = extracted.groupBy("file_name").agg(F.max("archive").alias("archive"))
    return extracted.join(best, ["file_name", "archive"], "left_semi")
