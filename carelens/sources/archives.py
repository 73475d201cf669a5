"""Delimited tables read out of many zip archives.

Archives are listed with Spark's ``binaryFile`` source, their paths are spread
over the tasks, and each task opens its archives one at a time
(``mapInPandas``), so no archive is shuffled or passes through Spark's driver. In each archive the member is
the shortest ``.csv``/``.txt`` name containing the token, looked for at the
top level and one nested archive deep; its delimiter is sniffed from the
header line. Fields may be very long. An archive without a match yields no
rows.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources import files

OUTPUT = "archive string, member string, line long, record map<string,string>"
ROWS_PER_BATCH = 10_000
SET_ASIDE = "set_aside"
DELIMITERS = (",", "|", "\t", ";")


def _members(z: zipfile.ZipFile, prefix: str = ""):
    for name in z.namelist():
        low = name.lower()
        if low.endswith((".csv", ".txt")):
            yield prefix + name, (lambda n=name: z.read(n))
        elif low.endswith(".zip") and not prefix:
            inner = zipfile.ZipFile(io.BytesIO(z.read(name)))
            yield from _members(inner, prefix=name + "!")


def pick_member(content: bytes, token: str):
    """(member name, bytes) of the shortest member name containing ``token``."""
    return _shortest_name(_members(zipfile.ZipFile(io.BytesIO(content))), token)


def _shortest_name(members, token: str):
    found = [(n, read) for n, read in members if token.lower() in n.rsplit("!", 1)[-1].lower()]
    if not found:
        return None
    name, read = min(found, key=lambda x: (len(x[0].rsplit("!", 1)[-1]), x[0]))
    return name, read()


def sniff_delimiter(header: str) -> str:
    return max(DELIMITERS, key=lambda d: (header.count(d), -DELIMITERS.index(d)))


def parse_member(data: bytes, encoding: str):
    text = data.decode(encoding)
    first = text.split("\n", 1)[0]
    reader = csv.reader(io.StringIO(text), delimiter=sniff_delimiter(first))
    header = [h.strip() for h in next(reader, [])]
    for i, row in enumerate(reader, start=1):
        if row:
            yield i, dict(zip(header, row))


def _reader(token: str, encoding: str):
    def run(batches):
        csv.field_size_limit(sys.maxsize)
        for path in (path for pdf in batches for path in pdf["path"]):
            picked = pick_member(files.read_file(path), token)
            if picked is None:
                continue
            member, data = picked
            rows = ((path, member, i, rec) for i, rec in parse_member(data, encoding))
            for chunk in batched(rows, ROWS_PER_BATCH):
                yield pd.DataFrame(chunk, columns=["archive", "member", "line", "record"])
    return run


def _archives(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Paths of the archives, spread over the tasks."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path"))
    return found.repartition(max(1, spark.sparkContext.defaultParallelism), "path")


def scan_archive_tables(spark: SparkSession, path: str, token: str, encoding: str = "latin-1",
                        glob: str = "*.zip") -> DataFrame:
    """(archive, member, line, record) for every data row of the chosen member
    of every archive under ``path``."""
    # Ship this module's reader by value, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(files)
    return _archives(spark, path, glob).mapInPandas(_reader(token, encoding), OUTPUT)


def _set_reader(tokens: dict[str, str], encoding: str):
    def tables_of(path: str):
        members = list(_members(zipfile.ZipFile(io.BytesIO(files.read_file(path)))))
        picked = [(table, _shortest_name(members, token)) for table, token in tokens.items()]
        return {found[0]: (table, found[1]) for table, found in picked if found}

    def run(batches):
        csv.field_size_limit(sys.maxsize)
        for path in (path for pdf in batches for path in pdf["path"]):
            try:
                found = tables_of(path)
            except (zipfile.BadZipFile, zlib.error, EOFError) as fault:
                yield pd.DataFrame({"archive": [path], "table": [SET_ASIDE], "record": [{"fault": str(fault)}]})
                continue
            for table, data in found.values():
                for chunk in batched((rec for _, rec in parse_member(data, encoding)), ROWS_PER_BATCH):
                    yield pd.DataFrame({"archive": path, "table": table, "record": chunk})
    return run


def load_archive_tables(spark: SparkSession, path: str, tokens: dict[str, str], folder: str,
                        encoding: str = "latin-1", glob: str = "*.zip") -> DataFrame:
    """(archive, record, table) for the data rows of several tables of every archive, each
    archive opened once and the rows written to ``folder``. ``tokens`` maps a table's name to
    the token of its member; a member found for several tables belongs to the last of them. An
    archive that can't be opened gives a single row, which names the fault, in the table
    ``set_aside``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(files)
    rows = _archives(spark, path, glob).mapInPandas(
        _set_reader(tokens, encoding), "archive string, table string, record map<string,string>")
    rows.write.partitionBy("table").parquet(folder)
    return spark.read.schema("archive string, record map<string,string>, table string").parquet(folder)


def records_as_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    return records.select("archive", "member", *[F.col("record").getItem(c).alias(c) for c in columns])
