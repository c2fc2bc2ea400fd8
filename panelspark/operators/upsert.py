"""A keyed Parquet table kept current by merges (insert new keys, replace a
key only by a row that is later in a given order).

Rows are grouped by one column (a month, say). A merge writes its rows to a new
folder, as one more run of each group that they touch, then a new list of the
groups' runs, which makes them current in one step. Before that, runs that aren't
larger than the new one are joined with it. So a small merge doesn't write a large
group again, a group has few runs, and a row is written again only when its run
grows to at least twice the rows. Reading a group picks each key's row from all its runs.

A merge that stops before the new list changes nothing, and running it again
completes it. A group that is too large for one task is written by several. Merges
are recorded under marker names (an extract id, a stream epoch) in the same list,
and a merge whose markers are all there is skipped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.dedupe import keep_last


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str], partition: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.columns = schema.names
        self.keys, self.order, self.partition = list(keys), list(order), partition
        self._own: set[str] = set()  # folders that this object wrote

    def _fs(self):
        path_cls = self.spark._jvm.org.apache.hadoop.fs.Path
        return path_cls(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration()), path_cls

    def _state(self) -> dict:
        """The newest list: number, markers, and the folder and rows of each group's runs, oldest first."""
        fs, path_cls = self._fs()
        lists = path_cls(f"{self.folder}/_lists")
        numbers = [int(st.getPath().getName()) for st in fs.listStatus(lists) if st.getPath().getName().isdigit()] if fs.exists(lists) else []
        if not numbers:
            return {"number": 0, "runs": {}, "markers": []}
        rows = self.spark.read.text(f"{self.folder}/_lists/{max(numbers)}", wholetext=True).collect()
        return json.loads(rows[0][0])

    def _publish(self, state: dict) -> None:
        """Write a list under another name and rename it, which happens as a
        whole or not at all; a second writer of the same number fails."""
        fs, path_cls = self._fs()
        draft, final = (path_cls(f"{self.folder}/_lists/{name}") for name in (f"_{uuid.uuid4().hex}", state["number"]))
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.folder} was changed by another merge")

    def markers(self) -> set[str]:
        return set(self._state()["markers"])

    def _read(self, folders: list[tuple[str, str]]) -> DataFrame:
        """All rows of the given groups' runs, as they were written."""
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.folder}/{where}/{self.partition}={value}" for value, where in folders]
        rest = T.StructType([f for f in self.schema if f.name != self.partition])
        kind = self.schema[self.partition].dataType.simpleString()
        value = F.regexp_extract(F.col("_metadata.file_path"), f"/{self.partition}=([^/]+)/", 1).cast(kind)
        return self.spark.read.schema(rest).parquet(*paths).withColumn(self.partition, value).select(*self.columns)

    def table(self) -> DataFrame:
        runs = self._state()["runs"]
        single = [(value, own[0][0]) for value, own in runs.items() if len(own) == 1]
        several = [(value, where) for value, own in runs.items() if len(own) > 1 for where, _ in own]
        if not several:
            return self._read(single)
        latest = keep_last(self._read(several), self.keys, self.order).select(*self.columns)
        return self._read(single).unionByName(latest) if single else latest

    def merge(self, rows: DataFrame, *markers: str) -> bool:
        """Merge ``rows`` (same columns as the table); returns False when the
        markers show that the merge was already applied.

        Runs that this object wrote and now replaces are removed, so read
        :meth:`table` anew after a merge."""
        state = self._state()
        if markers and set(markers) <= set(state["markers"]):
            return False
        runs = state["runs"]
        where = self._write(rows.select(*self.columns))
        found = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{where}").groupBy(self.partition).count().collect()
        written, replaced = {}, []
        for value, n in found:
            kept, taken = list(runs.get(str(value), [])), []
            while kept and kept[-1][1] <= n:
                taken.append((str(value), kept[-1][0]))
                n += kept.pop()[1]
            written[str(value)] = [*kept, (where, n)]
            replaced += [*taken, (str(value), where)] if taken else []
        if replaced:
            joined = self._write(self._read(replaced))
            written |= {value: [*written[value][:-1], (joined, written[value][-1][1])] for value, _ in replaced}
        self._publish({"number": state["number"] + 1, "runs": runs | written, "markers": [*state["markers"], *markers]})
        fs, path_cls = self._fs()
        for value, old in replaced:
            if old in self._own:
                fs.delete(path_cls(f"{self.folder}/{old}/{self.partition}={value}"), True)
        return True

    def _write(self, rows: DataFrame) -> str:
        """Write each key's last row to a new folder, by group."""
        where = f"data-{uuid.uuid4().hex[:12]}"
        last = keep_last(rows, self.keys, self.order).select(*self.columns)
        last.hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(f"{self.folder}/{where}")
        self._own.add(where)
        return where
