"""Small-file compaction of Parquet folders.

Planning works on a file listing ``(path, length)``: a data file is one
whose name and every folder name below the table root start with neither
``_`` nor ``.``; each directory gets ``max(1, floor(bytes / 128 MiB))``
output files (rounding down, as the original sizing rule does).

Rewriting follows stage, verify, swap:

1. fix the list of input files of the chosen folders, and split the folders
   into groups of bounded size, which then go through the next steps in turn;
2. write a group as Snappy Parquet to a staging folder, in one job;
3. compare an order-insensitive fingerprint (row count and two sums of
   row hashes) of input and staged rows per folder;
4. move the staged files in under a ``result-<run>-`` prefix, then move
   only the listed originals out of the table, into the work folder's
   ``replaced/<run>/`` area (nothing of the table is deleted; removing
   replaced files is left to the operator's retention).

A manifest (JSON, one per group) records the state after each step, so an
interrupted run is finished or abandoned by the next one (an abandoned
run's staged files stay in its staging folder, outside the table);
running again on a compacted folder changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.common import materialize

TARGET_BYTES = 128 * 1024 * 1024
#: Input files of the folders that are compacted together, about.
GROUP_FILES = 50_000


def _is_data_path(path: Column, root: str) -> Column:
    rest = F.regexp_extract(path, "^.*?" + root.replace(".", "\\.") + "(.*)$", 1)
    parts = F.split(rest, "/")
    ok = F.forall(parts, lambda x: ~(x.startswith("_") | x.startswith(".")))
    return (F.length(rest) > 0) & ok


def compaction_plan(listing: DataFrame, root: str = "/dw/ad/",
                    target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per directory with data files: file count, bytes and target files."""
    data = listing.where(_is_data_path(F.col("path"), root))
    data = data.select(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("directory"), "length")
    return data.groupBy("directory").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes")).select(
        "directory", "n_files", "bytes",
        F.greatest(F.lit(1), F.floor(F.col("bytes") / F.lit(target_bytes))).cast("bigint")
        .alias("target_files"))


def row_fingerprint(df: DataFrame, keys=()) -> DataFrame:
    """Order-insensitive multiset fingerprint per ``keys``: rows and two
    independent sums of row hashes (decimal sums cannot overflow)."""
    cols = [F.col(c) for c in sorted(df.columns) if c not in keys]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"))


class _FS:
    """Hadoop file system calls through the session (works on HDFS, S3, local)."""

    def __init__(self, spark: SparkSession, any_path: str):
        self.jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.jvm.org.apache.hadoop.fs.Path(any_path).getFileSystem(conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_files(self, folder: str):
        if not self.exists(folder):
            return []
        return [(str(s.getPath().toString()), int(s.getLen()))
                for s in self.fs.listStatus(self.path(folder)) if s.isFile()]

    def mkdirs(self, p: str):
        self.fs.mkdirs(self.path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self.path(src), self.path(dst)))

    def delete(self, p: str, recursive: bool = False) -> bool:
        return bool(self.fs.delete(self.path(p), recursive))

    def write_text(self, p: str, text: str):
        out = self.fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not (ch.isalnum() or ch in "/_") else ch for ch in text)


def _parallel(fn, items, threads: int = 16):
    """Run file-system calls concurrently from the driver (metadata only)."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _is_data_name(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def _folder_values(folder: str, columns) -> dict:
    parts = folder.rstrip("/").split("/")[-len(columns):]
    return {k: unquote(v) for k, v in (p.split("=", 1) for p in parts)}


class Compactor:
    """Compacts partition folders of one Parquet table.

    ``table_root`` holds ``col=value/...`` folders for ``partition_columns``;
    ``work_root`` holds staging folders and manifests and must be on the
    same file system so moves are renames.
    """

    def __init__(self, spark: SparkSession, table_root: str, work_root: str,
                 partition_columns=("day", "hour"), target_bytes: int = TARGET_BYTES,
                 group_files: int = GROUP_FILES):
        self.spark = spark
        self.root = table_root.rstrip("/")
        self.work = work_root.rstrip("/")
        self.cols = list(partition_columns)
        self.target = target_bytes
        self.group_files = group_files
        self.fs = _FS(spark, self.root)
        self.manifests = f"{self.work}/manifests"

    # -- manifests ----------------------------------------------------------------
    def _save(self, m: dict):
        self.fs.mkdirs(self.manifests)
        self.fs.write_text(f"{self.manifests}/{m['run']}.json", json.dumps(m))

    def _pending(self):
        out = []
        for path, _ in self.fs.list_files(self.manifests):
            m = json.loads(self.fs.read_text(path))
            if m["state"] != "done":
                out.append(m)
        return out

    def recover(self):
        """Finish or abandon runs a previous process left unfinished.

        A verified run is completed (its moves are idempotent); an
        unverified one is marked abandoned: the table was never touched.
        """
        for m in self._pending():
            if m["state"] in ("verified", "swapping"):
                self._swap(m, own_staging=False)
            else:
                m["state"] = "done"
                m["rolled_back"] = True
                self._save(m)

    # -- planning -----------------------------------------------------------------
    def listing(self) -> DataFrame:
        """Data files under the table as ``(path, length)``, listed by a
        parallel Spark job (file contents are not read)."""
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(self.root).select("path", "length"))

    def _rel(self, path) -> Column:
        """Folder of a file relative to the table root (scheme-agnostic)."""
        return F.regexp_extract(path, "^.*?" + _regex_escape(self.root) + "/(.*)/[^/]*$", 1)

    def groups(self, folder_filter=None) -> Iterator[list[dict]]:
        """Folders worth compacting, in groups of about ``group_files`` files.

        The list of files is fixed in a table before anything is written.  The
        driver holds the paths of one group at a time.
        """
        files = materialize(self.listing().withColumn("rel", self._rel(F.col("path")))
                            .where(F.size(F.split("rel", "/")) == len(self.cols)))
        target = F.greatest(F.lit(1), F.floor(F.sum("length") / F.lit(self.target))).cast("long")
        worth = materialize(files.groupBy("rel").agg(
            F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"), target.alias("target")).where("n > target"))
        count = (worth.agg(F.sum("n")).first()[0] or 0) // self.group_files + 1
        for number in range(count):
            group = worth.where(F.pmod(F.xxhash64("rel"), F.lit(count)) == number)
            lists = files.join(group, "rel").groupBy("rel", "bytes", "target").agg(F.sort_array(F.collect_list("path")).alias("files"))
            folders = [{"folder": f"{self.root}/{r['rel']}", "rel": r["rel"], "files": list(r["files"]), "bytes": int(r["bytes"]),
                        "target": int(r["target"])} for r in lists.orderBy("rel").collect()]
            chosen = [f for f in folders if folder_filter is None or folder_filter(_folder_values(f["folder"], self.cols))]
            if chosen:
                yield [f | {"fid": i} for i, f in enumerate(chosen)]

    # -- steps --------------------------------------------------------------------------
    def _staged_files(self, m: dict, f: dict) -> list[tuple[int, str]]:
        """Number and path of each new file of a folder."""
        return [(n, p) for n in range(f["target"]) for p, _ in self.fs.list_files(f"{m['staging']}/fid={f['fid']}/file_no={n}")
                if _is_data_name(_name(p))]

    def _inputs(self, folders) -> DataFrame:
        """Rows of the listed files (data columns only) with their folder id."""
        ids = self.spark.createDataFrame([(f["rel"], f["fid"], f["target"]) for f in folders],
                                         "rel string, fid int, target long")
        df = self.spark.read.option("mergeSchema", "true").parquet(*[p for f in folders for p in f["files"]])
        cols = df.columns
        # Unlike the listing's paths, this one is encoded as a URL.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        df = df.withColumn("rel", self._rel(path))
        # The folder-id table has one row per planned folder (a list the
        # driver already holds), so broadcasting it is bounded by the plan.
        # Rows of no known folder stay, with a null id, so that verification notices them.
        return df.join(F.broadcast(ids), "rel", "left").select(*cols, "fid", "target")

    def _stage(self, m: dict):
        """Write the new files of all folders in one job: each task deals its rows in turn to the files of their folder."""
        tasks = max(self.spark.sparkContext.defaultParallelism, sum(f["bytes"] for f in m["folders"]) // self.target)
        (self._inputs(m["folders"]).withColumn("file_no", F.monotonically_increasing_id() % F.col("target")).drop("target")
         .repartition(tasks, "fid", "file_no").write.option("compression", "snappy").mode("errorifexists")
         .partitionBy("fid", "file_no").parquet(m["staging"]))

    def _verify(self, m: dict) -> bool:
        before = row_fingerprint(self._inputs(m["folders"]).drop("target"), ["fid"])
        after = row_fingerprint(self.spark.read.option("mergeSchema", "true").parquet(m["staging"]).drop("file_no"), ["fid"])
        diff = before.exceptAll(after).union(after.exceptAll(before))
        return diff.isEmpty() and before.where("fid IS NULL").isEmpty()

    def _swap(self, m: dict, own_staging: bool = True):
        m["state"] = "swapping"
        self._save(m)
        moves = [(p, f"{f['folder']}/result-{m['run']}-{n}-{_name(p)}") for f in m["folders"] for n, p in self._staged_files(m, f)]
        if not all(_parallel(lambda mv: self.fs.rename(*mv), moves)):
            raise RuntimeError(f"compaction run {m['run']}: new files couldn't be moved in; the next run goes on with it")
        replaced = f"{self.work}/replaced/{m['run']}"
        olds = []
        for f in m["folders"]:
            self.fs.mkdirs(f"{replaced}/{f['rel']}")
            olds += [(p, f"{replaced}/{f['rel']}/{_name(p)}") for p in f["files"] if self.fs.exists(p)]
        _parallel(lambda mv: self.fs.rename(*mv), olds)
        if own_staging:
            self.fs.delete(m["staging"], True)
        m["state"] = "done"
        self._save(m)

    def run(self, folder_filter=None, stop_after: str | None = None) -> None:
        """Compact every folder worth it, group by group; ``stop_after`` simulates
        an interruption of a group after a step ("staged" or "verified")."""
        self.recover()
        for folders in self.groups(folder_filter):
            if self._compact(folders, stop_after) == stop_after:
                return

    def _compact(self, folders: list[dict], stop_after: str | None) -> str:
        run = uuid.uuid4().hex[:12]
        m = {"run": run, "staging": f"{self.work}/staging/{run}", "folders": folders, "state": "planned"}
        self._save(m)
        self._stage(m)
        m["state"] = "staged"
        self._save(m)
        if stop_after == "staged":
            return m["state"]
        if not self._verify(m):
            self.fs.delete(m["staging"], True)  # made by this run
            m["state"] = "done"
            m["rolled_back"] = True
            self._save(m)
            raise RuntimeError(f"compaction run {run}: staged rows differ from input; rolled back")
        m["state"] = "verified"
        self._save(m)
        if stop_after != "verified":
            self._swap(m)
        return m["state"]
