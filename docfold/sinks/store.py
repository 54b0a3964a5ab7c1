"""A keyed document collection in a folder, upserted without MERGE.

Plain Parquet has no in-place update, so a collection is a sequence of commits:
full *snapshots* and *batches* of replacement documents. Each commit writes its
rows to a folder of its own and only then publishes a small commit file
``_commits/<seq>.<kind>.<batch id>.json``, so a reader never sees a
half-written commit and a failed write leaves nothing visible. The file names
alone tell where the newest snapshot is and which micro-batches are done, so
only the commits since that snapshot are opened. Reading takes the newest snapshot plus the batches
committed after it and keeps, per key, the document of the latest commit; that
is a replace-whole-document upsert. Writing a new snapshot (``compact``) folds
the batches in and can apply retention at the same time.

Batches carry the ids of the stream and the micro-batch that produced them.
Re-running a batch whose commit already exists writes nothing, so a streaming
retry after a crash cannot apply a change twice, while a stream with a new
checkpoint, whose batches count from 0 again, is never taken for a retry.

A snapshot's commit file can carry a job's notes, such as how far it has read its
sources. They become visible with the documents or not at all, and later snapshots
carry them on until a job replaces them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import fs
from docfold.functions.columns import as_list

SNAPSHOT = "snapshot"
BATCH = "batch"
_SEQ = "_commit_seq"

# Batches after which an upsert folds them into a new snapshot.
COMPACT_EVERY = 20


class DocumentStore:
    """A folder holding one document per key, replaced whole on upsert."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] | str,
        version_col: str | None = None,
        compact_every: int | None = COMPACT_EVERY,
        keep: Column | None = None,
    ):
        """``version_col``, when given, decides which copy of a key wins before commit order does.

        An upsert that leaves ``compact_every`` batches after the newest snapshot
        folds them into a new snapshot, so a read opens a bounded number of
        folders. ``keep`` (retention) drops rows whenever that happens. Folders
        that this object wrote are deleted one fold after the one that replaced
        them, so a DataFrame from ``read`` is good until the fold after next.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = as_list(keys)
        self.version_col = version_col
        self.compact_every = compact_every
        self.keep = keep
        self._written: list[str] = []
        self._replaced: list[str] = []

    # -------------------------------------------------------------- commits

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _entries(self) -> list[tuple[int, str, str, str]]:
        """(seq, kind, batch name, file name) of every commit, from the folder listing alone."""
        out = []
        for name in fs.list_files(self.spark, self._commit_dir()):
            parts = name.split(".")
            if len(parts) != 4 or parts[3] != "json" or not parts[0].isdigit():
                continue
            out.append((int(parts[0]), parts[1], parts[2], name))
        return sorted(out)

    def _load(self, name: str) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{name}"))

    def commits(self, since_last_snapshot: bool = False) -> list[dict]:
        """Commit entries in order; optionally only from the newest snapshot on."""
        entries = self._entries()
        if since_last_snapshot:
            snaps = [i for i, e in enumerate(entries) if e[1] == SNAPSHOT]
            entries = entries[snaps[-1] :] if snaps else entries
        return [self._load(e[3]) for e in entries]

    def notes(self) -> dict:
        """What the newest snapshot's commit says about the job that wrote it; empty if nothing."""
        snapshots = [e for e in self._entries() if e[1] == SNAPSHOT]
        return self._load(snapshots[-1][3]).get("notes") or {} if snapshots else {}

    def _batch_name(self, batch_id: int | None) -> str:
        """A micro-batch's name in commit files: its stream's id, kept by the checkpoint, and its number."""
        if batch_id is None:
            return "none"
        stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return f"{stream}_{batch_id}" if stream else str(batch_id)

    def _publish(self, kind: str, folder: str, batch: str = "none", notes: dict | None = None) -> int:
        entries = self._entries()
        seq = (entries[-1][0] if entries else 0) + 1
        entry = {"seq": seq, "kind": kind, "path": folder, "batch": batch, "notes": notes}
        name = f"{seq:012d}.{kind}.{batch}.json"
        fs.write_text(self.spark, f"{self._commit_dir()}/{name}", json.dumps(entry))
        return seq

    def _new_folder(self, kind: str) -> str:
        folder = f"{self.root}/data/{kind}-{uuid.uuid4().hex}"
        self._written.append(folder)
        return folder

    # -------------------------------------------------------------- writing

    def write_snapshot(self, df: DataFrame, notes: Callable[[DataFrame], dict] | None = None) -> int:
        """Replace the whole collection with ``df`` (one row per key).

        ``notes`` is given the written rows before they become current and returns
        what to note in the commit; without it, the notes so far stay.
        """
        before = list(self._written)
        folder = self._new_folder(SNAPSHOT)
        df.write.parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        seq = self._publish(SNAPSHOT, folder, notes=notes(written) if notes else self.notes())
        for old in self._replaced:
            fs.delete(self.spark, old)
        self._replaced, self._written = before, [folder]
        return seq

    def adopt(self, folder: str, notes: dict | None = None) -> int:
        """Take an existing collection folder as the current snapshot, without copying it.

        The folder is only ever read; later commits go to folders of their own.
        """
        return self._publish(SNAPSHOT, folder, notes=notes)

    def note(self, notes: dict) -> int:
        """Replace the notes of a collection without pending batches; its documents stay as they are."""
        newest = self.commits(since_last_snapshot=True)
        if len(newest) != 1 or newest[0]["kind"] != SNAPSHOT:
            raise ValueError("fold the pending batches first")
        return self.adopt(newest[0]["path"], notes)

    def merge(self, changes: DataFrame, keep=None, notes: Callable[[DataFrame], dict] | None = None) -> int:
        """Write one new snapshot: the current documents replaced or added by ``changes``.

        Documents whose key is in ``changes`` are replaced whole; ``keep``, when
        given, then drops rows (retention). One pass over the collection.
        """
        current = self.read()
        merged = changes
        if current is not None:
            untouched = self._matching(current, changes, "left_anti")
            merged = untouched.unionByName(changes.select(*current.columns))
        if keep is not None:
            merged = merged.where(keep)
        return self.write_snapshot(merged, notes)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> int | None:
        """Replace or insert the documents in ``changes`` by key; others stay as they are.

        With a ``batch_id`` that is already committed nothing is written; the
        rows are still computed (into Spark's no-op sink), because a replayed
        micro-batch must run for the stream's state to commit.
        """
        batch = self._batch_name(batch_id)
        if batch_id is not None and any(e[1] == BATCH and e[2] == batch for e in self._entries()):
            changes.write.format("noop").mode("overwrite").save()
            return None
        folder = self._new_folder(BATCH)
        changes.write.parquet(folder)
        seq = self._publish(BATCH, folder, batch)
        if self.compact_every and self.pending_batches() >= self.compact_every:
            self.compact(self.keep)
        return seq

    def pending_batches(self) -> int:
        """Batches committed after the newest snapshot."""
        pending = 0
        for e in reversed(self._entries()):
            if e[1] == SNAPSHOT:
                break
            pending += 1
        return pending

    # -------------------------------------------------------------- reading

    def read(self, schema=None) -> DataFrame | None:
        """The current collection; None when nothing is committed yet.

        Batches after the newest snapshot are folded among themselves (the
        latest commit per key wins, or the highest version). Snapshot rows of
        keys those batches do not touch are kept by an anti-join, which Spark
        can broadcast when the batches are small, so a read after a small
        upsert does not regroup the whole collection.
        """
        commits = self.commits(since_last_snapshot=True)
        if not commits:
            return None

        def load(c: dict) -> DataFrame:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(c["path"])

        has_snapshot = commits[0]["kind"] == SNAPSHOT
        snapshot = load(commits[0]) if has_snapshot else None
        batch_commits = commits[1:] if has_snapshot else commits
        if not batch_commits:
            return snapshot
        batches = None
        for c in batch_commits:
            part = load(c).withColumn(_SEQ, F.lit(c["seq"]))
            batches = part if batches is None else batches.unionByName(part)
        if snapshot is None:
            return self._fold(batches)
        untouched = self._matching(snapshot, batches, "left_anti")
        if len(batch_commits) == 1 and not self.version_col:
            # One batch holds a key once. Folding it would only copy its documents, which can be very long.
            return untouched.unionByName(batches.select(*untouched.columns))
        if self.version_col:
            contenders = self._matching(snapshot, batches, "left_semi").withColumn(_SEQ, F.lit(commits[0]["seq"]))
            batches = batches.unionByName(contenders)
        folded = self._fold(batches)
        return untouched.unionByName(folded.select(*untouched.columns))

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that the running stream's micro-batch ``batch_id`` committed."""
        name = self._batch_name(batch_id)
        entry = next(e for e in self._entries() if e[1] == BATCH and e[2] == name)
        return self.spark.read.parquet(self._load(entry[3])["path"])

    def copies(self, schema) -> DataFrame:
        """The newest snapshot's rows and all upserted since, replaced ones included.

        Cheaper than ``read`` for a reader that chooses among the copies of a key itself.
        """
        return self.spark.read.schema(schema).parquet(*[c["path"] for c in self.commits(since_last_snapshot=True)])

    def _matching(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """``rows`` whose key is (``left_semi``) or isn't (``left_anti``) among ``others``; NULL is a key like any."""
        keys = others.select(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in self.keys]
        return rows.join(keys, same, how)

    def _fold(self, rows: DataFrame) -> DataFrame:
        """One row per key: the highest (version, commit) copy, whole."""
        cols = [c for c in rows.columns if c != _SEQ and c not in self.keys]
        rank = [F.col(self.version_col).alias("_version")] if self.version_col else []
        newest = F.max(F.struct(*rank, F.col(_SEQ), *[F.col(c) for c in cols])).alias("_doc")
        folded = rows.groupBy(*self.keys).agg(newest)
        return folded.select(*self.keys, *[F.col("_doc").getField(c).alias(c) for c in cols])

    def compact(self, keep=None) -> int | None:
        """Fold all commits into a new snapshot, keeping only rows where ``keep`` holds."""
        current = self.read()
        if current is None:
            return None
        if keep is not None:
            current = current.where(keep)
        return self.write_snapshot(current)
