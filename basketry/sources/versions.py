"""Publish finished folders under names, so that readers only ever see whole ones.

Data is first written to a new folder of its own. One small commit file then
says which folder each name stands for. It appears in a single step, so a reader
gets the folders of before or those of after, however many names change, and a
run that stops earlier leaves nothing that anyone reads. Folders that are no
longer named stay, since readers may still be using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "name string, folder string"


def new_folder(root: str, name: str) -> str:
    """A path under `root` that no earlier run has written to."""
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def _versions(spark: SparkSession, root: str) -> dict[str, tuple[int, str | None]]:
    try:
        commits = spark.read.schema(f"{COMMIT_SCHEMA}, version long").parquet(_commits(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = commits.groupBy("name").agg(F.max(F.struct("version", "folder")).alias("last"))
    return {row.name: tuple(row.last) for row in latest.select("last", F.col("name").alias("name")).collect()}


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that each published name stands for now."""
    return {name: folder for name, (_, folder) in _versions(spark, root).items() if folder is not None}


def publish(spark: SparkSession, root: str, folders: dict[str, str | None], patience: float = 60.0) -> None:
    """Let each name stand for its folder from now on, or for none, all in one step.

    Of two runs that publish at the same moment one fails and can be repeated. A run
    that stopped while publishing leaves an empty commit, which is passed over once
    nothing has appeared in it for `patience` seconds.
    """
    def newest() -> int:
        return max((v for v, _ in _versions(spark, root).values()), default=0)

    commit = spark.createDataFrame(list(folders.items()), COMMIT_SCHEMA).coalesce(1)
    version = 1 + newest()
    while True:
        try:
            return commit.write.mode("errorifexists").parquet(f"{_commits(root)}/version={version}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            time.sleep(patience)
            if newest() >= version:
                raise
            version += 1
