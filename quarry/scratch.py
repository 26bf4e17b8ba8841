"""Intermediate tables of one job, written under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir


class Scratch:
    """Tables that a job writes once and reads several times.

    `keep` writes a DataFrame and reads it back, which cuts its lineage: a lost
    executor does not repeat the work before it.  `drop` removes a table that
    this object wrote, once nothing reads it any more.  Folders that the object
    did not make are never touched.  Tables behind a returned (lazy) result must
    stay; they lie in one folder per job under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._root = new_work_dir(spark, job)
        self._paths: dict[int, str] = {}
        self._made = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._root}/{self._made:02d}-{name}"
        self._made += 1
        df.write.parquet(path)
        kept = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for df in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(df)))
            path.getFileSystem(conf).delete(path, True)
