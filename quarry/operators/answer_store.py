"""Generated answers that are kept, so that no prompt is paid for twice.

An answer belongs to its prompt, its model and the model's settings; a store has one partition for each
model and settings.  Every run adds one folder once its answers are written; failures are not kept.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.defaults import MAX_TOKENS, TEMPERATURE
from quarry.operators.answering import generate_answers
from quarry.session import materialize

_STORED = "prompt_hash string, result string"


def settings_key(model: str, max_tokens: int = MAX_TOKENS, temperature: float = TEMPERATURE) -> str:
    """The name of a model and its settings in the store."""
    return hashlib.sha256(json.dumps([model, max_tokens, temperature]).encode()).hexdigest()[:32]


def stored_answers(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One answer for each prompt that this model has answered: (prompt_hash, result)."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, key, "*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [f.getPath().getParent().toString() for f in found]
    rows = spark.read.schema(_STORED).parquet(*folders) if folders else spark.createDataFrame([], _STORED)
    # Two runs at once may both have answered a prompt: the least answer counts, so all readers agree.
    return rows.groupBy("prompt_hash").agg(F.min("result").alias("result"))


def answer_from_store(prompts: DataFrame, path: str, model: str, generator_factory=None, max_tokens: int = MAX_TOKENS, temperature: float = TEMPERATURE) -> DataFrame:
    """All columns of `prompts` and prompt_hash and result, from the store or else from the model.

    Reads prompt.  The model is called once for each distinct prompt without a stored answer, however many rows
    share it.  A failed call gives null, is not stored and does not stop other rows.  Null prompts get no answer.
    """
    spark = prompts.sparkSession
    key = settings_key(model, max_tokens, temperature)
    asked = materialize(prompts.withColumn("prompt_hash", F.sha2(F.col("prompt").cast("binary"), 256)), "answer-store-prompts")
    known = stored_answers(spark, path, key)
    new = asked.where("prompt is not null").join(known, "prompt_hash", "left_anti").groupBy("prompt_hash").agg(F.first("prompt").alias("prompt"))
    answered = generate_answers(materialize(new, "answer-store-new"), generator_factory, ["prompt_hash"], max_tokens=max_tokens, temperature=temperature)
    # Written before anything reads it, so a recomputed task cannot call the model again.
    answered.where("result is not null").select("prompt_hash", "result").write.parquet(os.path.join(path, key, uuid.uuid4().hex))
    return asked.join(stored_answers(spark, path, key), "prompt_hash", "left").select(*asked.columns, "result")
