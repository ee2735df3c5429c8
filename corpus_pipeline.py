"""Turns a folder of raw documents into packed training sequences, in stages.

Each stage takes the rows that the one before it kept and is stored before the next one
begins. A run with a name that was stopped is taken up at the stage it had reached.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.exact_dedup import exact_duplicates
from enrollkit.llm.near_dedup import near_duplicates
from enrollkit.llm.packing import pack_documents
from enrollkit.llm.secrets import redacted
from enrollkit.llm.tables import read_corpus, setting, written
from enrollkit.llm.toxicity import THRESHOLD, fit_toxicity, held_out, toxicity_of
from enrollkit.session import work_dir
from enrollkit.sinks.publish import Output, publish, read_current

#: Texts go to Python in batches of at most this size. Each task holds some copies of its batch at once.
BATCH_BYTES = "8m"
#: Identifiers may be missing or repeat, so duplicates are told apart by this key.
ROW = "_row_of_stage"


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model of the folder's labelled documents."""
    documents, labels = (read_corpus(spark, location, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels, usable=~held_out())
    return docs.filter(toxicity_of("text", model) < THRESHOLD)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents with a key for each row, stored so that it stays the same whenever they are read."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _keep_firsts(rows: DataFrame, verdicts: DataFrame, group: str) -> DataFrame:
    """The row of each group that has the smallest identifier, then the smallest key; rows without identifier come last."""
    named = rows.select(ROW, "doc_id").join(verdicts.select(ROW, group), ROW)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    firsts = named.groupBy(group).agg(F.min(order)[ROW].alias(ROW)).select(ROW)
    return rows.join(firsts, ROW, "left_semi").drop(ROW)


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each set of equal texts: the one with the smallest identifier."""
    rows = _with_row_keys(docs)
    return _keep_firsts(rows, exact_duplicates(rows, id_col=ROW), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word runs: the one with the smallest identifier."""
    rows = _with_row_keys(docs)
    return _keep_firsts(rows, near_duplicates(rows, id_col=ROW), "component_id")


def remove_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with secrets replaced by a note of their kind."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, location: str, name: str = "") -> DataFrame:
    """Applies all stages to the folder's documents; each one's rows are kept in the shared folder.

    Stages that an earlier run of the same ``name`` has finished are not run again."""
    docs, root = read_corpus(spark, location, "documents"), f"{work_dir(spark)}/corpus-{name or uuid.uuid4().hex}"
    for number, (title, stage) in enumerate(STAGES):
        out = Output(root, str(number))
        if not out.current(spark):
            with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
                publish(stage(spark, docs, location), out, title=title, label=name, now=datetime.now())
        docs = read_current(spark, out)
    return docs
