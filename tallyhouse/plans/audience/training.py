"""Shared training helpers for the holdout split and for persisting models with their metrics."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.warehouse import Snapshot, Warehouse

_NUM_FOLDS = 5


def is_holdout(key: str) -> Column:
    """Return whether a row is in the 20% holdout set, based on a deterministic hash of its key."""
    return pmod(xxhash64(key), lit(_NUM_FOLDS)) == 0


def class_label(label_index: Column, num_classes: int) -> Column:
    """Build ``label`` with metadata so the model includes classes absent from the training set."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return label_index.cast("double").alias("label", metadata=metadata)


def publish_model(
    warehouse: Warehouse, name: str, model: MLWritable | None, metrics: DataFrame
) -> Snapshot:
    """Publish a model as the current version of ``name``, with its metrics in ``<name>_quality``.

    Passing None as the model records that there was no training data.
    """
    load = warehouse.begin()
    model_path = model and f"{name}_model/{uuid4().hex}"
    writes = [lambda: load.write(f"{name}_quality", metrics)]
    if model:
        writes.append(lambda: model.save(f"{load.root}/{model_path}"))
    run_concurrently(load.spark, writes)
    load.marks[f"{name}_model"] = model_path
    return load.publish()


def load_model[M: MLReadable](
    snapshot: Snapshot, name: str, model_class: type[M]
) -> M | None:
    """Load the model last published under ``name``, or None if that run had no training data."""
    if f"{name}_model" not in snapshot.marks:
        raise LookupError(f"no {name} model has been trained into {snapshot.root}")
    model_path = snapshot.marks[f"{name}_model"]
    return model_path and model_class.load(f"{snapshot.root}/{model_path}")
