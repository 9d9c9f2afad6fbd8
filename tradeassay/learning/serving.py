"""Train, save and load a fraud model for scoring new transactions."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay import storage
from tradeassay.learning.classifiers import FOREST_DEPTH, Forest
from tradeassay.learning.features import (
    BASE_FEATURES,
    CategoryCodes,
    with_base_features,
)
from tradeassay.learning.trees import Trees
from tradeassay.operators.shipping import ship_library
from tradeassay.sinks.store import Store

_CURRENT_MODEL = "fraud_model"


@dataclass(frozen=True)
class FraudModel:
    """A random forest and its category encodings.

    Uses the nine base features, which do not require scoring the full ledger.
    """

    codes: CategoryCodes
    forest: Forest

    @classmethod
    def fit(cls, ledger: DataFrame, max_rows: int | None = None) -> FraudModel:
        """Train on the full ledger, or on a sample of about ``max_rows`` rows."""
        codes = CategoryCodes.fit(ledger)
        return cls(
            codes,
            Forest.fit(with_base_features(ledger, codes), BASE_FEATURES, max_rows),
        )

    def save(self, store: Store) -> None:
        """Write the encodings and forest to a new folder, then update the current model pointer."""
        model_id = uuid.uuid4().hex
        model_dir = store.model_folder(model_id)
        self.codes.table.write.parquet(f"{model_dir}/codes")
        if self.forest.model is not None:
            self.forest.model.save(store.spark, f"{model_dir}/trees")
        pointer = store.spark.range(1, numPartitions=1).select(
            F.lit(model_id).alias("model_id"),
            F.lit(self.forest.model is None).alias("is_untrained"),
        )
        store.table(_CURRENT_MODEL).replace(pointer)

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether ``store`` contains a fully saved model."""
        return store.table(_CURRENT_MODEL).exists()

    @classmethod
    def load(cls, store: Store) -> FraudModel:
        """Load the latest model from ``store``. Forests in MLlib format are also supported."""
        ship_library(store.spark)
        pointer = store.table(_CURRENT_MODEL).read().first().asDict()
        model_dir = store.model_folder(pointer["model_id"])
        model = None
        if storage.exists(store.spark, f"{model_dir}/forest"):
            model = Trees.read_mllib(store.spark, f"{model_dir}/forest", FOREST_DEPTH)
        elif not pointer.get("is_untrained"):
            model = Trees.load(store.spark, f"{model_dir}/trees")
        codes = CategoryCodes(store.spark.read.parquet(f"{model_dir}/codes"))
        return cls(codes, Forest(BASE_FEATURES, model))

    def predict(
        self, transactions: DataFrame, spread_by: str = "transaction_id"
    ) -> DataFrame:
        """Add ``label``, ``probability`` and ``prediction``. The label is not used as a feature."""
        predictions = self.forest.predict(
            with_base_features(transactions, self.codes, spread_by)
        )
        return predictions.select(
            *transactions.columns, "label", "probability", "prediction"
        )
