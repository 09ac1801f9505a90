"""Model persistence: plain Parquet tables in one folder, described by a JSON manifest.

Nothing is pickled, so a model can be inspected with SQL and loaded by any later version.
"""

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.models.network import Network
from clickloom.models.scoring import Model, with_scores
from clickloom.models.trees import FOREST_SAMPLE_SIZE, BoostedTrees, IsolationForest
from clickloom.operators.sessions import (
    DEFINITIONS,
    FEATURES,
    SERVING,
    FeatureDefinition,
)
from clickloom.schemas import Schema
from clickloom.session import run_concurrently
from clickloom.sources.storage import Location, read_table, replace_table
from clickloom.sources.tables import table_location

# A model is serialised and sent to every task that applies it, so its size is checked before it is read.
MAX_MODEL_BYTES = 32 << 20

_TREES = "purchase_trees"
_NETWORK = "network_layers"
_FOREST = "anomaly_trees"


class ModelFolder:
    """Reads and writes the tables and the manifest of one folder."""

    def __init__(
        self, spark: SparkSession, location: str, manifest: str = "session_models.json"
    ):
        self.spark = spark
        self.location = location
        self._manifest = Location(spark, location) / manifest

    def write_records(self, name: str, schema: Schema, model: Model | None) -> None:
        """Overwrite the table with the model's records. A model that could not be fitted is saved as an empty table."""
        records = pa.Table.from_pylist(model.records if model else [], schema.arrow())
        df = self.spark.createDataFrame(records) if model else schema.empty(self.spark)
        replace_table(df.coalesce(1), table_location(self.location, name))

    def read_records(self, name: str, schema: Schema) -> list[dict]:
        table = Location(self.spark, table_location(self.location, name))
        if not table.exists():
            raise FileNotFoundError(f"the model {table.url} is missing")
        if table.stored_bytes() > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model {table.url} is larger than {MAX_MODEL_BYTES} bytes"
            )
        return [
            row.asDict() for row in read_table(self.spark, table.url, schema).collect()
        ]

    def write_manifest(self, manifest: dict) -> None:
        self._manifest.write_text(json.dumps(manifest, indent=2))

    def read_manifest(self) -> dict:
        return json.loads(self._manifest.read_text()) if self._manifest.exists() else {}


def save_purchase_trees(
    spark: SparkSession, trees: BoostedTrees | None, location: str
) -> None:
    ModelFolder(spark, location).write_records(_TREES, BoostedTrees.SCHEMA, trees)


def load_purchase_trees(spark: SparkSession, location: str) -> BoostedTrees:
    """Load the boosted trees and validate them against the nine features."""
    records = ModelFolder(spark, location).read_records(_TREES, BoostedTrees.SCHEMA)
    return BoostedTrees(records, len(FEATURES))


def load_purchase_network(spark: SparkSession, location: str) -> Network:
    """Load the network and validate its layer shapes, from nine inputs to one output."""
    return Network(
        ModelFolder(spark, location).read_records(_NETWORK, Network.SCHEMA),
        len(FEATURES),
    )


def load_anomaly_forest(spark: SparkSession, location: str) -> IsolationForest:
    """Load the isolation forest and validate it against the nine features."""
    folder = ModelFolder(spark, location)
    sample_size = folder.read_manifest().get("forest_sample_size", FOREST_SAMPLE_SIZE)
    return IsolationForest(
        folder.read_records(_FOREST, IsolationForest.SCHEMA), len(FEATURES), sample_size
    )


@dataclass(frozen=True)
class SessionModels:
    """The three models that score sessions, and the feature definition that they expect.

    A model is None if it could not be fitted on its training data.
    """

    trees: BoostedTrees | None
    network: Network | None
    forest: IsolationForest | None
    definition: FeatureDefinition

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``buy_prob_xgb``, ``buy_prob_mlp`` and ``anomaly_score``, unrounded."""
        models = {
            "buy_prob_xgb": self.trees,
            "buy_prob_mlp": self.network,
            "anomaly_score": self.forest,
        }
        return with_scores(features_df, FEATURES, models)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the models, overwriting existing ones. ``load`` fails until the write is complete."""
        folder = ModelFolder(spark, location)
        folder.write_manifest({"complete": False})
        run_concurrently(
            spark,
            lambda: folder.write_records(_TREES, BoostedTrees.SCHEMA, self.trees),
            lambda: folder.write_records(_NETWORK, Network.SCHEMA, self.network),
            lambda: folder.write_records(_FOREST, IsolationForest.SCHEMA, self.forest),
        )
        models = {_TREES: self.trees, _NETWORK: self.network, _FOREST: self.forest}
        folder.write_manifest(
            {
                "complete": True,
                "features": FEATURES,
                "feature_definition": self.definition.name,
                "forest_sample_size": self.forest.sample_size if self.forest else 0,
                "not_fitted": [name for name, model in models.items() if not model],
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SessionModels":
        """Load all three models. Without a manifest, default to the ``SERVING`` features, which use every event."""
        manifest = ModelFolder(spark, location).read_manifest()
        if not manifest.get("complete", True):
            raise ValueError(f"the models in {location} were not saved completely")
        if tuple(manifest.get("features", FEATURES)) != FEATURES:
            raise ValueError(
                f"the models in {location} expect the features {manifest['features']}"
            )
        not_fitted = manifest.get("not_fitted", ())
        models = run_concurrently(
            spark,
            lambda: (
                None if _TREES in not_fitted else load_purchase_trees(spark, location)
            ),
            lambda: (
                None
                if _NETWORK in not_fitted
                else load_purchase_network(spark, location)
            ),
            lambda: (
                None if _FOREST in not_fitted else load_anomaly_forest(spark, location)
            ),
        )
        return cls(
            *models, DEFINITIONS[manifest.get("feature_definition", SERVING.name)]
        )
