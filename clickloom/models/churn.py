"""Churn model: gradient-boosted trees trained on the nineteen behaviour columns of a user profile."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import extend, named_exprs
from clickloom.models.boosting import BoostingParams, fit_boosted_trees
from clickloom.models.scoring import with_top_factors, with_scores
from clickloom.models.store import ModelFolder
from clickloom.models.trees import BoostedTrees
from clickloom.operators.ordering import lower_medians
from clickloom.operators.skew import LookupTable
from clickloom.schemas import USER_BEHAVIOUR, Schema
from clickloom.sources.storage import materialize, read_table, replace_table
from clickloom.sources.tables import table_location

CHURN_PARAMS = BoostingParams(
    trees=150,
    depth=5,
    learning_rate=0.08,
    row_share=0.8,
    column_share=0.8,
    l1=0.1,
    l2=0.5,
    balance_classes=False,
)

# Categories are unordered, so they are target-encoded as their churn rate. Each rate is smoothed
# towards the global rate with a prior equivalent to this many users.
_PRIOR_USERS = 20
# Training uses out-of-fold rates so that a user's own label does not leak into the features.
_NUM_FOLDS = 5

# Treat null as a separate category.
_CATEGORY_KEY = "coalesce('=' || top1_category, '')"
_FOLD_EXPR = f"pmod(xxhash64(user_id, 'fold'), {_NUM_FOLDS})"
_RATES_SCHEMA = Schema(category_key="string", category_rate="double")
_INPUTS = {name: name for name in USER_BEHAVIOUR} | {"top1_category": "category_rate"}
_COLUMNS = list(_INPUTS.values())
_TABLE = "churn_trees"
_RATE_TABLE = "category_rates"
_MANIFEST = "churn_model.json"


def _smoothed_rate(
    churn_count_expr: str, user_count_expr: str, global_rate: float
) -> str:
    return f"({churn_count_expr} + {_PRIOR_USERS * global_rate}D) / ({user_count_expr} + {_PRIOR_USERS})"


@dataclass(frozen=True)
class ChurnModel:
    """Churn classifier. If trained on a single class, ``trees`` is None and that label is every user's probability."""

    trees: BoostedTrees | None
    churn_share: float
    category_rates: LookupTable
    baselines: Sequence[float]

    @classmethod
    def fit(
        cls, users_df: DataFrame, params: BoostingParams = CHURN_PARAMS
    ) -> "ChurnModel":
        """Fit on the behaviour columns and the ``is_churn`` label. Scans ``users_df`` multiple times."""
        global_rate = users_df.selectExpr("coalesce(avg(is_churn), 0D)").first()[0]
        join_keys = ["category_key", "fold"]
        keyed_df = extend(users_df, category_key=_CATEGORY_KEY, fold=_FOLD_EXPR)
        fold_counts_df = keyed_df.groupBy(*join_keys).agg(
            *named_exprs(churned="sum(is_churn)", users="count(*)")
        )
        rates_df = fold_counts_df.groupBy("category_key").agg(
            *named_exprs(
                category_rate=_smoothed_rate("sum(churned)", "sum(users)", global_rate)
            )
        )
        out_of_fold_exprs = (
            f"sum({name}) OVER (PARTITION BY category_key) - {name}"
            for name in ("churned", "users")
        )
        out_of_fold_rates = LookupTable(
            fold_counts_df.select(
                *join_keys,
                *named_exprs(
                    category_rate=_smoothed_rate(*out_of_fold_exprs, global_rate)
                ),
            ),
            join_keys,
        )
        train_df = materialize(
            out_of_fold_rates.attach(keyed_df).select(*_COLUMNS, "is_churn")
        )
        trees = fit_boosted_trees(train_df, _COLUMNS, "is_churn", params)
        return cls(
            trees,
            global_rate,
            LookupTable(rates_df, ["category_key"]),
            lower_medians(train_df, _COLUMNS),
        )

    def predict(self, users_df: DataFrame) -> DataFrame:
        """Add ``churn_prob`` and the top contributing ``factors`` relative to the training medians.

        The factors are computed only if they are selected.
        """
        encoded_df = self.category_rates.attach(
            extend(users_df, category_key=_CATEGORY_KEY)
        )
        features_df = encoded_df.drop("category_key").fillna(
            {"category_rate": self.churn_share}
        )
        scored_df = with_scores(features_df, _COLUMNS, {"churn_prob": self.trees})
        explained_df = with_top_factors(scored_df, _INPUTS, self.trees, self.baselines)
        return explained_df.drop("category_rate").fillna(
            {"churn_prob": self.churn_share}
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model, overwriting any existing one. The location cannot be loaded until the write completes."""
        folder = ModelFolder(spark, location, _MANIFEST)
        folder.write_manifest({"complete": False})
        folder.write_records(_TABLE, BoostedTrees.SCHEMA, self.trees)
        replace_table(self.category_rates.rows, table_location(location, _RATE_TABLE))
        folder.write_manifest(
            {
                "complete": True,
                "features": list(_INPUTS),
                "churn_share": self.churn_share,
                "baselines": self.baselines,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ChurnModel":
        folder = ModelFolder(spark, location, _MANIFEST)
        records = folder.read_records(_TABLE, BoostedTrees.SCHEMA)
        manifest = folder.read_manifest()
        if not manifest.get("complete") or manifest["features"] != list(_INPUTS):
            raise ValueError(
                f"{location} holds no complete model of the profile's columns"
            )
        trees = BoostedTrees(records, len(_INPUTS)) if records else None
        rates = LookupTable(
            read_table(spark, table_location(location, _RATE_TABLE), _RATES_SCHEMA),
            ["category_key"],
        )
        return cls(trees, manifest["churn_share"], rates, manifest["baselines"])
