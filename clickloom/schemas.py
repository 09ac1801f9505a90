"""Explicit schemas for the tables that the jobs read and write. Schema inference is never used."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Schema(dict):
    """An ordered mapping of column names to Spark SQL types."""

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in self.items())

    def arrow(self) -> pa.Schema:
        return to_arrow_schema(StructType.fromDDL(self.ddl))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only this schema's columns, in order, and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({name} AS {data_type}) {name}" for name, data_type in self.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        columns = ", ".join(
            f"CAST(NULL AS {data_type}) {name}" for name, data_type in self.items()
        )
        return spark.sql(f"SELECT {columns} WHERE false")


SCORE = "decimal(6,5)"

EVENT = Schema(
    event_time="timestamp",
    event_type="string",
    product_id="bigint",
    category_code="string",
    brand="string",
    price="double",
    user_id="bigint",
    user_session="string",
)

EVENT_LOG = Schema(event_id="bigint", **EVENT)

EXPORT_LINES = Schema(file_name="string", line_no="bigint", line_text="string")

MESSAGES = Schema(
    topic_partition="bigint",
    msg_offset="bigint",
    arrived_at="timestamp",
    payload="binary",
)

SCORES = Schema(buy_prob_xgb=SCORE, buy_prob_mlp=SCORE, anomaly_score=SCORE)

SCORE_LOG = Schema(
    id="bigint",
    session_id="string",
    event_type="string",
    **SCORES,
    created_at="timestamp",
)

METRIC = Schema(metric_key="string", metric_value="string", updated_at="timestamp")
METRIC_STORE = Schema(id="bigint", **METRIC)
METRIC_UPDATES = Schema(update_id="bigint", **METRIC)

USER_BEHAVIOUR = Schema(
    total_events="bigint",
    view_count="bigint",
    cart_count="bigint",
    purchase_count="bigint",
    view_to_cart_rate="decimal(12,5)",
    view_to_purchase_rate="decimal(12,5)",
    cart_to_purchase_rate="decimal(12,5)",
    unique_products="bigint",
    unique_categories="bigint",
    unique_brands="bigint",
    avg_price="decimal(10,2)",
    total_spend="decimal(12,2)",
    n_sessions="bigint",
    avg_events_per_session="decimal(12,2)",
    recency_days="int",
    active_days="int",
    weekend_ratio="decimal(6,5)",
    night_ratio="decimal(6,5)",
    top1_category="string",
)

USER_PROFILE = Schema(
    user_id="bigint",
    **USER_BEHAVIOUR,
    r_score="int",
    f_score="int",
    m_score="int",
    cluster="int",
    is_churn="int",
    feature_dt="date",
)

CHURN_PREDICTIONS = Schema(
    id="bigint",
    user_id="bigint",
    churn_probability=SCORE,
    prediction_label="string",
    predict_dt="date",
    top_factor1="string",
    top_factor2="string",
    top_factor3="string",
)
