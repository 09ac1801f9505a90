"""Independent DuckDB reference queries for :mod:`clickloom.plans.scoring`."""

from clickloom.plans.events_sql import LOG_TABLE, utc_date
from clickloom.plans.sessions_sql import (
    FEATURE_NAMES,
    FEATURE_TABLES,
    NINE,
    auc_by,
    interval_start,
    last_by,
    features_select_list,
)


def _leaves(trees: str, payload: str) -> str:
    """Build CTEs that traverse each tree for each row of ``points``, ending in ``<trees>_leaves``."""
    return f"""
{trees}_nodes AS MATERIALIZED (
    SELECT tree_no, unnest(range(len(threshold))) AS node, unnest(split_feature) AS feature,
        unnest(threshold) AS cut, unnest(left_child) AS below, unnest(right_child) AS above,
        unnest({payload}) AS payload
    FROM {trees}),
{trees}_walk(point, x, tree_no, node, steps) AS (
    SELECT point, x, unnest((SELECT list(tree_no) FROM {trees})), 0, 0 FROM points
    UNION ALL
    SELECT point, x, tree_no, if(x[feature + 1] < cut, below, above), steps + 1
    FROM {trees}_walk JOIN {trees}_nodes USING (tree_no, node) WHERE feature >= 0),
{trees}_leaves AS (
    SELECT point, tree_no, steps, payload
    FROM {trees}_walk JOIN {trees}_nodes USING (tree_no, node) WHERE feature < 0)"""


def _path_length(size: str) -> str:
    return f"""CASE WHEN {size} <= 1 THEN 0 WHEN {size} = 2 THEN 1
        ELSE 2 * (ln({size} - 1) + 0.5772156649015329) - 2 * ({size} - 1) / {size} END"""


def model_score_ctes(inputs: str) -> str:
    """Build the ``by_trees``, ``by_network`` and ``by_forest`` CTEs.

    Each scores the distinct feature vectors ``x`` in ``inputs``.
    """
    return f"""
points AS MATERIALIZED (SELECT row_number() OVER () AS point, x FROM (SELECT DISTINCT x FROM {inputs})),
{_leaves("purchase_trees", "leaf_value")},
by_trees AS (
    SELECT x, margin, 1 / (1 + exp(-margin)) AS tree_prob
    FROM (SELECT point, sum(payload ORDER BY tree_no) margin FROM purchase_trees_leaves GROUP BY ALL)
    JOIN points USING (point)),
{_leaves("anomaly_trees", "node_size")},
by_forest AS (
    SELECT x, -pow(2, -path / ({_path_length("256")})) AS strangeness
    FROM (SELECT point, avg(steps + {_path_length("payload")} ORDER BY tree_no) AS path
          FROM anomaly_trees_leaves GROUP BY ALL)
    JOIN points USING (point)),
units AS MATERIALIZED (
    SELECT depth, j, biases[j + 1] AS bias,
        list_transform(range(n_in), lambda i: weights[i * n_out + j + 1]) AS unit_weights
    FROM (SELECT *, unnest(range(n_out)) AS j
          FROM (SELECT *, row_number() OVER (ORDER BY layer_no) - 1 AS depth FROM network_layers))),
signals(point, depth, outputs, z) AS (
    SELECT point, 0::BIGINT, x, 0::DOUBLE FROM points
    UNION ALL
    SELECT point, depth + 1, list(greatest(total, 0) ORDER BY j), max(total)
    FROM (SELECT point, depth, j, bias + list_dot_product(outputs, unit_weights) AS total
          FROM signals JOIN units USING (depth))
    GROUP BY point, depth),
by_network AS (
    SELECT x, if(z < -ln(1e300), 0, 1 / (1 + exp(-z))) AS network_prob
    FROM signals JOIN points USING (point) WHERE depth = (SELECT count(*) FROM network_layers))"""


def scored_ctes(features: str) -> str:
    """Build CTEs ending in ``scored``: ``features`` plus the three model scores, rounded to five decimals."""
    return f"""
inputs AS (SELECT *, [{NINE}] AS x FROM {features}), {model_score_ctes("inputs")},
scored AS (
    SELECT inputs.*, tree_prob::DECIMAL(6, 5) AS buy_prob_xgb,
        network_prob::DECIMAL(6, 5) AS buy_prob_mlp, strangeness::DECIMAL(6, 5) AS anomaly_score
    FROM inputs JOIN by_trees USING (x) JOIN by_network USING (x) JOIN by_forest USING (x))"""


_SESSIONS = f"""RECURSIVE {FEATURE_TABLES}, {scored_ctes("features")},
flagged AS (
    SELECT user_session, strangeness AS anomaly_score,
        strangeness < quantile_cont(strangeness, 0.05) OVER () - 1e-15 AS is_anomaly
    FROM inputs JOIN by_forest USING (x))"""

SAVED_TREE_PROBABILITY = f"""
WITH {_SESSIONS}
SELECT user_session, tree_prob AS buy_prob, (tree_prob >= 0.5)::INT AS predicted
FROM inputs JOIN by_trees USING (x)"""

SAVED_NETWORK_PROBABILITY = f"""
WITH {_SESSIONS}
SELECT user_session, network_prob AS buy_prob, (network_prob >= 0.5)::INT AS predicted
FROM inputs JOIN by_network USING (x)"""

SAVED_ANOMALY_SCORE = f"WITH {_SESSIONS} SELECT * FROM flagged"

ANOMALOUS_USERS = f"""
WITH {_SESSIONS}
SELECT user_id, count(DISTINCT user_session) AS sessions,
    count(DISTINCT user_session) FILTER (is_anomaly) AS flagged_sessions,
    count(*) FILTER (is_anomaly) AS flagged_events, min(anomaly_score) AS lowest_score
FROM logged JOIN flagged USING (user_session)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING flagged_sessions > 0"""

BACKFILL_SCORE_LOG = f"""
WITH RECURSIVE {LOG_TABLE},
windows AS (
    SELECT {interval_start("event_time", 1500)} AS window_start, user_session, {features_select_list()},
        {last_by("event_type", "event_time", "event_id")} AS last_event_type
    FROM logged WHERE user_session IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
{scored_ctes("windows")}
SELECT window_start, user_session, n, last_event_type, buy_prob_xgb, buy_prob_mlp, anomaly_score
FROM scored"""

TREE_COUNT_LOSS_CURVE = f"""
WITH {_SESSIONS},
margins AS (
    SELECT point, (row_number() OVER so_far)::INT AS n_trees, sum(payload) OVER so_far AS margin
    FROM purchase_trees_leaves WINDOW so_far AS (PARTITION BY point ORDER BY tree_no)),
losses AS (
    SELECT n_trees, label, margin, ln(1 + exp(margin * (1 - 2 * label))) AS loss
    FROM inputs JOIN points USING (x) JOIN margins USING (point))
SELECT n_trees, avg(loss) AS log_loss,
    (avg(loss) FILTER (label = 0) + avg(loss) FILTER (label = 1)) / 2 AS balanced_log_loss,
    avg(1 / (1 + exp(-margin))) AS mean_prob
FROM losses GROUP BY n_trees"""

DAILY_MODEL_QUALITY = f"""
WITH {_SESSIONS},
starts AS (
    SELECT user_session, {utc_date("min(event_time)")} AS start_date FROM logged GROUP BY 1),
dated AS (
    SELECT start_date, label, tree_prob::DECIMAL(6, 5) AS score
    FROM inputs JOIN by_trees USING (x) JOIN starts USING (user_session)
    WHERE start_date IS NOT NULL)
SELECT start_date, positives + negatives AS sessions, positives AS buyers, mean_score mean_prob, auc
FROM ({auc_by("dated", "start_date")})"""

TOP_PURCHASE_FACTORS = f"""
WITH RECURSIVE {FEATURE_TABLES},
places AS (SELECT user_session, [{NINE}] AS own, unnest(range(1, 10)) AS place FROM features),
baselines AS (
    SELECT place, list_sort(list(own[place]))[(count(*) + 1) // 2] AS baseline
    FROM places GROUP BY place),
swapped AS (
    SELECT *, list_transform(own, lambda value, i: if(i = place, baseline, value)) AS x
    FROM places JOIN baselines USING (place)),
{model_score_ctes("(SELECT x FROM swapped UNION SELECT own FROM places)")},
drops AS (
    SELECT user_session, place, (whole.margin - lowered.margin)::DECIMAL(18, 6) AS margin_drop
    FROM swapped JOIN by_trees AS lowered USING (x) JOIN by_trees AS whole ON whole.x = own)
SELECT user_session,
    (row_number() OVER (PARTITION BY user_session ORDER BY margin_drop DESC, place))::INT factor_rank,
    {FEATURE_NAMES}[place] AS feature, margin_drop
FROM drops QUALIFY factor_rank <= 3"""
