"""SQL equivalents of the queries in :mod:`brandwise.queries.training` that do not fit a model."""

from brandwise.queries.common_sql import SCORES, SPLITS

LOG_SCALED_RATINGS = f"WITH {SPLITS} SELECT cust_id, brand_id, ln(1 + 10000 * txn) AS rating FROM train WHERE txn >= 0"

SAVE_LOAD_AND_SCORE_PAIRS = f"""
WITH {SPLITS}, {SCORES}
SELECT cust_id, brand_id, score FROM valid LEFT JOIN scores USING (cust_id, brand_id)
"""

SAVED_MODEL_LOSS = f"""
WITH {SPLITS}, {SCORES},
errors AS (
    SELECT cust_id, score, (1 + ln(1 + 10000 * txn)) * (1 - score) ** 2 AS bought_error
    FROM scores LEFT JOIN links USING (cust_id, brand_id)
)
SELECT cust_id, count(bought_error) AS bought, coalesce(sum(bought_error), 0) AS bought_loss,
       coalesce(sum(coalesce(bought_error, score ** 2)), 0) AS loss
FROM customer_factors LEFT JOIN errors USING (cust_id) GROUP BY cust_id
"""
