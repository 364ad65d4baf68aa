"""SQL equivalents of the queries in :mod:`brandwise.queries.recommendations`."""

from brandwise.queries.common_sql import (
    BEST_SELLERS,
    BRAND_VECTORS,
    MODEL_RANKING,
    SCORES,
    SPLITS,
    USABLE_ROWS,
)

PROSPECTS = f"""{MODEL_RANKING}, {SPLITS},
prospects AS (
    SELECT brand_id, cust_id, score, txn IS NOT NULL AS is_buyer, count(*) OVER (PARTITION BY brand_id) AS total,
           row_number() OVER (PARTITION BY brand_id ORDER BY score DESC, cust_id) - 1 AS pos
    FROM model_ranking ANTI JOIN train USING (cust_id, brand_id) LEFT JOIN valid USING (cust_id, brand_id)
)"""

RANK_SELECTED_BRANDS = f"""
WITH {MODEL_RANKING}
SELECT cust_id, coalesce(list(brand_id ORDER BY pos) FILTER (pos IS NOT NULL), []) AS brands
FROM customer_factors LEFT JOIN model_ranking USING (cust_id) GROUP BY cust_id
"""

TOP_BRANDS_WHOLE_CATALOGUE = f"""
WITH {SCORES}
SELECT cust_id, (row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, brand_id) - 1)::INT AS pos,
       brand_id, score
FROM scores QUALIFY pos < 10
"""

TOP_NEW_BRAND_OFFERS = f"""
WITH {MODEL_RANKING}, {SPLITS},
unbought AS (
    SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY pos) - 1 AS place
    FROM model_ranking ANTI JOIN train USING (cust_id, brand_id)
)
SELECT cust_id, place::INT AS pos, party_id, brand_id, brand, score
FROM unbought JOIN brand_map USING (brand_id) LEFT JOIN party_map USING (cust_id) WHERE place < 10
"""

OFFERS_WITH_COLD_START_FALLBACK = f"""
WITH {MODEL_RANKING}, {SPLITS}, {USABLE_ROWS}, {BEST_SELLERS},
modelled AS (SELECT * FROM party_map SEMI JOIN customer_factors USING (cust_id) SEMI JOIN usable USING (party_id)),
others AS (SELECT DISTINCT party_id FROM usable ANTI JOIN modelled USING (party_id))
SELECT party_id, pos, brand_id, 'model' AS basis FROM modelled JOIN model_ranking USING (cust_id) WHERE pos < 5
UNION ALL SELECT party_id, pos, brand_id, 'popular' FROM others, best_sellers WHERE pos < 5
"""

OFFER_REASONS = f"""
WITH {SPLITS}, {BRAND_VECTORS},
offers AS (SELECT * FROM saved_rankings WHERE pos < 3),
reasons AS (
    SELECT o.cust_id, o.brand_id, l.brand_id AS reason_brand_id,
           list_dot_product(a.vector, b.vector) / (a.length * b.length) AS cosine
    FROM offers o JOIN links l ON l.cust_id = o.cust_id AND l.brand_id <> o.brand_id
    JOIN directions a ON a.brand_id = o.brand_id JOIN directions b ON b.brand_id = l.brand_id
    QUALIFY row_number() OVER (PARTITION BY o.cust_id, o.brand_id ORDER BY round(cosine, 9) DESC, l.brand_id) = 1
)
SELECT cust_id, brand_id, pos, reason_brand_id, cosine FROM offers LEFT JOIN reasons USING (cust_id, brand_id)
"""

CAMPAIGN_AUDIENCES = f"WITH {PROSPECTS} SELECT brand_id, pos, cust_id, score FROM prospects WHERE pos * 100 < total"

CAMPAIGN_LIFT_DECILES = f"""
WITH {PROSPECTS},
deciles AS (
    SELECT brand_id, (1 + 10 * pos // total)::INT AS decile, count(*) AS prospects, count(*) FILTER (is_buyer) AS buyers
    FROM prospects GROUP BY ALL
)
SELECT *, (buyers / prospects) / nullif(sum(buyers) OVER brand / sum(prospects) OVER brand, 0) AS lift,
       sum(buyers) OVER (brand ORDER BY decile) / nullif(sum(buyers) OVER brand, 0) AS gain
FROM deciles WINDOW brand AS (PARTITION BY brand_id)
"""

BRAND_AUC = f"""
WITH {PROSPECTS},
mid_ranks AS (
    SELECT brand_id, is_buyer,
           rank() OVER (PARTITION BY brand_id ORDER BY score) + (count(*) OVER (PARTITION BY brand_id, score) - 1) / 2
           AS mid_rank
    FROM prospects
)
SELECT brand_id, count(*) FILTER (is_buyer) AS buyers, count(*) FILTER (NOT is_buyer) AS non_buyers,
       (sum(mid_rank) FILTER (is_buyer) - buyers * (buyers + 1) / 2) / nullif(buyers * non_buyers, 0) AS auc
FROM brand_factors SEMI JOIN selected USING (brand_id) LEFT JOIN mid_ranks USING (brand_id) GROUP BY brand_id
"""
