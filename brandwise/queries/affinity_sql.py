"""SQL equivalents of the queries in :mod:`brandwise.queries.affinity`."""

from brandwise.queries.common_sql import BRAND_VECTORS, SELECTED_BRANDS, SPLITS

OVERLAPS = f"""{SPLITS},
sized AS (SELECT cust_id, brand_id, count(*) OVER (PARTITION BY brand_id) AS buyers FROM links),
brand_pairs AS (
    SELECT a.brand_id, b.brand_id AS other_brand_id, count(*) AS shared,
           shared / (a.buyers + b.buyers - shared) AS jaccard
    FROM sized a JOIN sized b ON a.cust_id = b.cust_id AND a.brand_id <> b.brand_id
    GROUP BY a.brand_id, b.brand_id, a.buyers, b.buyers
)"""

SIMILAR_BRANDS = f"""
WITH {BRAND_VECTORS},
cosines AS (
    SELECT a.brand_id, b.brand_id AS other_brand_id,
           list_dot_product(a.vector, b.vector) / (a.length * b.length) AS cosine
    FROM directions a, directions b WHERE a.brand_id <> b.brand_id
)
SELECT brand_id,
       (row_number() OVER (PARTITION BY brand_id ORDER BY round(cosine, 9) DESC, other_brand_id) - 1)::INT AS pos,
       other_brand_id, cosine
FROM cosines QUALIFY pos < 10
"""

BRAND_COPURCHASE = f"""
WITH {OVERLAPS}
SELECT brand_id, (row_number() OVER (PARTITION BY brand_id ORDER BY jaccard DESC, other_brand_id) - 1)::INT AS pos,
       other_brand_id, shared, jaccard
FROM brand_pairs QUALIFY pos < 10
"""

COPURCHASE_OFFERS = f"""
WITH {OVERLAPS}, {SELECTED_BRANDS},
summed AS (
    SELECT cust_id, other_brand_id AS brand_id, sum(jaccard) AS score
    FROM links JOIN brand_pairs USING (brand_id) WHERE other_brand_id IN (SELECT brand_id FROM selected)
    GROUP BY cust_id, other_brand_id
)
SELECT cust_id, (row_number() OVER (PARTITION BY cust_id ORDER BY round(score, 9) DESC, brand_id) - 1)::INT AS pos,
       brand_id, score
FROM summed ANTI JOIN links USING (cust_id, brand_id) QUALIFY pos < 10
"""
