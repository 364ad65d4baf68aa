"""SQL equivalents of the queries in :mod:`brandwise.queries.maintenance`."""

from brandwise.queries.common_sql import MODEL_RANKING, SPLITS, USABLE_ROWS
from brandwise.queries.preparation_sql import ID_CANDIDATES

CHECK_STORED_STATE = f"""
WITH {SPLITS},
customers(problem, id) AS (
    SELECT 'customer_unmapped', cust_id FROM interactions ANTI JOIN party_map USING (cust_id)
    UNION SELECT 'customer_without_vector', cust_id FROM train ANTI JOIN customer_factors USING (cust_id)
    UNION SELECT 'customer_vector_unused', cust_id FROM customer_factors ANTI JOIN train USING (cust_id)
    UNION SELECT 'customer_negative_txn', cust_id FROM train WHERE txn < 0
),
brands(problem, id) AS (
    SELECT 'brand_unmapped', brand_id FROM interactions ANTI JOIN brand_map USING (brand_id)
    UNION SELECT 'brand_without_vector', brand_id FROM train ANTI JOIN brand_factors USING (brand_id)
    UNION SELECT 'brand_vector_unused', brand_id FROM brand_factors ANTI JOIN train USING (brand_id)
    UNION SELECT 'brand_name_holds_separator', brand_id FROM brand_map WHERE contains(brand, '|')
)
SELECT *, (SELECT count(*) FROM interactions WHERE cust_id = id) AS n_rows FROM customers
UNION ALL SELECT *, (SELECT count(*) FROM interactions WHERE brand_id = id) FROM brands
"""

MATRIX_TEXT_ROUND_TRIP = """
SELECT split, cust_id, brand_id, txn, party_id, brand FROM interactions
LEFT JOIN (SELECT * FROM party_map WHERE NOT contains(party_id, '|')) USING (cust_id)
LEFT JOIN (SELECT * FROM brand_map WHERE NOT contains(brand, '|')) USING (brand_id)
"""

RANKED_LISTS_TEXT_ROUND_TRIP = """
SELECT cust_id, cust_id || '|[' || string_agg(brand_id::VARCHAR, ', ' ORDER BY pos) || ']' AS line,
       list(brand_id ORDER BY pos) AS brands
FROM saved_rankings GROUP BY cust_id
"""

EXTEND_ID_MAPS = f"""
WITH {ID_CANDIDATES},
given AS (
    SELECT 'customer' AS kind, party_id AS name, cust_id AS id FROM party_map
    UNION ALL SELECT 'brand', brand, brand_id FROM brand_map
)
SELECT *, false AS is_new FROM given
UNION ALL
SELECT kind, name, coalesce(largest, 0) + row_number() OVER (PARTITION BY kind ORDER BY name), true
FROM candidates ANTI JOIN given USING (kind, name)
LEFT JOIN (SELECT kind, max(id) AS largest FROM given GROUP BY kind) USING (kind)
"""

MERGE_FEEDS_INTO_MATRIX = f"""
WITH {USABLE_ROWS},
delivered AS (
    SELECT split, cust_id, brand_id, sum(txn) AS added
    FROM usable JOIN party_map USING (party_id) JOIN brand_map USING (brand) GROUP BY ALL
)
SELECT split, cust_id, brand_id, coalesce(i.txn, 0) + coalesce(added, 0) AS txn,
       CASE WHEN i.txn IS NULL THEN 'inserted' WHEN added IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM interactions i FULL JOIN delivered USING (split, cust_id, brand_id)
"""

CARRY_MODEL_TO_NEW_IDS = f"""
WITH {ID_CANDIDATES},
fresh AS (SELECT kind AS side, name, row_number() OVER (PARTITION BY kind ORDER BY name) AS new_id FROM candidates),
owners AS (
    SELECT 'customer' AS side, party_id AS name, min(cust_id) AS old_id FROM party_map GROUP BY party_id
    UNION ALL SELECT 'brand', brand, min(brand_id) FROM brand_map GROUP BY brand
),
changes AS (SELECT side, old_id, new_id FROM owners JOIN fresh USING (side, name)),
vectors AS (
    SELECT 'customer' AS side, cust_id AS old_id, features FROM customer_factors
    UNION ALL SELECT 'brand', brand_id, features FROM brand_factors
),
lists AS (
    SELECT 'customer' AS side, cust_id AS old_id,
           coalesce(list(new_id ORDER BY pos) FILTER (new_id IS NOT NULL), []) AS brands
    FROM saved_rankings LEFT JOIN changes c ON c.side = 'brand' AND c.old_id = brand_id GROUP BY cust_id
),
in_use AS (
    SELECT side, old_id FROM vectors UNION SELECT side, old_id FROM lists
    UNION SELECT 'brand', brand_id FROM saved_rankings
),
carried AS (SELECT * FROM changes LEFT JOIN vectors USING (side, old_id) LEFT JOIN lists USING (side, old_id))
SELECT side, old_id, new_id, features, brands FROM in_use LEFT JOIN carried USING (side, old_id)
"""

UPSERT_SAVED_RANKINGS = f"""
WITH {MODEL_RANKING}
SELECT cust_id, brand_id, pos, true AS refreshed FROM model_ranking WHERE pos < 20
UNION ALL SELECT cust_id, brand_id, pos, false FROM saved_rankings ANTI JOIN customer_factors USING (cust_id)
"""

RESTATE_LATE_DAYS = f"""
WITH {USABLE_ROWS},
days AS (
    SELECT txn_day, count(DISTINCT received_at < TIMESTAMP '2024-10-01') = 2 AS restated FROM usable GROUP BY txn_day
)
SELECT txn_day, brand, sum(txn) AS txn, count(DISTINCT party_id) AS parties, restated
FROM usable JOIN days USING (txn_day) GROUP BY ALL
"""
