"""Common table expressions (CTEs) shared by the SQL queries (DuckDB dialect)."""

ALLOW_LISTED = """
listed AS (
    SELECT string_split(line, '|')[2] AS brand FROM allow_list WHERE contains(line, '|')
)"""

SELECTED_BRANDS = f"""{ALLOW_LISTED},
selected AS (
    SELECT brand_id, brand FROM brand_map WHERE brand IN (SELECT brand FROM listed)
)"""

SPLITS = """
train AS (SELECT * FROM interactions WHERE split = 'train'),
valid AS (SELECT * FROM interactions WHERE split = 'valid'),
links AS (SELECT * FROM train WHERE txn > 0)"""

USABLE_ROWS = """
feed_rows AS (
    SELECT 'credit' AS feed, * FROM credit_txns UNION ALL BY NAME SELECT 'debit' AS feed, * FROM debit_txns
),
usable AS (
    SELECT * FROM feed_rows WHERE party_id IS NOT NULL AND brand IS NOT NULL AND isfinite(txn)
)"""

SCORES = """
scores AS (
    SELECT c.cust_id, b.brand_id, list_dot_product(c.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM customer_factors c, brand_factors b
)"""

MODEL_RANKING = f"""{SELECTED_BRANDS}, {SCORES},
model_ranking AS (
    SELECT *, (row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, brand_id) - 1)::INT AS pos
    FROM scores SEMI JOIN selected USING (brand_id)
)"""

# Requires the SELECTED_BRANDS and SPLITS CTEs.
BEST_SELLERS = """
best_sellers AS (
    SELECT brand_id, (row_number() OVER (ORDER BY coalesce(sum(txn), 0) DESC, brand_id) - 1)::INT AS pos
    FROM selected LEFT JOIN train USING (brand_id) GROUP BY brand_id
)"""

BRAND_VECTORS = """
directions AS (
    SELECT brand_id, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS length
    FROM brand_factors WHERE length > 0
)"""

CUTOFFS = """
cutoffs AS (SELECT unnest([1, 3, 5, 8, 10, 12, 15, 20, 30, 50, 100, 200]) AS n)"""
