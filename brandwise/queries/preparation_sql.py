"""SQL equivalents of the queries in :mod:`brandwise.queries.preparation`."""

from brandwise.queries.common_sql import (
    ALLOW_LISTED,
    SELECTED_BRANDS,
    SPLITS,
    USABLE_ROWS,
)

PARSED_LINES = """
cut AS (
    SELECT *, string_split(line, '|') AS fields, fields[1] AS party_id,
           fields[CASE feed WHEN 'credit' THEN 3 ELSE 2 END] AS brand,
           fields[CASE feed WHEN 'credit' THEN 4 ELSE 3 END] AS txn_text
    FROM feed_lines
),
parsed AS (
    SELECT *, try_cast(trim(txn_text, ' ') AS DOUBLE) AS txn,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN feed = 'debit' AND party_id = 'party_id' THEN 'header'
                WHEN txn_text IS NULL THEN 'too_few_fields'
                WHEN NOT regexp_full_match(txn_text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     OR txn IS NULL OR NOT isfinite(txn) THEN 'bad_txn'
           END AS reason
    FROM cut
),
loaded AS (SELECT feed, split, party_id, brand, txn FROM parsed WHERE reason IS NULL)"""

# Defines the "encoded" and "selected" CTEs from the raw feeds.
ENCODED_FEEDS = f"""{PARSED_LINES}, {ALLOW_LISTED},
named AS (SELECT * FROM loaded WHERE feed = 'credit' AND split = 'train'),
party_ids AS (SELECT party_id, row_number() OVER (ORDER BY party_id) AS cust_id FROM named GROUP BY party_id),
brand_ids AS (SELECT brand, row_number() OVER (ORDER BY brand) AS brand_id FROM named GROUP BY brand),
encoded AS (
    SELECT split, party_id, brand, cust_id, brand_id, sum(txn) AS txn
    FROM loaded JOIN party_ids USING (party_id) JOIN brand_ids USING (brand) GROUP BY ALL
),
selected AS (SELECT * FROM brand_ids SEMI JOIN listed USING (brand))"""

# Defines the "encoded" and "selected" CTEs from the stored tables.
STORED_MATRIX = f"""{SELECTED_BRANDS},
encoded AS (SELECT split, cust_id, brand_id, txn FROM interactions)"""

FILTER_STAGES = """
kept AS (
    SELECT brand_id FROM encoded WHERE split = 'train' GROUP BY brand_id HAVING sum(txn) > 7
    UNION SELECT brand_id FROM selected
),
brand_filtered AS (SELECT * FROM encoded SEMI JOIN kept USING (brand_id)),
brand_counts AS (
    SELECT cust_id, count(*) AS n_brands, count(*) > 1 AS kept
    FROM brand_filtered WHERE split = 'train' GROUP BY cust_id
),
customer_filtered AS (SELECT * FROM brand_filtered WHERE cust_id IN (SELECT cust_id FROM brand_counts WHERE kept))"""

STAGE_SIZES = """
staged AS (
    SELECT 'encoded' AS stage, * FROM encoded
    UNION ALL SELECT 'brand_filtered', * FROM brand_filtered
    UNION ALL SELECT 'customer_filtered', * FROM customer_filtered
),
stage_sizes AS (
    SELECT stage, split, count(txn) AS n_rows, count(DISTINCT cust_id) AS customers,
           count(DISTINCT brand_id) AS brands, coalesce(sum(txn), 0) AS txn
    FROM (SELECT * FROM (VALUES ('encoded'), ('brand_filtered'), ('customer_filtered')) s(stage),
                        (VALUES ('train'), ('valid')) p(split))
    LEFT JOIN staged USING (stage, split) GROUP BY ALL
)"""

READ_CREDIT_FILES = f"WITH {PARSED_LINES} SELECT split, party_id, brand, txn FROM loaded WHERE feed = 'credit'"

READ_DEBIT_FILES = f"WITH {PARSED_LINES} SELECT split, party_id, brand, txn FROM loaded WHERE feed = 'debit'"

QUARANTINE_FEED_LINES = f"WITH {PARSED_LINES} SELECT line_id, file_name, reason, line FROM parsed WHERE reason IS NOT NULL"

MERGED_RATINGS = f"WITH {USABLE_ROWS} SELECT split, party_id, brand, sum(txn) AS txn FROM usable GROUP BY ALL"

ID_CANDIDATES = f"""{USABLE_ROWS},
candidates AS (
    SELECT 'customer' AS kind, party_id AS name FROM usable WHERE feed = 'credit' AND split = 'train'
    UNION SELECT 'brand', brand FROM usable WHERE feed = 'credit' AND split = 'train'
)"""

BUILD_ID_MAPS = f"""
WITH {ID_CANDIDATES}
SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name) AS id FROM candidates
"""

ENCODE_FEEDS = f"WITH {ENCODED_FEEDS} SELECT * FROM encoded"

RESOLVE_ALLOW_LIST = f"""
WITH {ALLOW_LISTED}, {SPLITS}
SELECT brand, n_lines, brand_id, coalesce(brand_id IN (SELECT brand_id FROM brand_factors), false) AS has_vector,
       count(txn) AS train_customers, coalesce(sum(txn), 0) AS train_txn
FROM (SELECT brand, count(*) AS n_lines FROM listed GROUP BY brand)
LEFT JOIN brand_map USING (brand) LEFT JOIN train USING (brand_id)
GROUP BY brand, n_lines, brand_id
"""

BRAND_TOTALS_REPORT = f"""
WITH {SELECTED_BRANDS}, {SPLITS}
SELECT brand_id, brand, txn, txn > 7 AS over_threshold, brand_id IN (SELECT brand_id FROM selected) AS allow_listed,
       txn > 7 OR brand_id IN (SELECT brand_id FROM selected) AS kept
FROM (SELECT brand_id, sum(txn) AS txn FROM train GROUP BY brand_id) LEFT JOIN brand_map USING (brand_id)
"""

KEPT_BRANDS = f"WITH {STORED_MATRIX}, {FILTER_STAGES} SELECT * FROM kept"

FILTER_LOW_VOLUME_BRANDS = (
    f"WITH {STORED_MATRIX}, {FILTER_STAGES} SELECT * FROM brand_filtered"
)

CUSTOMER_BRAND_COUNTS = (
    f"WITH {STORED_MATRIX}, {FILTER_STAGES} SELECT * FROM brand_counts"
)

FILTER_LOW_ACTIVITY_CUSTOMERS = (
    f"WITH {STORED_MATRIX}, {FILTER_STAGES} SELECT * FROM customer_filtered"
)

PREPARE_MATRIX_FROM_FEEDS = (
    f"WITH {ENCODED_FEEDS}, {FILTER_STAGES} SELECT * FROM customer_filtered"
)

STAGE_COUNTS = (
    f"WITH {STORED_MATRIX}, {FILTER_STAGES}, {STAGE_SIZES} SELECT * FROM stage_sizes"
)

THRESHOLD_SWEEP = f"""
WITH {SELECTED_BRANDS}, {SPLITS},
grid AS (
    SELECT * FROM (SELECT unnest([0, 7, 50, 500, 5000]) AS brand_threshold),
                  (SELECT unnest([0, 1, 3, 7, 14]) AS customer_threshold)
),
volumes AS (SELECT brand_id, sum(txn) AS volume FROM train GROUP BY brand_id),
remaining AS (
    SELECT * FROM (SELECT * FROM interactions LEFT JOIN volumes USING (brand_id)), grid
    WHERE volume > brand_threshold OR brand_id IN (SELECT brand_id FROM selected)
    QUALIFY count(*) FILTER (split = 'train') OVER (PARTITION BY brand_threshold, customer_threshold, cust_id)
            > customer_threshold
)
SELECT brand_threshold, customer_threshold,
       count(DISTINCT cust_id) FILTER (split = 'train') AS customers,
       count(DISTINCT brand_id) FILTER (split = 'train') AS brands,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'valid') AS valid_rows,
       train_rows / nullif(customers * brands, 0) AS density
FROM grid LEFT JOIN remaining USING (brand_threshold, customer_threshold)
GROUP BY brand_threshold, customer_threshold
"""

FILTER_TO_STABLE_CORE = f"""
WITH RECURSIVE {SELECTED_BRANDS}, {SPLITS},
peeled AS (
    SELECT cust_id, brand_id, txn, brand_id IN (SELECT brand_id FROM selected) AS spared, false AS stable FROM links
    UNION ALL
    SELECT cust_id, brand_id, txn, spared, bool_and(passes) OVER ()
    FROM (
        SELECT *, (spared OR sum(txn) OVER (PARTITION BY brand_id) > 50)
                  AND count(*) OVER (PARTITION BY cust_id) > 14 AS passes
        FROM peeled WHERE NOT stable
    )
    QUALIFY passes
)
SELECT split, cust_id, brand_id, txn FROM interactions
WHERE cust_id IN (SELECT cust_id FROM peeled WHERE stable)
  AND brand_id IN (SELECT brand_id FROM peeled WHERE stable UNION SELECT brand_id FROM selected)
"""

REFILTER_STORED_MATRIX = f"""
WITH {STORED_MATRIX}, {FILTER_STAGES},
sold AS (SELECT brand_id FROM encoded WHERE split = 'train' GROUP BY brand_id HAVING sum(txn) > 3),
by_brand AS (SELECT * FROM encoded WHERE brand_id IN (SELECT brand_id FROM sold UNION SELECT brand_id FROM selected)),
active AS (SELECT cust_id FROM by_brand WHERE split = 'train' GROUP BY cust_id HAVING count(*) > 5)
SELECT split, cust_id, brand_id, by_brand.txn, customer_filtered.txn IS NULL AS restored
FROM by_brand SEMI JOIN active USING (cust_id) LEFT JOIN customer_filtered USING (split, cust_id, brand_id)
"""
