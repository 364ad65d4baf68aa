"""SQL equivalents of the exact (non-approximate) queries in :mod:`brandwise.queries.feeds`."""

from brandwise.queries.common_sql import USABLE_ROWS

DATED_ROWS = f"""{USABLE_ROWS},
dated AS (
    SELECT *, date_trunc('month', txn_day)::DATE AS month_start FROM usable WHERE txn > 0 AND txn_day IS NOT NULL
)"""

ENCODING_LOSS_REPORT = f"""
WITH {USABLE_ROWS},
known AS (SELECT * FROM usable WHERE feed = 'credit' AND split = 'train'),
marked AS (
    SELECT *, party_id IN (SELECT party_id FROM known) AS has_party, brand IN (SELECT brand FROM known) AS has_brand
    FROM usable
)
SELECT feed, split,
       CASE WHEN has_party AND has_brand THEN 'kept' WHEN has_brand THEN 'party_unknown'
            WHEN has_party THEN 'brand_unknown' ELSE 'both_unknown' END AS outcome,
       count(*) AS n_rows, count(DISTINCT party_id) AS parties, count(DISTINCT brand) AS brands, sum(txn) AS txn
FROM marked GROUP BY ALL
"""

FEED_OVERLAP_BY_BRAND = f"""
WITH {USABLE_ROWS},
marked AS (SELECT *, count(DISTINCT feed) OVER (PARTITION BY brand, party_id) AS feeds FROM usable)
SELECT brand, coalesce(sum(txn) FILTER (feed = 'credit'), 0) AS credit_txn,
       coalesce(sum(txn) FILTER (feed = 'debit'), 0) AS debit_txn,
       count(DISTINCT party_id) FILTER (feeds = 1 AND feed = 'credit') AS credit_only_parties,
       count(DISTINCT party_id) FILTER (feeds = 1 AND feed = 'debit') AS debit_only_parties,
       count(DISTINCT party_id) FILTER (feeds = 2) AS shared_parties
FROM marked GROUP BY brand
"""

DELIVERY_DELAYS = f"""
WITH {USABLE_ROWS},
waits AS (SELECT unnest([0, 1, 2, 3, 7, 14, 30, 60, 90]) AS wait_days)
SELECT feed, wait_days, count(*) FILTER (received_at::DATE <= txn_day + wait_days) AS arrived_rows,
       count(*) - arrived_rows AS missing_rows, arrived_rows / count(*) AS arrived_share
FROM usable, waits WHERE txn_day IS NOT NULL GROUP BY feed, wait_days
"""

BRAND_LONG_TAIL = f"""
WITH {USABLE_ROWS},
brands AS (
    SELECT brand, sum(txn) AS txn, count(DISTINCT party_id) AS parties
    FROM usable WHERE split = 'train' AND txn > 0 GROUP BY brand
)
SELECT *, row_number() OVER largest AS place, sum(txn) OVER largest / sum(txn) OVER () AS cumulative_share
FROM brands WINDOW largest AS (ORDER BY txn DESC, brand)
"""

CATEGORY_AFFINITY = """
WITH cells AS (
    SELECT party_id, mcc, sum(txn) AS txn FROM credit_txns
    WHERE split = 'train' AND party_id IS NOT NULL AND mcc IS NOT NULL AND isfinite(txn) AND txn > 0 GROUP BY ALL
)
SELECT *, txn / sum(txn) OVER (PARTITION BY party_id) AS share,
       share / (sum(txn) OVER (PARTITION BY mcc) / sum(txn) OVER ()) AS lift
FROM cells
"""

MONTHLY_NEW_AND_REPEAT_BUYERS = f"""
WITH {DATED_ROWS},
marked AS (SELECT *, month_start = min(month_start) OVER (PARTITION BY brand, party_id) AS is_first FROM dated)
SELECT brand, month_start, count(DISTINCT party_id) FILTER (is_first) AS new_buyers,
       count(DISTINCT party_id) FILTER (NOT is_first) AS repeat_buyers
FROM marked GROUP BY ALL
"""

ROLLING_MONTHLY_BACKTEST = f"""
WITH {DATED_ROWS},
bought AS (SELECT DISTINCT party_id, month_start, brand FROM dated),
lists AS (
    SELECT a.party_id, a.month_start, h.brand, true AS hit
    FROM (SELECT DISTINCT party_id, month_start FROM dated) a
    JOIN dated h ON h.party_id = a.party_id AND h.txn_day < a.month_start AND h.received_at < a.month_start
    GROUP BY a.party_id, a.month_start, h.brand
    QUALIFY row_number() OVER (PARTITION BY a.party_id, a.month_start ORDER BY sum(txn) DESC, h.brand) <= 10
),
rates AS (
    SELECT party_id, month_start, count(hit) / count(*) AS rate
    FROM bought SEMI JOIN lists USING (party_id, month_start) LEFT JOIN lists l USING (party_id, month_start, brand)
    GROUP BY ALL
)
SELECT month_start, count(*) AS parties, avg(rate) AS hit_rate FROM rates GROUP BY month_start
"""

BRAND_SPELLING_VARIANTS = f"""
WITH {USABLE_ROWS},
spellings AS (
    SELECT brand, count(*) AS n_rows, regexp_replace(trim(lower(nfc_normalize(brand)), ' '), ' +', ' ', 'g') AS plain
    FROM feed_rows WHERE brand IS NOT NULL GROUP BY brand
)
SELECT brand, first_value(brand) OVER (PARTITION BY plain ORDER BY n_rows DESC, brand) AS main_brand, n_rows,
       count(*) OVER (PARTITION BY plain) AS n_spellings
FROM spellings QUALIFY n_spellings > 1
"""
