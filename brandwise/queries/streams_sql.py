"""Batch SQL equivalents of the final results of :mod:`brandwise.queries.streams`."""

from brandwise.queries.common_sql import SELECTED_BRANDS, USABLE_ROWS
from brandwise.queries.preparation_sql import PARSED_LINES

STREAM_INGEST_FEED_FILES = f"""
WITH {PARSED_LINES}
SELECT feed, split, file_name, count(*) FILTER (reason IS NULL) AS n_loaded,
       count(*) FILTER (reason = 'header') AS n_headers, count(*) FILTER (reason <> 'header') AS n_rejected,
       coalesce(sum(txn) FILTER (reason IS NULL), 0) AS txn
FROM parsed GROUP BY ALL
"""

STREAM_PAIR_TOTALS = f"""
WITH {USABLE_ROWS}
SELECT party_id, brand, sum(txn) AS txn, count(*) AS n_rows, max(txn_day) AS last_day FROM usable GROUP BY ALL
"""

STREAM_WEEKLY_BRAND_VOLUME = f"""
WITH {USABLE_ROWS},
marked AS (SELECT *, received_at::DATE - txn_day > 7 AS late FROM usable WHERE txn_day IS NOT NULL)
SELECT date_trunc('week', txn_day)::DATE AS week_start, brand,
       count(*) FILTER (NOT late) AS on_time_rows, coalesce(sum(txn) FILTER (NOT late), 0) AS on_time_txn,
       count(*) FILTER (late) AS late_rows, coalesce(sum(txn) FILTER (late), 0) AS late_txn
FROM marked GROUP BY ALL
"""

STREAM_DROP_RESENT_ROWS = f"""
WITH {USABLE_ROWS} SELECT DISTINCT party_id, mcc, brand, txn, split, txn_day FROM usable WHERE feed = 'credit'
"""

STREAM_CUSTOMER_QUALIFICATION = f"""
WITH {USABLE_ROWS},
arrivals AS (SELECT party_id, brand, min(received_at) AS arrived_at FROM usable GROUP BY ALL)
SELECT party_id, count(*) AS n_brands, list(arrived_at ORDER BY arrived_at)[2]::DATE AS qualified_on
FROM arrivals GROUP BY party_id HAVING n_brands > 1
"""

STREAM_HIT_MONITOR = f"""
WITH {USABLE_ROWS}, {SELECTED_BRANDS}
SELECT txn_day, count(*) AS purchases, count(*) FILTER (pos < 10) AS hits, hits / purchases AS hit_rate
FROM usable JOIN selected USING (brand) JOIN party_map USING (party_id)
SEMI JOIN saved_rankings USING (cust_id) LEFT JOIN saved_rankings r USING (cust_id, brand_id)
WHERE txn > 0 AND txn_day IS NOT NULL GROUP BY txn_day
"""

STREAM_REFRESH_OFFERS = f"""
WITH {USABLE_ROWS},
bought AS (
    SELECT DISTINCT cust_id, brand_id, true AS used
    FROM usable JOIN party_map USING (party_id) JOIN brand_map USING (brand) WHERE txn > 0
)
SELECT cust_id, coalesce((list(brand_id ORDER BY pos) FILTER (used IS NULL))[1:3], []) AS offers,
       count(used) AS n_bought
FROM saved_rankings LEFT JOIN bought USING (cust_id, brand_id) GROUP BY cust_id
"""
