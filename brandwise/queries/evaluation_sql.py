"""SQL equivalents of the queries in :mod:`brandwise.queries.evaluation`."""

from brandwise.queries.common_sql import (
    BEST_SELLERS,
    CUTOFFS,
    MODEL_RANKING,
    SELECTED_BRANDS,
    SPLITS,
)

PURCHASES = f"""{MODEL_RANKING}, {SPLITS}, {CUTOFFS},
bought AS (SELECT cust_id, brand_id FROM valid SEMI JOIN selected USING (brand_id)),
history AS (SELECT cust_id, brand_id, txn FROM train SEMI JOIN selected USING (brand_id)),
selection AS (SELECT count(*) AS k FROM selected)"""

# Each fragment defines two CTEs: "ranking" (the ranking to evaluate) and "owners" (customers who have a ranking).
SAVED_LISTS = """
ranking AS (SELECT * FROM saved_rankings), owners AS (SELECT cust_id FROM saved_rankings)"""
MODEL_LISTS = """
ranking AS (SELECT * FROM model_ranking), owners AS (SELECT cust_id FROM customer_factors)"""
BEST_SELLER_LISTS = f"""{BEST_SELLERS},
ranking AS (SELECT * FROM bought JOIN best_sellers USING (brand_id)), owners AS (SELECT cust_id FROM bought)"""

HIT_RATES = """
flags AS (
    SELECT cust_id, brand_id, pos, txn IS NULL AS is_new
    FROM bought LEFT JOIN ranking USING (cust_id, brand_id) LEFT JOIN history USING (cust_id, brand_id)
    WHERE cust_id IN (SELECT cust_id FROM history) AND cust_id IN (SELECT cust_id FROM owners)
),
customer_rates AS (
    SELECT cust_id, n, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_repeat,
           count(*) FILTER (is_new AND pos < n) / nullif(n_new, 0) AS new_rate,
           count(*) FILTER (NOT is_new AND pos < n) / nullif(n_repeat, 0) AS repeat_rate,
           CASE WHEN n_repeat > 0 THEN count(*) FILTER (pos < n) / count(*) END AS all_rate
    FROM flags, cutoffs GROUP BY cust_id, n
),
rates AS (
    SELECT n, avg(r.new_rate) AS new_rate, avg(r.repeat_rate) AS repeat_rate, avg(r.all_rate) AS all_rate,
           count(r.new_rate) AS new_customers, count(r.repeat_rate) AS repeat_customers
    FROM cutoffs LEFT JOIN customer_rates r USING (n) GROUP BY n
)"""

RANKS = """
history_order AS (
    SELECT cust_id, brand_id, row_number() OVER (PARTITION BY cust_id ORDER BY txn, brand_id) - 1 AS place FROM train
),
history_places AS (
    SELECT cust_id, brand_id, place IS NOT NULL AS in_history, coalesce(place, k / 2) AS pos
    FROM selection, bought SEMI JOIN train USING (cust_id) LEFT JOIN history_order USING (cust_id, brand_id)
),
ranks AS (
    SELECT cust_id, count(*) AS n_valid, count(*) - count(m.pos) AS n_unscored,
           avg(m.pos) / k AS model_rank, avg(h.pos) / k AS benchmark_rank
    FROM selection, bought
    LEFT JOIN model_ranking m USING (cust_id, brand_id) LEFT JOIN history_places h USING (cust_id, brand_id)
    GROUP BY cust_id, k
)"""

RANK_AND_BENCHMARK = f"WITH {PURCHASES}, {RANKS} SELECT * FROM ranks"

BENCHMARK_POSITIONS = f"WITH {PURCHASES}, {RANKS} SELECT * FROM history_places"

RANK_POSITIONS = f"""
WITH {PURCHASES}
SELECT cust_id, brand_id, pos
FROM bought SEMI JOIN customer_factors USING (cust_id) LEFT JOIN model_ranking USING (cust_id, brand_id)
"""

EVALUATE_SAVED_MODEL = f"""
WITH {PURCHASES}, {RANKS}, {MODEL_LISTS}, {HIT_RATES}
SELECT 'model_rank' AS metric, 0 AS n, avg(model_rank) AS metric_value, count(model_rank) AS customers FROM ranks
UNION ALL SELECT 'benchmark_rank', 0, avg(benchmark_rank), count(benchmark_rank) FROM ranks
UNION ALL SELECT 'new_rate', n, new_rate, new_customers FROM rates
UNION ALL SELECT 'repeat_rate', n, repeat_rate, repeat_customers FROM rates
UNION ALL SELECT 'all_rate', n, all_rate, repeat_customers FROM rates
"""

EVALUATE_MLLIB_MODEL = f"""
WITH customer_factors AS (SELECT * FROM main.customer_factors WHERE try_cast(cust_id AS INTEGER) IS NOT NULL),
     brand_factors AS (SELECT * FROM main.brand_factors WHERE try_cast(brand_id AS INTEGER) IS NOT NULL)
SELECT * FROM ({EVALUATE_SAVED_MODEL})
"""

RECALL_AT_CUTOFFS = f"WITH {PURCHASES}, {SAVED_LISTS}, {HIT_RATES} SELECT * FROM rates"

RECALL_FROM_TEXT_EXPORTS = RECALL_AT_CUTOFFS

POPULARITY_BASELINE_RECALL = (
    f"WITH {PURCHASES}, {BEST_SELLER_LISTS}, {HIT_RATES} SELECT * FROM rates"
)

VALIDATION_HIT_FLAGS = (
    f"WITH {PURCHASES}, {SAVED_LISTS}, {HIT_RATES} SELECT * FROM flags"
)

EVALUATION_COVERAGE = f"""
WITH {PURCHASES},
marked AS (
    SELECT cust_id,
           CASE WHEN brand_id NOT IN (SELECT brand_id FROM selected) THEN 'not_selected'
                WHEN cust_id NOT IN (SELECT cust_id FROM saved_rankings) THEN 'no_list'
                WHEN cust_id NOT IN (SELECT cust_id FROM history) THEN 'no_history'
                WHEN pos IS NULL THEN 'unlisted' ELSE 'listed' END AS outcome
    FROM valid LEFT JOIN saved_rankings USING (cust_id, brand_id)
)
SELECT outcome, count(*) AS purchases, count(DISTINCT cust_id) AS customers FROM marked GROUP BY outcome
"""

HIT_RATES_BY_CUSTOMER = f"""
WITH {PURCHASES}, {SAVED_LISTS}, {HIT_RATES} SELECT * EXCLUDE (n) FROM customer_rates WHERE n = 10
"""

RECALL_BY_BRAND = f"""
WITH {PURCHASES}, {SAVED_LISTS}, {HIT_RATES}
SELECT brand_id, count(*) FILTER (is_new) AS new_buyers, count(*) FILTER (NOT is_new) AS repeat_buyers,
       count(*) FILTER (is_new AND pos < 10) / nullif(new_buyers, 0) AS new_rate,
       count(*) FILTER (NOT is_new AND pos < 10) / nullif(repeat_buyers, 0) AS repeat_rate
FROM flags GROUP BY brand_id
"""

RECALL_BY_ACTIVITY_BAND = f"""
WITH {PURCHASES}, {SAVED_LISTS}, {HIT_RATES},
bands AS (SELECT cust_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM train GROUP BY cust_id)
SELECT band, count(*) AS customers, avg(new_rate) AS new_rate, avg(repeat_rate) AS repeat_rate
FROM customer_rates JOIN bands USING (cust_id) WHERE n = 10 GROUP BY band
"""

RANKING_QUALITY_METRICS = f"""
WITH {PURCHASES},
numbered AS (
    SELECT cust_id, pos, row_number() OVER (PARTITION BY cust_id ORDER BY pos NULLS LAST) AS hit_number
    FROM bought SEMI JOIN saved_rankings USING (cust_id) LEFT JOIN saved_rankings r USING (cust_id, brand_id)
),
by_customer AS (
    SELECT cust_id, n, least(count(*), n) AS possible, count(*) FILTER (pos < n) AS hits,
           coalesce(max(1 / (pos + 1)) FILTER (pos < n), 0) AS reciprocal,
           coalesce(sum(hit_number / (pos + 1)) FILTER (pos < n), 0) AS precisions,
           coalesce(sum(1 / log2(pos + 2)) FILTER (pos < n), 0) AS gain
    FROM numbered, cutoffs GROUP BY cust_id, n
),
ideal AS (SELECT i AS possible, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS ideal_gain FROM range(1, 201) r(i))
SELECT n, count(cust_id) AS customers, avg(hits / n) AS precision_at_n, avg(reciprocal) AS reciprocal_rank,
       avg(precisions / possible) AS average_precision, avg(gain / ideal_gain) AS ndcg
FROM cutoffs LEFT JOIN by_customer USING (n) LEFT JOIN ideal USING (possible) GROUP BY n
"""

HISTORY_BENCHMARK_VARIANTS = f"""
WITH {PURCHASES},
variants AS (
    SELECT * FROM (VALUES ('asc', 1), ('desc', -1)) d(direction, sign), (VALUES ('all'), ('selected')) s(brand_scope)
),
ordered AS (
    SELECT direction, brand_scope, cust_id, brand_id,
           row_number() OVER (PARTITION BY direction, brand_scope, cust_id ORDER BY sign * txn, brand_id) - 1 AS pos
    FROM variants, train WHERE brand_scope = 'all' OR brand_id IN (SELECT brand_id FROM selected)
),
by_customer AS (
    SELECT direction, brand_scope, cust_id, avg(coalesce(pos, k / 2) / k) AS value
    FROM (SELECT * FROM variants, selection, bought SEMI JOIN train USING (cust_id))
    LEFT JOIN ordered USING (direction, brand_scope, cust_id, brand_id) GROUP BY ALL
)
SELECT direction, brand_scope, avg(value) AS benchmark_rank, count(value) AS customers
FROM variants LEFT JOIN by_customer USING (direction, brand_scope) GROUP BY ALL
"""

COMPARE_MODEL_WITH_SAVED_LISTS = f"""
WITH {PURCHASES},
by_customer AS (
    SELECT cust_id, n, count(*) FILTER (m.pos < n) / count(*) AS model, count(*) FILTER (s.pos < n) / count(*) AS saved
    FROM cutoffs, bought
    LEFT JOIN model_ranking m USING (cust_id, brand_id) LEFT JOIN saved_rankings s USING (cust_id, brand_id)
    WHERE cust_id IN (SELECT cust_id FROM customer_factors INTERSECT SELECT cust_id FROM saved_rankings)
    GROUP BY cust_id, n
)
SELECT n, count(cust_id) AS customers, avg(model) AS model_recall, avg(saved) AS saved_recall,
       count(*) FILTER (model > saved) AS wins, count(*) FILTER (model < saved) AS losses,
       stddev_samp(model - saved) / sqrt(customers) AS std_error
FROM cutoffs LEFT JOIN by_customer USING (n) GROUP BY n
"""

RANKING_DRIFT = f"""
WITH {MODEL_RANKING}
SELECT cust_id, count(m.pos) AS common_brands, avg(abs(m.pos - s.pos)) AS mean_shift,
       count(*) FILTER (m.pos < 10 AND s.pos < 10) AS top10_overlap,
       count(*) FILTER (m.pos = 0 AND s.pos = 0) > 0 AS same_first
FROM saved_rankings s SEMI JOIN customer_factors USING (cust_id) LEFT JOIN model_ranking m USING (cust_id, brand_id)
GROUP BY cust_id
"""

BRAND_EXPOSURE = f"""
WITH {SELECTED_BRANDS}, {SPLITS},
counts AS (
    SELECT brand_id,
           (SELECT count(*) FROM saved_rankings r WHERE r.brand_id = s.brand_id AND pos < 10) AS shown,
           (SELECT avg(pos) FROM saved_rankings r WHERE r.brand_id = s.brand_id AND pos < 10) AS mean_pos,
           (SELECT count(*) FROM valid v WHERE v.brand_id = s.brand_id AND txn > 0) AS buyers
    FROM selected s
)
SELECT *, shown / nullif(sum(shown) OVER (), 0) AS shown_share, buyers / nullif(sum(buyers) OVER (), 0) AS buyer_share
FROM counts
"""

CATALOGUE_COVERAGE = f"""
WITH {PURCHASES},
shares AS (
    SELECT n, brand_id, count(*) AS shown, shown / sum(shown) OVER (PARTITION BY n) AS share
    FROM cutoffs, saved_rankings SEMI JOIN selected USING (brand_id) WHERE pos < n GROUP BY n, brand_id
)
SELECT n, coalesce(sum(shown), 0)::BIGINT AS entries, count(brand_id) AS brands, brands / nullif(k, 0) AS coverage,
       1 / sum(share * share) AS effective_brands
FROM selection, cutoffs LEFT JOIN shares USING (n) GROUP BY n, k
"""

PURCHASE_LISTS = f"""
WITH {SELECTED_BRANDS}
SELECT split, cust_id, list(brand_id ORDER BY txn, brand_id) AS brands
FROM interactions WHERE split = 'train' OR brand_id IN (SELECT brand_id FROM selected) GROUP BY split, cust_id
"""
