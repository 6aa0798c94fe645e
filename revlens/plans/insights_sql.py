"""DuckDB statements of what the analyses in ``insights`` return, over views of the landed tables."""

from revlens.plans.catalog_sql import FACTS_PRELUDE, REVIEW_CATEGORY

ITEM_RATING_BURSTS = """
WITH lines AS (
  SELECT DISTINCT reviewer_id, item_id, rating, rated_at FROM app_ratings WHERE rated_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(rated_at > lag(rated_at) OVER (PARTITION BY item_id ORDER BY rated_at) + INTERVAL 24 HOUR, true) AS starts FROM lines
), runs AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY item_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING) AS run FROM marked
), whole AS (
  SELECT item_id, count(rating) AS stars, count(*) FILTER (WHERE rating = 5) AS fives FROM lines GROUP BY 1
), found AS (
  SELECT item_id, run, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n, count(DISTINCT reviewer_id) AS reviewers,
         count(rating) AS stars, count(*) FILTER (WHERE rating = 5) AS fives
  FROM runs GROUP BY 1, 2 HAVING count(DISTINCT reviewer_id) >= 3)
SELECT item_id, started_at, ended_at, n, reviewers, 100.0::DOUBLE * f.fives / nullif(f.stars, 0),
       100.0::DOUBLE * (w.fives - f.fives) / nullif(w.stars - f.stars, 0)
FROM found f JOIN whole w USING (item_id)"""

REVIEWER_RETENTION_BY_FIRST_MONTH = FACTS_PRELUDE + """, months AS (
  SELECT DISTINCT reviewer_id, CAST(date_trunc('month', review_date) AS DATE) AS month FROM facts WHERE review_date IS NOT NULL
), first AS (SELECT reviewer_id, min(month) AS first_month FROM months GROUP BY 1)
SELECT first_month, month, (SELECT count(*) FROM first g WHERE g.first_month = f.first_month), count(DISTINCT reviewer_id),
       100.0::DOUBLE * count(DISTINCT reviewer_id) / (SELECT count(*) FROM first g WHERE g.first_month = f.first_month)
FROM months JOIN first f USING (reviewer_id) GROUP BY first_month, month"""

REPORT_CUBE = FACTS_PRELUDE + """, dated AS (
  SELECT category, brand, year(review_date)::INTEGER AS year, month(review_date)::INTEGER AS month, price, rating FROM facts)
SELECT category, brand, year, month, grouping(category) = 1, grouping(brand) = 1, grouping(year) = 1, grouping(month) = 1,
       count(*), CAST(sum(price) AS DECIMAL(22,2)), avg(rating)
FROM dated GROUP BY CUBE (category, brand, year, month) HAVING count(*) > 0"""

SHARED_AUDIENCES = FACTS_PRELUDE + """, people AS (SELECT DISTINCT category, reviewer_id FROM facts
), sizes AS (SELECT category, count(*) AS reviewers FROM people GROUP BY 1)
SELECT a.category, b.category, a.reviewers, b.reviewers,
       (SELECT count(*) FROM people p JOIN people q USING (reviewer_id) WHERE p.category = a.category AND q.category = b.category)
FROM sizes a JOIN sizes b ON a.category < b.category"""

LANDING_TO_FACTS_AUDIT = FACTS_PRELUDE + f""", lines AS (
  SELECT {REVIEW_CATEGORY} AS category, asin, (SELECT count(*) FROM products p WHERE p.item_id = asin) AS kept,
         asin IN (SELECT asin FROM product_meta WHERE asin IS NOT NULL) AS listed
  FROM review_texts
), traced AS (
  SELECT *, CASE WHEN category IS NULL THEN 'no_category' WHEN NOT listed THEN 'no_product'
                 WHEN kept = 0 THEN 'incomplete_product' ELSE 'in_facts' END AS outcome FROM lines)
SELECT category, outcome, count(*), CAST(sum(CASE WHEN outcome = 'in_facts' THEN kept ELSE 0 END) AS BIGINT) FROM traced GROUP BY 1, 2"""

# Positions are ranks plus half of the further equal values.
SALES_PROXY_CHECK = FACTS_PRELUDE + """, listings AS (
  SELECT asin, unnest(map_entries(salesRank::JSON::MAP(VARCHAR, BIGINT))) AS named FROM product_meta WHERE salesRank IS NOT NULL
), ranked AS (SELECT named.key AS rank_category, asin, min(named.value) AS rank FROM listings GROUP BY 1, 2
), totals AS (SELECT item_id, count(*) AS n, sum(price) AS sales FROM facts GROUP BY 1
), rated AS (
  SELECT rank_category, rank, coalesce(n, 0) AS n, coalesce(sales, 0) AS sales FROM ranked LEFT JOIN totals ON item_id = asin
), placed AS (
  SELECT rank_category,
         rank() OVER (PARTITION BY rank_category ORDER BY rank) + count(*) OVER (PARTITION BY rank_category, rank) / 2.0 AS r,
         rank() OVER (PARTITION BY rank_category ORDER BY n) + count(*) OVER (PARTITION BY rank_category, n) / 2.0 AS n,
         rank() OVER (PARTITION BY rank_category ORDER BY sales) + count(*) OVER (PARTITION BY rank_category, sales) / 2.0 AS s
  FROM rated)
SELECT rank_category, count(*),
       CASE WHEN min(r) < max(r) AND min(n) < max(n) THEN round(corr(n, r), 4) END,
       CASE WHEN min(r) < max(r) AND min(s) < max(s) THEN round(corr(s, r), 4) END
FROM placed GROUP BY 1"""

RATINGS_WITHOUT_SUSPECTS = FACTS_PRELUDE + """, gaps AS (
  SELECT reviewer_id, coalesce(review_date - lag(review_date) OVER (PARTITION BY reviewer_id ORDER BY review_date), 0) AS gap FROM candidate_rows
), suspicious AS (SELECT reviewer_id FROM gaps GROUP BY 1 HAVING avg(gap) < 20
), rated AS (SELECT item_id, rating, reviewer_id IN (SELECT reviewer_id FROM suspicious) AS suspect FROM scoped WHERE rating IS NOT NULL)
SELECT item_id, count(*), avg(rating), count(*) FILTER (WHERE suspect), avg(rating) FILTER (WHERE NOT suspect) FROM rated GROUP BY 1"""
