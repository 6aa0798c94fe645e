"""Independent SQL statements of what the catalog's analyses return.

They run on DuckDB over the landed tables registered as views named
``review_texts``, ``review_ratings`` and ``product_meta``, and serve as a second
implementation to check the Spark plans against. Each constant starts from the
same prelude, which restates ingestion and the fact table in SQL.
"""

from __future__ import annotations

# Category of a review line: the path text after the last 'reviews_' up to '_5.json'.
REVIEW_CATEGORY = """CASE WHEN instr(source_file, 'reviews_') > 0
               AND instr(string_split(source_file, 'reviews_')[-1], '_5.json') > 0
              THEN substr(string_split(source_file, 'reviews_')[-1], 1,
                          instr(string_split(source_file, 'reviews_')[-1], '_5.json') - 1) END"""

# UTC day of the epoch seconds in unixReviewTime.
REVIEW_DAY = "CAST(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS DATE)"

# The review lines, product rows and fact table, restated in SQL.
FACTS_PRELUDE = """
WITH review_rows AS (
  SELECT reviewerID AS reviewer_id, asin AS item_id, reviewerName AS reviewer_name, helpful,
         reviewText AS review_text, CAST(overall AS DOUBLE) AS rating, summary,
         {REVIEW_DAY} AS review_date,
         {REVIEW_CATEGORY} AS category
  FROM review_texts
), reviews AS (
  SELECT * FROM review_rows WHERE category IS NOT NULL
), products AS (
  SELECT asin AS item_id, title, CAST(price AS DECIMAL(12,2)) AS price, brand,
         replace(replace(to_json(try(from_json(categories, '[["VARCHAR"]]'))), '[[', ''), ']]', '') AS categories
  FROM product_meta
  WHERE asin IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL AND brand IS NOT NULL
    AND try(from_json(categories, '[["VARCHAR"]]')) IS NOT NULL
), facts AS (
  SELECT r.item_id, r.reviewer_id, r.reviewer_name, r.helpful, r.rating, r.summary, r.review_date,
         r.category, p.title, p.price, p.brand, p.categories
  FROM reviews r JOIN products p ON r.item_id = p.item_id
), scoped AS (
  SELECT *, CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month
  FROM facts WHERE review_date BETWEEN DATE '2003-01-01' AND DATE '2015-12-31'
), title_scoped AS (
  SELECT *, CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month
  FROM facts WHERE category = 'Home_Electronics'
   AND review_date BETWEEN DATE '2005-01-01' AND DATE '2012-12-31'
), profile AS (
  SELECT reviewer_id, count(rating) AS n, count(*) FILTER (WHERE rating = 5.0) AS n_five,
         100.0::DOUBLE * count(*) FILTER (WHERE rating = 5.0) / count(rating) AS pct_five
  FROM scoped GROUP BY reviewer_id HAVING count(*) FILTER (WHERE rating = 5.0) > 0
), candidates AS (
  SELECT * FROM profile
  WHERE n >= (SELECT avg(n) FROM profile) AND n > 50 AND pct_five > 70
), candidate_rows AS (
  SELECT * FROM scoped WHERE reviewer_id IN (SELECT reviewer_id FROM candidates)
), dominant AS (
  SELECT substr(summary, 1, 10) AS prefix, count(*) AS n FROM candidate_rows
  WHERE summary IS NOT NULL GROUP BY 1 ORDER BY n DESC, prefix LIMIT 1
), prime AS (
  SELECT c.reviewer_id, d.prefix, count(*) AS n
  FROM candidate_rows c JOIN dominant d ON substr(c.summary, 1, 10) = d.prefix
  GROUP BY 1, 2 ORDER BY n DESC, c.reviewer_id LIMIT 1
), history AS (
  SELECT item_id, reviewer_id, reviewer_name, helpful, rating, summary, review_date, category,
         title, price, brand, categories
  FROM scoped WHERE reviewer_id IN (SELECT reviewer_id FROM prime)
), intervals AS (
  SELECT reviewer_id, review_date,
         lag(review_date) OVER (PARTITION BY reviewer_id ORDER BY review_date) AS prev_date,
         CAST(coalesce(review_date - lag(review_date) OVER (PARTITION BY reviewer_id ORDER BY review_date), 0) AS INTEGER) AS gap_days,
         CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month
  FROM history
), verdict AS (
  SELECT reviewer_id, avg(gap_days) AS avg_gap_days, CAST(max(gap_days) AS INTEGER) AS max_gap_days,
         avg(gap_days) < 20 AS suspicious
  FROM intervals GROUP BY reviewer_id
), brand_years AS (
  SELECT brand, year, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales,
         CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
  FROM scoped GROUP BY brand, year
), month_counts AS (
  SELECT category, CAST(month(review_date) AS INTEGER) AS month, count(*) AS n
  FROM facts WHERE review_date IS NOT NULL GROUP BY 1, 2
), common_months AS (
  SELECT month FROM month_counts GROUP BY month
  HAVING count(*) = (SELECT count(DISTINCT category) FROM facts)
), matrix AS (
  SELECT m.month, m.category, m.n FROM month_counts m JOIN common_months USING (month)
), pairs AS (
  SELECT a.category AS category_a, b.category AS category_b,
         round(CASE WHEN stddev_pop(a.n) = 0 OR stddev_pop(b.n) = 0 THEN NULL
                    ELSE covar_pop(a.n, b.n) / (stddev_pop(a.n) * stddev_pop(b.n)) END, 4) AS corr
  FROM matrix a JOIN matrix b ON a.month = b.month AND a.category <> b.category
  GROUP BY 1, 2
), shares AS (
  SELECT reviewer_id, category, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS spend,
         100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY reviewer_id) AS pct_reviews,
         CASE WHEN sum(sum(price)) OVER (PARTITION BY reviewer_id) = 0 THEN NULL
              ELSE 100.0::DOUBLE * CAST(sum(price) AS DOUBLE)
                   / CAST(sum(sum(price)) OVER (PARTITION BY reviewer_id) AS DOUBLE) END AS pct_spend
  FROM facts GROUP BY reviewer_id, category
)
""".replace("{REVIEW_DAY}", REVIEW_DAY).replace("{REVIEW_CATEGORY}", REVIEW_CATEGORY)

INGEST_PRODUCTS = FACTS_PRELUDE + "SELECT item_id, title, price, brand, categories FROM products"

INGEST_RATINGS = """
SELECT reviewer_id, item_id, CAST(rating AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(unixReviewTime, '[+-]?[0-9]+')
            THEN CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(unixReviewTime AS BIGINT) / 86400) AS INTEGER) AS DATE)
       END AS review_date,
       CASE WHEN instr(source_file, 'ratings_') > 0
            THEN split_part(string_split(source_file, 'ratings_')[-1], '.', 1) END AS category
FROM review_ratings
"""

INGEST_REVIEWS = FACTS_PRELUDE + """
SELECT reviewer_id, item_id, reviewer_name, helpful, review_text, rating, summary, review_date, category
FROM reviews"""

BUILD_REVIEW_FACTS = FACTS_PRELUDE + "SELECT * FROM facts"

# A JSON array of two JSON integers, JSON blanks around each part.
_VOTE_PAIR = r"[ \t\n\r]*\[[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*,[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*\][ \t\n\r]*"

PARSE_HELPFUL_VOTES = FACTS_PRELUDE + f"""
SELECT item_id, reviewer_id, helpful,
       CASE WHEN ok THEN h END AS votes_helpful, CASE WHEN ok THEN t END AS votes_total
FROM (
  SELECT *, h IS NOT NULL AND t IS NOT NULL AND regexp_full_match(helpful, '{_VOTE_PAIR}') AS ok
  FROM (
    SELECT item_id, reviewer_id, helpful,
           TRY_CAST(regexp_extract(helpful, '^{_VOTE_PAIR}$', 1) AS INTEGER) AS h,
           TRY_CAST(regexp_extract(helpful, '^{_VOTE_PAIR}$', 2) AS INTEGER) AS t
    FROM facts))"""

SCOPE_REVIEWS = FACTS_PRELUDE + """
SELECT item_id, reviewer_id, rating, review_date, category, title, price, brand, year, month FROM title_scoped"""

DISTINCT_CATEGORIES = FACTS_PRELUDE + "SELECT DISTINCT category FROM facts"

REVIEW_LINE_DEDUP = """
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime,
       source_file, min(landed_at) AS landed_at
FROM review_texts
GROUP BY ALL"""

RATINGS_LINE_VALIDATION = """
SELECT * FROM (
  SELECT reviewer_id, item_id, unixReviewTime, source_file,
         CASE WHEN unixReviewTime IS NULL OR NOT regexp_full_match(unixReviewTime, '[+-]?[0-9]+') THEN 'bad_time'
              WHEN instr(source_file, 'ratings_') = 0 THEN 'no_category'
              WHEN rating IS NULL THEN 'no_rating' END AS reason
  FROM review_ratings)
WHERE reason IS NOT NULL"""

CATEGORY_RATING_REPORT = FACTS_PRELUDE + """
SELECT category, count(*) AS n, avg(rating) AS avg_rating FROM scoped GROUP BY category"""

RATING_BY_CATEGORY_YEAR = FACTS_PRELUDE + """
SELECT category, year, count(*) AS n, avg(rating) AS avg_rating FROM scoped GROUP BY category, year"""

RATING_BY_CATEGORY_YEAR_MONTH = FACTS_PRELUDE + """
SELECT category, year, month, count(*) AS n, avg(rating) AS avg_rating FROM scoped GROUP BY ALL"""

TITLE_RATING_REPORT = FACTS_PRELUDE + """
SELECT title, count(*) AS n, avg(rating) AS avg_rating FROM title_scoped GROUP BY title"""

RATING_BY_TITLE_YEAR = FACTS_PRELUDE + """
SELECT title, year, count(*) AS n, avg(rating) AS avg_rating FROM title_scoped GROUP BY title, year"""

RATING_BY_TITLE_MONTH = FACTS_PRELUDE + """
SELECT title, month, count(*) AS n, avg(rating) AS avg_rating FROM title_scoped GROUP BY title, month"""

_SCORE = """CASE WHEN rating IN (4, 5) THEN 1 WHEN rating IN (2, 3) THEN 0 WHEN rating IN (0, 1) THEN -1 END"""

ITEM_NET_SCORE = FACTS_PRELUDE + f"""
SELECT item_id, CAST(sum({_SCORE}) AS BIGINT) AS net_score FROM facts
WHERE {_SCORE} IS NOT NULL GROUP BY item_id"""

CATEGORY_NET_SCORE = FACTS_PRELUDE + f"""
SELECT category, CAST(sum({_SCORE}) AS BIGINT) AS net_score FROM facts
WHERE {_SCORE} IS NOT NULL GROUP BY category"""

CATEGORY_RATING_RANKING = FACTS_PRELUDE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, category) AS INTEGER) AS rank, category, n, avg_rating
FROM (SELECT category, count(*) AS n, avg(rating) AS avg_rating FROM scoped GROUP BY category)"""

CATEGORY_RATING_TREND = FACTS_PRELUDE + """
SELECT month AS period, avg(rating) AS avg_rating FROM scoped
WHERE category = 'Books_and_Journals' AND year = 2012 GROUP BY month"""

TITLE_LEADERBOARD = FACTS_PRELUDE + """
SELECT title, count(*) AS n, avg(rating) AS avg_rating FROM title_scoped GROUP BY title
ORDER BY n DESC, title LIMIT 20 OFFSET 1"""

REPORT_PAGE = FACTS_PRELUDE + """
SELECT year, month, count(*) AS n, avg(rating) AS avg_rating FROM scoped
WHERE category = 'Home_Electronics' GROUP BY year, month
ORDER BY year DESC, month DESC LIMIT 10"""

_ITEM_PROFILE = """
SELECT item_id, count(*) AS n, avg(rating) AS avg_rating, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM facts GROUP BY item_id"""

_CATEGORY_PROFILE = """
SELECT category, count(*) AS n, avg(rating) AS avg_rating, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM facts GROUP BY category"""

PRICE_RATING_BY_ITEM = FACTS_PRELUDE + _ITEM_PROFILE

PRICE_RATING_BY_CATEGORY = FACTS_PRELUDE + _CATEGORY_PROFILE

PRICE_THRESHOLD = FACTS_PRELUDE + f"""
SELECT min(avg_price) AS min_price, max(avg_price) AS max_price,
       min(avg_price) + 0.75 * (max(avg_price) - min(avg_price)) AS threshold
FROM ({_ITEM_PROFILE})"""


def _tiers(profile: str) -> str:
    return f"""
, profile_rows AS ({profile})
, cut AS (SELECT min(avg_price) + 0.75 * (max(avg_price) - min(avg_price)) AS t FROM profile_rows)
SELECT p.*, CASE WHEN avg_price > t THEN 'high' WHEN avg_price < t THEN 'low' END AS tier
FROM profile_rows p, cut"""


ITEM_PRICE_TIERS = FACTS_PRELUDE + _tiers(_ITEM_PROFILE)

CATEGORY_PRICE_TIERS = FACTS_PRELUDE + _tiers(_CATEGORY_PROFILE)

POPULARITY_REPORT = FACTS_PRELUDE + """
SELECT category, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped GROUP BY category"""

SALES_BY_CATEGORY_YEAR = FACTS_PRELUDE + """
SELECT category, year, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped GROUP BY category, year"""

SALES_BY_CATEGORY_YEAR_MONTH = FACTS_PRELUDE + """
SELECT category, year, month, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped GROUP BY ALL"""

_TOP_TITLES = "SELECT title, count(*) AS n FROM scoped GROUP BY title ORDER BY n DESC, title LIMIT 10"

TOP_TITLES = FACTS_PRELUDE + _TOP_TITLES

TOP_TITLES_BY_YEAR = FACTS_PRELUDE + f"""
SELECT title, year, count(*) AS n FROM scoped
WHERE title IN (SELECT title FROM ({_TOP_TITLES})) GROUP BY title, year"""

TOP_TITLES_BY_MONTH = FACTS_PRELUDE + f"""
SELECT title, month, count(*) AS n FROM scoped
WHERE title IN (SELECT title FROM ({_TOP_TITLES})) GROUP BY title, month"""

TOP_CATEGORIES = FACTS_PRELUDE + """
SELECT category, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped GROUP BY category
ORDER BY n DESC, category LIMIT 20"""

CATEGORY_SALES_TREND = FACTS_PRELUDE + """
SELECT year, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped
WHERE category = 'Books_and_Journals' GROUP BY year"""

MONTHLY_SALES_DRILLDOWN = FACTS_PRELUDE + """
SELECT category, month, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped
WHERE year = 2012 GROUP BY category, month"""

BRAND_EFFECT_REPORT = FACTS_PRELUDE + "SELECT brand, year, n, sales, avg_price FROM brand_years"

BRAND_SALES_BY_YEAR = FACTS_PRELUDE + "SELECT brand, year, n, sales FROM brand_years"

BRAND_SALES_BY_YEAR_MONTH = FACTS_PRELUDE + """
SELECT brand, year, month, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales FROM scoped GROUP BY ALL"""

BRAND_VS_UNBRANDED = FACTS_PRELUDE + """
SELECT category,
       count(*) FILTER (WHERE brand <> '') AS n_branded,
       CAST(sum(price) FILTER (WHERE brand <> '') AS DOUBLE) / count(*) FILTER (WHERE brand <> '') AS avg_price_branded,
       count(*) FILTER (WHERE brand = '') AS n_unbranded,
       CAST(sum(price) FILTER (WHERE brand = '') AS DOUBLE) / count(*) FILTER (WHERE brand = '') AS avg_price_unbranded
FROM scoped GROUP BY category
HAVING count(*) FILTER (WHERE brand <> '') > 0 AND count(*) FILTER (WHERE brand = '') > 0"""

_ITEMS_BY_BRAND = """
SELECT item_id, brand, count(*) AS n,
       CAST(sum(sum(price)) OVER (PARTITION BY item_id) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY item_id) AS avg_price
FROM scoped WHERE category = 'Kitchen_and_Dining' GROUP BY item_id, brand"""

BRANDED_ITEMS = FACTS_PRELUDE + f"SELECT * FROM ({_ITEMS_BY_BRAND}) WHERE brand <> ''"

UNBRANDED_ITEMS = FACTS_PRELUDE + f"SELECT * FROM ({_ITEMS_BY_BRAND}) WHERE brand = ''"


def _brand_totals(where: str, year_filter: str) -> str:
    return f"""
, by_year AS (
  SELECT brand, year, count(*) AS n, sum(price) AS sales FROM scoped WHERE {where} GROUP BY brand, year
), kept AS (SELECT * FROM by_year WHERE {year_filter}
), totals AS (
  SELECT brand, CAST(sum(n) AS BIGINT) AS n, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
         CAST(sum(sales) AS DOUBLE) / sum(n) AS avg_price,
         sum(CAST(sales AS DOUBLE) / n ORDER BY year) AS sum_yearly_avg_price
  FROM kept GROUP BY brand
)
"""


BRAND_LEADERBOARD = FACTS_PRELUDE + _brand_totals("TRUE", "year = 2012") + """
SELECT * FROM totals ORDER BY n DESC, brand LIMIT 20 OFFSET 1"""

CATEGORY_BRAND_LEADERBOARD = FACTS_PRELUDE + _brand_totals("category = 'Kitchen_and_Dining'", "year = 2012") + """
SELECT * FROM totals ORDER BY n DESC, brand LIMIT 20 OFFSET 1"""

BRAND_VOLUME_VS_PRICE = FACTS_PRELUDE + _brand_totals("TRUE", "TRUE") + """
SELECT brand, n, avg_price, sum_yearly_avg_price FROM totals"""

BRAND_TIMELINE = FACTS_PRELUDE + """
, leader AS (
  SELECT brand FROM scoped WHERE category = 'Home_Electronics' GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1
)
SELECT month AS period, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales
FROM scoped WHERE category = 'Home_Electronics' AND year = 2012 AND brand IN (SELECT brand FROM leader)
GROUP BY month"""

REVIEWER_CATEGORY_SHARE = FACTS_PRELUDE + "SELECT * FROM shares"

MOST_ACTIVE_REVIEWER = FACTS_PRELUDE + """
SELECT * FROM shares WHERE reviewer_id =
  (SELECT reviewer_id FROM facts GROUP BY reviewer_id ORDER BY count(*) DESC, reviewer_id LIMIT 1)"""

TOP_SPENDING_REVIEWER = FACTS_PRELUDE + """
SELECT reviewer_id, category, spend, pct_spend FROM shares WHERE reviewer_id =
  (SELECT reviewer_id FROM facts GROUP BY reviewer_id ORDER BY sum(price) DESC, reviewer_id LIMIT 1)"""

BROADEST_REVIEWER = FACTS_PRELUDE + """
SELECT reviewer_id, category, n, spend, pct_reviews FROM shares WHERE reviewer_id =
  (SELECT reviewer_id FROM facts GROUP BY reviewer_id ORDER BY count(DISTINCT category) DESC, reviewer_id LIMIT 1)"""

PRIME_SUSPECT_SHARE = FACTS_PRELUDE + "SELECT * FROM shares WHERE reviewer_id IN (SELECT reviewer_id FROM prime)"

CATEGORY_MONTH_MATRIX = FACTS_PRELUDE + "SELECT month, category, n FROM matrix"

CATEGORY_CORRELATION = FACTS_PRELUDE + "SELECT category_a, category_b, corr FROM pairs"

CORRELATION_PROFILE = FACTS_PRELUDE + """
SELECT category_b AS other_category, corr FROM pairs WHERE category_a = 'Home_Electronics'"""

FIVE_STAR_PROFILE = FACTS_PRELUDE + "SELECT reviewer_id, n, n_five, pct_five FROM profile"

SUSPECT_CANDIDATES = FACTS_PRELUDE + "SELECT reviewer_id, n, n_five, pct_five FROM candidates"

DOMINANT_SUMMARY_PREFIX = FACTS_PRELUDE + "SELECT prefix, n FROM dominant"

PRIME_SUSPECT = FACTS_PRELUDE + "SELECT reviewer_id, prefix, n FROM prime"

SUSPECT_HISTORY = FACTS_PRELUDE + "SELECT * FROM history"

CATEGORY_FOCUS = FACTS_PRELUDE + """
SELECT reviewer_id, category, n, 100.0::DOUBLE * n / total AS pct_reviews FROM (
  SELECT reviewer_id, category, count(*) AS n, sum(count(*)) OVER (PARTITION BY reviewer_id) AS total,
         row_number() OVER (PARTITION BY reviewer_id ORDER BY count(*) DESC, category) AS rk
  FROM history GROUP BY reviewer_id, category)
WHERE rk = 1"""

REVIEW_INTERVALS = FACTS_PRELUDE + "SELECT reviewer_id, review_date, prev_date, gap_days, year, month FROM intervals"

SUSPECT_VERDICT = FACTS_PRELUDE + "SELECT reviewer_id, avg_gap_days, max_gap_days, suspicious FROM verdict"

SUSPECT_EVIDENCE = FACTS_PRELUDE + """
SELECT item_id, reviewer_id, reviewer_name, rating, summary, review_date, category, title, price, brand
FROM history WHERE reviewer_id IN (SELECT reviewer_id FROM verdict WHERE suspicious)"""

EVIDENCE_BREAKDOWN = FACTS_PRELUDE + """
, evidence AS (
  SELECT * FROM history WHERE reviewer_id IN (SELECT reviewer_id FROM verdict WHERE suspicious)
)
SELECT reviewer_id, 'day' AS dimension, strftime(review_date, '%Y-%m-%d') AS value, count(*) AS n FROM evidence GROUP BY 1, 2, 3
UNION ALL
SELECT reviewer_id, 'category', category, count(*) FROM evidence GROUP BY 1, 2, 3
UNION ALL
SELECT reviewer_id, 'brand', brand, count(*) FROM evidence GROUP BY 1, 2, 3"""

INTERVAL_DRILLDOWN = FACTS_PRELUDE + "SELECT reviewer_id, review_date, gap_days FROM intervals WHERE year = 2011"

ALL_SUSPECTS_CADENCE = FACTS_PRELUDE + """
, gaps AS (
  SELECT reviewer_id,
         coalesce(review_date - lag(review_date) OVER (PARTITION BY reviewer_id ORDER BY review_date), 0) AS gap_days
  FROM candidate_rows
)
SELECT reviewer_id, avg(gap_days) AS avg_gap_days, CAST(max(gap_days) AS INTEGER) AS max_gap_days,
       avg(gap_days) < 20 AS suspicious
FROM gaps GROUP BY reviewer_id"""

# A line counts for its day unless it landed after the day's end plus seven days.
STREAMING_CATEGORY_DAILY_COUNTS = f"""
SELECT category, review_date, count(*) AS n FROM (
  SELECT {REVIEW_CATEGORY} AS category, {REVIEW_DAY} AS review_date, unixReviewTime, landed_at
  FROM review_texts WHERE unixReviewTime IS NOT NULL)
WHERE category IS NOT NULL AND epoch(landed_at) <= (floor(unixReviewTime / 86400) + 8) * 86400
GROUP BY category, review_date"""

STREAMING_LATE_LINE_COUNTS = f"""
SELECT category, review_date, count(*) AS late FROM (
  SELECT {REVIEW_CATEGORY} AS category, {REVIEW_DAY} AS review_date, unixReviewTime, landed_at
  FROM review_texts WHERE unixReviewTime IS NOT NULL)
WHERE category IS NOT NULL AND epoch(landed_at) > (floor(unixReviewTime / 86400) + 8) * 86400
GROUP BY category, review_date"""

STREAMING_FIVE_STAR_WATCH = f"""
SELECT reviewerID AS reviewer_id, count(overall) AS n, count(*) FILTER (WHERE overall = 5.0) AS n_five,
       100.0::DOUBLE * count(*) FILTER (WHERE overall = 5.0) / count(overall) AS pct_five
FROM review_texts WHERE {REVIEW_CATEGORY} IS NOT NULL
GROUP BY reviewerID HAVING count(*) FILTER (WHERE overall = 5.0) > 0"""

STREAMING_FIVE_STAR_SUSPECTS = f"""
WITH watch AS ({STREAMING_FIVE_STAR_WATCH})
SELECT * FROM watch WHERE n >= (SELECT avg(n) FROM watch) AND n > 50 AND pct_five > 70"""

UNSCOPED_RATING_BY_CATEGORY_YEAR = FACTS_PRELUDE + """
SELECT category, CAST(year(review_date) AS INTEGER) AS year, count(*) AS n, avg(rating) AS avg_rating
FROM facts GROUP BY 1, 2"""

UNSCOPED_CATEGORY_RATING_REPORT = FACTS_PRELUDE + """
SELECT category, count(*) AS n, avg(rating) AS avg_rating FROM facts GROUP BY category"""

UNSCOPED_BRAND_EFFECT_REPORT = FACTS_PRELUDE + """
SELECT brand, CAST(year(review_date) AS INTEGER) AS year, count(*) AS n, CAST(sum(price) AS DECIMAL(22,2)) AS sales,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM facts GROUP BY 1, 2"""

POPULARITY_REPORT_AS_DOUBLE = FACTS_PRELUDE + """
SELECT category, count(*) AS n, CAST(sum(price) AS DOUBLE) AS sales FROM scoped GROUP BY category"""


REVIEWER_ACTIVITY_BANDS = FACTS_PRELUDE + """, volumes AS (
  SELECT reviewer_id, count(rating) AS volume, count(*) FILTER (WHERE rating = 5.0) AS fives FROM scoped GROUP BY 1
), bands(low, high) AS (
  VALUES (1, 1), (2, 5), (6, 10), (11, 20), (21, 50), (51, 100), (101, 200), (201, NULL))
SELECT low, high, count(*), CAST(sum(volume) AS BIGINT), CAST(sum(fives) AS BIGINT), 100.0::DOUBLE * sum(fives) / sum(volume)
FROM volumes JOIN bands ON volume >= low AND (high IS NULL OR volume <= high) GROUP BY low, high"""

CATEGORY_YEAR_MONTH_MATRIX = FACTS_PRELUDE + """, months AS (
  SELECT DISTINCT year(review_date) AS year, month(review_date) AS month FROM facts WHERE review_date IS NOT NULL
), cells AS (
  SELECT m.year, m.month, c.category, count(f.item_id) AS n
  FROM months m CROSS JOIN (SELECT DISTINCT category FROM facts) c
  LEFT JOIN facts f ON f.category = c.category AND year(f.review_date) = m.year AND month(f.review_date) = m.month
  GROUP BY ALL)
SELECT year, month, category, n, min(n) OVER (PARTITION BY year, month) > 0 AS shared FROM cells"""

TAXONOMY_SALES_ROLLUP = FACTS_PRELUDE + """, listings AS (
  SELECT asin AS item_id, CAST(price AS DECIMAL(12,2)) AS price, try(from_json(categories, '[["VARCHAR"]]')) AS paths
  FROM product_meta WHERE title IS NOT NULL AND price IS NOT NULL AND brand IS NOT NULL
), nodes AS (
  SELECT item_id, price, unnest(list_distinct(flatten(list_transform(paths,
           lambda p: list_transform(range(1, len(p) + 1), lambda i: array_to_string(p[1:i], ' > ')))))) AS path
  FROM listings WHERE paths IS NOT NULL)
SELECT path, count(*), CAST(sum(price) AS DECIMAL(22,2)), avg(rating) FROM reviews JOIN nodes USING (item_id) GROUP BY path"""

COPIED_REVIEW_TEXTS = r"""
SELECT min(reviewText), count(DISTINCT reviewerID), count(DISTINCT asin), count(*)
FROM (SELECT *, lower(regexp_replace(reviewText, '[^\p{L}\p{Nd}]', '', 'g')) AS letters FROM review_texts)
WHERE letters <> '' GROUP BY letters HAVING count(DISTINCT reviewerID) >= 2"""

COMPLAINT_WORDS_BY_CATEGORY = FACTS_PRELUDE + r""", rated AS (
  SELECT category, review_text, rating <= 2 AS low FROM reviews WHERE review_text IS NOT NULL AND rating IN (1, 2, 4, 5)
), totals AS (
  SELECT category, count(*) FILTER (WHERE low) AS all_low, count(*) FILTER (WHERE NOT low) AS all_high FROM rated GROUP BY 1
), words AS (
  SELECT category, low, unnest(list_distinct(list_transform(regexp_extract_all(review_text, '\p{L}+'), lambda w: lower(w)))) AS word
  FROM rated
), counts AS (
  SELECT category, word, count(*) FILTER (WHERE low) AS n_low, count(*) FILTER (WHERE NOT low) AS n_high
  FROM words GROUP BY 1, 2)
SELECT category, word, n_low, n_high, 100.0::DOUBLE * n_low / all_low, 100.0::DOUBLE * n_high / nullif(all_high, 0)
FROM counts JOIN totals USING (category) WHERE n_low > 0"""

COORDINATED_REVIEWER_PAIRS = """
WITH times AS (SELECT DISTINCT item_id, reviewer_id, rated_at FROM app_ratings WHERE rated_at IS NOT NULL)
SELECT a.reviewer_id, b.reviewer_id, count(DISTINCT a.item_id)
FROM times a JOIN times b ON a.item_id = b.item_id AND a.reviewer_id < b.reviewer_id
 AND b.rated_at BETWEEN a.rated_at - INTERVAL 72 HOUR AND a.rated_at + INTERVAL 72 HOUR
GROUP BY 1, 2 HAVING count(DISTINCT a.item_id) >= 4"""

ITEMS_LIKED_TOGETHER = """
WITH likes AS (SELECT DISTINCT reviewer_id, item_id FROM app_ratings WHERE rating >= 4
), fans AS (SELECT item_id, count(*) AS fans FROM likes GROUP BY 1
), pairs AS (
  SELECT a.item_id, b.item_id AS other, count(*) AS both_like
  FROM likes a JOIN likes b ON a.reviewer_id = b.reviewer_id AND a.item_id <> b.item_id GROUP BY 1, 2 HAVING count(*) >= 3
), strengths AS (
  SELECT p.*, CAST(both_like * both_like AS DOUBLE) / (f.fans * g.fans) AS strength
  FROM pairs p JOIN fans f USING (item_id) JOIN fans g ON g.item_id = other
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY strength DESC, other) AS place FROM strengths)
SELECT item_id, other, place, both_like, strength FROM ranked WHERE place <= 10"""

CATEGORY_BRAND_REPORTS = FACTS_PRELUDE + """
SELECT category, brand, year, count(*), CAST(sum(price) AS DECIMAL(22,2)), CAST(sum(price) AS DOUBLE) / count(*)
FROM scoped GROUP BY 1, 2, 3"""

CATEGORY_TOP_TITLE_REPORTS = FACTS_PRELUDE + """, leaders AS (
  SELECT category, title FROM scoped GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, title) <= 10)
SELECT category, title, year, count(*) FROM scoped JOIN leaders USING (category, title) GROUP BY 1, 2, 3"""
