"""Reference SQL for review-table jobs, as a second statement of what they return.

Each constant is a complete query over tables registered under their own
names (``reviews``, ``tips``, ``businesses``, ``users``) in an SQL engine
with window functions; the tests run them with DuckDB over the same Parquet
files and compare with the Spark jobs. Timestamps are turned into UTC wall
time before days or months are taken.
"""

# White space trimmed from IDs: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

# The kept version of each review (latest date, then higher stars, then
# greater text, nulls lowest) with the reason it fails validation, if any.
CLASSIFIED_REVIEWS_CTE = f"""
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST,
                 user_id DESC NULLS LAST, business_id DESC NULLS LAST
    ) AS rn
    FROM reviews
),
classified AS (
    SELECT review_id,
           trim(user_id, {_WS}) AS user_id,
           trim(business_id, {_WS}) AS business_id,
           stars, date,
           CASE
               WHEN coalesce(trim(user_id, {_WS}), '') = '' OR coalesce(trim(business_id, {_WS}), '') = '' THEN 'empty_id'
               WHEN stars IS NULL THEN 'null_stars'
               WHEN isnan(stars) OR stars < 1 OR stars > 5 THEN 'bad_stars'
           END AS reason
    FROM ranked WHERE rn = 1
),
clean AS (
    SELECT review_id, user_id, business_id, stars, date FROM classified WHERE reason IS NULL
)
"""

CLEAN_REVIEWS_SQL = f"WITH {CLASSIFIED_REVIEWS_CTE} SELECT * FROM clean"

REVIEW_QUARANTINE_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}
SELECT r.review_id, reason, r.user_id, r.business_id, r.stars, r.date
FROM (SELECT * FROM ranked WHERE rn = 1) r JOIN classified c ON r.review_id = c.review_id
WHERE reason IS NOT NULL
"""

BUSINESS_RATING_SUMMARY_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}
SELECT business_id,
       count(*) AS n_reviews,
       avg(stars) AS mean_stars,
       stddev_samp(stars) AS stddev_stars,
       min(stars) AS min_stars,
       max(stars) AS max_stars,
       min(date) AS first_date,
       max(date) AS last_date
FROM clean GROUP BY business_id
"""

MONTHLY_BUSINESS_REVIEWS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}
SELECT business_id,
       CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month,
       count(*) AS n_reviews,
       avg(stars) AS mean_stars
FROM clean GROUP BY 1, 2
"""

DEDUPE_TIPS_SQL = """
SELECT user_id, business_id, text, date, compliment_count, count(*) AS n_copies
FROM tips GROUP BY user_id, business_id, text, date, compliment_count
"""

USER_RATING_SUMMARY_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}
SELECT user_id,
       count(*) AS n_reviews,
       count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars,
       stddev_samp(stars) AS stddev_stars,
       min(date) AS first_date,
       max(date) AS last_date
FROM clean GROUP BY user_id
"""

LATEST_RATING_PER_PAIR_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
latest AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC, review_id DESC) AS k,
           count(*) OVER (PARTITION BY user_id, business_id) AS n_reviews
    FROM clean
)
SELECT user_id, business_id, review_id, stars, date, n_reviews FROM latest WHERE k = 1
"""

# A run of white space inside a city name (the same characters as above).
_WS_RUN = "('[' || chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ']+')"

REVIEW_ROLLUP_CITY_YEAR_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
located AS (
    SELECT lower(regexp_replace(trim(b.city, {_WS}), {_WS_RUN}, ' ', 'g')) AS city_key,
           CAST(extract(year FROM timezone('UTC', c.date)) AS INTEGER) AS year,
           c.stars
    FROM clean c JOIN businesses b ON c.business_id = b.business_id
)
SELECT CASE grouping(city_key, year) WHEN 0 THEN 'city_year' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city_key, year, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM located GROUP BY ROLLUP (city_key, year)
"""

ORPHAN_REFERENCES_SQL = """
WITH sides AS (
    SELECT 'reviews' AS source, 'user' AS side, user_id AS id FROM reviews
    UNION ALL SELECT 'reviews', 'business', business_id FROM reviews
    UNION ALL SELECT 'tips', 'user', user_id FROM tips
    UNION ALL SELECT 'tips', 'business', business_id FROM tips
),
known AS (
    SELECT 'user' AS side, user_id AS id FROM users
    UNION ALL SELECT 'business', business_id FROM businesses
),
missing AS (
    SELECT s.* FROM sides s
    WHERE s.id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.side = s.side AND k.id = s.id)
),
grid AS (
    SELECT * FROM (VALUES ('reviews', 'user'), ('reviews', 'business'), ('tips', 'user'), ('tips', 'business')) AS g(source, side)
)
SELECT g.source, g.side, count(m.source) AS n_rows, count(DISTINCT m.id) AS n_ids
FROM grid g LEFT JOIN missing m ON g.source = m.source AND g.side = m.side
GROUP BY g.source, g.side
"""

# Check-in tokens: the packed string split at commas, trimmed, kept when it is
# a valid 'YYYY-MM-DD HH:MM:SS' time (read as UTC).
CHECKIN_TIMES_CTE = f"""
tokens AS (
    SELECT business_id, trim(token, {_WS}) AS t
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS token FROM checkins)
),
checkin_times AS (
    SELECT business_id, try_strptime(t, '%Y-%m-%d %H:%M:%S') AS checkin_time
    FROM tokens
    WHERE regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
)
"""

EXPLODE_CHECKINS_SQL = f"""WITH {CHECKIN_TIMES_CTE}
SELECT business_id, checkin_time FROM checkin_times WHERE checkin_time IS NOT NULL
"""

TIPS_AND_REVIEWS_PER_BUSINESS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}, {CHECKIN_TIMES_CTE},
r AS (SELECT business_id, count(*) AS n FROM clean GROUP BY 1),
t AS (SELECT business_id, count(*) AS n FROM (SELECT DISTINCT * FROM tips) GROUP BY 1),
c AS (SELECT business_id, count(*) AS n FROM checkin_times WHERE checkin_time IS NOT NULL GROUP BY 1)
SELECT b.business_id,
       coalesce(r.n, 0) AS n_reviews,
       coalesce(t.n, 0) AS n_tips,
       coalesce(c.n, 0) AS n_checkins
FROM businesses b
LEFT JOIN r ON b.business_id = r.business_id
LEFT JOIN t ON b.business_id = t.business_id
LEFT JOIN c ON b.business_id = c.business_id
"""

BUSINESS_CATEGORIES_SQL = f"""
SELECT DISTINCT business_id, category FROM (
    SELECT business_id, trim(unnest(string_split(categories, ',')), {_WS}) AS category
    FROM businesses WHERE categories IS NOT NULL
) WHERE category <> ''
"""

CATEGORY_RATING_SUMMARY_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
cats AS ({BUSINESS_CATEGORIES_SQL}),
per AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM clean GROUP BY 1)
SELECT category,
       count(*) AS n_businesses,
       coalesce(sum(per.n), 0) AS n_reviews,
       CASE WHEN coalesce(sum(per.n), 0) > 0 THEN sum(per.s) / sum(per.n) END AS mean_stars
FROM cats LEFT JOIN per ON cats.business_id = per.business_id
GROUP BY category
"""

CHECKIN_HOUR_OF_WEEK_SQL = f"""WITH {CHECKIN_TIMES_CTE},
cells AS (
    SELECT CAST(isodow(checkin_time) AS INTEGER) AS day_of_week, CAST(hour(checkin_time) AS INTEGER) AS hour,
           count(*) AS n
    FROM checkin_times WHERE checkin_time IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour
    FROM range(1, 8) AS days(d), range(0, 24) AS hours(h)
)
SELECT g.day_of_week, g.hour, coalesce(c.n, 0) AS n_checkins
FROM grid g LEFT JOIN cells c ON g.day_of_week = c.day_of_week AND g.hour = c.hour
"""

REVIEW_LENGTH_BY_STARS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
texts AS (
    SELECT c.stars, trim(r.text, {_WS}) AS t
    FROM clean c JOIN (SELECT review_id, text FROM ranked WHERE rn = 1) r ON c.review_id = r.review_id
)
SELECT stars,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE t IS NOT NULL AND t <> '') AS n_with_text,
       avg(length(t)) FILTER (WHERE t IS NOT NULL AND t <> '') AS mean_chars
FROM texts GROUP BY stars
"""

NORMALIZE_BUSINESS_LOCATIONS_SQL = f"""
SELECT business_id,
       lower(regexp_replace(trim(city, {_WS}), {_WS_RUN}, ' ', 'g')) AS city_key,
       upper(trim(state, {_WS})) AS state,
       CASE WHEN trim(postal_code, {_WS}) = '' THEN NULL ELSE trim(postal_code, {_WS}) END AS postal_code,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0) THEN NULL
            ELSE latitude END AS latitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0) THEN NULL
            ELSE longitude END AS longitude
FROM businesses
"""

FRIEND_EDGES_SQL = """
WITH links AS (
    SELECT DISTINCT u.user_id AS src, f.friend AS dst
    FROM users u, unnest(u.friends) AS f(friend)
    WHERE f.friend IS NOT NULL AND f.friend <> u.user_id
      AND f.friend IN (SELECT user_id FROM users)
)
SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, count(*) = 2 AS mutual
FROM links GROUP BY 1, 2
"""

REVIEW_EDIT_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM reviews),
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY review_id
               ORDER BY date ASC NULLS FIRST, stars ASC NULLS FIRST, text ASC NULLS FIRST) AS first_k,
           row_number() OVER (PARTITION BY review_id
               ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST) AS last_k,
           count(*) OVER (PARTITION BY review_id) AS n_versions
    FROM versions
)
SELECT review_id,
       max(n_versions) AS n_versions,
       min(date) AS first_date,
       max(date) AS last_date,
       max(CASE WHEN first_k = 1 THEN stars END) AS first_stars,
       max(CASE WHEN last_k = 1 THEN stars END) AS last_stars
FROM ordered GROUP BY review_id HAVING max(n_versions) >= 2
"""

TOP_BUSINESSES_PER_CITY_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
per AS (
    SELECT c.business_id,
           lower(regexp_replace(trim(b.city, {_WS}), {_WS_RUN}, ' ', 'g')) AS city_key,
           count(*) AS n_reviews, sum(c.stars) / count(*) AS mean_stars
    FROM clean c JOIN businesses b ON c.business_id = b.business_id
    GROUP BY c.business_id, b.city
),
ranked_b AS (
    SELECT *, row_number() OVER (PARTITION BY city_key
        ORDER BY n_reviews DESC, mean_stars DESC, business_id ASC) AS rank
    FROM per
)
SELECT city_key, CAST(rank AS INTEGER) AS rank, business_id, n_reviews, mean_stars
FROM ranked_b WHERE rank <= 10
"""

ELITE_VS_REGULAR_STARS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
grouped AS (
    SELECT CASE
               WHEN u.user_id IS NULL THEN 'unknown'
               WHEN list_contains(coalesce(u.elite, []), CAST(extract(year FROM timezone('UTC', c.date)) AS INTEGER))
                   THEN 'elite'
               ELSE 'regular'
           END AS "group",
           c.stars
    FROM clean c LEFT JOIN users u ON c.user_id = u.user_id
),
names AS (SELECT * FROM (VALUES ('elite'), ('regular'), ('unknown')) AS t("group"))
SELECT n."group", count(g.stars) AS n_reviews, avg(g.stars) AS mean_stars
FROM names n LEFT JOIN grouped g ON n."group" = g."group"
GROUP BY n."group"
"""

BUSINESS_TRAILING_YEAR_RATING_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
monthly AS (
    SELECT business_id, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month,
           count(*) AS n, sum(stars) AS s
    FROM clean GROUP BY 1, 2
)
SELECT m.business_id, m.month, sum(p.n) AS n_12m, sum(p.s) / sum(p.n) AS mean_12m
FROM monthly m JOIN monthly p
  ON p.business_id = m.business_id AND p.month <= m.month AND p.month > m.month - INTERVAL 12 MONTH
GROUP BY m.business_id, m.month
"""

# Tables the streaming jobs maintain, stated over the whole delivered input.

STREAM_ITEM_MEANS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}
SELECT business_id, count(*) AS n_reviews, avg(stars) AS item_mean FROM clean GROUP BY business_id
"""

STREAM_DAILY_REVIEW_COUNTS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}
SELECT business_id, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM clean GROUP BY 1, 2
"""

STREAM_TRENDING_BUSINESSES_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
days AS (SELECT business_id, CAST(timezone('UTC', date) AS DATE) AS day FROM clean),
windows AS (
    SELECT business_id, CAST(day - CAST(k AS INTEGER) AS TIMESTAMP) AS window_start
    FROM days, range(0, 7) AS offsets(k)
),
counts AS (SELECT window_start, business_id, count(*) AS n_reviews FROM windows GROUP BY 1, 2),
ranked_w AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_reviews DESC, business_id ASC) AS rank
    FROM counts
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, business_id, n_reviews FROM ranked_w WHERE rank <= 5
"""

STREAM_USER_SESSIONS_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE},
events AS (
    SELECT user_id, date FROM clean
    UNION ALL
    SELECT trim(user_id, {_WS}) AS user_id, date FROM (SELECT DISTINCT * FROM tips) WHERE date IS NOT NULL
),
marked AS (
    SELECT user_id, date,
           CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY date)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS session_no
    FROM marked
)
SELECT user_id, min(date) AS session_start, max(date) AS session_end, count(*) AS n_events
FROM numbered GROUP BY user_id, session_no
"""

# Users who rated five or more of the same businesses within 72 hours of each other, and all who reach them.
COORDINATED_RATERS_SQL = """
WITH RECURSIVE shared AS (
    SELECT DISTINCT a.user_id AS u, b.user_id AS v, a.business_id
    FROM app_ratings a JOIN app_ratings b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    WHERE abs(epoch_us(a.date) - epoch_us(b.date)) <= 72 * 3600 * 1000000::BIGINT
),
links AS (SELECT u, v FROM shared GROUP BY u, v HAVING count(*) >= 5),
reached AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reached r JOIN links l ON r.v = l.u),
members AS (SELECT u, min(v) AS group_id, count(*) AS group_size FROM reached GROUP BY u HAVING count(*) >= 3)
SELECT m.u AS user_id, group_id, group_size,
       count(DISTINCT s.v) AS n_partners, count(DISTINCT s.business_id) AS n_businesses
FROM members m JOIN links l ON l.u = m.u JOIN shared s ON s.u = l.u AND s.v = l.v
GROUP BY ALL
"""

REVIEW_FEATURES_SQL = f"""WITH {CLASSIFIED_REVIEWS_CTE}, {CHECKIN_TIMES_CTE},
friends AS (
    SELECT u.user_id AS a, f.friend AS b FROM users u, unnest(u.friends) AS f(friend)
    WHERE f.friend <> u.user_id AND f.friend IN (SELECT user_id FROM users)
),
both_ways AS (SELECT a, b FROM friends UNION SELECT b, a FROM friends),
of_business AS (
    SELECT r.review_id, count(*) AS n, avg(e.stars) AS mean
    FROM clean r JOIN clean e ON e.business_id = r.business_id AND e.date < r.date GROUP BY 1
),
of_checkins AS (
    SELECT r.review_id, count(*) AS n
    FROM clean r JOIN checkin_times e ON e.business_id = r.business_id AND e.checkin_time < r.date GROUP BY 1
),
of_user AS (
    SELECT r.review_id, count(*) AS n, avg(e.stars) AS mean
    FROM clean r JOIN clean e ON e.user_id = r.user_id AND e.date < r.date GROUP BY 1
),
of_friends AS (
    SELECT r.review_id, count(*) AS n, avg(e.stars) AS mean
    FROM clean r JOIN both_ways f ON f.a = r.user_id
    JOIN clean e ON e.user_id = f.b AND e.business_id = r.business_id AND e.date < r.date GROUP BY 1
)
SELECT r.review_id, r.stars,
       coalesce(b.n, 0) AS business_n, b.mean AS business_mean, coalesce(c.n, 0) AS business_checkins,
       coalesce(u.n, 0) AS user_n, u.mean AS user_mean, coalesce(f.n, 0) AS friends_n, f.mean AS friends_mean
FROM clean r
LEFT JOIN of_business b ON b.review_id = r.review_id
LEFT JOIN of_checkins c ON c.review_id = r.review_id
LEFT JOIN of_user u ON u.review_id = r.review_id
LEFT JOIN of_friends f ON f.review_id = r.review_id
"""
