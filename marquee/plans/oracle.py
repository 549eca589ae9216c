"""DuckDB SQL stating what the warehouse queries return, used to test them.

Each statement runs over the input tables registered as views under their own
names (revenue_feed, revenue_landed, ingestion_log, metadata_store,
fetch_queue, api_usage, lookup_replies). DuckDB's ``regexp_replace`` replaces
the first match only, which is exactly the title-cleaning rule, so the SQL
states the rules directly. Shared parts are common table expressions below,
each named for what it computes.
"""

from __future__ import annotations

WS = r"[ \t\n\f\r]"
KEY_NULL = "'_null_key_part_'"

# Feed revenue and theater text read as numbers (NULL when unreadable).
MONEY = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"""
WHOLE = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,0)) AS INTEGER) END"""
# Feed date text: yyyy-MM-dd or yyyy/MM/dd naming a real day.
FEED_DATE = r"""CAST(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN try_strptime(trim({c}), '%Y-%m-%d')
                      WHEN regexp_full_match(trim({c}), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                      THEN try_strptime(trim({c}), '%Y/%m/%d') END AS DATE)"""

CLEAN_STEP_1_2 = rf"""regexp_replace(regexp_replace({{c}},
    '{WS}*(Re-release|Remaster|IMAX|3D|4K|HD)(?s:.*)$', ''),
    '{WS}*[0-9]+({WS}*(th|st|nd|rd))?{WS}*(Year{WS}*)?Anniversary(?s:.*)$', '')"""
CLEAN_STEP_3_7 = rf"""lower(trim(regexp_replace(regexp_replace(regexp_replace(
    CASE WHEN starts_with({{c}}, '(') AND ends_with({{c}}, ')') THEN {{c}}
         ELSE regexp_replace({{c}}, '{WS}*\([^)]*\)$', '') END,
    '[^A-Za-z0-9_ \t\n\f\r:''-]', ' '),
    '{WS}+', ' '),
    '{WS}+(19|20)[0-9][0-9]$', '')))"""

STAGED_ROWS = f"""staged AS (
  SELECT id, date, original_title, {CLEAN_STEP_3_7.format(c='s12')} AS clean_title,
         revenue, theaters, distributor, ingestion_timestamp
  FROM (SELECT id, date, title AS original_title, {CLEAN_STEP_1_2.format(c='title')} AS s12,
               {MONEY.format(c='revenue')} AS revenue, {WHOLE.format(c='theaters')} AS theaters,
               distributor, ingestion_timestamp
        FROM revenue_landed))"""

FILM_ROWS = rf"""movies AS (
  SELECT md5(coalesce(imdbid, {KEY_NULL}) || '-' || coalesce(strftime(last_updated, '%Y-%m-%d'), {KEY_NULL})) AS movie_key,
         imdbid AS imdb_id, title,
         trim(regexp_replace(lower(title), '[^a-zA-Z0-9 ]', '')) AS clean_title,
         TRY_CAST(yr AS INTEGER) AS year, rated,
         CAST(coalesce(
           CASE WHEN regexp_full_match(trim(released), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(released), '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(trim(released), '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN try_strptime(trim(released), '%d %b %Y') END) AS DATE) AS released_date,
         TRY_CAST(regexp_extract(runtime, '([0-9]+)', 1) AS INTEGER) AS runtime_minutes,
         director, actors,
         TRY_CAST(replace(replace(boxoffice, '$', ''), ',', '') AS DECIMAL(18,2)) AS box_office_total,
         TRY_CAST(imdbrating AS DECIMAL(3,1)) AS imdb_rating,
         TRY_CAST(replace(imdbvotes, ',', '') AS INTEGER) AS imdb_votes,
         last_updated
  FROM (SELECT j->>'imdbID' AS imdbid, j->>'Title' AS title, j->>'Year' AS yr, j->>'Rated' AS rated,
               j->>'Released' AS released, j->>'Runtime' AS runtime, j->>'Director' AS director,
               j->>'Actors' AS actors, j->>'BoxOffice' AS boxoffice, j->>'imdbRating' AS imdbrating,
               j->>'imdbVotes' AS imdbvotes, last_updated
        FROM (SELECT TRY_CAST(data AS JSON) AS j, last_updated FROM metadata_store))
  WHERE regexp_full_match(yr, '[0-9]{{4}}'))"""

DAILY_ROWS = f"""daily AS (
  SELECT md5(coalesce(s.id, {KEY_NULL}) || '-' || strftime(s.date, '%Y-%m-%d')) AS revenue_key,
         md5(strftime(s.date, '%Y-%m-%d')) AS date_key, m.movie_key,
         CASE WHEN s.distributor IS NOT NULL THEN md5(s.distributor) END AS distributor_key,
         s.id, s.date AS revenue_date, s.clean_title, s.original_title, m.imdb_id, m.released_date,
         s.distributor, s.revenue, s.theaters,
         CASE WHEN s.theaters > 0 THEN CAST(s.revenue AS DOUBLE) / s.theaters ELSE 0 END AS revenue_per_theater,
         date_diff('day', m.released_date, s.date) AS days_since_release,
         coalesce('film:' || m.imdb_id, 'title:' || s.clean_title, 'none') AS series
  FROM staged s LEFT JOIN movies m ON s.clean_title = m.clean_title)"""

DAILY_FACT = """daily_fact AS (
  SELECT *,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL
              ELSE CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS day_over_day_change,
         CASE WHEN revenue > 0 AND nxt IS NOT NULL THEN 1 - CAST(nxt AS DOUBLE) / CAST(revenue AS DOUBLE) END
           AS drop_percentage
  FROM (SELECT *,
          lag(revenue) OVER w AS prev, lead(revenue) OVER w AS nxt, row_number() OVER w AS day_number
        FROM daily
        WINDOW w AS (PARTITION BY series ORDER BY revenue_date, id NULLS FIRST, revenue NULLS FIRST,
                     theaters NULLS FIRST, distributor NULLS FIRST, original_title NULLS FIRST)))"""

INT_WEEKLY = """int_weekly AS (
  SELECT *,
         CASE WHEN week_start_date = released_date THEN 1
              ELSE CAST(trunc(date_diff('day', released_date, week_start_date) / 7.0) AS BIGINT) + 1 END
           AS week_number_since_release
  FROM (SELECT imdb_id, year(revenue_date) AS year, CAST(week(revenue_date) AS INTEGER) AS week_of_year_iso,
               CAST(sum(revenue) AS DECIMAL(38,2)) AS weekly_revenue,
               avg(CAST(theaters AS DOUBLE)) AS avg_weekly_theaters,
               min(revenue_date) AS week_start_date, max(revenue_date) AS week_end_date,
               count(DISTINCT revenue_date) AS days_in_week,
               min(CASE WHEN revenue > 0 THEN revenue_date END) AS first_revenue_date,
               max(CASE WHEN revenue > 0 THEN revenue_date END) AS last_revenue_date,
               count(*) FILTER (WHERE theaters > 0) AS days_in_theaters,
               max(released_date) AS released_date, max(movie_key) AS movie_key
        FROM daily WHERE imdb_id IS NOT NULL
        GROUP BY 1, 2, 3)),
int_weekly_full AS (
  SELECT *,
         CASE WHEN avg_weekly_theaters IS NULL OR avg_weekly_theaters = 0 THEN NULL
              ELSE round(CAST(weekly_revenue AS DOUBLE) / avg_weekly_theaters * 100) / 100 END
           AS avg_revenue_per_theater,
         CASE WHEN week_number_since_release = 1 THEN 'Opening Week'
              WHEN week_number_since_release <= 4 THEN 'Early Weeks'
              WHEN week_number_since_release <= 8 THEN 'Mid Run' ELSE 'Late Run' END AS run_stage
  FROM int_weekly)"""

WEEKLY_FACT = f"""weekly_fact AS (
  SELECT md5(coalesce(movie_key, {KEY_NULL}) || '-' || CAST(year AS VARCHAR) || '-' || CAST(week_of_year_iso AS VARCHAR))
           AS weekly_revenue_key,
         movie_key, imdb_id, year, week_of_year_iso, week_number_since_release, weekly_revenue,
         avg_weekly_theaters AS weekly_theaters,
         prev AS previous_week_revenue,
         CAST(weekly_revenue - coalesce(prev, 0) AS DECIMAL(38,2)) AS revenue_change,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL
              ELSE CAST(weekly_revenue - coalesce(prev, 0) AS DOUBLE) / CAST(prev AS DOUBLE) END
           AS revenue_change_percentage,
         CASE WHEN prev_th IS NULL OR prev_th = 0 THEN NULL
              ELSE (avg_weekly_theaters - prev_th) / prev_th END AS theater_change_percentage,
         avg_revenue_per_theater AS revenue_per_theater, dropp AS drop_percentage,
         days_in_week, days_in_theaters, week_start_date, week_end_date, first_revenue_date,
         last_revenue_date, released_date, run_stage, cumulative_revenue,
         CASE WHEN week_number_since_release = 1 THEN 'Opening'
              WHEN dropp > 0.5 THEN 'Significant Drop'
              WHEN dropp BETWEEN 0.2 AND 0.5 THEN 'Moderate Drop'
              WHEN dropp < 0.2 THEN 'Stable' ELSE 'Unknown' END AS performance_category
  FROM (SELECT *,
          lag(weekly_revenue) OVER w AS prev, lag(avg_weekly_theaters) OVER w AS prev_th,
          CASE WHEN weekly_revenue > 0 AND lead(weekly_revenue) OVER w IS NOT NULL
               THEN 1 - CAST(lead(weekly_revenue) OVER w AS DOUBLE) / CAST(weekly_revenue AS DOUBLE) END AS dropp,
          CAST(sum(weekly_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
            AS cumulative_revenue
        FROM int_weekly_full
        WINDOW w AS (PARTITION BY imdb_id ORDER BY year, week_of_year_iso)))"""

DISTRIBUTORS = """distributors AS (
  SELECT md5(distributor) AS distributor_key, distributor, count(DISTINCT id) AS total_movies,
         min(date) AS first_appearance_date, max(date) AS last_appearance_date,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
         coalesce(CAST(sum(revenue) AS DOUBLE) / count(revenue), 0) AS avg_revenue_per_movie,
         CASE WHEN coalesce(sum(revenue), 0) > 1000000000 THEN 'Major'
              WHEN coalesce(sum(revenue), 0) > 100000000 THEN 'Medium' ELSE 'Minor' END
           AS distributor_category
  FROM staged WHERE distributor IS NOT NULL GROUP BY distributor)"""

DATES = f"""dates AS (
  SELECT md5(strftime(d, '%Y-%m-%d')) AS date_key, d AS date, year(d) AS year, month(d) AS month,
         day(d) AS day, isodow(d) AS iso_day_of_week, quarter(d) AS quarter, dayofyear(d) AS day_of_year,
         week(d) AS week_of_year, CAST(week(d) AS INTEGER) AS week_of_year_iso,
         isodow(d) >= 6 AS is_weekend, monthname(d) AS month_name, dayname(d) AS day_name,
         CASE WHEN month(d) IN (12, 1, 2) THEN year(d) ELSE year(d) + 1 END AS fiscal_year,
         CAST(CASE WHEN month(d) BETWEEN 3 AND 5 THEN 1 WHEN month(d) BETWEEN 6 AND 8 THEN 2
                   WHEN month(d) BETWEEN 9 AND 11 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY)))"""

MARTS = f"WITH {STAGED_ROWS},\n{FILM_ROWS},\n{DAILY_ROWS},\n{DAILY_FACT},\n{INT_WEEKLY},\n{WEEKLY_FACT}"
LATEST = "(SELECT max(revenue_date) FROM daily)"
WATERMARK = """(SELECT CAST(coalesce(max(last_ingested_date), TIMESTAMPTZ '1900-01-01 00:00:00+00') AT TIME ZONE 'UTC' AS DATE)
   FROM ingestion_log WHERE source_table = 'revenues_per_day')"""

CLASSIFIED_REPLIES = """classified AS (
  SELECT *, CASE WHEN outcome = 'stored' THEN imdbid END AS imdb_id, outcome <> 'stop' AS counted
  FROM (SELECT r.*, j->>'imdbID' AS imdbid,
          CASE WHEN http_status = 200 AND j->>'Response' = 'True' AND length(j->>'imdbID') > 0 THEN 'stored'
               WHEN http_status = 401 OR (http_status = 200 AND j->>'Error' = 'Request limit reached!') THEN 'stop'
               ELSE 'error' END AS outcome
        FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM lookup_replies) r))"""


def _top_movies(where: str) -> str:
    return f"""{MARTS}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, title) AS INTEGER) AS rank, title, total_revenue
FROM (SELECT m.title, CAST(sum(d.revenue) AS DECIMAL(38,2)) AS total_revenue
      FROM daily d JOIN movies m USING (imdb_id) WHERE {where} GROUP BY m.title)
ORDER BY total_revenue DESC NULLS LAST, title LIMIT 10"""


TITLE_NORMALIZE = f"""SELECT title, {CLEAN_STEP_3_7.format(c='s12')} AS clean_title
FROM (SELECT title, {CLEAN_STEP_1_2.format(c='title')} AS s12 FROM (SELECT DISTINCT title FROM revenue_feed))"""

METADATA_TITLE_KEY = """SELECT title, trim(regexp_replace(lower(title), '[^a-zA-Z0-9 ]', '')) AS clean_title
FROM (SELECT DISTINCT TRY_CAST(data AS JSON)->>'Title' AS title FROM metadata_store)"""

REVENUE_TYPED = f"""SELECT id, date, revenue AS revenue_text, theaters AS theaters_text,
       {MONEY.format(c='revenue')} AS revenue, {WHOLE.format(c='theaters')} AS theaters
FROM revenue_landed"""

STAGED_REVENUE = f"""WITH {STAGED_ROWS}
SELECT id, date, original_title, clean_title, revenue, theaters, distributor, ingestion_timestamp,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS etl_updated_at FROM staged"""

DIM_DATES = f"WITH {DATES} SELECT * FROM dates"

DIM_DISTRIBUTORS = f"WITH {STAGED_ROWS},\n{DISTRIBUTORS} SELECT * FROM distributors"

DIM_MOVIES = f"WITH {FILM_ROWS} SELECT * FROM movies"

FCT_DAILY_REVENUES = f"""{MARTS}
SELECT id, revenue_date, clean_title, imdb_id, distributor, revenue, theaters, revenue_per_theater,
       day_over_day_change, drop_percentage, day_number, days_since_release FROM daily_fact"""

INT_WEEKLY_REVENUES = f"""{MARTS}
SELECT imdb_id, year, week_of_year_iso, weekly_revenue, avg_weekly_theaters, week_start_date,
       week_end_date, days_in_week, first_revenue_date, last_revenue_date, days_in_theaters,
       avg_revenue_per_theater, released_date, week_number_since_release, run_stage
FROM int_weekly_full"""

FCT_WEEKLY_REVENUES = f"""{MARTS}
SELECT imdb_id, year, week_of_year_iso, week_number_since_release, weekly_revenue, weekly_theaters,
       previous_week_revenue, revenue_change, revenue_change_percentage, theater_change_percentage,
       revenue_per_theater, drop_percentage, days_in_week, days_in_theaters, week_start_date,
       week_end_date, first_revenue_date, last_revenue_date, released_date, run_stage,
       cumulative_revenue, performance_category
FROM weekly_fact"""

TITLE_VARIANT_GROUPS = f"""WITH {STAGED_ROWS}
SELECT clean_title, count(DISTINCT original_title) AS variants, count(*) AS rows,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue
FROM staged WHERE clean_title IS NOT NULL GROUP BY clean_title"""

UNMATCHED_TITLES = f"""WITH {STAGED_ROWS},\n{FILM_ROWS}
SELECT clean_title, count(*) AS rows, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       min(date) AS first_date, max(date) AS last_date
FROM staged WHERE clean_title IS NOT NULL
  AND clean_title NOT IN (SELECT clean_title FROM movies WHERE clean_title IS NOT NULL)
GROUP BY clean_title"""

SHARED_CLEAN_TITLES = f"""WITH {STAGED_ROWS},\n{FILM_ROWS}
SELECT m.clean_title, m.films, m.first_year, m.last_year,
       (SELECT count(*) FROM staged s WHERE s.clean_title = m.clean_title) AS staged_rows
FROM (SELECT clean_title, count(DISTINCT imdb_id) AS films, min(year) AS first_year, max(year) AS last_year
      FROM movies WHERE clean_title IS NOT NULL GROUP BY clean_title HAVING count(DISTINCT imdb_id) >= 2) m"""

DISTRIBUTOR_NAME_VARIANTS = """SELECT folded, count(DISTINCT distributor) AS spellings, count(*) AS rows
FROM (SELECT distributor, lower(regexp_replace(trim(distributor), ' {2,}', ' ', 'g')) AS folded
      FROM revenue_landed WHERE distributor IS NOT NULL)
GROUP BY folded HAVING count(DISTINCT distributor) >= 2"""

DAILY_BOX_OFFICE_TOTALS = f"""WITH {STAGED_ROWS}
SELECT date, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(theaters) AS BIGINT) AS total_theaters,
       count(*) AS rows, count(DISTINCT CASE WHEN revenue > 0 THEN clean_title END) AS active_titles
FROM staged GROUP BY date"""

WEEKLY_BOX_OFFICE_TOTALS = f"""WITH {STAGED_ROWS}
SELECT year(date) AS year, CAST(week(date) AS INTEGER) AS week_of_year_iso,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT date) AS days,
       count(DISTINCT clean_title) AS titles
FROM staged GROUP BY 1, 2"""

MARKET_WEEK_OVER_WEEK = f"""WITH {STAGED_ROWS},
weeks AS (SELECT year(date) AS year, CAST(week(date) AS INTEGER) AS week_of_year_iso,
                 CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue FROM staged GROUP BY 1, 2)
SELECT year, week_of_year_iso, total_revenue, prev AS previous_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(total_revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS change
FROM (SELECT *, lag(total_revenue) OVER (ORDER BY year, week_of_year_iso) AS prev FROM weeks)"""

THEATRICAL_RUNS = f"""WITH {STAGED_ROWS},
days AS (SELECT clean_title, date, sum(revenue) AS rev FROM staged WHERE clean_title IS NOT NULL GROUP BY 1, 2),
isl AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY clean_title ORDER BY date) AS INTEGER) AS grp FROM days)
SELECT clean_title, min(date) AS run_start, max(date) AS run_end,
       CAST(date_diff('day', min(date), max(date)) + 1 AS BIGINT) AS days, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM isl GROUP BY clean_title, grp"""

OPENING_WEEK_LEADERS = f"""{MARTS}
SELECT release_year, CAST(rn AS INTEGER) AS rank, imdb_id, title, opening_revenue
FROM (SELECT CAST(year(m.released_date) AS INTEGER) AS release_year, o.imdb_id, m.title, o.opening_revenue,
             row_number() OVER (PARTITION BY year(m.released_date) ORDER BY o.opening_revenue DESC NULLS LAST, o.imdb_id) AS rn
      FROM (SELECT imdb_id, CAST(sum(weekly_revenue) AS DECIMAL(38,2)) AS opening_revenue
            FROM weekly_fact WHERE week_number_since_release = 1 GROUP BY imdb_id) o
      JOIN movies m USING (imdb_id) WHERE m.released_date IS NOT NULL)
WHERE rn <= 5"""

DISTRIBUTOR_FISCAL_QUARTER_REVENUE = f"""WITH {STAGED_ROWS}
SELECT distributor,
       CASE WHEN month(date) IN (12, 1, 2) THEN year(date) ELSE year(date) + 1 END AS fiscal_year,
       CAST(CASE WHEN month(date) BETWEEN 3 AND 5 THEN 1 WHEN month(date) BETWEEN 6 AND 8 THEN 2
                 WHEN month(date) BETWEEN 9 AND 11 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS rows
FROM staged WHERE distributor IS NOT NULL GROUP BY 1, 2, 3"""

RELEASE_COHORT_PERFORMANCE = f"""{MARTS},
per_film AS (SELECT imdb_id, sum(weekly_revenue) AS total, count(*) AS weeks,
                    sum(CASE WHEN week_number_since_release = 1 THEN weekly_revenue END) AS opening,
                    count(*) FILTER (WHERE week_number_since_release = 1) AS opening_weeks
             FROM weekly_fact GROUP BY imdb_id)
SELECT m.year AS cohort, count(*) AS films, CAST(sum(p.total) AS DECIMAL(38,2)) AS total_revenue,
       avg(CAST(p.weeks AS DOUBLE)) AS avg_weeks,
       avg(CASE WHEN p.opening_weeks > 0 AND p.total <> 0 THEN CAST(p.opening AS DOUBLE) / CAST(p.total AS DOUBLE) END)
         AS avg_opening_share
FROM per_film p JOIN movies m USING (imdb_id) GROUP BY m.year"""

RUN_STAGE_SUMMARY = f"""{MARTS}
SELECT run_stage, count(*) AS film_weeks, CAST(sum(weekly_revenue) AS DECIMAL(38,2)) AS total_revenue,
       avg(drop_percentage) AS avg_drop
FROM weekly_fact GROUP BY run_stage"""

PERFORMANCE_CATEGORY_COUNTS = f"""{MARTS}
SELECT year, week_of_year_iso, performance_category, count(DISTINCT imdb_id) AS films,
       CAST(sum(weekly_revenue) AS DECIMAL(38,2)) AS revenue
FROM weekly_fact GROUP BY 1, 2, 3"""

MOVIE_LIFETIME_TOTALS = f"""{MARTS}
SELECT imdb_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, count(*) AS rows,
       min(revenue_date) AS first_date, max(revenue_date) AS last_date, max(revenue) AS peak_revenue,
       min(revenue_date) FILTER (WHERE revenue = pk) AS peak_date
FROM (SELECT *, max(revenue) OVER (PARTITION BY imdb_id) AS pk FROM daily WHERE imdb_id IS NOT NULL)
GROUP BY imdb_id"""

BOX_OFFICE_RECONCILIATION = f"""{MARTS}
SELECT m.imdb_id, m.box_office_total AS reported, o.observed,
       CAST(o.observed - m.box_office_total AS DECIMAL(38,2)) AS difference,
       CASE WHEN m.box_office_total = 0 THEN NULL
            ELSE CAST(o.observed AS DOUBLE) / CAST(m.box_office_total AS DOUBLE) END AS ratio
FROM movies m LEFT JOIN (SELECT imdb_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS observed
                         FROM daily WHERE imdb_id IS NOT NULL GROUP BY imdb_id) o USING (imdb_id)"""

DISTRIBUTOR_YEAR_SHARE = f"""WITH {STAGED_ROWS},
per AS (SELECT CAST(year(date) AS INTEGER) AS year, distributor, sum(revenue) AS revenue FROM staged GROUP BY 1, 2),
tot AS (SELECT year, sum(revenue) AS total FROM per GROUP BY year)
SELECT p.year, p.distributor, CAST(p.revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(p.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM per p JOIN tot t USING (year) WHERE p.distributor IS NOT NULL"""

LOAD_HISTORY = """SELECT CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS rows,
       min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (WHERE date_diff('day', date, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)) > 2) AS late_rows
FROM revenue_landed GROUP BY 1"""

MOVIE_SUMMARY = f"""{MARTS}
SELECT m.title, m.year, m.director, m.imdb_rating, m.released_date,
       CAST(sum(d.revenue) AS DECIMAL(38,2)) AS total_revenue, avg(CAST(d.theaters AS DOUBLE)) AS avg_theaters,
       max(d.revenue) AS max_daily_revenue
FROM daily d JOIN movies m USING (imdb_id) GROUP BY 1, 2, 3, 4, 5"""

MOVIE_DAILY_SERIES = f"""{MARTS}
SELECT m.title, d.revenue_date, d.revenue, d.theaters, d.revenue_per_theater
FROM daily d JOIN movies m USING (imdb_id) ORDER BY m.title, d.revenue_date"""

MOVIE_WEEKLY_SERIES = f"""{MARTS}
SELECT m.title, w.year, w.week_of_year_iso, w.weekly_revenue, w.weekly_theaters, w.week_start_date,
       w.week_end_date, w.revenue_change_percentage, w.drop_percentage, w.run_stage,
       w.performance_category, w.cumulative_revenue
FROM weekly_fact w JOIN movies m USING (imdb_id) ORDER BY m.title, w.year, w.week_of_year_iso"""

REPORT_DATE_RANGE = f"""{MARTS}
SELECT min(revenue_date) AS earliest_date, max(revenue_date) AS latest_date FROM daily"""

TOP_MOVIES_LAST_WEEK = _top_movies(f"d.revenue_date BETWEEN {LATEST} - 7 AND {LATEST}")
TOP_MOVIES_LAST_MONTH = _top_movies(f"d.revenue_date BETWEEN date_trunc('month', {LATEST}) AND {LATEST}")
TOP_MOVIES_LAST_YEAR = _top_movies(f"d.revenue_date BETWEEN CAST({LATEST} - INTERVAL 12 MONTH AS DATE) AND {LATEST}")
TOP_MOVIES_ALL_TIME = _top_movies("TRUE")

REVENUE_TREND = f"""{MARTS},
{DISTRIBUTORS},
periods AS (SELECT * FROM (VALUES ('30', 30), ('90', 90), ('365', 365), ('all', NULL)) p(days, n)),
tiers AS (SELECT * FROM (VALUES ('any'), ('Major'), ('Medium'), ('Minor')) t(tier))
SELECT p.days, t.tier, d.revenue_date, CAST(sum(d.revenue) AS DECIMAL(38,2)) AS daily_revenue,
       avg(d.revenue_per_theater) AS avg_revenue_per_theater
FROM daily d JOIN distributors x USING (distributor)
JOIN periods p ON p.n IS NULL OR d.revenue_date >= {LATEST} - CAST(p.n AS INTEGER)
JOIN tiers t ON t.tier = 'any' OR t.tier = x.distributor_category
GROUP BY 1, 2, 3"""

_DISTRIBUTOR_TOTALS = f"""{MARTS},
{DISTRIBUTORS},
totals AS (SELECT d.distributor, CAST(sum(d.revenue) AS DECIMAL(38,2)) AS total_revenue,
                  count(DISTINCT d.imdb_id) AS movie_count
           FROM daily d JOIN distributors x USING (distributor) WHERE d.imdb_id IS NOT NULL
           GROUP BY d.distributor),
top AS (SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, distributor) AS INTEGER) AS rank, *
        FROM totals ORDER BY total_revenue DESC NULLS LAST, distributor LIMIT 10)"""

TOP_DISTRIBUTORS = f"""{_DISTRIBUTOR_TOTALS}
SELECT rank, distributor, total_revenue, movie_count FROM top"""

DISTRIBUTOR_SHARE = f"""{_DISTRIBUTOR_TOTALS}
SELECT distributor, total_revenue,
       CAST(total_revenue AS DOUBLE) / sum(CAST(total_revenue AS DOUBLE)) OVER () AS share FROM top"""

DISTRIBUTOR_LEADERBOARD = f"""WITH {STAGED_ROWS},
{DISTRIBUTORS}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, distributor) AS INTEGER) AS rank,
       distributor, total_movies, first_appearance_date, last_appearance_date, total_revenue,
       avg_revenue_per_movie, distributor_category
FROM distributors ORDER BY total_revenue DESC NULLS LAST, distributor LIMIT 20"""

MOVIE_TITLES = f"""WITH {FILM_ROWS}
SELECT DISTINCT title FROM movies WHERE title IS NOT NULL ORDER BY title"""

INGEST_WATERMARK = """SELECT s.source_table,
       coalesce((SELECT max(last_ingested_date) FROM ingestion_log l WHERE l.source_table = s.source_table),
                TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
FROM (VALUES ('revenues_per_day'), ('revenues_per_week'), ('missing_source')) s(source_table)"""

PENDING_FEED_ROWS = f"""SELECT count(*) AS pending, count(*) > 0 AS should_run
FROM revenue_feed WHERE {FEED_DATE.format(c='date')} > {WATERMARK}"""

_NEW_FEED_ROWS = f"""feed AS (SELECT id, {FEED_DATE.format(c='date')} AS date, title, revenue, theaters, distributor FROM revenue_feed),
batch AS (SELECT f.id, f.date, f.title, f.revenue, f.theaters, f.distributor,
                 TIMESTAMPTZ '2025-01-01 02:00:00+00' AS ingestion_timestamp
          FROM feed f WHERE f.date > {WATERMARK}
            AND NOT EXISTS (SELECT 1 FROM revenue_landed r WHERE r.id = f.id AND r.date = f.date))"""

RAW_INGEST_INCREMENTAL = f"""WITH {_NEW_FEED_ROWS}
SELECT * FROM batch"""

INGEST_LOG_UPSERT = f"""WITH {_NEW_FEED_ROWS},
stats AS (SELECT count(*) AS n, max(date) AS d FROM batch)
SELECT source_table, last_ingested_date, record_count FROM ingestion_log
WHERE source_table <> 'revenues_per_day' OR (SELECT n FROM stats) = 0
UNION ALL
SELECT 'revenues_per_day', CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC', CAST(n AS INTEGER) FROM stats WHERE n > 0"""

UNLANDED_FEED_ROWS = f"""WITH feed AS (SELECT id, {FEED_DATE.format(c='date')} AS date, title, revenue, theaters, distributor FROM revenue_feed)
SELECT * FROM feed f WHERE f.date IS NOT NULL AND f.date <= {WATERMARK}
  AND NOT EXISTS (SELECT 1 FROM revenue_landed r WHERE r.id = f.id AND r.date = f.date)"""

FEED_DUPLICATE_AUDIT = """SELECT id, date, count(*) AS copies,
       count(DISTINCT (title, revenue, theaters, distributor)) AS versions
FROM revenue_feed WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id, date HAVING count(*) > 1"""

FEED_BAD_VALUES_QUARANTINE = f"""SELECT * FROM (
  SELECT id, date, title, revenue, theaters, distributor,
         list_filter([CASE WHEN id IS NULL THEN 'null_id' END,
                      CASE WHEN {FEED_DATE.format(c='date')} IS NULL THEN 'bad_date' END,
                      CASE WHEN title IS NULL THEN 'null_title' END,
                      CASE WHEN {MONEY.format(c='revenue')} IS NULL THEN 'bad_revenue' END,
                      CASE WHEN {MONEY.format(c='revenue')} < 0 THEN 'negative_revenue' END,
                      CASE WHEN {WHOLE.format(c='theaters')} IS NULL THEN 'bad_theaters' END,
                      CASE WHEN {WHOLE.format(c='theaters')} <= 0 THEN 'non_positive_theaters' END,
                      CASE WHEN distributor IS NULL THEN 'null_distributor' END], lambda x: x IS NOT NULL) AS reasons
  FROM revenue_feed) WHERE len(reasons) > 0"""

ENRICH_TITLES = f"""WITH {CLASSIFIED_REPLIES}
SELECT reply_id, request_title, requested_on, outcome, imdb_id, counted FROM classified"""

ENRICHMENT_SUMMARY = f"""WITH {CLASSIFIED_REPLIES}
SELECT requested_on, count(*) FILTER (WHERE outcome = 'stored') AS stored, count(*) FILTER (WHERE counted) AS requests,
       count(*) FILTER (WHERE outcome = 'error') AS errors, count(*) FILTER (WHERE outcome = 'stop') AS stops
FROM classified GROUP BY requested_on"""

_DUE = """due AS (
  SELECT clean_title, max_date,
         row_number() OVER (ORDER BY max_date DESC NULLS LAST, clean_title) AS rank
  FROM fetch_queue
  WHERE clean_title IS NOT NULL
    AND (omdb_last_fetched_date IS NULL OR omdb_last_fetched_date < DATE '2024-12-24')
    AND (omdb_last_error_date IS NULL OR omdb_last_error_date < DATE '2024-12-24'))"""

FETCH_DUE = f"WITH {_DUE} SELECT clean_title, max_date, rank FROM due"

METADATA_UPSERT = f"""WITH {CLASSIFIED_REPLIES},
fetched AS (SELECT imdb_id, body AS data, requested_on AS last_updated,
                   row_number() OVER (PARTITION BY imdb_id ORDER BY requested_on DESC, reply_id DESC) AS rn
            FROM classified WHERE outcome = 'stored')
SELECT imdb_id, data, last_updated FROM fetched WHERE rn = 1
UNION ALL
SELECT imdb_id, data, last_updated FROM metadata_store WHERE imdb_id NOT IN (SELECT imdb_id FROM fetched)"""

USAGE_ACCUMULATE = f"""WITH {CLASSIFIED_REPLIES},
counted AS (SELECT requested_on AS date, count(*) AS n FROM classified WHERE counted GROUP BY 1)
SELECT coalesce(u.date, c.date) AS date, CAST(coalesce(u.request_count, 0) + coalesce(c.n, 0) AS INTEGER) AS request_count
FROM api_usage u FULL OUTER JOIN counted c ON u.date = c.date"""

FETCH_STATUS_UPDATE = f"""WITH {CLASSIFIED_REPLIES},
per AS (SELECT request_title, max(requested_on) FILTER (WHERE outcome = 'stored') AS f,
               max(requested_on) FILTER (WHERE outcome = 'error') AS e
        FROM classified GROUP BY request_title)
SELECT q.clean_title, q.max_date, coalesce(p.f, q.omdb_last_fetched_date) AS omdb_last_fetched_date,
       coalesce(p.e, q.omdb_last_error_date) AS omdb_last_error_date
FROM fetch_queue q LEFT JOIN per p ON p.request_title = q.clean_title"""

FETCH_QUEUE_REFRESH = f"""WITH {STAGED_ROWS}
SELECT s.clean_title, s.max_date, q.omdb_last_fetched_date, q.omdb_last_error_date
FROM (SELECT clean_title, max(date) AS max_date FROM staged GROUP BY clean_title) s
LEFT JOIN fetch_queue q ON q.clean_title = s.clean_title"""

METADATA_ENRICHMENT_RUN = f"""WITH {_DUE},
first_reply AS (SELECT request_title, http_status, body,
                       row_number() OVER (PARTITION BY request_title ORDER BY reply_id) AS rn
                FROM lookup_replies WHERE requested_on = DATE '2024-12-31'),
lookups AS (SELECT d.clean_title, d.rank, r.http_status, TRY_CAST(r.body AS JSON) AS j
            FROM due d LEFT JOIN first_reply r ON r.request_title = d.clean_title AND r.rn = 1),
classified AS (SELECT *,
    CASE WHEN http_status = 200 AND j->>'Response' = 'True' AND length(j->>'imdbID') > 0 THEN 'stored'
         WHEN http_status = 401 OR (http_status = 200 AND j->>'Error' = 'Request limit reached!') THEN 'stop'
         ELSE 'error' END AS outcome0 FROM lookups),
stop AS (SELECT min(rank) AS r FROM classified WHERE outcome0 = 'stop'),
final AS (SELECT clean_title, j,
    CASE WHEN (SELECT r FROM stop) IS NOT NULL AND rank >= (SELECT r FROM stop) THEN 'skipped' ELSE outcome0 END AS outcome
    FROM classified)
SELECT clean_title, outcome, CASE WHEN outcome = 'stored' THEN j->>'imdbID' END AS imdb_id,
       outcome IN ('stored', 'error') AS counted
FROM final"""

SOURCE_FRESHNESS = """SELECT table_name, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT t.table_name, m AS max_loaded_at,
             (epoch_us(TIMESTAMPTZ '2024-01-03 12:00:00+00') - epoch_us(m)) / 3600000000.0 AS age_hours
      FROM (SELECT max(ingestion_timestamp) AS m FROM revenue_landed),
           (VALUES ('raw_revenues_per_day'), ('stg_revenue_per_day')) t(table_name))"""

WEEKEND_REVENUE_SHARE = f"""{MARTS}
SELECT imdb_id, year, week_of_year_iso, weekly_revenue, weekend_revenue,
       CASE WHEN weekly_revenue = 0 THEN NULL
            ELSE CAST(weekend_revenue AS DOUBLE) / CAST(weekly_revenue AS DOUBLE) END AS weekend_share
FROM (SELECT imdb_id, year(revenue_date) AS year, CAST(week(revenue_date) AS INTEGER) AS week_of_year_iso,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS weekly_revenue,
             CAST(sum(revenue) FILTER (WHERE isodow(revenue_date) >= 5) AS DECIMAL(38,2)) AS weekend_revenue
      FROM daily WHERE imdb_id IS NOT NULL GROUP BY 1, 2, 3)"""

DISTRIBUTOR_MONTHLY_SHARE = f"""WITH {STAGED_ROWS},
per AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, distributor, sum(revenue) AS revenue
        FROM staged GROUP BY 1, 2),
tot AS (SELECT month, sum(revenue) AS total FROM per GROUP BY month)
SELECT p.month, p.distributor, CAST(p.revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(p.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM per p JOIN tot t USING (month) WHERE p.distributor IS NOT NULL"""

OPENING_COMPETITION = f"""{MARTS},
openings AS (
  SELECT imdb_id, title, CAST(date_trunc('week', m.released_date) AS DATE) AS opening_week, opening_revenue
  FROM (SELECT imdb_id, CAST(sum(weekly_revenue) AS DECIMAL(38,2)) AS opening_revenue
        FROM weekly_fact WHERE week_number_since_release = 1 GROUP BY imdb_id) JOIN movies m USING (imdb_id)),
weeks AS (SELECT opening_week, count(*) AS films_opening, CAST(sum(opening_revenue) AS DECIMAL(38,2)) AS week_opening_revenue
          FROM openings GROUP BY opening_week)
SELECT opening_week, imdb_id, title, opening_revenue, films_opening, week_opening_revenue,
       CASE WHEN week_opening_revenue <> 0
            THEN CAST(opening_revenue AS DOUBLE) / CAST(week_opening_revenue AS DOUBLE) END AS share
FROM openings JOIN weeks USING (opening_week)"""

SCREEN_DENSITY = f"""{MARTS},
{DISTRIBUTORS}
SELECT t.distributor_category, w.week_number_since_release, count(DISTINCT d.imdb_id) AS films,
       CAST(sum(d.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(d.theaters) AS BIGINT) AS theater_days,
       avg(CAST(d.theaters AS DOUBLE)) AS avg_theaters,
       CAST(sum(d.revenue) AS DOUBLE) / sum(d.theaters) AS revenue_per_theater
FROM daily d JOIN distributors t ON t.distributor = d.distributor
JOIN weekly_fact w ON w.imdb_id = d.imdb_id AND w.year = year(d.revenue_date) AND w.week_of_year_iso = week(d.revenue_date)
WHERE d.revenue IS NOT NULL AND d.theaters > 0 AND w.week_number_since_release IS NOT NULL
GROUP BY 1, 2"""

TALENT_TRACK_RECORD = f"""{MARTS},
credits AS (
  SELECT DISTINCT imdb_id, role, trim(name) AS name
  FROM (SELECT imdb_id, 'director' AS role, unnest(string_split(director, ',')) AS name FROM movies
        UNION ALL SELECT imdb_id, 'actor', unnest(string_split(actors, ',')) FROM movies)),
earned AS (SELECT imdb_id, sum(revenue) AS earned FROM daily WHERE imdb_id IS NOT NULL GROUP BY imdb_id)
SELECT role, name, count(*) AS films, CAST(sum(earned) AS DECIMAL(38,2)) AS total_revenue,
       avg(CAST(imdb_rating AS DOUBLE)) AS avg_rating, min(year) AS first_year, max(year) AS last_year,
       first(imdb_id ORDER BY earned DESC, imdb_id) FILTER (WHERE earned IS NOT NULL) AS best_film
FROM credits JOIN movies USING (imdb_id) LEFT JOIN earned USING (imdb_id)
WHERE name NOT IN ('', 'N/A') GROUP BY role, name"""

ORACLE_SQL = {
    "opening_competition": OPENING_COMPETITION,
    "screen_density": SCREEN_DENSITY,
    "talent_track_record": TALENT_TRACK_RECORD,
    "weekend_revenue_share": WEEKEND_REVENUE_SHARE,
    "distributor_monthly_share": DISTRIBUTOR_MONTHLY_SHARE,
    "title_normalize": TITLE_NORMALIZE,
    "metadata_title_key": METADATA_TITLE_KEY,
    "revenue_typed": REVENUE_TYPED,
    "staged_revenue": STAGED_REVENUE,
    "dim_dates": DIM_DATES,
    "dim_distributors": DIM_DISTRIBUTORS,
    "dim_movies": DIM_MOVIES,
    "fct_daily_revenues": FCT_DAILY_REVENUES,
    "int_weekly_revenues": INT_WEEKLY_REVENUES,
    "fct_weekly_revenues": FCT_WEEKLY_REVENUES,
    "title_variant_groups": TITLE_VARIANT_GROUPS,
    "unmatched_titles": UNMATCHED_TITLES,
    "shared_clean_titles": SHARED_CLEAN_TITLES,
    "distributor_name_variants": DISTRIBUTOR_NAME_VARIANTS,
    "daily_box_office_totals": DAILY_BOX_OFFICE_TOTALS,
    "weekly_box_office_totals": WEEKLY_BOX_OFFICE_TOTALS,
    "market_week_over_week": MARKET_WEEK_OVER_WEEK,
    "theatrical_runs": THEATRICAL_RUNS,
    "opening_week_leaders": OPENING_WEEK_LEADERS,
    "distributor_fiscal_quarter_revenue": DISTRIBUTOR_FISCAL_QUARTER_REVENUE,
    "release_cohort_performance": RELEASE_COHORT_PERFORMANCE,
    "run_stage_summary": RUN_STAGE_SUMMARY,
    "performance_category_counts": PERFORMANCE_CATEGORY_COUNTS,
    "movie_lifetime_totals": MOVIE_LIFETIME_TOTALS,
    "box_office_reconciliation": BOX_OFFICE_RECONCILIATION,
    "distributor_year_share": DISTRIBUTOR_YEAR_SHARE,
    "load_history": LOAD_HISTORY,
    "movie_summary": MOVIE_SUMMARY,
    "movie_daily_series": MOVIE_DAILY_SERIES,
    "movie_weekly_series": MOVIE_WEEKLY_SERIES,
    "report_date_range": REPORT_DATE_RANGE,
    "top_movies_last_week": TOP_MOVIES_LAST_WEEK,
    "top_movies_last_month": TOP_MOVIES_LAST_MONTH,
    "top_movies_last_year": TOP_MOVIES_LAST_YEAR,
    "top_movies_all_time": TOP_MOVIES_ALL_TIME,
    "revenue_trend": REVENUE_TREND,
    "top_distributors": TOP_DISTRIBUTORS,
    "distributor_share": DISTRIBUTOR_SHARE,
    "distributor_leaderboard": DISTRIBUTOR_LEADERBOARD,
    "movie_titles": MOVIE_TITLES,
    "ingest_watermark": INGEST_WATERMARK,
    "pending_feed_rows": PENDING_FEED_ROWS,
    "raw_ingest_incremental": RAW_INGEST_INCREMENTAL,
    "ingest_log_upsert": INGEST_LOG_UPSERT,
    "unlanded_feed_rows": UNLANDED_FEED_ROWS,
    "feed_duplicate_audit": FEED_DUPLICATE_AUDIT,
    "feed_bad_values_quarantine": FEED_BAD_VALUES_QUARANTINE,
    "enrich_titles": ENRICH_TITLES,
    "enrichment_summary": ENRICHMENT_SUMMARY,
    "fetch_due": FETCH_DUE,
    "metadata_upsert": METADATA_UPSERT,
    "usage_accumulate": USAGE_ACCUMULATE,
    "fetch_status_update": FETCH_STATUS_UPDATE,
    "fetch_queue_refresh": FETCH_QUEUE_REFRESH,
    "metadata_enrichment_run": METADATA_ENRICHMENT_RUN,
    "source_freshness": SOURCE_FRESHNESS,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLE_SQL)
