"""Reference SQL (DuckDB dialect) stating what the listings jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names (``listing_rows``, ``search_terms``, ``advert_files``).
The test suite runs them with DuckDB and compares the results with the Spark
jobs of the same name. They are written independently of the Spark code: the
same rules, stated in plain SQL.
"""

from __future__ import annotations

# Missing-value tokens of a stored listings cell (exact, case-sensitive).
_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _cell(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trim(x)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({_trim(x)} AS DOUBLE) END")


def _placed_on(x: str) -> str:
    t = _trim(x)
    months = "['january','february','march','april','may','june','july','august','september','october','november','december']"
    abbr = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    named = "([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})"
    iso = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    slash = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

    def ymd(y: str, m: str, d: str) -> str:
        return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"

    def part(pat: str, i: int) -> str:
        return f"CAST(NULLIF(regexp_extract({t}, '^{pat}$', {i}), '') AS INTEGER)"

    name = f"lower(regexp_extract({t}, '^{named}$', 2))"
    full = f"NULLIF(list_position({months}, {name}), 0)"
    short = f"NULLIF(list_position({abbr}, {name}), 0)"
    return (f"(CASE WHEN regexp_full_match({t}, '{named}') THEN coalesce("
            f"{ymd(part(named, 3), full, part(named, 1))}, {ymd(part(named, 3), short, part(named, 1))}) "
            f"WHEN regexp_full_match({t}, '{iso}') THEN {ymd(part(iso, 1), part(iso, 2), part(iso, 3))} "
            f"WHEN regexp_full_match({t}, '{slash}') THEN coalesce("
            f"{ymd(part(slash, 3), part(slash, 1), part(slash, 2))}, "
            f"{ymd(part(slash, 3), part(slash, 2), part(slash, 1))}) END)")


_COLS = "source_file, filename, job_title, date_text, year, salary, role, organisation, location"

_BASE = f"""
WITH cells AS (
  SELECT source_file,
    {_cell('filename')} AS filename, {_cell('job_title')} AS job_title,
    {_cell('date_text')} AS date_text, {_cell('year')} AS year_cell,
    {_cell('salary')} AS salary_cell, {_cell('role')} AS role,
    {_cell('organisation')} AS organisation, {_cell('location')} AS location
  FROM listing_rows),
typed0 AS (
  SELECT *, {_num('year_cell')} AS yv, {_num('salary_cell')} AS salary FROM cells),
typed AS (
  SELECT source_file,
    CASE WHEN regexp_full_match(source_file, '1_processed_merged_jobs_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv') THEN 'merged'
         WHEN regexp_full_match(source_file, '1_processed_jobs_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv') THEN 'parsed' END AS kind,
    TRY_CAST(NULLIF(regexp_extract(source_file, '^1_processed_(merged_)?jobs_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 2), '') AS DATE) AS snapshot_date,
    filename, job_title, date_text,
    CASE WHEN yv = floor(yv) AND yv BETWEEN 1000 AND 9999 THEN CAST(yv AS INTEGER) END AS year,
    salary, role, organisation, location, year_cell, salary_cell
  FROM typed0),
chosen AS (
  SELECT source_file AS chosen_file FROM typed WHERE kind IS NOT NULL
  ORDER BY (kind = 'merged') DESC, snapshot_date DESC, source_file DESC LIMIT 1),
snap AS (SELECT * FROM typed WHERE source_file IN (SELECT chosen_file FROM chosen)),
titled AS (SELECT {_COLS} FROM snap WHERE job_title IS NOT NULL),
flagged AS (
  SELECT t.*,
    EXISTS (SELECT 1 FROM search_terms s WHERE s.list = 'include' AND regexp_matches(t.job_title, s.stem)) AS any_job,
    EXISTS (SELECT 1 FROM search_terms s WHERE s.list = 'exclude' AND regexp_matches(t.job_title, s.stem)) AS any_exc
  FROM titled t),
flagged2 AS (SELECT *, any_job AND NOT any_exc AS m, {_placed_on('date_text')} AS placed_on FROM flagged),
matched AS (SELECT {_COLS} FROM flagged2 WHERE m),
ys AS (
  SELECT year, count(*)::BIGINT AS n_all, (count(*) FILTER (WHERE m))::BIGINT AS n_matched,
    CAST((200000 * count(*) FILTER (WHERE m) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS pct_matched
  FROM flagged2 WHERE year IS NOT NULL GROUP BY year HAVING count(*) FILTER (WHERE m) > 0),
complete AS (SELECT {_COLS}, snapshot_date, kind FROM typed
             WHERE filename IS NOT NULL AND job_title IS NOT NULL AND year IS NOT NULL),
pair AS (
  SELECT (SELECT chosen_file FROM chosen) AS left_file,
    (SELECT source_file FROM typed WHERE kind = 'parsed' AND source_file <> (SELECT chosen_file FROM chosen)
     ORDER BY snapshot_date DESC, source_file DESC LIMIT 1) AS right_file),
lhs AS (SELECT {_COLS} FROM complete WHERE source_file = (SELECT left_file FROM pair)),
rhs AS (SELECT {_COLS} FROM complete WHERE source_file = (SELECT right_file FROM pair)),
"""

# The CTE list ends with a dummy so every query appends its own final SELECT.
_BASE += "dummy AS (SELECT 1)\n"


def _q(body: str) -> str:
    return _BASE + body


TYPED_LISTINGS = _q(f"""
SELECT source_file, kind, snapshot_date, filename, job_title, date_text, year, salary, role,
  organisation, location,
  list_filter([CASE WHEN year_cell IS NOT NULL AND year IS NULL THEN 'year' END,
               CASE WHEN salary_cell IS NOT NULL AND salary IS NULL THEN 'salary' END], lambda x: x IS NOT NULL) AS problems
FROM typed""")

LATEST_SNAPSHOT = _q("""
SELECT source_file, kind, snapshot_date AS run_date, filename, job_title, date_text, year, salary, role,
  organisation, location FROM snap""")

DROP_UNTITLED = _q("SELECT * FROM titled")

FLAG_ANY_TERM = _q("SELECT filename, job_title, year, any_job FROM flagged")

SELECT_MATCHES = _q("SELECT * FROM matched")

PARSE_DATES = _q(f"SELECT source_file, filename, date_text, {_placed_on('date_text')} AS placed_on FROM typed")

YEAR_DATE_MISMATCH = _q(f"""
SELECT source_file, filename, date_text, year, placed_year FROM (
  SELECT *, year({_placed_on('date_text')}) AS placed_year FROM typed)
WHERE placed_year IS NOT NULL AND (year IS NULL OR year <> placed_year)""")

STAGE_COUNTS = _q("""
SELECT (SELECT count(*) FROM snap)::BIGINT AS n_read, (SELECT count(*) FROM titled)::BIGINT AS n_titled,
  (SELECT count(*) FROM titled WHERE year IS NOT NULL)::BIGINT AS n_with_year,
  (SELECT count(*) FROM matched)::BIGINT AS n_matched""")

COUNT_BY_YEAR = _q("SELECT year, count(*)::BIGINT AS n FROM titled WHERE year IS NOT NULL GROUP BY year")

COUNT_BY_YEAR_FILLED = _q("""
, c AS (SELECT year, count(*)::BIGINT AS n FROM titled WHERE year IS NOT NULL GROUP BY year),
yrs AS (SELECT unnest(generate_series(lo, hi)) AS year FROM (SELECT min(year) lo, max(year) hi FROM c) WHERE lo IS NOT NULL)
SELECT yrs.year::INTEGER AS year, coalesce(c.n, 0)::BIGINT AS n FROM yrs LEFT JOIN c USING (year)""")

YEARLY_SHARE = _q("SELECT * FROM ys")

MATCHED_GROWTH_BY_YEAR = _q("""
SELECT a.year, a.n_matched, b.n_matched AS prev_matched,
  CASE WHEN b.n_matched IS NOT NULL THEN 100.0::DOUBLE * (a.n_matched - b.n_matched) / b.n_matched END AS growth_pct
FROM ys a LEFT JOIN ys b ON b.year = a.year - 1""")

TERM_COUNTS_BY_YEAR = _q("""
SELECT f.year, s.stem,
  (count(*) FILTER (WHERE regexp_matches(f.job_title, s.stem)))::BIGINT AS n_flagged,
  (count(*) FILTER (WHERE regexp_matches(f.job_title, s.stem) AND NOT f.any_exc))::BIGINT AS n_kept
FROM flagged f, (SELECT stem FROM search_terms WHERE list = 'include') s
WHERE f.year IS NOT NULL GROUP BY f.year, s.stem""")

ROLE_MIX_BY_YEAR = _q("""
SELECT year, role, count(*)::BIGINT AS n,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM titled WHERE year IS NOT NULL GROUP BY year, role""")

MONTHLY_POSTINGS = _q("""
, c AS (SELECT date_trunc('month', placed_on)::DATE AS month, count(*)::BIGINT AS n_all,
         (count(*) FILTER (WHERE m))::BIGINT AS n_matched
       FROM flagged2 WHERE placed_on IS NOT NULL GROUP BY 1),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month
           FROM (SELECT min(month)::TIMESTAMP lo, max(month)::TIMESTAMP hi FROM c) WHERE lo IS NOT NULL)
SELECT months.month, coalesce(n_all, 0)::BIGINT AS n_all, coalesce(n_matched, 0)::BIGINT AS n_matched
FROM months LEFT JOIN c USING (month)""")

WEEKDAY_PROFILE = _q("""
, c AS (SELECT isodow(placed_on) AS weekday, count(*)::BIGINT AS n_all, (count(*) FILTER (WHERE m))::BIGINT AS n_matched
       FROM flagged2 WHERE placed_on IS NOT NULL GROUP BY 1)
SELECT d.weekday::INTEGER AS weekday, coalesce(n_all, 0)::BIGINT AS n_all, coalesce(n_matched, 0)::BIGINT AS n_matched
FROM (SELECT unnest(generate_series(1, 7)) AS weekday) d LEFT JOIN c USING (weekday)""")

ROLLING_SHARE_12M = _q("""
, c AS (SELECT date_trunc('month', placed_on)::DATE AS month, count(*)::BIGINT AS n_all,
         (count(*) FILTER (WHERE m))::BIGINT AS n_matched
       FROM flagged2 WHERE placed_on IS NOT NULL GROUP BY 1),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month
           FROM (SELECT min(month)::TIMESTAMP lo, max(month)::TIMESTAMP hi FROM c) WHERE lo IS NOT NULL),
mp AS (SELECT months.month, coalesce(n_all, 0) AS n_all, coalesce(n_matched, 0) AS n_matched
       FROM months LEFT JOIN c USING (month)),
r AS (SELECT a.month, sum(b.n_all)::BIGINT AS n_all_12m, sum(b.n_matched)::BIGINT AS n_matched_12m
      FROM mp a JOIN mp b ON b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month GROUP BY a.month)
SELECT month, n_all_12m, n_matched_12m,
  CASE WHEN n_all_12m > 0 THEN CAST((200000 * n_matched_12m + n_all_12m) // (2 * n_all_12m) AS DOUBLE) / 1000 END AS pct_12m
FROM r""")

DATE_HISTOGRAM = _q("""
, d AS (SELECT (placed_on - DATE '1970-01-01') AS day, m FROM flagged2 WHERE placed_on IS NOT NULL),
st AS (SELECT min(day) alo, max(day) ahi, min(day) FILTER (WHERE m) mlo, max(day) FILTER (WHERE m) mhi,
         greatest(1, (max(day) - min(day)) // 28) AS nb FROM d),
rows AS (
  SELECT 'all' AS cohort, CASE WHEN st.ahi = st.alo THEN 1 ELSE least(st.nb, (d.day - st.alo) * st.nb // (st.ahi - st.alo) + 1) END AS bin FROM d, st
  UNION ALL
  SELECT 'matches', CASE WHEN st.mhi = st.mlo THEN 1 ELSE least(st.nb, (d.day - st.mlo) * st.nb // (st.mhi - st.mlo) + 1) END FROM d, st WHERE d.m),
grid AS (SELECT c.cohort, unnest(generate_series(1, st.nb)) AS bin FROM st, (VALUES ('all'), ('matches')) c(cohort) WHERE st.alo IS NOT NULL),
cnt AS (SELECT cohort, bin, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT grid.cohort, grid.bin::INTEGER AS bin, coalesce(cnt.n, 0)::BIGINT AS n FROM grid LEFT JOIN cnt USING (cohort, bin)""")


def _yearly_stats(cohort: str) -> str:
    return f"""
, yrs AS (SELECT unnest(generate_series(lo, hi)) AS year FROM (SELECT min(year) lo, max(year) hi FROM {cohort}) WHERE lo IS NOT NULL),
sal AS (SELECT year, salary FROM {cohort} WHERE year IS NOT NULL AND salary IS NOT NULL),
q AS (SELECT year, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM sal GROUP BY year),
st AS (SELECT year, avg(salary) AS mean_salary, max(salary) AS max_salary, min(salary) AS min_salary FROM sal GROUP BY year),
iq AS (SELECT sal.year, avg(CASE WHEN salary BETWEEN q1 AND q3 THEN salary END) AS iqr_mean FROM sal JOIN q USING (year) GROUP BY sal.year)
"""


SALARY_STATS = _q(_yearly_stats("matched") + """
SELECT yrs.year::INTEGER AS year, mean_salary, max_salary, min_salary FROM yrs LEFT JOIN st USING (year)""")

SALARY_QUARTILES = _q(_yearly_stats("matched") + """
SELECT yrs.year::INTEGER AS year, q1, q3 FROM yrs LEFT JOIN q USING (year)""")

SALARY_IQR_MEAN = _q(_yearly_stats("matched") + """
SELECT yrs.year::INTEGER AS year, iqr_mean FROM yrs LEFT JOIN iq USING (year)""")

SALARY_COMPARISON = _q("""
, yrs AS (SELECT unnest(generate_series(lo, hi)) AS year FROM (SELECT min(year) lo, max(year) hi FROM matched) WHERE lo IS NOT NULL),
ms AS (SELECT year, salary FROM matched WHERE year IS NOT NULL AND salary IS NOT NULL),
a_s AS (SELECT year, salary FROM titled WHERE year IS NOT NULL AND salary IS NOT NULL),
mq AS (SELECT year, quantile_cont(salary, 0.25) q1, quantile_cont(salary, 0.75) q3 FROM ms GROUP BY year),
aq AS (SELECT year, quantile_cont(salary, 0.25) q1, quantile_cont(salary, 0.75) q3 FROM a_s GROUP BY year),
m AS (SELECT ms.year, avg(salary) m_mean, avg(CASE WHEN salary BETWEEN q1 AND q3 THEN salary END) m_iqr_mean,
        max(salary) m_max, min(salary) m_min FROM ms JOIN mq USING (year) GROUP BY ms.year),
a AS (SELECT a_s.year, avg(salary) a_mean, avg(CASE WHEN salary BETWEEN q1 AND q3 THEN salary END) a_iqr_mean,
        max(salary) a_max, min(salary) a_min FROM a_s JOIN aq USING (year) GROUP BY a_s.year)
SELECT yrs.year::INTEGER AS year, m_mean, m_iqr_mean, m_max, m_min, a_mean, a_iqr_mean, a_max, a_min
FROM yrs LEFT JOIN m USING (year) LEFT JOIN a USING (year)""")

SALARY_BANDS = _q("""
SELECT year, floor(salary / 5000) * 5000 AS band_low, count(*)::BIGINT AS n
FROM matched WHERE year IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2""")

SALARY_OUTLIERS = _q("""
, q AS (SELECT year, quantile_cont(salary, 0.25) q1, quantile_cont(salary, 0.75) q3 FROM matched
        WHERE year IS NOT NULL AND salary IS NOT NULL GROUP BY year)
SELECT filename, job_title, organisation, year, salary, q1, q3 FROM matched JOIN q USING (year)
WHERE salary IS NOT NULL AND (salary < q1 - 1.5 * (q3 - q1) OR salary > q3 + 1.5 * (q3 - q1))""")

SALARY_BY_ROLE_YEAR = _q("""
SELECT year, role, count(*)::BIGINT AS n, avg(salary) AS mean_salary, quantile_cont(salary, 0.5) AS median_salary
FROM titled WHERE year IS NOT NULL AND salary IS NOT NULL GROUP BY year, role""")

_EMP = "NULLIF(regexp_replace(organisation, '^\\s+|\\s+$', '', 'g'), '')"

EMPLOYERS_BY_YEAR = _q(f"""
SELECT year, count(DISTINCT {_EMP})::BIGINT AS n_employers FROM matched WHERE year IS NOT NULL GROUP BY year""")

TOP_EMPLOYERS_BY_YEAR = _q(f"""
, c AS (SELECT year, {_EMP} AS employer, count(*)::BIGINT AS n_matched FROM matched
        WHERE year IS NOT NULL AND {_EMP} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_matched DESC, employer ASC) AS rank FROM c)
SELECT year, rank::INTEGER AS rank, employer, n_matched FROM r WHERE rank <= 10""")

TOP_LOCATIONS_BY_YEAR = _q("""
, c AS (SELECT year, location, count(*)::BIGINT AS n_matched FROM matched
        WHERE year IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_matched DESC, location ASC) AS rank FROM c)
SELECT year, rank::INTEGER AS rank, location, n_matched FROM r WHERE rank <= 10""")

NEW_EMPLOYERS_BY_YEAR = _q(f"""
, e AS (SELECT year, {_EMP} AS employer FROM matched WHERE year IS NOT NULL),
f AS (SELECT employer, min(year) AS year FROM e WHERE employer IS NOT NULL GROUP BY employer),
n AS (SELECT year, count(*) AS n_new FROM f GROUP BY year)
SELECT e.year, coalesce(max(n.n_new), 0)::BIGINT AS n_new, count(DISTINCT e.employer)::BIGINT AS n_employers
FROM e LEFT JOIN n USING (year) GROUP BY e.year""")

EMPLOYER_ACTIVITY = _q(f"""
SELECT {_EMP} AS employer, count(*)::BIGINT AS n_all, (count(*) FILTER (WHERE m))::BIGINT AS n_matched,
  min(year) AS first_year, max(year) AS last_year, 100.0::DOUBLE * count(*) FILTER (WHERE m) / count(*) AS pct_matched
FROM flagged2 WHERE {_EMP} IS NOT NULL GROUP BY 1""")

EMPLOYER_NAME_GROUPS = _q("""
, t AS (SELECT organisation, filename,
          regexp_replace(regexp_replace(lower(organisation), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS employer
        FROM typed WHERE organisation IS NOT NULL)
SELECT employer, count(DISTINCT organisation)::BIGINT AS n_spellings, count(*)::BIGINT AS n_rows,
  count(DISTINCT filename)::BIGINT AS n_adverts FROM t WHERE employer <> '' GROUP BY employer""")

TOP_TITLES = _q("""
, t AS (SELECT year, NULLIF(regexp_replace(regexp_replace(job_title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '') AS title
        FROM titled WHERE year IS NOT NULL),
c AS (SELECT year, title, count(*)::BIGINT AS n FROM t WHERE title IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, title ASC) AS rank FROM c)
SELECT year, rank::INTEGER AS rank, title, n FROM r WHERE rank <= 20""")

TITLE_WORD_COUNTS = _q("""
, w AS (SELECT year, unnest(list_distinct(list_transform(regexp_extract_all(job_title, '\\pL+'), lambda x: lower(x)))) AS word
        FROM titled WHERE year IS NOT NULL)
SELECT year, word, count(*)::BIGINT AS n_rows FROM w GROUP BY 1, 2""")

DROP_INCOMPLETE = _q(f"SELECT {_COLS} FROM complete")

SNAPSHOT_DIFF = _q("""
SELECT 'left_only' AS side, filename FROM (SELECT filename FROM lhs EXCEPT SELECT filename FROM rhs)
UNION ALL
SELECT 'right_only', filename FROM (SELECT filename FROM rhs EXCEPT SELECT filename FROM lhs)""")

DIFF_COUNTS = _q("""
SELECT (SELECT count(*) FROM (SELECT filename FROM lhs EXCEPT SELECT filename FROM rhs))::BIGINT AS n_left_only,
  (SELECT count(*) FROM (SELECT filename FROM rhs EXCEPT SELECT filename FROM lhs))::BIGINT AS n_right_only""")

DIFF_COUNTS_BY_YEAR = _q("""
, lo AS (SELECT year, filename FROM lhs EXCEPT SELECT year, filename FROM rhs),
ro AS (SELECT year, filename FROM rhs EXCEPT SELECT year, filename FROM lhs),
yrs AS (SELECT unnest(generate_series(min(year), max(year))) AS year
        FROM (SELECT year FROM lhs UNION ALL SELECT year FROM rhs) HAVING count(*) > 0)
SELECT yrs.year::INTEGER AS year,
  (SELECT count(*) FROM lo WHERE lo.year = yrs.year)::BIGINT AS n_left_only,
  (SELECT count(*) FROM ro WHERE ro.year = yrs.year)::BIGINT AS n_right_only
FROM yrs""")

NEW_LISTINGS = _q("SELECT * FROM rhs WHERE filename NOT IN (SELECT filename FROM lhs)")

MERGE_SNAPSHOTS = _q("SELECT * FROM lhs UNION ALL SELECT * FROM rhs WHERE filename NOT IN (SELECT filename FROM lhs)")

SNAPSHOT_FIELD_CHANGES = _q("""
, lv AS (SELECT filename, unnest(['job_title','date_text','year','salary','role','organisation','location']) AS field,
           unnest([job_title, date_text, CAST(year AS VARCHAR), CAST(salary AS VARCHAR), role, organisation, location]) AS value FROM lhs),
rv AS (SELECT filename, unnest(['job_title','date_text','year','salary','role','organisation','location']) AS field,
           unnest([job_title, date_text, CAST(year AS VARCHAR), CAST(salary AS VARCHAR), role, organisation, location]) AS value FROM rhs),
both_sides AS (SELECT filename FROM lhs INTERSECT SELECT filename FROM rhs),
d AS ((SELECT * FROM lv EXCEPT SELECT * FROM rv) UNION ALL (SELECT * FROM rv EXCEPT SELECT * FROM lv))
SELECT DISTINCT filename, field FROM d WHERE filename IN (SELECT filename FROM both_sides)""")

MERGE_ALL_SNAPSHOTS = _q(f"""
, firsts AS (SELECT filename, arg_min(source_file, (snapshot_date, source_file)) AS first_file
             FROM complete WHERE kind IS NOT NULL GROUP BY filename)
SELECT {', '.join('c.' + x for x in _COLS.split(', '))} FROM complete c JOIN firsts f
  ON c.filename = f.filename AND c.source_file = f.first_file""")

SNAPSHOT_PROFILE = _q("""
, d AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM listing_rows) GROUP BY source_file),
p AS (SELECT source_file, any_value(kind) AS kind, any_value(snapshot_date) AS snapshot_date, count(*)::BIGINT AS n_rows,
        count(DISTINCT filename)::BIGINT AS n_filenames,
        (count(*) FILTER (WHERE (year_cell IS NOT NULL AND year IS NULL) OR (salary_cell IS NOT NULL AND salary IS NULL)))::BIGINT AS n_problem_rows,
        (count(*) FILTER (WHERE job_title IS NULL))::BIGINT AS n_untitled, min(year) AS min_year, max(year) AS max_year
      FROM typed GROUP BY source_file)
SELECT p.source_file, kind, snapshot_date, n_rows, n_filenames, (n_rows - n_distinct)::BIGINT AS n_repeated,
  n_problem_rows, n_untitled, min_year, max_year FROM p JOIN d USING (source_file)""")

# ----------------------------------------------------- saved advert files

FLAG_ADVERT_FILES = """
SELECT file_path, file_name AS filename,
  coalesce(regexp_matches(file_name, '^[\\pL\\p{Nd}_]{3}\\p{Nd}{3}'), false) AS is_advert
FROM advert_files"""

EXACT_DUPLICATE_PAGES = """
SELECT min(file_path) AS first_path, count(*)::BIGINT AS n_files, count(DISTINCT file_name)::BIGINT AS n_names,
  octet_length(content)::BIGINT AS size_bytes
FROM advert_files WHERE size_bytes > 0 GROUP BY content HAVING count(*) >= 2"""

STREAM_FIRST_SEEN = """
SELECT file_name AS filename, arg_min(file_path, (modified_at, file_path)) AS first_path,
  arg_min(crawl, (modified_at, file_path)) AS first_crawl, min(modified_at) AS first_seen, count(*)::BIGINT AS n_files
FROM advert_files WHERE regexp_matches(file_name, '^[\\pL\\p{Nd}_]{3}\\p{Nd}{3}') GROUP BY file_name"""


def all_queries() -> dict[str, str]:
    """Reference SQL keyed by the name of the job it states."""
    return {
        "typed_listings": TYPED_LISTINGS,
        "latest_snapshot": LATEST_SNAPSHOT,
        "drop_untitled": DROP_UNTITLED,
        "flag_any_term": FLAG_ANY_TERM,
        "select_matches": SELECT_MATCHES,
        "parse_dates": PARSE_DATES,
        "year_date_mismatch": YEAR_DATE_MISMATCH,
        "stage_counts": STAGE_COUNTS,
        "count_by_year": COUNT_BY_YEAR,
        "count_by_year_filled": COUNT_BY_YEAR_FILLED,
        "yearly_share": YEARLY_SHARE,
        "analyse_listings": YEARLY_SHARE,
        "matched_growth_by_year": MATCHED_GROWTH_BY_YEAR,
        "term_counts_by_year": TERM_COUNTS_BY_YEAR,
        "role_mix_by_year": ROLE_MIX_BY_YEAR,
        "monthly_postings": MONTHLY_POSTINGS,
        "weekday_profile": WEEKDAY_PROFILE,
        "rolling_share_12m": ROLLING_SHARE_12M,
        "date_histogram": DATE_HISTOGRAM,
        "salary_stats": SALARY_STATS,
        "salary_quartiles": SALARY_QUARTILES,
        "salary_iqr_mean": SALARY_IQR_MEAN,
        "salary_comparison": SALARY_COMPARISON,
        "salary_bands": SALARY_BANDS,
        "salary_outliers": SALARY_OUTLIERS,
        "salary_by_role_year": SALARY_BY_ROLE_YEAR,
        "employers_by_year": EMPLOYERS_BY_YEAR,
        "top_employers_by_year": TOP_EMPLOYERS_BY_YEAR,
        "top_locations_by_year": TOP_LOCATIONS_BY_YEAR,
        "new_employers_by_year": NEW_EMPLOYERS_BY_YEAR,
        "employer_activity": EMPLOYER_ACTIVITY,
        "employer_name_groups": EMPLOYER_NAME_GROUPS,
        "top_titles": TOP_TITLES,
        "title_word_counts": TITLE_WORD_COUNTS,
        "drop_incomplete": DROP_INCOMPLETE,
        "snapshot_diff": SNAPSHOT_DIFF,
        "diff_counts": DIFF_COUNTS,
        "diff_counts_by_year": DIFF_COUNTS_BY_YEAR,
        "new_listings": NEW_LISTINGS,
        "merge_snapshots": MERGE_SNAPSHOTS,
        "snapshot_field_changes": SNAPSHOT_FIELD_CHANGES,
        "merge_all_snapshots": MERGE_ALL_SNAPSHOTS,
        "snapshot_profile": SNAPSHOT_PROFILE,
        "flag_advert_files": FLAG_ADVERT_FILES,
        "exact_duplicate_pages": EXACT_DUPLICATE_PAGES,
        "stream_first_seen": STREAM_FIRST_SEEN,
    }
