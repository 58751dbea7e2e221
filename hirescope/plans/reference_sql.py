"""Reference SQL for the queries, written independently of the Spark code.

Each statement runs over the input tables registered as views under their
own names (bronze_postings, tech_mix_history, ...), in an engine such as
DuckDB, and states what the matching query returns. The classifiers here use
plain substring tests written out by hand rather than the rule tables, so a
mistake in one cannot hide in both. Tests compare the queries with them.
"""

def silver_sql(source: str = "bronze_postings", after: str = "TIMESTAMP '2000-01-01 00:00:00'",
               extra: str = "") -> str:
    """One refine run over ``source`` rows loaded after ``after`` (processed_at left out);
    ``extra`` lists added Bronze columns to carry, each followed by a comma."""
    return (SILVER_TEMPLATE.replace("{source}", source).replace("{after}", after).replace("{extra}", extra)
            .replace("{extra_ties}", extra.replace(",", " NULLS FIRST,")))


SILVER_TEMPLATE = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY job_id
    ORDER BY extracted_at, company_name_searched NULLS FIRST, job_title NULLS FIRST,
             company NULLS FIRST, location NULLS FIRST,
             salary_min NULLS FIRST, salary_max NULLS FIRST, contract_type NULLS FIRST,
             contract_time NULLS FIRST, category NULLS FIRST, created NULLS FIRST,
             {extra_ties}description NULLS FIRST, redirect_url NULLS FIRST) AS rn
  FROM {source}
  WHERE extracted_at > {after}
), kept AS (
  SELECT * EXCLUDE (rn), lower(job_title) AS t FROM ranked
  WHERE rn = 1 AND job_title IS NOT NULL AND length(job_title) > 3
)
SELECT company_name_searched, job_id, job_title, company, location, description,
       salary_min, salary_max, contract_type, contract_time, category, created,
       redirect_url, extracted_at, {extra}
       t AS title_clean,
       trim(regexp_replace(lower(company_name_searched),
            '\s+(inc|ltd|llc|corp|corporation)\.?$', ''), ' ') AS company_clean,
       trim(split_part(location, ',', 1), ' ') AS city,
       CAST(year(created) AS INTEGER) AS year,
       CAST(month(created) AS INTEGER) AS month,
       strftime(created, '%Y-%m') AS year_month,
       CASE
         WHEN contains(t, 'vp') OR contains(t, 'vice president') OR contains(t, 'chief')
              OR contains(t, 'cto') OR contains(t, 'cio') THEN 'Executive'
         WHEN contains(t, 'director') OR contains(t, 'head of') THEN 'Director'
         WHEN contains(t, 'senior') OR contains(t, 'sr.') OR contains(t, 'lead')
              OR contains(t, 'principal') OR contains(t, 'staff') THEN 'Senior'
         WHEN contains(t, 'junior') OR contains(t, 'jr.') OR contains(t, 'associate')
              OR contains(t, 'entry') THEN 'Junior'
         WHEN contains(t, 'manager') THEN 'Manager'
         ELSE 'Mid' END AS seniority,
       coalesce(contains(lower(job_title), 'remote') OR contains(lower(location), 'remote'),
                false) AS is_remote,
       CASE
         WHEN contains(t, 'machine learning') OR contains(t, 'ml engineer') OR contains(t, 'ai')
              OR contains(t, 'deep learning') OR contains(t, 'etl') OR contains(t, 'analytics')
              OR contains(t, 'business intelligence') OR contains(t, 'data') THEN 'data_ai'
         WHEN contains(t, 'cloud') OR contains(t, 'devops') OR contains(t, 'site reliability')
              OR contains(t, 'sre') OR contains(t, 'infrastructure') OR contains(t, 'platform')
              THEN 'cloud_infra'
         WHEN contains(t, 'security') OR contains(t, 'cyber') OR contains(t, 'soc')
              OR contains(t, 'threat') OR contains(t, 'vulnerability') OR contains(t, 'iam')
              OR contains(t, 'pentests') THEN 'security'
         WHEN contains(t, 'network') OR contains(t, 'telecom') OR contains(t, '5g')
              OR contains(t, 'csp') OR contains(t, 'routing') OR contains(t, 'switching')
              OR contains(t, 'communications') THEN 'networking'
         WHEN contains(t, 'sales') OR contains(t, 'solutions architect') OR contains(t, 'account')
              OR contains(t, 'product owner') OR contains(t, ' manager')
              OR contains(t, 'business development') OR contains(t, 'ventes') THEN 'gtm'
         WHEN contains(t, 'engineer') OR contains(t, 'developer') OR contains(t, 'software')
              OR contains(t, 'programmer') OR contains(t, 'architect') OR contains(t, 'qa')
              OR contains(t, 'test') OR contains(t, 'backend') OR contains(t, 'frontend')
              OR contains(t, 'technical') OR contains(t, 'implementation')
              OR contains(t, 'deployment') OR contains(t, 'migration') THEN 'engineering'
         WHEN contains(t, 'support') OR contains(t, 'service delivery')
              OR contains(t, 'field service') OR contains(t, 'technician') THEN 'support_services'
         ELSE 'other' END AS capability_domain
FROM kept
"""


# Silver as the first refine run over stored Bronze produces it.
SILVER_SQL = silver_sql()

def gold_sql(silver: str) -> str:
    """Gold rows of a Silver table given by a query."""
    return GOLD_SQL.replace(SILVER_SQL, silver)


# Gold rows computed from Silver.
GOLD_SQL = f"""
WITH silver AS ({SILVER_SQL}),
counts AS (
  SELECT company_clean, capability_domain, year_month, count(*) AS job_count
  FROM silver
  WHERE capability_domain IN ('engineering', 'data_ai', 'cloud_infra', 'security', 'networking')
  GROUP BY ALL
), totals AS (
  SELECT *, sum(job_count) OVER (PARTITION BY company_clean, year_month) AS total_tech_jobs
  FROM counts
)
SELECT company_clean, capability_domain, year_month,
       CAST(job_count AS BIGINT) AS job_count,
       CAST(total_tech_jobs AS BIGINT) AS total_tech_jobs,
       CAST((20000 * job_count + total_tech_jobs) // (2 * total_tech_jobs) AS DOUBLE) / 10000
         AS tech_share,
       CAST(rank() OVER (PARTITION BY company_clean, year_month ORDER BY job_count DESC)
            AS INTEGER) AS capability_rank,
       rank() OVER (PARTITION BY company_clean, year_month ORDER BY job_count DESC) = 1
         AS dominant_capability,
       CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY total_tech_jobs DESC)
            AS INTEGER) AS tech_intensity_rank
FROM totals
"""

def published_sql(new_rows: str) -> str:
    """The published table after the months of new Gold rows were replaced."""
    return FINAL_GOLD_SQL.replace(GOLD_SQL, new_rows)


# Stored Gold with the months of the new Gold rows wholly replaced.
FINAL_GOLD_SQL = f"""
WITH new_rows AS ({GOLD_SQL})
SELECT * FROM tech_mix_history h
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.year_month IS NOT DISTINCT FROM h.year_month)
UNION ALL
SELECT * FROM new_rows
"""


def over_final_gold(select: str) -> str:
    """A query over the published Gold, which it sees as ``gold``."""
    return f"WITH gold AS ({FINAL_GOLD_SQL}) {select}"


PRIMARY_FOCUS_SQL = over_final_gold("""
SELECT company_clean, capability_domain, job_count, tech_share FROM gold
WHERE year_month = '2026-11' AND dominant_capability
ORDER BY job_count DESC, company_clean, capability_domain""")

COMPANY_TREND_SQL = over_final_gold("""
SELECT year_month, capability_domain, job_count, tech_share FROM gold
WHERE company_clean = 'corvanta telecom'
ORDER BY year_month NULLS FIRST, capability_rank, capability_domain""")

DOMAIN_DEMAND_SQL = over_final_gold("""
SELECT capability_domain, CAST(sum(job_count) AS BIGINT) AS total_jobs FROM gold
WHERE year_month = '2026-11' GROUP BY capability_domain
ORDER BY total_jobs DESC, capability_domain""")

TOP_HIRERS_SQL = over_final_gold("""
SELECT company_clean, job_count, tech_share FROM gold
WHERE capability_domain = 'data_ai' AND year_month = '2026-11'
ORDER BY job_count DESC, company_clean""")

DOMAIN_TOTALS_SQL = over_final_gold("""
SELECT capability_domain, CAST(sum(job_count) AS BIGINT) AS total_jobs FROM gold
GROUP BY capability_domain ORDER BY total_jobs DESC, capability_domain""")

DOMAIN_TREND_SQL = over_final_gold("""
SELECT year_month, capability_domain, CAST(sum(job_count) AS BIGINT) AS total_jobs FROM gold
GROUP BY year_month, capability_domain ORDER BY year_month NULLS FIRST, capability_domain""")

DOMAIN_LEADERS_SQL = over_final_gold("""
SELECT capability_domain, company_clean, total_jobs,
       CAST(rank() OVER (PARTITION BY capability_domain ORDER BY total_jobs DESC) AS INTEGER)
         AS leader_rank
FROM (SELECT capability_domain, company_clean, CAST(sum(job_count) AS BIGINT) AS total_jobs
      FROM gold GROUP BY ALL)
ORDER BY capability_domain, leader_rank, company_clean""")

GOLD_MONTHS_SQL = over_final_gold("""
SELECT DISTINCT year_month FROM gold ORDER BY year_month NULLS FIRST""")

GOLD_COMPANY_COVERAGE_SQL = over_final_gold("""
SELECT CAST(count(DISTINCT company_clean) AS BIGINT) AS companies,
       CAST(count(*) AS BIGINT) AS rows FROM gold""")

PUBLISH_GOLD_SQL = GOLD_SQL

PUBLISH_REPLACE_MONTHS_SQL = FINAL_GOLD_SQL


# ---- landed pages ------------------------------------------------------------

# Distinct listed pages with good/accepted flags (max_pages = 10).
PAGES_SQL = r"""
WITH pages AS (
  SELECT DISTINCT ON (run_id, company_name_searched, page) * FROM search_pages
), listed AS (
  SELECT p.*, w.company_ord,
         coalesce(p.http_status = 200 AND p.results IS NOT NULL AND len(p.results) > 0, false)
           AS good
  FROM pages p JOIN watch_employers w ON p.company_name_searched = w.company_name_searched
), counted AS (
  SELECT *, sum(CASE WHEN good THEN 1 ELSE 0 END) OVER (
      PARTITION BY run_id, company_name_searched ORDER BY page
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS good_so_far
  FROM listed
)
SELECT * EXCLUDE (good_so_far),
       good AND page >= 1 AND page <= 10 AND good_so_far = page AS accepted
FROM counted
"""

EXTRACT_SQL = f"""
WITH marked AS ({PAGES_SQL}),
flat AS (
  SELECT run_id, company_name_searched, company_ord, page, fetched_at,
         unnest(results) AS r, generate_subscripts(results, 1) AS pos
  FROM marked WHERE accepted
), ranked AS (
  SELECT run_id, company_name_searched, r.id AS job_id, r.title AS job_title,
         r.company.display_name AS company, r.location.display_name AS location,
         r.description AS description, r.salary_min AS salary_min, r.salary_max AS salary_max,
         r.contract_type AS contract_type, r.contract_time AS contract_time,
         r.category.label AS category, r.created AS created, r.redirect_url AS redirect_url,
         CAST(fetched_at AS TIMESTAMP) AS extracted_at,
         row_number() OVER (PARTITION BY run_id, r.id ORDER BY company_ord, page, pos) AS rn
  FROM flat
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

FLATTEN_SEARCH_PAGES_SQL = EXTRACT_SQL

_NAN_TEXT = "CASE WHEN lower({c}) = 'nan' THEN NULL ELSE {c} END AS {c}"
_NAN_NUM = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

CONFORMED_SQL = f"""
WITH ext AS ({EXTRACT_SQL}),
norm AS (
  SELECT run_id, {_NAN_TEXT.format(c='company_name_searched')}, {_NAN_TEXT.format(c='job_id')},
         {_NAN_TEXT.format(c='job_title')}, {_NAN_TEXT.format(c='company')},
         {_NAN_TEXT.format(c='location')}, {_NAN_TEXT.format(c='description')},
         {_NAN_NUM.format(c='salary_min')}, {_NAN_NUM.format(c='salary_max')},
         {_NAN_TEXT.format(c='contract_type')}, {_NAN_TEXT.format(c='contract_time')},
         {_NAN_TEXT.format(c='category')}, {_NAN_TEXT.format(c='created')},
         {_NAN_TEXT.format(c='redirect_url')}, extracted_at
  FROM ext
)
SELECT run_id, company_name_searched, job_id, job_title, company, location, description,
       salary_min, salary_max, contract_type, contract_time, category,
       CASE WHEN regexp_matches(created,
              '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?Z?$')
            THEN TRY_CAST(regexp_replace(created, 'Z$', '') AS TIMESTAMP) END AS created,
       redirect_url, extracted_at
FROM norm
"""

_BRONZE_COLS = ("company_name_searched, job_id, job_title, company, location, description, "
                "salary_min, salary_max, contract_type, contract_time, category, created, "
                "redirect_url, extracted_at")

LOADED_SQL = f"""
WITH c AS ({CONFORMED_SQL}),
unseen AS (
  SELECT * FROM c WHERE job_id IS NOT NULL
    AND job_id NOT IN (SELECT job_id FROM bronze_postings WHERE job_id IS NOT NULL)
), firsts AS (
  SELECT * FROM unseen QUALIFY run_id = min(run_id) OVER (PARTITION BY job_id)
)
SELECT run_id, {_BRONZE_COLS} FROM firsts
UNION ALL
SELECT run_id, {_BRONZE_COLS} FROM c WHERE job_id IS NULL
"""

INGEST_PAGES_SQL = f"SELECT {_BRONZE_COLS} FROM ({LOADED_SQL})"

INGEST_RERUN_SQL = f"""
WITH l AS ({LOADED_SQL})
SELECT {_BRONZE_COLS} FROM l
UNION ALL
SELECT {_BRONZE_COLS} FROM l WHERE job_id IS NULL
"""

PAGE_CUTOFFS_SQL = f"""
WITH m AS ({PAGES_SQL}),
k AS (
  SELECT run_id, company_name_searched,
         count(DISTINCT page) AS pages_landed,
         coalesce(max(CASE WHEN accepted THEN page END), 0) AS k,
         max(page) AS max_page
  FROM m GROUP BY ALL
), nxt AS (
  SELECT k.*, m.http_status AS next_status, m.results IS NULL AS next_null,
         m.page IS NOT NULL AS has_next
  FROM k LEFT JOIN m ON m.run_id = k.run_id
    AND m.company_name_searched = k.company_name_searched AND m.page = k.k + 1
)
SELECT run_id, company_name_searched, CAST(pages_landed AS BIGINT) AS pages_landed,
       CAST(k AS INTEGER) AS pages_accepted,
       CASE WHEN k = 10 AND max_page > 10 THEN 'cap'
            WHEN k = 10 THEN 'end'
            WHEN NOT has_next AND max_page > k + 1 THEN 'missing'
            WHEN NOT has_next THEN 'end'
            WHEN next_status <> 200 OR next_null THEN 'failed'
            ELSE 'empty' END AS stop_reason
FROM nxt
"""

INGEST_LOAD_COUNTS_SQL = f"""
WITH m AS ({PAGES_SQL}),
fetched AS (SELECT run_id, CAST(sum(len(results)) AS BIGINT) AS results_fetched
            FROM m WHERE accepted GROUP BY run_id),
ext AS (SELECT run_id, count(*) AS extracted FROM ({EXTRACT_SQL}) GROUP BY run_id),
loaded AS (SELECT run_id, count(*) AS loaded FROM ({LOADED_SQL}) GROUP BY run_id)
SELECT f.run_id, f.results_fetched, CAST(coalesce(e.extracted, 0) AS BIGINT) AS extracted,
       CAST(coalesce(l.loaded, 0) AS BIGINT) AS loaded,
       CAST(coalesce(e.extracted, 0) - coalesce(l.loaded, 0) AS BIGINT) AS skipped_known
FROM fetched f LEFT JOIN ext e USING (run_id) LEFT JOIN loaded l USING (run_id)
"""

PAGE_FETCH_COUNTS_SQL = f"""
WITH m AS ({PAGES_SQL})
SELECT run_id, company_name_searched, page, CAST(len(results) AS BIGINT) AS results,
       CAST(sum(len(results)) OVER (PARTITION BY run_id ORDER BY company_ord, page
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM m WHERE accepted
"""

EXTRACT_COMPANY_COVERAGE_SQL = f"""
SELECT run_id, CAST(count(DISTINCT company_name_searched) AS BIGINT) AS companies
FROM ({EXTRACT_SQL}) GROUP BY run_id
"""

TOP_CATEGORIES_SQL = f"""
WITH c AS (SELECT run_id, category, count(*) AS postings FROM ({EXTRACT_SQL})
           WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY postings DESC, category)
        AS position FROM c)
SELECT run_id, category, CAST(postings AS BIGINT) AS postings,
       CAST(position AS INTEGER) AS position
FROM r WHERE position <= 10
"""

WATCHLIST_GAPS_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM search_pages),
grid AS (SELECT r.run_id, w.company_name_searched, w.company_ord
         FROM runs r, watch_employers w),
yielded AS (SELECT DISTINCT run_id, company_name_searched FROM ({EXTRACT_SQL})),
landed AS (SELECT run_id, company_name_searched, count(DISTINCT page) AS n
           FROM search_pages GROUP BY ALL)
SELECT g.run_id, g.company_name_searched, g.company_ord,
       CAST(coalesce(l.n, 0) AS BIGINT) AS pages_landed
FROM grid g
LEFT JOIN landed l ON l.run_id = g.run_id AND l.company_name_searched = g.company_name_searched
WHERE NOT EXISTS (SELECT 1 FROM yielded y WHERE y.run_id = g.run_id
                  AND y.company_name_searched = g.company_name_searched)
"""


# ---- Silver ------------------------------------------------------------------

def over_silver(select: str) -> str:
    """A query over the first Silver run, which it sees as ``silver``."""
    return f"WITH silver AS ({SILVER_SQL}) {select}"


SILVER_HIGH_WATER_MARK_SQL = over_silver("""
SELECT coalesce(max(extracted_at), TIMESTAMP '2000-01-01 00:00:00') AS mark FROM silver""")

MISSED_LATE_ROWS_SQL = over_silver("""
SELECT * FROM bronze_increment
WHERE extracted_at <= (SELECT coalesce(max(extracted_at), TIMESTAMP '2000-01-01') FROM silver)""")

REFINE_RECONCILIATION_SQL = r"""
WITH b AS (SELECT * FROM bronze_postings WHERE extracted_at > TIMESTAMP '2000-01-01'),
ranked AS (
  SELECT job_title, row_number() OVER (
    PARTITION BY job_id
    ORDER BY extracted_at, company_name_searched NULLS FIRST, job_title NULLS FIRST,
             company NULLS FIRST, location NULLS FIRST,
             salary_min NULLS FIRST, salary_max NULLS FIRST, contract_type NULLS FIRST,
             contract_time NULLS FIRST, category NULLS FIRST, created NULLS FIRST,
             description NULLS FIRST, redirect_url NULLS FIRST) AS rn
  FROM b
), fates AS (
  SELECT CASE WHEN rn > 1 THEN 'duplicate'
              WHEN job_title IS NULL OR length(job_title) <= 3 THEN 'rejected_title'
              ELSE 'loaded' END AS fate FROM ranked
)
SELECT f.fate, CAST(count(x.fate) AS BIGINT) AS row_count
FROM (VALUES ('loaded'), ('duplicate'), ('rejected_title')) f(fate)
LEFT JOIN fates x ON x.fate = f.fate GROUP BY f.fate
"""

CLASSIFY_TITLES_SQL = f"""
WITH bronze_postings AS (
  SELECT DISTINCT NULL::VARCHAR AS company_name_searched, job_title AS job_id, job_title,
         NULL::VARCHAR AS company, NULL::VARCHAR AS location, NULL::VARCHAR AS description,
         NULL::DOUBLE AS salary_min, NULL::DOUBLE AS salary_max,
         NULL::VARCHAR AS contract_type, NULL::VARCHAR AS contract_time,
         NULL::VARCHAR AS category, NULL::TIMESTAMP AS created, NULL::VARCHAR AS redirect_url,
         TIMESTAMP '2020-01-01' AS extracted_at
  FROM bronze_postings WHERE job_title IS NOT NULL
), s AS ({SILVER_SQL})
SELECT job_title, title_clean, seniority, capability_domain FROM s
"""

DOMAIN_BREAKDOWN_SQL = over_silver("""
SELECT capability_domain, CAST(count(*) AS BIGINT) AS postings FROM silver
GROUP BY capability_domain ORDER BY postings DESC, capability_domain""")

UNCLASSIFIED_TITLES_SQL = over_silver("""
SELECT title_clean, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(DISTINCT company_clean) AS BIGINT) AS employers
FROM silver WHERE capability_domain = 'other' GROUP BY title_clean
ORDER BY postings DESC, title_clean""")

AMBIGUOUS_TITLES_SQL = over_silver(r"""
, labelled AS (
  SELECT title_clean, any_value(capability_domain) AS assigned_domain,
         CAST(count(*) AS BIGINT) AS postings,
         list_filter([
           CASE WHEN contains(title_clean, 'machine learning') OR contains(title_clean, 'ml engineer')
                  OR contains(title_clean, 'ai') OR contains(title_clean, 'deep learning')
                  OR contains(title_clean, 'etl') OR contains(title_clean, 'analytics')
                  OR contains(title_clean, 'business intelligence')
                  OR contains(title_clean, 'data') THEN 'data_ai' END,
           CASE WHEN contains(title_clean, 'cloud') OR contains(title_clean, 'devops')
                  OR contains(title_clean, 'site reliability') OR contains(title_clean, 'sre')
                  OR contains(title_clean, 'infrastructure') OR contains(title_clean, 'platform')
                  THEN 'cloud_infra' END,
           CASE WHEN contains(title_clean, 'security') OR contains(title_clean, 'cyber')
                  OR contains(title_clean, 'soc') OR contains(title_clean, 'threat')
                  OR contains(title_clean, 'vulnerability') OR contains(title_clean, 'iam')
                  OR contains(title_clean, 'pentests') THEN 'security' END,
           CASE WHEN contains(title_clean, 'network') OR contains(title_clean, 'telecom')
                  OR contains(title_clean, '5g') OR contains(title_clean, 'csp')
                  OR contains(title_clean, 'routing') OR contains(title_clean, 'switching')
                  OR contains(title_clean, 'communications') THEN 'networking' END,
           CASE WHEN contains(title_clean, 'sales') OR contains(title_clean, 'solutions architect')
                  OR contains(title_clean, 'account') OR contains(title_clean, 'product owner')
                  OR contains(title_clean, ' manager') OR contains(title_clean, 'business development')
                  OR contains(title_clean, 'ventes') THEN 'gtm' END,
           CASE WHEN contains(title_clean, 'engineer') OR contains(title_clean, 'developer')
                  OR contains(title_clean, 'software') OR contains(title_clean, 'programmer')
                  OR contains(title_clean, 'architect') OR contains(title_clean, 'qa')
                  OR contains(title_clean, 'test') OR contains(title_clean, 'backend')
                  OR contains(title_clean, 'frontend') OR contains(title_clean, 'technical')
                  OR contains(title_clean, 'implementation') OR contains(title_clean, 'deployment')
                  OR contains(title_clean, 'migration') THEN 'engineering' END,
           CASE WHEN contains(title_clean, 'support') OR contains(title_clean, 'service delivery')
                  OR contains(title_clean, 'field service') OR contains(title_clean, 'technician')
                  THEN 'support_services' END], lambda x: x IS NOT NULL) AS matching_domains
  FROM silver GROUP BY title_clean
)
SELECT title_clean, assigned_domain, matching_domains, postings FROM labelled
WHERE len(matching_domains) >= 2""").replace(") , labelled", "), labelled")


def _ww(keywords):
    parts = []
    for kw in keywords:
        before = "" if kw.startswith(" ") else r"(^|[^\pL\pN])"
        parts.append(before + r"\Q" + kw + r"\E($|[^\pL\pN])")
    return "regexp_matches(title_clean, '" + "|".join(parts) + "')"


# The domain of a title when keywords must match whole words.
WHOLE_WORD_DOMAIN_SQL = f"""
  CASE WHEN {_ww(['machine learning', 'ml engineer', 'ai', 'deep learning'])} THEN 'data_ai'
       WHEN {_ww(['data engineer', 'etl', 'analytics', 'business intelligence', 'data'])}
         THEN 'data_ai'
       WHEN {_ww(['cloud', 'devops', 'site reliability', 'sre', 'infrastructure', 'platform'])}
         THEN 'cloud_infra'
       WHEN {_ww(['security', 'cyber', 'soc', 'threat', 'vulnerability', 'iam', 'pentests'])}
         THEN 'security'
       WHEN {_ww(['network', 'telecom', '5g', 'csp', 'routing', 'switching', 'communications'])}
         THEN 'networking'
       WHEN {_ww(['sales', 'solutions architect', 'account', 'product owner', ' manager',
                  'business development', 'ventes', 'presales', 'product manager'])} THEN 'gtm'
       WHEN {_ww(['engineer', 'developer', 'software', 'programmer', 'architect', 'qa', 'test',
                  'backend', 'frontend', 'technical', 'implementation', 'deployment',
                  'migration', 'platform', 'software engineer', 'platform engineer'])}
         THEN 'engineering'
       WHEN {_ww(['support', 'service delivery', 'field service', 'technician',
                  'application,support'])} THEN 'support_services'
       ELSE 'other' END"""

RULE_CHANGE_IMPACT_SQL = over_silver(f"""
SELECT capability_domain AS old_domain,
  {WHOLE_WORD_DOMAIN_SQL} AS new_domain,
  CAST(count(*) AS BIGINT) AS postings
FROM silver GROUP BY ALL""")

SENIORITY_MIX_SQL = over_silver("""
SELECT company_clean, year_month, seniority, CAST(count(*) AS BIGINT) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY company_clean, year_month) AS share
FROM silver GROUP BY company_clean, year_month, seniority""")

REMOTE_SHARE_SQL = over_silver("""
SELECT company_clean, year_month, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE is_remote) AS BIGINT) AS remote_postings,
       count(*) FILTER (WHERE is_remote) / count(*) AS remote_share
FROM silver GROUP BY ALL""")

CITY_DEMAND_SQL = over_silver("""
SELECT city, capability_domain, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(DISTINCT company_clean) AS BIGINT) AS employers
FROM silver GROUP BY ALL""")

DOMAIN_SENIORITY_MATRIX_SQL = over_silver("""
SELECT capability_domain, seniority, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE is_remote) AS BIGINT) AS remote_postings
FROM silver GROUP BY ALL""")

TECH_RATIO_BY_COMPANY_MONTH_SQL = over_silver("""
SELECT company_clean, year_month, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE capability_domain IN
         ('engineering', 'data_ai', 'cloud_infra', 'security', 'networking')) AS BIGINT)
         AS tech_postings,
       count(*) FILTER (WHERE capability_domain IN
         ('engineering', 'data_ai', 'cloud_infra', 'security', 'networking')) / count(*)
         AS tech_ratio
FROM silver GROUP BY ALL""")

SALARY_BY_DOMAIN_SQL = over_silver("""
, s AS (SELECT *, salary_min IS NOT NULL AND NOT isnan(salary_min) AND salary_max IS NOT NULL
                 AND NOT isnan(salary_max) AS ok FROM silver)
SELECT capability_domain, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS with_salary,
       avg(salary_min) FILTER (WHERE ok) AS avg_min, avg(salary_max) FILTER (WHERE ok) AS avg_max,
       min(salary_min) FILTER (WHERE ok) AS lowest, max(salary_max) FILTER (WHERE ok) AS highest
FROM s GROUP BY capability_domain""").replace(") , s AS", "), s AS")

CONTRACT_MIX_SQL = over_silver("""
SELECT company_clean, contract_type, contract_time, CAST(count(*) AS BIGINT) AS postings
FROM silver GROUP BY ALL""")

CATEGORY_DOMAIN_CROSSTAB_SQL = over_silver("""
SELECT category, capability_domain, CAST(count(*) AS BIGINT) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share_of_category
FROM silver GROUP BY category, capability_domain""")

LISTING_LATENCY_SQL = over_silver("""
, l AS (SELECT capability_domain, strftime(extracted_at, '%Y-%m') AS load_month,
               epoch_us(extracted_at) - epoch_us(created) AS lag_us
        FROM silver WHERE created IS NOT NULL)
SELECT capability_domain, load_month, CAST(count(*) AS BIGINT) AS postings,
       avg(lag_us) / 86400000000.0 AS avg_lag_days, max(lag_us) / 86400000000.0 AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag_us < 0) AS BIGINT) AS negative_lag,
       CAST(count(*) FILTER (WHERE lag_us > 90 * 86400000000) AS BIGINT) AS over_90_days
FROM l GROUP BY ALL""").replace(") , l AS", "), l AS")

EMPLOYER_MATCH_RATE_SQL = over_silver("""
SELECT company_name_searched, any_value(company_clean) AS company_clean,
       CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE starts_with(lower(trim(company, ' ')), company_clean))
            AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE company IS NULL) AS BIGINT) AS unnamed,
       count(*) FILTER (WHERE starts_with(lower(trim(company, ' ')), company_clean)) / count(*)
         AS match_rate
FROM silver GROUP BY company_name_searched""")

_LATEST_REVIEW = """
latest AS (
  SELECT job_id, reviewed_domain FROM title_reviews WHERE reviewed_domain IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

CLASSIFIER_CONFUSION_SQL = over_silver(f""", {_LATEST_REVIEW}
SELECT l.reviewed_domain, s.capability_domain, CAST(count(*) AS BIGINT) AS postings
FROM silver s JOIN latest l ON s.job_id = l.job_id GROUP BY ALL""").replace(") , ", "), ")

REVIEWER_AGREEMENT_SQL = """
SELECT job_id, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT reviewer_id) AS BIGINT) AS reviewers,
       CAST(count(DISTINCT reviewed_domain) AS BIGINT) AS domain_labels,
       CAST(count(DISTINCT reviewed_seniority) AS BIGINT) AS seniority_labels,
       count(DISTINCT reviewed_domain) <= 1 AND count(DISTINCT reviewed_seniority) <= 1 AS agree
FROM title_reviews GROUP BY job_id HAVING count(*) >= 2
"""


# ---- Bronze ------------------------------------------------------------------

BRONZE_QUALITY_REPORT_SQL = """
WITH b AS (SELECT * FROM bronze_postings),
ids AS (SELECT job_id, count(*) AS n FROM b WHERE job_id IS NOT NULL GROUP BY job_id),
v AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE job_id IS NULL) AS null_job_id,
         (SELECT coalesce(sum(n), 0) FROM ids WHERE n > 1) AS repeated_job_id,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM b)) AS exact_repeat,
         count(*) FILTER (WHERE job_title IS NULL OR length(job_title) <= 3) AS unusable_title,
         count(*) FILTER (WHERE created IS NULL) AS null_created,
         count(*) FILTER (WHERE created > extracted_at) AS created_after_extracted,
         count(*) FILTER (WHERE salary_min > salary_max) AS salary_min_above_max
  FROM b
)
SELECT "check", CAST(row_count AS BIGINT) AS row_count FROM v
UNPIVOT (row_count FOR "check" IN (rows, null_job_id, repeated_job_id, exact_repeat,
         unusable_title, null_created, created_after_extracted, salary_min_above_max))
"""

DUPLICATE_JOB_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM bronze_postings WHERE job_id IS NOT NULL GROUP BY ALL)
SELECT job_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       CAST(count(DISTINCT company_name_searched) AS BIGINT) AS employers
FROM v GROUP BY job_id HAVING sum(n) > 1
"""


# ---- Gold analytics -----------------------------------------------------------

TECH_INTENSITY_LEADERBOARD_SQL = f"""
WITH g AS ({GOLD_SQL})
SELECT year_month, company_clean, any_value(total_tech_jobs) AS total_tech_jobs,
       any_value(tech_intensity_rank) AS tech_intensity_rank,
       CAST(count(*) AS BIGINT) AS domains,
       list_sort(coalesce(list(capability_domain) FILTER (WHERE dominant_capability), []))
         AS dominant_domains
FROM g GROUP BY year_month, company_clean
ORDER BY year_month NULLS FIRST, tech_intensity_rank, company_clean
"""

_MONTH_NO = "(CAST(left(year_month, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1)"

MONTH_OVER_MONTH_CHANGE_SQL = over_final_gold(f"""
, g AS (SELECT *, {_MONTH_NO} AS m FROM gold WHERE year_month IS NOT NULL)
SELECT a.company_clean, a.capability_domain, a.year_month, a.job_count,
       b.job_count AS prev_job_count, a.job_count - coalesce(b.job_count, 0) AS change
FROM g a LEFT JOIN g b ON a.company_clean = b.company_clean
  AND a.capability_domain = b.capability_domain AND b.m = a.m - 1""").replace(") , g AS", "), g AS")

DOMINANT_SHIFT_SQL = over_final_gold(f"""
, s AS (SELECT company_clean, year_month, {_MONTH_NO} AS m,
               list_sort(coalesce(list(capability_domain) FILTER (WHERE dominant_capability), []))
                 AS dominant
        FROM gold WHERE year_month IS NOT NULL GROUP BY company_clean, year_month)
SELECT a.company_clean, a.year_month, b.dominant AS previous_dominant, a.dominant
FROM s a JOIN s b ON a.company_clean = b.company_clean AND b.m = a.m - 1
WHERE a.dominant <> b.dominant""").replace(") , s AS", "), s AS")

NEW_DOMAIN_ENTRIES_SQL = over_final_gold("""
SELECT company_clean, capability_domain, min(year_month) AS first_month,
       arg_min(job_count, year_month) AS first_job_count,
       CAST(count(DISTINCT year_month) AS BIGINT) AS months_active
FROM gold WHERE year_month IS NOT NULL GROUP BY company_clean, capability_domain""")

COMPANY_DOMAIN_PIVOT_SQL = over_final_gold("""
SELECT company_clean,
  CAST(coalesce(sum(job_count) FILTER (WHERE capability_domain = 'data_ai'), 0) AS BIGINT) AS data_ai,
  CAST(coalesce(sum(job_count) FILTER (WHERE capability_domain = 'engineering'), 0) AS BIGINT)
    AS engineering,
  CAST(coalesce(sum(job_count) FILTER (WHERE capability_domain = 'cloud_infra'), 0) AS BIGINT)
    AS cloud_infra,
  CAST(coalesce(sum(job_count) FILTER (WHERE capability_domain = 'security'), 0) AS BIGINT)
    AS security,
  CAST(coalesce(sum(job_count) FILTER (WHERE capability_domain = 'networking'), 0) AS BIGINT)
    AS networking,
  CAST(coalesce(sum(job_count) FILTER (WHERE capability_domain IN
    ('data_ai', 'engineering', 'cloud_infra', 'security', 'networking')), 0) AS BIGINT) AS total
FROM gold GROUP BY company_clean""")

ROLLING_QUARTER_MIX_SQL = over_final_gold(f"""
, g AS (SELECT *, {_MONTH_NO} AS m FROM gold WHERE year_month IS NOT NULL)
SELECT company_clean, capability_domain, year_month, job_count,
       CAST(sum(job_count) OVER w AS BIGINT) AS job_count_3m,
       CAST(count(*) OVER w AS INTEGER) AS months_present
FROM g WINDOW w AS (PARTITION BY company_clean, capability_domain ORDER BY m
                    RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)""").replace(") , g AS", "), g AS")

GOLD_CHANGE_REPORT_SQL = f"""
WITH n AS ({GOLD_SQL}),
months AS (SELECT DISTINCT year_month FROM n),
o AS (SELECT * FROM tech_mix_history h
      WHERE EXISTS (SELECT 1 FROM months m WHERE m.year_month IS NOT DISTINCT FROM h.year_month))
SELECT coalesce(o.company_clean, n.company_clean) AS company_clean,
       coalesce(o.capability_domain, n.capability_domain) AS capability_domain,
       coalesce(o.year_month, n.year_month) AS year_month,
       o.job_count AS old_job_count, n.job_count AS new_job_count,
       CASE WHEN o.job_count IS NULL THEN 'added' WHEN n.job_count IS NULL THEN 'removed'
            WHEN o.job_count <> n.job_count THEN 'changed' ELSE 'same' END AS change_kind
FROM o FULL OUTER JOIN n ON o.company_clean = n.company_clean
  AND o.capability_domain = n.capability_domain
  AND o.year_month IS NOT DISTINCT FROM n.year_month
"""

GOLD_INVARIANT_VIOLATIONS_SQL = """
WITH g AS (
  SELECT *, sum(job_count) OVER (PARTITION BY company_clean, year_month) AS s,
         sum(tech_share) OVER (PARTITION BY company_clean, year_month) AS ss,
         rank() OVER (PARTITION BY company_clean, year_month ORDER BY job_count DESC) AS r
  FROM tech_mix_history
), sums AS (
  SELECT DISTINCT company_clean, year_month, s FROM g
), ranked AS (
  SELECT company_clean, year_month, dense_rank() OVER (PARTITION BY year_month ORDER BY s DESC)
    AS ir FROM sums
), f AS (
  SELECT g.company_clean, g.year_month,
    CASE WHEN total_tech_jobs <> s THEN 1 ELSE 0 END AS total,
    CASE WHEN total_tech_jobs > 0 AND tech_share =
      CAST((20000 * job_count + total_tech_jobs) // (2 * total_tech_jobs) AS DOUBLE) / 10000
      THEN 0 ELSE 1 END AS share,
    CASE WHEN abs(ss - 1) <= 0.00025 THEN 0 ELSE 1 END AS share_sum,
    CASE WHEN capability_rank <> r THEN 1 ELSE 0 END AS capability_rank,
    CASE WHEN dominant_capability <> (capability_rank = 1) THEN 1 ELSE 0 END AS dominant,
    CASE WHEN tech_intensity_rank <> ir THEN 1 ELSE 0 END AS intensity
  FROM g JOIN ranked k ON g.company_clean = k.company_clean
    AND g.year_month IS NOT DISTINCT FROM k.year_month
), c AS (
  SELECT company_clean, year_month, sum(total) AS total, sum(share) AS share,
         sum(share_sum) AS share_sum, sum(capability_rank) AS capability_rank,
         sum(dominant) AS dominant, sum(intensity) AS intensity
  FROM f GROUP BY ALL
)
SELECT company_clean, year_month, "check", CAST(rows_affected AS BIGINT) AS rows_affected
FROM c UNPIVOT (rows_affected FOR "check" IN (total, share, share_sum, capability_rank,
                dominant, intensity))
WHERE rows_affected > 0
"""


# ---- refine runs (processed_at is the run time and is not compared) ----------

REFINE_BRONZE_SQL = SILVER_SQL



# ---- reposts and near duplicates -------------------------------------------------

REPOST_CLUSTERS_SQL = over_silver("""
, k AS (SELECT job_id, created, company_name_searched AS c, trim(title_clean, ' ') AS t,
               location AS l, epoch_us(created) AS us
        FROM silver WHERE job_id IS NOT NULL AND created IS NOT NULL AND location IS NOT NULL),
o AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY c, t, l ORDER BY us, job_id)
                          <= 5184000000000 THEN 0 ELSE 1 END AS brk FROM k),
q AS (SELECT *, sum(brk) OVER (PARTITION BY c, t, l ORDER BY us, job_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cid FROM o),
r AS (SELECT job_id, min(job_id) OVER w AS cluster_id,
             CAST(count(*) OVER w AS BIGINT) AS cluster_size,
             min(created) OVER w AS first_created, max(created) OVER w AS last_created
      FROM q WINDOW w AS (PARTITION BY c, t, l, cid))
SELECT * FROM r WHERE cluster_size >= 2""").replace(") , k AS", "), k AS")

# Every pair of postings whose description trigram sets have Jaccard >= 0.7,
# computed exactly through the trigrams they share (a brute-force reference).
NEAR_DUPLICATE_DESCRIPTIONS_EXACT_SQL = over_silver(r"""
, w AS (SELECT job_id, list_filter(string_split_regex(lower(description), '\s+'),
                                   lambda x: x <> '') AS w
        FROM silver WHERE job_id IS NOT NULL),
g AS (SELECT job_id, list_distinct(list_transform(range(len(w) - 2),
             lambda i: w[i + 1] || ' ' || w[i + 2] || ' ' || w[i + 3])) AS g
      FROM w WHERE len(w) >= 3),
e AS (SELECT job_id, unnest(g) AS sh, len(g) AS n FROM g),
p AS (SELECT a.job_id AS job_id_a, b.job_id AS job_id_b, count(*) AS inter,
             any_value(a.n) AS na, any_value(b.n) AS nb
      FROM e a JOIN e b ON a.sh = b.sh AND a.job_id < b.job_id GROUP BY 1, 2)
SELECT job_id_a, job_id_b, inter / (na + nb - inter) AS similarity
FROM p WHERE inter * 10 >= 7 * (na + nb - inter)""").replace(") , w AS", "), w AS")


# ---- monitoring ----------------------------------------------------------------

FETCH_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT ON (run_id, company_name_searched, page) * FROM search_pages)
SELECT run_id,
       CASE WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
            WHEN results IS NULL THEN 'unreadable'
            WHEN len(results) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CAST(count(*) AS BIGINT) AS pages,
       CAST(count(DISTINCT company_name_searched) AS BIGINT) AS employers
FROM p GROUP BY ALL
"""

EMPLOYER_ALIASES_SQL = r"""
SELECT company_name_searched, company, CAST(count(*) AS BIGINT) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY company_name_searched) AS share,
       coalesce(starts_with(lower(trim(company, ' ')),
                trim(regexp_replace(lower(company_name_searched),
                     '\s+(inc|ltd|llc|corp|corporation)\.?$', ''), ' ')), false)
         AS matches_searched
FROM bronze_postings GROUP BY company_name_searched, company
"""

DOMAIN_CONCENTRATION_SQL = over_final_gold("""
SELECT company_clean, year_month, CAST(count(*) AS BIGINT) AS domains,
       CAST(sum(job_count) AS BIGINT) AS postings,
       sum(job_count * job_count) / (sum(job_count) * sum(job_count)) AS hhi,
       max(job_count) / sum(job_count) AS top_share
FROM gold GROUP BY company_clean, year_month""")


# ---- everything stored in Bronze -----------------------------------------------

_STORED = "(SELECT * FROM bronze_postings UNION ALL BY NAME SELECT * FROM bronze_increment)"
REBUILT_SILVER_SQL = silver_sql(_STORED, extra="salary_is_predicted,")
REPROCESSED_GOLD_SQL = published_sql(gold_sql(REBUILT_SILVER_SQL))

_EDITED = ["job_title", "company", "location", "description", "salary_min", "salary_max", "contract_type",
           "contract_time", "category", "created"]
_DIFFERS = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _EDITED)
POSTING_HISTORY_SQL = f"""
WITH loads AS (
  SELECT job_id, extracted_at, {", ".join(_EDITED)}, row_number() OVER (
    PARTITION BY job_id, extracted_at ORDER BY {", ".join(c + " NULLS FIRST" for c in _EDITED)}) AS rn
  FROM {_STORED} WHERE job_id IS NOT NULL
), compared AS (
  SELECT job_id, extracted_at, row_number() OVER w AS load, concat_ws(',', {_DIFFERS}) AS changed
  FROM loads WHERE rn = 1 WINDOW w AS (PARTITION BY job_id ORDER BY extracted_at)
), starts AS (SELECT * FROM compared WHERE load = 1 OR changed <> '')
SELECT job_id, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, CASE WHEN load > 1 THEN changed END AS changed_fields
FROM starts WINDOW w AS (PARTITION BY job_id ORDER BY extracted_at)
"""

SALARY_LAYER_SQL = f"""
WITH amounts AS (
  SELECT company_clean, capability_domain, year_month,
         CASE WHEN isfinite(salary_min) AND salary_min > 0
              THEN salary_min * CASE WHEN salary_min < 500 THEN 2080 ELSE 1 END END AS a,
         CASE WHEN isfinite(salary_max) AND salary_max > 0
              THEN salary_max * CASE WHEN salary_max < 500 THEN 2080 ELSE 1 END END AS b
  FROM ({REBUILT_SILVER_SQL}) WHERE salary_is_predicted IS DISTINCT FROM '1'
), pay AS (SELECT *, coalesce((a + b) / 2, a, b) AS pay FROM amounts WHERE a IS NOT NULL OR b IS NOT NULL),
own AS (SELECT company_clean, capability_domain, year_month, count(*) AS n, median(pay) AS m FROM pay GROUP BY ALL),
market AS (SELECT capability_domain, year_month, median(pay) AS m FROM pay GROUP BY ALL)
SELECT own.company_clean, own.capability_domain, own.year_month, own.n AS postings_with_pay,
       own.m AS median_pay, market.m AS market_median, own.m / market.m AS pay_to_market
FROM own JOIN market ON own.capability_domain = market.capability_domain
  AND own.year_month IS NOT DISTINCT FROM market.year_month
"""

DESCRIPTION_TERMS_SQL = over_silver(r"""
, described AS (SELECT capability_domain, regexp_replace(lower(description), '[\pL\p{Nd}+#]+…$', '') AS d
                FROM silver WHERE description IS NOT NULL),
words AS (SELECT capability_domain, unnest(list_distinct(regexp_extract_all(d, '[\pL\p{Nd}+#]+'))) AS word
          FROM described),
sizes AS (SELECT capability_domain, count(*) AS n FROM described GROUP BY ALL),
counts AS (SELECT capability_domain, word, count(*) AS postings FROM words GROUP BY ALL),
shares AS (SELECT capability_domain, word, postings, postings / n AS domain_share,
             sum(postings) OVER (PARTITION BY word) / (SELECT count(*) FROM described) AS overall_share
           FROM counts JOIN sizes USING (capability_domain))
SELECT *, domain_share / overall_share AS lift FROM shares""")

LISTING_TURNOVER_SQL = f"""
WITH ids AS (
  SELECT DISTINCT run_id, company_name_searched, r.id AS id
  FROM (SELECT run_id, company_name_searched, unnest(results) AS r FROM ({PAGES_SQL}) WHERE accepted)
), runs AS (
  SELECT run_id, company_name_searched, pages_accepted < 10 AND stop_reason IN ('end', 'empty') AS whole,
         lag(run_id) OVER w AS prev_run_id, lag(whole) OVER w AS whole_before
  FROM ({PAGE_CUTOFFS_SQL}) WHERE pages_accepted > 0
  WINDOW w AS (PARTITION BY company_name_searched ORDER BY run_id)
), counts AS (
  SELECT r.*, (SELECT count(id) FROM ids i WHERE i.run_id = r.run_id
                 AND i.company_name_searched = r.company_name_searched) AS listed,
         (SELECT count(id) FROM ids i WHERE i.run_id = r.prev_run_id
                 AND i.company_name_searched = r.company_name_searched) AS before,
         (SELECT count(*) FROM ids i JOIN ids j ON i.id = j.id AND j.run_id = r.prev_run_id
                 AND j.company_name_searched = r.company_name_searched
          WHERE i.run_id = r.run_id AND i.company_name_searched = r.company_name_searched) AS stayed
  FROM runs r
)
SELECT run_id, company_name_searched, prev_run_id, listed, listed - stayed AS appeared, stayed,
       coalesce(before, 0) - stayed AS vanished, whole AND coalesce(whole_before, false) AS complete
FROM counts
"""
