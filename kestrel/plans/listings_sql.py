"""Expected-result SQL (DuckDB dialect) for the job-listing jobs, used to test them."""

_NEWEST = "(SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY fetched_at DESC) = 1)"

ENRICH_LISTED_JOBS_SQL = f"""
WITH pages AS (SELECT DISTINCT ON (fetch_id) * FROM job_search_pages WHERE status = 200 AND json_valid(body)),
l AS (SELECT fetched_at, CAST(unnest(CAST(body->'$.results' AS JSON[]))->>'$.jobId' AS BIGINT) AS jobid FROM pages),
g AS (SELECT jobid, count(*) AS times_listed, min(fetched_at) AS first_listed, max(fetched_at) AS last_listed
      FROM l WHERE jobid IS NOT NULL GROUP BY 1)
SELECT g.*, d.jobId IS NOT NULL AS has_details, d.employerName AS employername, d.jobTitle AS jobtitle,
       d.locationName AS locationname, d.contractType AS contracttype, d.applicationCount AS applicationcount,
       d.jobDescription AS jobdescription, d.fetched_at AS details_fetched_at
FROM g LEFT JOIN {_NEWEST} d ON d.jobId = g.jobid
"""

REPOST_DEDUPE_SQL = f"""
WITH a AS (SELECT jobId AS jobid, employerId AS employerid, jobTitle AS jobtitle, locationName AS locationname, fetched_at,
                  count(*) OVER w AS ads, row_number() OVER (w ORDER BY fetched_at, jobId) AS place
           FROM {_NEWEST} WINDOW w AS (PARTITION BY employerId, jobTitle, locationName))
SELECT keep, jobid, employerid, jobtitle, locationname, fetched_at, ads
FROM a, (VALUES ('first'), ('last'), ('none')) k(keep)
WHERE (keep = 'first' AND place = 1) OR (keep = 'last' AND place = ads) OR (keep = 'none' AND ads = 1)
"""

_PAY = r"£([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)((?:\.[0-9]+)?) - £([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)((?:\.[0-9]+)?) (per annum|per day|per hour)"


def _pay(group: int) -> str:
    return (f"CAST(replace(regexp_extract(salary, '{_PAY}', {group}), ',', '') "
            f"|| regexp_extract(salary, '{_PAY}', {group + 1}) AS DOUBLE)")


TOP_PAY_FROM_TEXT_SQL = f"""
WITH p AS (SELECT regexp_extract(salary, '{_PAY}', 5) AS pay_period, jobId AS jobid, jobTitle AS jobtitle, salary,
                  {_pay(1)} AS min_pay, {_pay(3)} AS max_pay
           FROM {_NEWEST} WHERE regexp_full_match(salary, '{_PAY}'))
SELECT pay_period, CAST(row_number() OVER (PARTITION BY pay_period ORDER BY max_pay DESC, min_pay DESC, jobid) AS INTEGER) AS rank,
       jobid, jobtitle, salary, min_pay, max_pay
FROM p QUALIFY rank <= 12
"""

REFRESH_STORED_JOBS_SQL = f"""
SELECT s.jobid, CASE WHEN d.jobId IS NULL THEN s.jobtitle ELSE d.jobTitle END AS jobtitle,
       CASE WHEN d.jobId IS NULL THEN s.employername ELSE d.employerName END AS employername,
       CASE WHEN d.jobId IS NULL THEN s.expirationdate
            WHEN regexp_full_match(d.expirationDate, '\\d\\d/\\d\\d/\\d\\d\\d\\d')
            THEN strftime(try_strptime(d.expirationDate, '%d/%m/%Y'), '%Y-%m-%d') END AS expirationdate,
       s.loaded_at, d.jobId IS NOT NULL AS refreshed
FROM stored_jobs s LEFT JOIN {_NEWEST} d ON d.jobId = s.jobid
"""
