"""Expected-result SQL (DuckDB dialect) for the job-posting jobs, used to test them.

DuckDB's regular expressions are RE2, whose ``\\b`` and ``\\s`` are ASCII-only, so Unicode
word characters and white space are spelled out as classes here.
"""

from kestrel.functions.skills import SKILL_ALIASES

# Unicode word characters and white space, as Java's (?U) flag defines them.
_W = r"[\pL\p{Nl}\pM\p{Nd}\p{Pc}]"
_NW = r"[^\pL\p{Nl}\pM\p{Nd}\p{Pc}]"
_S = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

_NUMREF = r"&#([xX][0-9A-Fa-f]{1,8}|[0-9]{1,10});"


def _html_chain(source: str, keep: str, text: str) -> str:
    """CTEs h1..h3 over ``source`` adding column ``plain``: ``text`` converted from HTML."""
    strip = text
    for pattern in [r"(?is)<script\b[^>]*>.*?</script\s*>", r"(?is)<style\b[^>]*>.*?</style\s*>",
                    r"(?s)<!--.*?-->", r"<[A-Za-z/!][^>]*>"]:
        strip = f"regexp_replace({strip}, '{pattern}', '', 'g')"
    code = "(CASE WHEN lower(left(r, 1)) = 'x' THEN TRY_CAST('0x' || substr(r, 2) AS BIGINT) ELSE TRY_CAST(r AS BIGINT) END)"
    decoded_ref = (f"CASE WHEN {code} <= 1114111 AND NOT ({code} BETWEEN 55296 AND 57343) "
                   f"THEN chr(CAST({code} AS INTEGER)) ELSE '' END")
    named = "joined"
    for ent, ch in [("&lt;", "'<'"), ("&gt;", "'>'"), ("&quot;", "'\"'"), ("&#39;", "''''"),
                    ("&apos;", "''''"), ("&nbsp;", "chr(160)")]:
        named = f"replace({named}, '{ent}', {ch})"
    return f"""
h1 AS (SELECT {keep}, {strip} AS s FROM {source}),
h2 AS (SELECT {keep}, s, string_split_regex(s, '{_NUMREF}') AS parts,
              list_transform(regexp_extract_all(s, '{_NUMREF}', 1), lambda r: {decoded_ref}) AS refs FROM h1),
h3 AS (SELECT {keep}, CASE WHEN s IS NULL THEN NULL
                           ELSE array_to_string(list_transform(parts, lambda p, i: p || coalesce(refs[i], '')), '')
                      END AS joined FROM h2),
h4 AS (SELECT {keep}, replace({named}, '&amp;', '&') AS plain FROM h3)"""


def _alias_re(alias: str) -> str:
    parts = []
    for word in alias.split(" "):
        parts.append("".join("\\" + c if not c.isalnum() else c for c in word))
    return f"{_S}+".join(parts)


def _skills_expr(text: str) -> str:
    hits = []
    for label, aliases in SKILL_ALIASES.items():
        alts = "|".join(_alias_re(a) for a in aliases)
        pattern = f"(^|{_NW})(?:{alts})({_NW}|$)"
        hits.append(f"CASE WHEN regexp_matches({text}, '{pattern}', 'i') THEN '{label}' END")
    return (f"CASE WHEN {text} IS NULL THEN CAST([] AS VARCHAR[]) ELSE "
            f"list_sort(list_distinct(list_filter([{', '.join(hits)}], lambda v: v IS NOT NULL))) END")


_FETCHES = "(SELECT DISTINCT ON (jobId, fetched_at) * FROM job_postings)"
_LATEST = "(SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY fetched_at DESC) = 1)"


def _day_first(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\d\\d/\\d\\d/\\d\\d\\d\\d') THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"


def _days_until(expiry: str, as_of: str) -> str:
    return (f"CAST(floor((epoch_us(CAST({expiry} AS TIMESTAMP)) - epoch_us(TIMESTAMP '{as_of}')) "
            f"/ 86400000000.0) AS INTEGER)")


_AS_OF = "2026-01-31 09:30:00"

HTML_TO_TEXT_SQL = f"""
WITH {_html_chain(_FETCHES, "jobId, fetched_at", "jobDescription").strip()}
SELECT jobId AS jobid, fetched_at, plain AS text FROM h4
"""

POSTING_SKILLS_SQL = f"""
WITH {_html_chain(_FETCHES, "jobId, fetched_at, jobDescription", "jobDescription").strip()},
t AS (SELECT jobId, fetched_at,
             CASE WHEN contains(jobDescription, '<') AND contains(jobDescription, '>') THEN plain
                  ELSE jobDescription END AS txt FROM h4)
SELECT jobId AS jobid, fetched_at, {_skills_expr("txt")} AS skills FROM t
"""

SKILL_DEMAND_SQL = f"""
WITH {_html_chain(_LATEST, "jobId, jobDescription", "jobDescription").strip()},
t AS (SELECT jobId, CASE WHEN contains(jobDescription, '<') AND contains(jobDescription, '>') THEN plain
                         ELSE jobDescription END AS txt FROM h4),
s AS (SELECT jobId, {_skills_expr("txt")} AS skills FROM t),
e AS (SELECT unnest(skills) AS skill FROM s),
c AS (SELECT skill, count(*) AS postings FROM e GROUP BY 1),
r AS (SELECT skill, postings, postings * 100.0 / (SELECT count(*) FROM s) AS pct,
             CAST(row_number() OVER (ORDER BY postings DESC, skill) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""

_REMOTE_SQL_PATTERN = (
    f"(^|{_NW})remote({_NW}|$)|work{_S}*from{_S}*home|(^|{_NW})wfh({_NW}|$)|home[-\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]?based"
    f"|home{_S}*working|homeworking|fully{_S}*remote|remote[-\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]?first"
)

REMOTE_ROLES_SQL = f"""
WITH j AS (SELECT * FROM {_LATEST}
           WHERE regexp_matches(concat_ws(chr(10), jobTitle, locationName, jobDescription), '{_REMOTE_SQL_PATTERN}', 'i')),
r AS (SELECT jobId AS jobid, jobTitle AS jobtitle, locationName AS locationname,
             {_day_first("datePosted")} AS dateposted FROM j)
SELECT *, CAST(row_number() OVER (ORDER BY dateposted DESC NULLS LAST, jobid DESC) AS INTEGER) AS rank
FROM r QUALIFY rank <= 100
"""

POSTING_DAYS_REMAINING_SQL = f"""
WITH f AS (SELECT jobId, fetched_at, {_day_first("expirationDate")} AS expiry FROM {_FETCHES})
SELECT jobId AS jobid, fetched_at, expiry, {_days_until("expiry", _AS_OF)} AS days_remaining FROM f
"""

CLEAN_POSTINGS_SQL = f"""
WITH {_html_chain("job_postings", "*", "jobDescription").strip()}
SELECT jobId AS jobid, employerId AS employerid, employerName AS employername, jobTitle AS jobtitle,
       locationName AS locationname, yearlyMinimumSalary AS yearlyminimumsalary,
       yearlyMaximumSalary AS yearlymaximumsalary, datePosted AS dateposted,
       {_day_first("expirationDate")} AS expirationdate, jobUrl AS joburl,
       CASE WHEN fullTime THEN 'Full time' WHEN NOT fullTime THEN 'Part time' END AS fulltime,
       contractType AS contracttype, plain AS jobdescription, applicationCount AS applicationcount,
       fetched_at, {_days_until(_day_first("expirationDate"), _AS_OF)} AS daysremaining
FROM h4
"""

POSTING_DURATIONS_SQL = f"""
WITH j AS (SELECT contractType AS contract_type,
                  datediff('day', {_day_first("datePosted")}, {_day_first("expirationDate")}) AS life
           FROM {_LATEST})
SELECT contract_type, count(*) AS jobs, CAST(min(life) AS INTEGER) AS min_days,
       CAST(max(life) AS INTEGER) AS max_days, avg(life) AS mean_days
FROM j WHERE life IS NOT NULL GROUP BY 1
"""

SALARY_BAND_COUNTS_SQL = f"""
WITH j AS (SELECT CASE WHEN yearlyMaximumSalary IS NULL THEN 'unknown'
                       WHEN yearlyMaximumSalary <= 30000 THEN '<=30000'
                       WHEN yearlyMaximumSalary <= 50000 THEN '<=50000' ELSE '>50000' END AS band
           FROM {_LATEST}),
b(band) AS (VALUES ('<=30000'), ('<=50000'), ('>50000'), ('unknown'))
SELECT b.band, count(j.band) AS jobs, count(j.band) / (SELECT count(*) FROM j) AS share
FROM b LEFT JOIN j ON j.band = b.band GROUP BY 1
"""

NORMALIZE_POSTING_COLUMNS_SQL = f"""
SELECT jobId AS job_id, employerId AS employer_id, employerName AS employer_name, jobTitle AS job_title,
       locationName AS location_name, minimumSalary AS minimum_salary, maximumSalary AS maximum_salary,
       yearlyMinimumSalary AS yearly_minimum_salary, yearlyMaximumSalary AS yearly_maximum_salary,
       currency, salaryType AS salary_type, salary, {_day_first("datePosted")} AS date_posted,
       {_day_first("expirationDate")} AS expiration_date, externalUrl AS external_url, jobUrl AS job_url,
       partTime AS part_time, fullTime AS full_time, contractType AS contract_type,
       jobDescription AS job_description, applicationCount AS application_count, fetched_at
FROM job_postings
"""

JOBS_CONSTRAINT_AUDIT_SQL = """
SELECT 'pk_stored_jobid' AS rule, count(*) - count(DISTINCT jobid) AS violations FROM stored_jobs
UNION ALL SELECT 'not_null_expirationdate', count(*) FILTER (WHERE expirationdate IS NULL) FROM stored_jobs
UNION ALL SELECT 'varchar_jobtitle_100', count(*) FILTER (WHERE length(jobtitle) > 100) FROM stored_jobs
UNION ALL SELECT 'fk_stored_in_postings', count(DISTINCT jobid) FROM stored_jobs
          WHERE jobid NOT IN (SELECT jobId FROM job_postings WHERE jobId IS NOT NULL)
UNION ALL SELECT 'unique_posting_fetch', count(*) - (SELECT count(*) FROM (SELECT DISTINCT jobId, fetched_at FROM job_postings)) FROM job_postings
UNION ALL SELECT 'not_null_description', count(*) FILTER (WHERE jobDescription IS NULL) FROM job_postings
"""
