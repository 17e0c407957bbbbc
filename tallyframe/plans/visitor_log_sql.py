"""Reference SQL (DuckDB dialect) for the visitor-log queries.

Each constant states, over a view ``visit_records``, what the matching query
in ``plans.visitor_log`` returns. The tests run both and compare.
"""

from __future__ import annotations

RECORD_COLUMNS = (
    "NAMELAST", "NAMEFIRST", "NAMEMID", "UIN", "BDGNBR", "ACCESS_TYPE", "TOA", "POA", "TOD", "POD",
    "APPT_MADE_DATE", "APPT_START_DATE", "APPT_END_DATE", "APPT_CANCEL_DATE", "Total_People",
    "LAST_UPDATEDBY", "POST", "LastEntryDate", "TERMINAL_SUFFIX", "visitee_namelast",
    "visitee_namefirst", "MEETING_LOC", "MEETING_ROOM", "CALLER_NAME_LAST", "CALLER_NAME_FIRST",
    "CALLER_ROOM", "Description", "RELEASE_DATE",
)

_IS_HEADER = " AND ".join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in RECORD_COLUMNS)


def _clean(c: str) -> str:
    return rf"regexp_replace(coalesce({c}, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


NON_HEADER_RECORDS_SQL = f"SELECT * FROM visit_records WHERE NOT ({_IS_HEADER})"

VISITS_CTE = f"""
WITH visits AS (
  SELECT {_clean('NAMELAST')} || ', ' || {_clean('NAMEFIRST')} || ', ' || {_clean('NAMEMID')} AS visitor,
         {_clean('visitee_namelast')} || ', ' || {_clean('visitee_namefirst')} AS visitee
  FROM visit_records WHERE NOT ({_IS_HEADER})
)
"""

VISITS_SQL = VISITS_CTE + "SELECT visitor, visitee FROM visits"

VISITOR_COUNTS_SQL = VISITS_CTE + "SELECT visitor, count(*) AS visits FROM visits GROUP BY visitor"

VISITEE_COUNTS_SQL = VISITS_CTE + "SELECT visitee, count(*) AS visits FROM visits GROUP BY visitee"

PAIR_COUNTS_SQL = VISITS_CTE + "SELECT visitor, visitee, count(*) AS visits FROM visits GROUP BY visitor, visitee"

TOP_VISITORS_SQL = VISITS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitor) AS INTEGER) AS rank, visitor, visits
FROM (SELECT visitor, count(*) AS visits FROM visits GROUP BY visitor)
ORDER BY visits DESC, visitor LIMIT 10
"""

TOP_VISITEES_SQL = VISITS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitee) AS INTEGER) AS rank, visitee, visits
FROM (SELECT visitee, count(*) AS visits FROM visits GROUP BY visitee)
ORDER BY visits DESC, visitee LIMIT 10
"""

TOP_PAIRS_SQL = VISITS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitor, visitee) AS INTEGER) AS rank,
       visitor, visitee, visits
FROM (SELECT visitor, visitee, count(*) AS visits FROM visits GROUP BY visitor, visitee)
ORDER BY visits DESC, visitor, visitee LIMIT 10
"""

DISTINCT_VISITOR_COUNT_SQL = VISITS_CTE + """
SELECT count(DISTINCT visitor) AS visitors, count(DISTINCT visitee) AS visitees,
       count(DISTINCT (visitor, visitee)) AS pairs
FROM visits
"""

VISITORS_PER_VISITEE_SQL = VISITS_CTE + """
SELECT visitee, count(*) AS visits, count(DISTINCT visitor) AS visitors FROM visits GROUP BY visitee
"""

CO_VISITORS_SQL = f"""
WITH attendance AS (
  SELECT DISTINCT {_clean('UIN')} AS uin, {_clean('NAMELAST')} || ', ' || {_clean('NAMEFIRST')} || ', ' || {_clean('NAMEMID')} AS visitor
  FROM visit_records WHERE NOT ({_IS_HEADER})
)
SELECT a.visitor AS visitor_a, b.visitor AS visitor_b, count(*) AS appointments
FROM attendance a JOIN attendance b ON a.uin = b.uin AND a.visitor < b.visitor
WHERE a.uin <> '' GROUP BY ALL HAVING count(*) > 1
"""

VISITOR_DAILY_COUNTS_SQL = f"""
SELECT CAST(CASE WHEN regexp_full_match(start, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} ([01]?[0-9]|2[0-3]):[0-5][0-9]')
                 THEN try_strptime(split_part(start, ' ', 1), '%m/%d/%Y') END AS DATE) AS day, count(*) AS visits
FROM (SELECT {_clean('APPT_START_DATE')} AS start FROM visit_records WHERE NOT ({_IS_HEADER})) GROUP BY day
"""
