"""Reference SQL for the jobs, as plain DuckDB queries over the input tables.

Each constant states, in SQL, what one job in ``rxpersist.plans.jobs``
returns when run over tables registered as views under their own names
(``dispensings``, ``patients``, ``scenarios`` ...).  They are written for
checking, not speed: every constant repeats the whole chain from raw
dispensings.  Jobs whose results are approximate, random or need a matrix
inverse have no constant.

The constants are assembled from common table expressions so that every
query states the same chain once: current fills, clean demographics, daily
totals, supply end, overlap flag, episode ids, episodes, window filter,
first episode, censoring and calendar months.
"""

from __future__ import annotations

# z for a 95% two-sided normal band.
Z95 = "1.959963984540054"
STUDY_START = "DATE '2020-01-01'"
STUDY_END = "DATE '2024-12-31'"

_FILLS = r"""
labelled_rows AS (
  SELECT * REPLACE (upper(regexp_replace(drug, '^\s+|\s+$', '', 'g')) AS drug) FROM dispensings
),
versions AS (
  SELECT dispensing_id, person_id, disp_date, drug, num_pack, units_pack, ddd_pack, pharmacy_id, recorded_at,
         row_number() OVER (
           PARTITION BY dispensing_id
           ORDER BY recorded_at DESC NULLS LAST, num_pack DESC NULLS LAST, units_pack DESC NULLS LAST,
                    ddd_pack DESC NULLS LAST, disp_date DESC NULLS LAST, pharmacy_id DESC NULLS LAST,
                    person_id DESC NULLS LAST, drug DESC NULLS LAST) AS rn
  FROM labelled_rows
),
fills AS (
  SELECT dispensing_id, person_id, disp_date, drug, num_pack, units_pack, ddd_pack, pharmacy_id, recorded_at
  FROM versions
  WHERE rn = 1 AND drug IN ('A', 'B') AND num_pack >= 1 AND units_pack IS NOT NULL
),
demo AS (
  SELECT person_id,
         CASE lower(trim(sex)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS sex,
         CASE WHEN regexp_replace(age_group, '\s+', '', 'g') IN ('45-64', '65+')
              THEN regexp_replace(age_group, '\s+', '', 'g') END AS age_group
  FROM patients
)"""


def _episodes(grace: int) -> str:
    return f"""
daily AS (
  SELECT person_id, drug, disp_date,
         CAST(sum(CAST(ddd_pack AS BIGINT) * num_pack) AS BIGINT) AS total_ddd,
         CAST(sum(CAST(units_pack AS BIGINT) * num_pack) AS BIGINT) AS total_tab
  FROM fills GROUP BY person_id, drug, disp_date
),
supplied AS (
  SELECT *, total_tab / 2.0 AS days_supply,
         CAST(disp_date + CAST(ceil(total_tab / 2.0) AS INTEGER) + {int(grace)} AS DATE) AS end_date
  FROM daily
),
flagged AS (
  SELECT *, disp_date <= lag(end_date) OVER (PARTITION BY person_id, drug ORDER BY disp_date) AS overlap
  FROM supplied
),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN coalesce(NOT overlap, true) THEN 1 ELSE 0 END) OVER (
           PARTITION BY person_id, drug ORDER BY disp_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS epi_id
  FROM flagged
),
eps AS (
  SELECT person_id, drug, epi_id, min(disp_date) AS start_date, max(end_date) AS end_date
  FROM numbered GROUP BY person_id, drug, epi_id
)"""


def _cohort(grace: int, lo: str = STUDY_START, hi: str = STUDY_END) -> str:
    """CTEs up to ``cohort``: first episode in [lo, hi], censoring and months."""
    return _FILLS + "," + _episodes(grace) + f""",
windowed AS (
  SELECT * FROM eps WHERE start_date BETWEEN {lo} AND least({hi}, {STUDY_END})
),
firsts AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY person_id ORDER BY start_date) AS rk FROM windowed)
  WHERE rk = 1
),
censored AS (
  SELECT f.person_id, f.drug, f.epi_id, f.start_date, f.end_date, d.sex, d.age_group,
         least(f.end_date, {STUDY_END}) AS censor_date,
         CAST(f.end_date < {STUDY_END} AS INTEGER) AS disc
  FROM firsts f LEFT JOIN demo d ON f.person_id = d.person_id
),
whole AS (
  SELECT *, 12 * (year(censor_date) - year(start_date)) + month(censor_date) - month(start_date)
            - CASE WHEN day(censor_date) < day(start_date) THEN 1 ELSE 0 END AS k
  FROM censored
),
shifted AS (
  SELECT *, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS a0,
            CAST(start_date + to_months(CAST(k + 1 AS INTEGER)) AS DATE) AS b0
  FROM whole
),
anniversaries AS (
  SELECT *, CASE WHEN day(a0) <> day(start_date) THEN a0 + 1 ELSE a0 END AS a,
            CASE WHEN day(b0) <> day(start_date) THEN b0 + 1 ELSE b0 END AS b
  FROM shifted
),
cohort AS (
  SELECT person_id, drug, epi_id, start_date, end_date, sex, age_group, censor_date, disc,
         round_even(k + (censor_date - a) / (b - a), 1) AS time_months
  FROM anniversaries
)"""


def _strata(group_by: str) -> str:
    label = {
        "none": "'drug=' || drug",
        "sex": "'drug=' || drug || ', sex=' || sex",
        "age_group": "'drug=' || drug || ', age_group=' || age_group",
    }[group_by]
    return f""",
labelled AS (
  SELECT person_id, drug, {label} AS strata, time_months, disc FROM cohort
)"""


_EVENTS = """,
counts AS (
  SELECT strata, CAST(time_months AS DOUBLE) AS time,
         CAST(sum(CASE WHEN disc = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_event,
         CAST(sum(CASE WHEN disc = 1 THEN 0 ELSE 1 END) AS BIGINT) AS n_censor
  FROM labelled WHERE strata IS NOT NULL AND time_months IS NOT NULL
  GROUP BY strata, time_months
),
events AS (
  SELECT strata, time,
         CAST(sum(n_event + n_censor) OVER (PARTITION BY strata ORDER BY time DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_risk,
         n_event, n_censor
  FROM counts
)"""

_KM = f""",
km AS (
  SELECT strata, time, n_risk, n_event, n_censor,
         product(1 - n_event / n_risk) OVER w AS surv,
         sum(n_event / n_risk) OVER w AS cumhaz,
         sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER w AS gw
  FROM events
  WINDOW w AS (PARTITION BY strata ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
  SELECT strata, time, n_risk, n_event, n_censor, surv,
         CASE WHEN surv > 0 THEN sqrt(gw) END AS std_err,
         CASE WHEN surv > 0 THEN surv * exp(-{Z95} * sqrt(gw)) END AS lower,
         CASE WHEN surv > 0 THEN least(1.0, surv * exp({Z95} * sqrt(gw))) END AS upper,
         cumhaz
  FROM km
)"""

_CURVE_COLUMNS = "strata, time, n_risk, n_event, n_censor, surv, std_err, lower, upper, cumhaz"


def _with(*parts: str) -> str:
    return "WITH " + "".join(parts)


# -- cleaning ---------------------------------------------------------------

CURRENT_FILLS_SQL = _with(_FILLS) + """
SELECT * FROM fills"""

CLEAN_DEMOGRAPHICS_SQL = _with(_FILLS) + """
SELECT person_id, sex, age_group FROM demo"""

FILLS_WITH_DEMOGRAPHICS_SQL = _with(_FILLS) + """
SELECT f.dispensing_id, f.person_id, f.disp_date, f.drug, f.num_pack, f.units_pack, f.ddd_pack,
       d.sex, d.age_group
FROM fills f LEFT JOIN demo d ON f.person_id = d.person_id"""

ORPHAN_FILLS_SQL = _with(_FILLS) + """
SELECT dispensing_id, person_id, disp_date, drug, pharmacy_id
FROM fills f WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.person_id = f.person_id)"""

# -- episode chain ----------------------------------------------------------

DAILY_TOTALS_SQL = _with(_FILLS, ",", _episodes(90)) + """
SELECT person_id, drug, disp_date, total_ddd, total_tab FROM daily"""

SUPPLY_END_SQL = _with(_FILLS, ",", _episodes(90)) + """
SELECT person_id, drug, disp_date, total_tab, days_supply, end_date FROM supplied"""

OVERLAP_FLAG_SQL = _with(_FILLS, ",", _episodes(90)) + """
SELECT person_id, drug, disp_date, end_date, overlap FROM flagged"""

EPISODE_IDS_SQL = _with(_FILLS, ",", _episodes(90)) + """
SELECT person_id, drug, disp_date, end_date, epi_id FROM numbered"""

_EPISODE_OUT = """
SELECT e.person_id, e.drug, e.epi_id, e.start_date, e.end_date, d.sex, d.age_group
FROM eps e LEFT JOIN demo d ON e.person_id = d.person_id"""

EPISODES_SQL = _with(_FILLS, ",", _episodes(90)) + _EPISODE_OUT

EPISODES_FROM_STUDY_START_SQL = EPISODES_SQL + f"""
WHERE e.start_date BETWEEN {STUDY_START} AND {STUDY_END}"""

EPISODES_IN_YEAR_RANGE_SQL = _with(_FILLS, ",", _episodes(30)) + _EPISODE_OUT + """
WHERE e.start_date BETWEEN DATE '2020-01-01' AND DATE '2024-01-01'"""

# Episodes alone, as the streaming episode job keeps them (grace 90).
EPISODE_SPANS_SQL = _with(_FILLS, ",", _episodes(90)) + """
SELECT person_id, drug, epi_id, start_date, end_date FROM eps"""

FIRST_EPISODES_SQL = _with(_cohort(90)) + """
SELECT person_id, drug, epi_id, start_date, end_date, sex, age_group FROM censored"""

CENSORING_SQL = _with(_cohort(90)) + """
SELECT person_id, drug, start_date, end_date, censor_date, disc FROM cohort"""

FOLLOWUP_MONTHS_SQL = _with(_cohort(90)) + """
SELECT person_id, drug, start_date, censor_date, time_months FROM cohort"""

COHORT_SQL = _with(_cohort(90)) + """
SELECT * FROM cohort"""

STRATA_SQL = _with(_cohort(90), _strata("none")) + """
SELECT * FROM labelled"""

COHORT_PREVIEW_SQL = _with(_cohort(90)) + """
SELECT person_id, drug, start_date, end_date, censor_date, disc, time_months
FROM cohort ORDER BY start_date, person_id, drug LIMIT 6"""

FILL_PREVIEW_SQL = _with(_FILLS) + """
SELECT f.person_id, f.dispensing_id, f.drug, f.disp_date, f.num_pack, f.units_pack, f.ddd_pack,
       d.sex, d.age_group
FROM fills f LEFT JOIN demo d ON f.person_id = d.person_id
ORDER BY f.person_id, f.drug, f.disp_date, f.dispensing_id LIMIT 10"""

ORDERED_HISTORY_SQL = _with(_FILLS) + """
SELECT f.person_id,
       CAST(row_number() OVER (PARTITION BY f.person_id ORDER BY f.drug, f.disp_date, f.dispensing_id) AS BIGINT) AS seq,
       f.dispensing_id, f.drug, f.disp_date, f.num_pack, f.units_pack, f.ddd_pack, d.sex, d.age_group
FROM fills f LEFT JOIN demo d ON f.person_id = d.person_id"""

# -- survival ----------------------------------------------------------------

EVENT_TABLE_SQL = _with(_cohort(90), _strata("none"), _EVENTS) + """
SELECT strata, time, n_risk, n_event, n_censor FROM events"""


def _km_by(group_by: str) -> str:
    return _with(_cohort(90), _strata(group_by), _EVENTS, _KM) + """
SELECT strata, time, n_risk, n_event, n_censor, surv, cumhaz FROM curve"""


KM_BY_DRUG_SQL = _km_by("none")
KM_BY_DRUG_SEX_SQL = _km_by("sex")
KM_BY_DRUG_AGE_SQL = _km_by("age_group")

KM_CONFIDENCE_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _KM) + f"""
SELECT {_CURVE_COLUMNS} FROM curve"""

RISK_TABLE_SQL = _with(_cohort(90), _strata("none"), _EVENTS) + """
SELECT s.strata, CAST(b.brk AS DOUBLE) AS time,
       CAST(coalesce((SELECT sum(e.n_event + e.n_censor) FROM events e
                      WHERE e.strata = s.strata AND e.time >= b.brk), 0) AS BIGINT) AS n_risk
FROM (SELECT DISTINCT strata FROM events) s
CROSS JOIN (SELECT CAST(range * 6 AS DOUBLE) AS brk FROM range(0, 11)) b"""

_LOGRANK_GRID = """,
pooled AS (
  SELECT time, sum(n_event) AS d FROM events GROUP BY time HAVING sum(n_event) > 0
),
grid AS (
  SELECT s.strata, p.time, CAST(p.d AS DOUBLE) AS d,
         CAST(coalesce((SELECT sum(e.n_event) FROM events e
                        WHERE e.strata = s.strata AND e.time = p.time), 0) AS DOUBLE) AS d_g,
         CAST(coalesce((SELECT sum(e.n_event + e.n_censor) FROM events e
                        WHERE e.strata = s.strata AND e.time >= p.time), 0) AS DOUBLE) AS n_g
  FROM (SELECT DISTINCT strata FROM events) s CROSS JOIN pooled p
),
full_grid AS (
  SELECT *, sum(n_g) OVER (PARTITION BY time) AS n FROM grid
)"""

LOGRANK_EXPECTED_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _LOGRANK_GRID) + """
SELECT z.strata, z.n, coalesce(o.observed, 0.0) AS observed, coalesce(o.expected, 0.0) AS expected
FROM (SELECT strata, CAST(sum(n_event + n_censor) AS BIGINT) AS n FROM events GROUP BY strata) z
LEFT JOIN (SELECT strata, sum(d_g) AS observed, sum(d * n_g / n) AS expected
           FROM full_grid GROUP BY strata) o ON z.strata = o.strata"""

LOGRANK_TWO_SAMPLE_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _LOGRANK_GRID) + """,
pair AS (
  SELECT sum(d_g) AS o, sum(d * n_g / n) AS e,
         sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n_g / n) * (1 - n_g / n) ELSE 0 END) AS v
  FROM full_grid WHERE strata = 'drug=A'
)
SELECT CASE WHEN (SELECT count(DISTINCT strata) FROM events WHERE strata IN ('drug=A', 'drug=B')) = 2
             AND v > 0 THEN (o - e) * (o - e) / v END AS chisq,
       1 AS df
FROM pair"""

KM_STEPS_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _KM) + """,
steps AS (
  SELECT DISTINCT strata, 0.0 AS time, 1.0 AS surv, 1.0 AS lower, 1.0 AS upper, 0 AS origin FROM curve
  UNION ALL
  SELECT strata, time, surv, lower, upper, 1 AS origin FROM curve
)
SELECT strata,
       CAST(row_number() OVER (PARTITION BY strata ORDER BY time, origin) - 1 AS BIGINT) AS seq,
       time, lead(time) OVER (PARTITION BY strata ORDER BY time, origin) AS time_next,
       surv, lower, upper
FROM steps"""

KM_CENSOR_MARKS_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _KM) + """
SELECT strata, time, surv, n_censor FROM curve WHERE n_censor > 0"""

STRATUM_SUMMARY_SQL = _with(_cohort(90), _strata("none")) + """
SELECT strata, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(CASE WHEN disc = 1 THEN 1 ELSE 0 END) AS BIGINT) AS events,
       CAST(sum(CASE WHEN disc = 1 THEN 0 ELSE 1 END) AS BIGINT) AS censored,
       avg(time_months) AS mean_months
FROM labelled WHERE strata IS NOT NULL AND time_months IS NOT NULL GROUP BY strata"""

MEDIAN_PERSISTENCE_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _KM) + """,
marked AS (
  SELECT *, lead(time) OVER (PARTITION BY strata ORDER BY time) AS next_time FROM curve
),
hit AS (
  SELECT strata, arg_min(CASE WHEN abs(surv - 0.5) <= 1e-12 AND next_time IS NOT NULL
                              THEN (time + next_time) / 2.0 ELSE time END, time) AS median_months
  FROM marked WHERE surv <= 0.5 + 1e-12 GROUP BY strata
)
SELECT s.strata, h.median_months
FROM (SELECT DISTINCT strata FROM curve) s LEFT JOIN hit h ON s.strata = h.strata"""

PERSISTENCE_AT_HORIZONS_SQL = _with(_cohort(90), _strata("none"), _EVENTS, _KM) + """,
horizons AS (SELECT * FROM (VALUES (6.0), (12.0), (24.0), (36.0)) t(horizon)),
pairs AS (SELECT DISTINCT c.strata, CAST(h.horizon AS DOUBLE) AS horizon FROM curve c CROSS JOIN horizons h),
last_row AS (
  SELECT p.strata, p.horizon, max(c.time) AS t
  FROM pairs p LEFT JOIN curve c ON c.strata = p.strata AND c.time <= p.horizon
  GROUP BY p.strata, p.horizon
)
SELECT l.strata, l.horizon,
       CAST(coalesce((SELECT sum(a.n_event + a.n_censor) FROM curve a
                      WHERE a.strata = l.strata AND a.time >= l.horizon), 0) AS BIGINT) AS n_risk,
       CASE WHEN l.t IS NULL THEN 1.0 ELSE c.surv END AS surv,
       CASE WHEN l.t IS NULL THEN 1.0 ELSE c.lower END AS lower,
       CASE WHEN l.t IS NULL THEN 1.0 ELSE c.upper END AS upper
FROM last_row l LEFT JOIN curve c ON c.strata = l.strata AND c.time = l.t"""


def _analysis(grace: int, lo: str, hi: str, group_by: str) -> str:
    return _with(_cohort(grace, lo, hi), _strata(group_by), _EVENTS, _KM) + f"""
SELECT {_CURVE_COLUMNS} FROM curve"""


# Curves by drug at grace 30 from 2020-01-01 with no upper bound.
PERSISTENCE_BY_GRACE_SQL = _analysis(30, STUDY_START, STUDY_END, "none")

# Curves by drug at grace 30 for starts from 2020-01-01 to 2024-01-01.
PERSISTENCE_EXPLORER_SQL = _analysis(30, STUDY_START, "DATE '2024-01-01'", "none")

PERSISTENCE_REPORT_SQL = _with(_cohort(90)) + f""",
labelled AS (
  SELECT 'drug' AS grouping, 'drug=' || drug AS strata, time_months, disc FROM cohort
  UNION ALL
  SELECT 'drug_sex', 'drug=' || drug || ', sex=' || sex, time_months, disc FROM cohort
  UNION ALL
  SELECT 'drug_age', 'drug=' || drug || ', age_group=' || age_group, time_months, disc FROM cohort
),
counts AS (
  SELECT grouping, strata, CAST(time_months AS DOUBLE) AS time,
         CAST(sum(CASE WHEN disc = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_event,
         CAST(sum(CASE WHEN disc = 1 THEN 0 ELSE 1 END) AS BIGINT) AS n_censor
  FROM labelled WHERE strata IS NOT NULL AND time_months IS NOT NULL
  GROUP BY grouping, strata, time_months
),
events AS (
  SELECT grouping, strata, time,
         CAST(sum(n_event + n_censor) OVER (PARTITION BY grouping, strata ORDER BY time DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_risk,
         n_event, n_censor
  FROM counts
),
km AS (
  SELECT *, product(1 - n_event / n_risk) OVER w AS surv, sum(n_event / n_risk) OVER w AS cumhaz,
         sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER w AS gw
  FROM events
  WINDOW w AS (PARTITION BY grouping, strata ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT grouping, strata, time, n_risk, n_event, n_censor, surv,
       CASE WHEN surv > 0 THEN sqrt(gw) END AS std_err,
       CASE WHEN surv > 0 THEN surv * exp(-{Z95} * sqrt(gw)) END AS lower,
       CASE WHEN surv > 0 THEN least(1.0, surv * exp({Z95} * sqrt(gw))) END AS upper,
       cumhaz
FROM km"""

EPISODE_COUNTS_BY_GRACE_SQL = "\nUNION ALL\n".join(
    "(" + _with(_cohort(g)) + f"""
SELECT {g} AS grace_days,
       (SELECT CAST(count(*) AS BIGINT) FROM eps) AS all_episodes,
       (SELECT CAST(count(*) AS BIGINT) FROM cohort) AS cohort_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM cohort WHERE disc = 0) AS censored)"""
    for g in (0, 30, 60, 90, 180))

# -- monitoring ----------------------------------------------------------------

FILL_RATE_ESTIMATES_SQL = _with(_FILLS) + """,
per_person AS (
  SELECT person_id, drug, count(*) AS n_fills FROM fills GROUP BY person_id, drug
)
SELECT p.drug, d.sex, d.age_group, CAST(count(*) AS BIGINT) AS persons, avg(p.n_fills) AS mean_fills
FROM per_person p JOIN demo d ON p.person_id = d.person_id
GROUP BY p.drug, d.sex, d.age_group"""

DDD_CONSUMPTION_SQL = _with(_FILLS) + """
SELECT f.drug, CAST(year(f.disp_date) AS INTEGER) AS year, p.region_code,
       CAST(sum(CAST(f.ddd_pack AS BIGINT) * f.num_pack) AS BIGINT) AS total_ddd,
       CAST(sum(CAST(f.units_pack AS BIGINT) * f.num_pack) AS BIGINT) AS total_tab,
       CAST(count(DISTINCT f.person_id) AS BIGINT) AS persons
FROM fills f LEFT JOIN patients p ON f.person_id = p.person_id
GROUP BY f.drug, year(f.disp_date), p.region_code"""

PHARMACY_VOLUME_SQL = _with(_FILLS) + """,
monthly AS (
  SELECT pharmacy_id, CAST(date_trunc('month', disp_date) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS fills, CAST(count(DISTINCT person_id) AS BIGINT) AS persons,
         CAST(sum(CAST(units_pack AS BIGINT) * num_pack) AS BIGINT) AS tablets
  FROM fills WHERE pharmacy_id IS NOT NULL GROUP BY pharmacy_id, date_trunc('month', disp_date)
)
SELECT m.pharmacy_id, m.month, ph.kind, m.fills, m.persons, m.tablets,
       m.fills / sum(m.fills) OVER (PARTITION BY m.month) AS share
FROM monthly m LEFT JOIN pharmacies ph ON m.pharmacy_id = ph.pharmacy_id"""

LATE_ARRIVALS_SQL = """
WITH rows_once AS (SELECT DISTINCT * FROM dispensings),
lagged AS (
  SELECT CAST(date_trunc('month', CAST(recorded_at AS DATE)) AS DATE) AS arrival_month,
         CAST(CAST(recorded_at AS DATE) - disp_date AS INTEGER) AS lag_days
  FROM rows_once
)
SELECT arrival_month,
       CASE WHEN lag_days < 0 THEN 'negative' WHEN lag_days = 0 THEN '0' WHEN lag_days <= 14 THEN '1-14'
            WHEN lag_days <= 29 THEN '15-29' WHEN lag_days <= 365 THEN '30-365' ELSE '>365' END AS bucket,
       CAST(count(*) AS BIGINT) AS rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lagged WHERE lag_days IS NOT NULL
GROUP BY ALL"""

QUALITY_REPORT_SQL = r"""
WITH raw AS (SELECT * FROM dispensings),
distinct_rows AS (
  SELECT dispensing_id, person_id, disp_date, drug, num_pack, units_pack, ddd_pack, pharmacy_id,
         recorded_at, note, count(*) AS copies
  FROM raw GROUP BY ALL
),
multi AS (
  SELECT dispensing_id FROM distinct_rows GROUP BY dispensing_id HAVING count(*) > 1
),
checked AS (
  SELECT r.*, upper(regexp_replace(r.drug, '^\s+|\s+$', '', 'g')) AS clean_drug,
         ph.pharmacy_id AS known_pharmacy, ph.closed_on,
         pa.person_id AS known_person
  FROM raw r
  LEFT JOIN pharmacies ph ON r.pharmacy_id = ph.pharmacy_id
  LEFT JOIN patients pa ON r.person_id = pa.person_id
)
SELECT * FROM (VALUES
  ('exact_repeat', (SELECT CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM distinct_rows)),
  ('corrected_id', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE dispensing_id IN (SELECT dispensing_id FROM multi))),
  ('bad_drug', (SELECT CAST(count(*) AS BIGINT) FROM checked WHERE clean_drug IS NULL OR clean_drug NOT IN ('A', 'B'))),
  ('null_num_pack', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE num_pack IS NULL)),
  ('nonpositive_num_pack', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE num_pack < 1)),
  ('null_units_pack', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE units_pack IS NULL)),
  ('null_ddd_pack', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE ddd_pack IS NULL)),
  ('null_pharmacy', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE pharmacy_id IS NULL)),
  ('unknown_pharmacy', (SELECT CAST(count(*) AS BIGINT) FROM checked WHERE pharmacy_id IS NOT NULL AND known_pharmacy IS NULL)),
  ('after_closing', (SELECT CAST(count(*) AS BIGINT) FROM checked WHERE disp_date > closed_on)),
  ('unknown_person', (SELECT CAST(count(*) AS BIGINT) FROM checked WHERE known_person IS NULL)),
  ('before_study', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE disp_date < DATE '2020-01-01')),
  ('after_study', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE disp_date > DATE '2024-12-31')),
  ('late_30d', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE CAST(recorded_at AS DATE) - disp_date > 30))
) t("check", failing_rows)"""

# Distinct dispensing ids per pharmacy and fill date among rows recorded
# less than 31 days after 00:00 UTC of the fill date.
PHARMACY_DAILY_COUNTS_SQL = """
SELECT pharmacy_id, disp_date, CAST(count(DISTINCT dispensing_id) AS BIGINT) AS fills
FROM dispensings
WHERE recorded_at < CAST(disp_date + 31 AS TIMESTAMP)
GROUP BY pharmacy_id, disp_date"""

# -- registry ------------------------------------------------------------------


def _registry(as_of: str | None) -> str:
    cutoff = "" if as_of is None else f"AND updated_at <= TIMESTAMP '{as_of}'"
    return f"""
WITH changes AS (
  SELECT DISTINCT update_id, person_id, lower(trim(op)) AS op, sex, age_group, birth_year, region_code, updated_at
  FROM patient_updates
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete') {cutoff}
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id
              ORDER BY updated_at DESC, update_id DESC, op DESC, sex DESC NULLS LAST, age_group DESC NULLS LAST,
                       birth_year DESC NULLS LAST, region_code DESC NULLS LAST) AS rn
    FROM changes) WHERE rn = 1
)
SELECT coalesce(p.person_id, w.person_id) AS person_id,
       CASE WHEN w.op IS NULL THEN p.sex ELSE w.sex END AS sex,
       CASE WHEN w.op IS NULL THEN p.age_group ELSE w.age_group END AS age_group,
       CASE WHEN w.op IS NULL THEN p.birth_year ELSE w.birth_year END AS birth_year,
       CASE WHEN w.op IS NULL THEN p.region_code ELSE w.region_code END AS region_code,
       CASE WHEN w.op IS NULL THEN p.registered_on
            ELSE coalesce(p.registered_on, CAST(w.updated_at AS DATE)) END AS registered_on,
       CASE WHEN w.op IS NULL THEN p.updated_at ELSE w.updated_at END AS updated_at
FROM patients p FULL OUTER JOIN winners w ON p.person_id = w.person_id
WHERE w.op IS NULL OR w.op <> 'delete'"""


REGISTRY_MERGE_SQL = _registry(None)
REGISTRY_AS_OF_2025_04_01_SQL = _registry("2025-04-01 00:00:00")

# -- scenarios and synthetic rates --------------------------------------------------

SCENARIO_VALIDATION_SQL = """
WITH s AS (
  SELECT CAST(scenario_id AS BIGINT) AS scenario_id, CAST(grace_days AS INTEGER) AS grace_days,
         CAST(year_from AS INTEGER) AS year_from, CAST(year_to AS INTEGER) AS year_to,
         lower(trim(group_by)) AS group_by
  FROM scenarios
),
r AS (
  SELECT *, CASE
      WHEN grace_days IS NULL OR grace_days < 0 THEN 'grace'
      WHEN year_from IS NULL OR year_to IS NULL OR year_from < 2020 OR year_from > year_to OR year_to > 2024 THEN 'years'
      WHEN group_by IS NULL OR group_by NOT IN ('none', 'sex', 'age_group') THEN 'group_by'
    END AS reason
  FROM s
)
SELECT scenario_id, grace_days, year_from, year_to, group_by, reason IS NULL AS valid, reason FROM r"""

RATE_LOOKUP_SQL = _with(_FILLS) + """
SELECT d.person_id, g.drug,
       CAST(CASE g.drug WHEN 'A' THEN 8 ELSE 4 END
            + CASE d.sex WHEN 'Male' THEN -1 WHEN 'Female' THEN 1 END
            + CASE d.age_group WHEN '45-64' THEN 1 WHEN '65+' THEN 2 END AS DOUBLE) AS rate
FROM demo d CROSS JOIN (VALUES ('A'), ('B')) g(drug)"""

# -- extract lines ---------------------------------------------------------------

_EXTRACT = r"""
WITH lines AS (
  SELECT file_name, line_no, min(line) AS line FROM extract_lines GROUP BY file_name, line_no
),
trimmed AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM lines
),
parts AS (
  SELECT *, string_split(t, ';') AS p,
         CASE WHEN t = '' THEN 'blank'
              WHEN line_no = 1 OR t = 'dispensing_id;person_id;disp_date;drug;num_pack;units_pack;ddd_pack;pharmacy_id'
              THEN 'header' ELSE 'data' END AS kind
  FROM trimmed
),
fields AS (
  SELECT file_name, line_no, line, kind, len(p) AS n_fields,
         CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS dispensing_id,
         p[2] AS person_id,
         CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[3] AS DATE) END AS disp_date,
         upper(regexp_replace(p[4], '^\s+|\s+$', '', 'g')) AS drug,
         CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS num_pack,
         CASE WHEN regexp_full_match(p[6], '-?[0-9]+') THEN TRY_CAST(p[6] AS INTEGER) END AS units_pack,
         CASE WHEN regexp_full_match(p[7], '-?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS ddd_pack,
         CASE WHEN regexp_full_match(p[8], '-?[0-9]+') THEN TRY_CAST(p[8] AS BIGINT) END AS pharmacy_id
  FROM parts
),
judged AS (
  SELECT *, n_fields = 8 AND dispensing_id IS NOT NULL AND disp_date IS NOT NULL
            AND coalesce(length(person_id), 0) > 0 AND drug IN ('A', 'B') AND num_pack >= 1
            AND units_pack IS NOT NULL AND ddd_pack IS NOT NULL AND pharmacy_id IS NOT NULL AS ok
  FROM fields
)"""

EXTRACT_FILLS_SQL = _EXTRACT + """
SELECT file_name, line_no, dispensing_id, person_id, disp_date, drug, num_pack, units_pack, ddd_pack, pharmacy_id
FROM judged WHERE kind = 'data' AND ok"""

EXTRACT_FILE_SUMMARY_SQL = r"""
WITH raw AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
         CAST(sum(CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank
  FROM extract_lines GROUP BY file_name
),
copies AS (
  SELECT file_name, CAST(sum(n - 1) AS BIGINT) AS repeated FROM (
    SELECT file_name, line_no, line, count(*) AS n FROM extract_lines GROUP BY ALL) GROUP BY file_name
),
parsed AS (""" + _EXTRACT.replace("WITH lines AS", "WITH lines AS", 1).replace("\nWITH ", "\n  WITH ", 1) + """
  SELECT file_name, CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS valid,
         CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS quarantined
  FROM judged WHERE kind = 'data' GROUP BY file_name
)
SELECT r.file_name, r.lines, r.blank, coalesce(c.repeated, 0) AS repeated,
       coalesce(p.valid, 0) AS valid, coalesce(p.quarantined, 0) AS quarantined
FROM raw r LEFT JOIN copies c ON r.file_name = c.file_name LEFT JOIN parsed p ON r.file_name = p.file_name"""

# -- stand-in dispensings from the shared order tables -------------------------

SHARED_DISPENSING_VIEW_SQL = """
SELECT printf('P%04d', o_custkey) AS person_id,
       CAST(CAST(l_shipdate AS DATE) + 8766 AS DATE) AS disp_date,
       CASE WHEN l_partkey % 5 < 3 THEN 'A' ELSE 'B' END AS drug,
       CAST(l_quantity AS INT) % 3 + 1 AS num_pack,
       CASE l_suppkey % 3 WHEN 0 THEN 168 WHEN 1 THEN 60 ELSE 100 END AS units_pack,
       CASE l_linenumber % 4 WHEN 0 THEN 42 WHEN 1 THEN 15 WHEN 2 THEN 50 ELSE 84 END AS ddd_pack,
       CASE WHEN c_custkey IS NULL THEN NULL WHEN c_custkey % 2 = 0 THEN 'Male' ELSE 'Female' END AS sex,
       CASE WHEN c_custkey IS NULL THEN NULL WHEN c_nationkey % 2 = 0 THEN '45-64' ELSE '65+' END AS age_group
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
WHERE l_shipdate < DATE '2001-01-01'"""

# -- settings sweep ------------------------------------------------------------------
# The whole chain with a scenario dimension: episodes per distinct grace
# period of the valid scenarios, then window, first episode, censoring and
# months per scenario, labelled by the scenario's grouping.

_SWEEP = _FILLS + f""",
scen AS (
  SELECT scenario_id, grace_days, group_by AS grp, year_from, year_to,
         make_date(year_from, 1, 1) AS lo, make_date(year_to, 1, 1) AS hi
  FROM ({SCENARIO_VALIDATION_SQL}) v
  WHERE valid
),
graces AS (SELECT DISTINCT grace_days FROM scen),
daily AS (
  SELECT person_id, drug, disp_date, CAST(sum(CAST(units_pack AS BIGINT) * num_pack) AS BIGINT) AS total_tab
  FROM fills GROUP BY person_id, drug, disp_date
),
supplied AS (
  SELECT g.grace_days, d.person_id, d.drug, d.disp_date,
         CAST(d.disp_date + CAST(ceil(d.total_tab / 2.0) AS INTEGER) + g.grace_days AS DATE) AS end_date
  FROM daily d CROSS JOIN graces g
),
flagged AS (
  SELECT *, disp_date <= lag(end_date) OVER (PARTITION BY grace_days, person_id, drug ORDER BY disp_date) AS overlap
  FROM supplied
),
numbered AS (
  SELECT *, sum(CASE WHEN coalesce(NOT overlap, true) THEN 1 ELSE 0 END) OVER (
           PARTITION BY grace_days, person_id, drug ORDER BY disp_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epi_id
  FROM flagged
),
eps AS (
  SELECT grace_days, person_id, drug, epi_id, min(disp_date) AS start_date, max(end_date) AS end_date
  FROM numbered GROUP BY grace_days, person_id, drug, epi_id
),
windowed AS (
  SELECT s.scenario_id, s.grp, e.person_id, e.drug, e.start_date, e.end_date
  FROM eps e JOIN scen s ON e.grace_days = s.grace_days
  WHERE e.start_date BETWEEN s.lo AND least(s.hi, {STUDY_END})
),
firsts AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY scenario_id, person_id ORDER BY start_date) AS rk FROM windowed)
  WHERE rk = 1
),
censored AS (
  SELECT f.scenario_id, f.grp, f.drug, f.start_date, d.sex, d.age_group,
         least(f.end_date, {STUDY_END}) AS censor_date, CAST(f.end_date < {STUDY_END} AS INTEGER) AS disc
  FROM firsts f LEFT JOIN demo d ON f.person_id = d.person_id
),
whole AS (
  SELECT *, 12 * (year(censor_date) - year(start_date)) + month(censor_date) - month(start_date)
            - CASE WHEN day(censor_date) < day(start_date) THEN 1 ELSE 0 END AS k
  FROM censored
),
shifted AS (
  SELECT *, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS a0,
            CAST(start_date + to_months(CAST(k + 1 AS INTEGER)) AS DATE) AS b0
  FROM whole
),
anniversaries AS (
  SELECT *, CASE WHEN day(a0) <> day(start_date) THEN a0 + 1 ELSE a0 END AS a,
            CASE WHEN day(b0) <> day(start_date) THEN b0 + 1 ELSE b0 END AS b
  FROM shifted
),
labelled AS (
  SELECT scenario_id,
         CASE grp WHEN 'none' THEN 'drug=' || drug
                  WHEN 'sex' THEN 'drug=' || drug || ', sex=' || sex
                  ELSE 'drug=' || drug || ', age_group=' || age_group END AS strata,
         round_even(k + (censor_date - a) / (b - a), 1) AS time_months, disc
  FROM anniversaries
),
counts AS (
  SELECT scenario_id, strata, CAST(time_months AS DOUBLE) AS time,
         CAST(sum(CASE WHEN disc = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_event,
         CAST(sum(CASE WHEN disc = 1 THEN 0 ELSE 1 END) AS BIGINT) AS n_censor
  FROM labelled WHERE strata IS NOT NULL AND time_months IS NOT NULL
  GROUP BY scenario_id, strata, time_months
),
events AS (
  SELECT scenario_id, strata, time,
         CAST(sum(n_event + n_censor) OVER (PARTITION BY scenario_id, strata ORDER BY time DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_risk,
         n_event, n_censor
  FROM counts
),
km AS (
  SELECT *, product(1 - n_event / n_risk) OVER w AS surv, sum(n_event / n_risk) OVER w AS cumhaz,
         sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER w AS gw
  FROM events
  WINDOW w AS (PARTITION BY scenario_id, strata ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
  SELECT scenario_id, strata, time, n_risk, n_event, n_censor, surv,
         CASE WHEN surv > 0 THEN sqrt(gw) END AS std_err,
         CASE WHEN surv > 0 THEN surv * exp(-{Z95} * sqrt(gw)) END AS lower,
         CASE WHEN surv > 0 THEN least(1.0, surv * exp({Z95} * sqrt(gw))) END AS upper,
         cumhaz
  FROM km
)"""

SWEEP_CURVES_SQL = "WITH " + _SWEEP + f"""
SELECT scenario_id, {_CURVE_COLUMNS} FROM curve"""

SWEEP_RISK_TABLES_SQL = "WITH " + _SWEEP + """
SELECT s.scenario_id, s.strata, CAST(b.brk AS DOUBLE) AS time,
       CAST(coalesce((SELECT sum(e.n_event + e.n_censor) FROM events e
                      WHERE e.scenario_id = s.scenario_id AND e.strata = s.strata AND e.time >= b.brk), 0)
            AS BIGINT) AS n_risk
FROM (SELECT DISTINCT scenario_id, strata FROM events) s
CROSS JOIN (SELECT CAST(range * 6 AS DOUBLE) AS brk FROM range(0, 11)) b"""

# Median and 12-month persistence by drug per grace period, over the valid
# scenarios without grouping for the years 2020-2024 (one per grace period).
GRACE_SENSITIVITY_SQL = "WITH " + _SWEEP + """,
picked AS (
  SELECT grace_days, min(scenario_id) AS scenario_id FROM scen
  WHERE grp = 'none' AND year_from = 2020 AND year_to = 2024 GROUP BY grace_days
),
chosen AS (SELECT p.grace_days, c.* FROM picked p JOIN curve c ON c.scenario_id = p.scenario_id),
marked AS (SELECT *, lead(time) OVER (PARTITION BY grace_days, strata ORDER BY time) AS next_time FROM chosen),
medians AS (
  SELECT grace_days, strata, arg_min(CASE WHEN abs(surv - 0.5) <= 1e-12 AND next_time IS NOT NULL
                                          THEN (time + next_time) / 2.0 ELSE time END, time) AS median_months
  FROM marked WHERE surv <= 0.5 + 1e-12 GROUP BY grace_days, strata
),
sizes AS (
  SELECT grace_days, strata, CAST(sum(n_event + n_censor) AS BIGINT) AS n,
         max(CASE WHEN time <= 12.0 THEN time END) AS t12
  FROM chosen GROUP BY grace_days, strata
)
SELECT CAST(z.grace_days AS INTEGER) AS grace_days, z.strata, z.n, m.median_months,
       CASE WHEN z.t12 IS NULL THEN 1.0 ELSE c.surv END AS surv_12
FROM sizes z
LEFT JOIN medians m ON m.grace_days = z.grace_days AND m.strata = z.strata
LEFT JOIN chosen c ON c.grace_days = z.grace_days AND c.strata = z.strata AND c.time = z.t12"""

# -- k-group log-rank ------------------------------------------------------------------
# Drug x sex curves: z' V^-1 z over the strata with expected events, the
# first (in label order) dropped, through a 3 x 3 cofactor inverse.  Fewer
# strata are padded with identity rows and zero z, which leaves the
# statistic unchanged; this covers every grouping (at most four curves).

LOGRANK_K_SAMPLE_SQL = _with(_cohort(90), _strata("sex"), _EVENTS, _LOGRANK_GRID) + """,
oe AS (SELECT strata, sum(d_g) AS o, sum(d * n_g / n) AS e FROM full_grid GROUP BY strata),
used AS (SELECT strata, o - e AS z, row_number() OVER (ORDER BY strata) - 1 AS idx FROM oe WHERE e > 0),
pairs AS (
  SELECT g.strata AS gs, h.strata AS hs,
         sum(CASE WHEN g.n > 1 THEN g.d * (g.n - g.d) / (g.n - 1) * (g.n_g / g.n)
                  * ((CASE WHEN g.strata = h.strata THEN 1.0 ELSE 0.0 END) - h.n_g / g.n) ELSE 0.0 END) AS v
  FROM full_grid g JOIN full_grid h ON g.time = h.time
  GROUP BY g.strata, h.strata
),
cells AS (
  SELECT a.idx AS i, b.idx AS j, p.v FROM pairs p
  JOIN used a ON p.gs = a.strata JOIN used b ON p.hs = b.strata
  WHERE a.idx >= 1 AND b.idx >= 1
),
m AS (
  SELECT
    coalesce(max(CASE WHEN i = 1 AND j = 1 THEN v END), 1.0) AS a11,
    coalesce(max(CASE WHEN i = 1 AND j = 2 THEN v END), 0.0) AS a12,
    coalesce(max(CASE WHEN i = 1 AND j = 3 THEN v END), 0.0) AS a13,
    coalesce(max(CASE WHEN i = 2 AND j = 1 THEN v END), 0.0) AS a21,
    coalesce(max(CASE WHEN i = 2 AND j = 2 THEN v END), 1.0) AS a22,
    coalesce(max(CASE WHEN i = 2 AND j = 3 THEN v END), 0.0) AS a23,
    coalesce(max(CASE WHEN i = 3 AND j = 1 THEN v END), 0.0) AS a31,
    coalesce(max(CASE WHEN i = 3 AND j = 2 THEN v END), 0.0) AS a32,
    coalesce(max(CASE WHEN i = 3 AND j = 3 THEN v END), 1.0) AS a33
  FROM cells
),
zv AS (
  SELECT coalesce(max(CASE WHEN idx = 1 THEN z END), 0.0) AS z1,
         coalesce(max(CASE WHEN idx = 2 THEN z END), 0.0) AS z2,
         coalesce(max(CASE WHEN idx = 3 THEN z END), 0.0) AS z3,
         count(*) AS k
  FROM used
),
solved AS (
  SELECT k, z1, z2, z3,
         a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31) AS det,
         a22 * a33 - a23 * a32 AS c11, -(a12 * a33 - a13 * a32) AS c12, a12 * a23 - a13 * a22 AS c13,
         -(a21 * a33 - a23 * a31) AS c21, a11 * a33 - a13 * a31 AS c22, -(a11 * a23 - a13 * a21) AS c23,
         a21 * a32 - a22 * a31 AS c31, -(a11 * a32 - a12 * a31) AS c32, a11 * a22 - a12 * a21 AS c33
  FROM m CROSS JOIN zv
)
SELECT CASE WHEN k >= 2 AND det <> 0 THEN
         (z1 * (c11 * z1 + c12 * z2 + c13 * z3) + z2 * (c21 * z1 + c22 * z2 + c23 * z3)
          + z3 * (c31 * z1 + c32 * z2 + c33 * z3)) / det END AS chisq,
       CAST(greatest(k - 1, 0) AS INTEGER) AS df
FROM solved"""
