"""Reference SQL for the jobs in ``rxpersist.plans.outcomes``: plain DuckDB queries over the input tables.

They state the results the long way round, for checking: months, days and years are listed one
by one and tested against every episode or fill.
"""

from __future__ import annotations

from rxpersist.plans.reference_sql import (EXTRACT_FILLS_SQL, PERSISTENCE_REPORT_SQL, REGISTRY_MERGE_SQL, STUDY_END, _cohort,
                                           _with)

_MONTHS = """
SELECT *, 12 * (year(b) - year(a)) + month(b) - month(a) - CASE WHEN day(b) < day(a) THEN 1 ELSE 0 END AS k FROM {0}
"""


def _months(table: str) -> str:
    """CTE ``timed``: the rows of ``table`` with ``time``, calendar months from ``a`` to ``b`` to one decimal."""
    day = "CASE WHEN day({0}) <> day(a) THEN {0} + 1 ELSE {0} END"
    shifted = "CAST(a + to_months(CAST(k + {0} AS INTEGER)) AS DATE)"
    return f""",
whole_months AS ({_MONTHS.format(table)}),
month_days AS (SELECT *, {shifted.format(0)} AS s0, {shifted.format(1)} AS s1 FROM whole_months),
timed AS (
  SELECT *, round_even(k + (b - {day.format("s0")}) / ({day.format("s1")} - {day.format("s0")}), 1) AS time
  FROM month_days
)"""


TREATMENT_STATES_SQL = _with(_cohort(90)) + f""",
checks AS (
  SELECT person_id, drug, CAST(m AS INTEGER) AS month,
         CASE WHEN day(start_date + to_months(CAST(m AS INTEGER))) <> day(start_date)
              THEN CAST(start_date + to_months(CAST(m AS INTEGER)) AS DATE) + 1
              ELSE CAST(start_date + to_months(CAST(m AS INTEGER)) AS DATE) END AS day
  FROM cohort, range(0, 72) months(m)
),
states AS (
  SELECT c.drug, c.month,
         coalesce(bool_or(e.drug = c.drug), false) AS own, coalesce(bool_or(e.drug <> c.drug), false) AS other
  FROM checks c LEFT JOIN eps e ON e.person_id = c.person_id AND c.day BETWEEN e.start_date AND e.end_date
  WHERE c.day <= {STUDY_END}
  GROUP BY c.person_id, c.drug, c.month
)
SELECT drug, month, count(*) AS persons, count(*) FILTER (own AND NOT other) AS first_only,
       count(*) FILTER (other AND NOT own) AS other_only, count(*) FILTER (own AND other) AS both,
       count(*) FILTER (NOT own AND NOT other) AS neither
FROM states GROUP BY drug, month"""

TREATMENT_RESTARTS_SQL = _with(_cohort(90)) + f""",
ended AS (
  SELECT c.drug, c.end_date AS a, min(e.start_date) FILTER (e.start_date <= {STUDY_END}) AS next
  FROM cohort c LEFT JOIN eps e ON e.person_id = c.person_id AND e.drug = c.drug AND e.start_date > c.start_date
  WHERE c.disc = 1 GROUP BY c.person_id, c.drug, c.end_date
),
followed AS (SELECT *, greatest(coalesce(next, {STUDY_END}), a) AS b FROM ended)""" + _months("followed") + """,
counted AS (
  SELECT drug, time, count(next) AS n_restart, count(*) - count(next) AS n_censor FROM timed GROUP BY drug, time
),
at_risk AS (
  SELECT *, CAST(sum(n_restart + n_censor) OVER (PARTITION BY drug ORDER BY time DESC) AS BIGINT) AS n_risk FROM counted
)
SELECT drug, time, n_risk, n_restart, n_censor,
       1 - product(1.0 - n_restart / n_risk) OVER (PARTITION BY drug ORDER BY time) AS restarted
FROM at_risk"""

TREATMENT_END_REASONS_SQL = _with(_cohort(90)) + rf""",
exits AS (
  SELECT person_id, min(exit_date) AS exit_date,
         bool_or(coalesce(lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) = 'death', false)) AS dead
  FROM patient_exits p
  WHERE exit_date = (SELECT min(exit_date) FROM patient_exits q WHERE q.person_id = p.person_id)
  GROUP BY person_id
),
followed AS (
  SELECT c.drug, c.start_date AS a, least(c.end_date, coalesce(x.exit_date, {STUDY_END}), {STUDY_END}) AS b,
         CASE WHEN c.end_date < least(coalesce(x.exit_date, {STUDY_END}), {STUDY_END}) THEN
                CASE WHEN EXISTS (FROM eps e WHERE e.person_id = c.person_id AND e.drug <> c.drug
                                  AND e.start_date BETWEEN c.end_date - 90 AND c.end_date)
                     THEN 'switched' ELSE 'stopped' END
              WHEN x.dead AND x.exit_date <= {STUDY_END} THEN 'died' END AS reason
  FROM cohort c LEFT JOIN exits x ON x.person_id = c.person_id
  WHERE x.exit_date IS NULL OR c.start_date <= x.exit_date
)""" + _months("followed") + """,
counted AS (
  SELECT drug, time, count(*) FILTER (reason = 'stopped') AS n_stopped, count(*) FILTER (reason = 'switched') AS n_switched,
         count(*) FILTER (reason = 'died') AS n_died, count(*) FILTER (reason IS NULL) AS n_censor, count(*) AS n
  FROM timed GROUP BY drug, time
),
at_risk AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY drug ORDER BY time DESC) AS BIGINT) AS n_risk FROM counted
),
curve AS (
  SELECT *, product(1.0 - (n - n_censor) / n_risk) OVER (PARTITION BY drug ORDER BY time) AS surv FROM at_risk
),
steps AS (SELECT *, lag(surv, 1, 1.0) OVER (PARTITION BY drug ORDER BY time) AS s FROM curve)
SELECT drug, time, n_risk, n_stopped, n_switched, n_died, n_censor,
       sum(s * n_stopped / n_risk) OVER w AS cif_stopped, sum(s * n_switched / n_risk) OVER w AS cif_switched,
       sum(s * n_died / n_risk) OVER w AS cif_died, surv AS on_treatment
FROM steps WINDOW w AS (PARTITION BY drug ORDER BY time)"""

FIRST_YEAR_ADHERENCE_SQL = _with(_cohort(90)) + f""",
days AS (
  SELECT person_id, drug, start_date, start_date + CAST(i AS INTEGER) AS day
  FROM cohort, range(0, 365) offsets(i) WHERE start_date + CAST(i AS INTEGER) <= {STUDY_END}
),
covered AS (
  SELECT DISTINCT d.person_id, d.drug, d.day
  FROM days d JOIN supplied s ON s.person_id = d.person_id AND s.drug = d.drug AND s.disp_date >= d.start_date
   AND d.day BETWEEN s.disp_date AND s.disp_date + CAST(ceil(s.days_supply) AS INTEGER) - 1
)
SELECT person_id, drug, start_date, CAST(count(*) AS INTEGER) AS observed_days,
       CAST(count(c.day) AS INTEGER) AS covered_days, count(c.day) / count(*) AS pdc
FROM days LEFT JOIN covered c USING (person_id, drug, day) GROUP BY person_id, drug, start_date"""

YEARLY_DRUG_USE_SQL = _with(_cohort(90)) + """,
people AS (
  SELECT y AS year, g.drug, p.person_id, d.sex, d.age_group,
         EXISTS (FROM fills f WHERE f.person_id = p.person_id AND f.drug = g.drug AND year(f.disp_date) = y) AS uses,
         EXISTS (FROM fills f WHERE f.person_id = p.person_id AND f.drug = g.drug AND year(f.disp_date) < y) AS used
  FROM patients p JOIN demo d ON d.person_id = p.person_id, range(2020, 2025) years(y), (VALUES ('A'), ('B')) g(drug)
  WHERE year(p.registered_on) <= y
)
SELECT CAST(year AS INTEGER) AS year, drug, sex, age_group, count(*) AS population, count(*) FILTER (uses) AS users,
       count(*) FILTER (NOT used) AS at_risk, count(*) FILTER (uses AND NOT used) AS new_users,
       1000.0 * count(*) FILTER (uses) / count(*) AS prevalence,
       1000.0 * count(*) FILTER (uses AND NOT used) / nullif(count(*) FILTER (NOT used), 0) AS incidence
FROM people GROUP BY year, drug, sex, age_group"""

# The supply runs out where a walk from fill to fill ends; the walk is a recursive query.
CARRYOVER_EPISODES_SQL = "WITH RECURSIVE" + _with(_cohort(90))[4:] + """,
dosed AS (
  SELECT d.person_id, d.drug, d.disp_date, d.total_tab, coalesce((
           SELECT CASE WHEN units_per_day >= 1 THEN units_per_day END FROM drug_doses o
           WHERE o.drug = d.drug AND o.valid_from <= d.disp_date ORDER BY valid_from DESC, dose_id DESC LIMIT 1), 2) AS dose
  FROM daily d
),
numbered_fills AS (
  SELECT *, CAST(ceil(total_tab / dose) AS INTEGER) AS days,
         row_number() OVER (PARTITION BY person_id, drug ORDER BY disp_date) AS i
  FROM dosed
),
walk AS (
  SELECT person_id, drug, i, disp_date, disp_date + days AS runs_out, 1 AS epi_id, 0 AS gap
  FROM numbered_fills WHERE i = 1
  UNION ALL
  SELECT f.person_id, f.drug, f.i, f.disp_date, greatest(f.disp_date, w.runs_out) + f.days,
         w.epi_id + CASE WHEN f.disp_date > w.runs_out + 90 THEN 1 ELSE 0 END,
         CASE WHEN f.disp_date > w.runs_out + 90 THEN 0 ELSE greatest(f.disp_date - w.runs_out, 0) END
  FROM walk w JOIN numbered_fills f ON f.person_id = w.person_id AND f.drug = w.drug AND f.i = w.i + 1
)
SELECT person_id, drug, CAST(epi_id AS BIGINT) AS epi_id, min(disp_date) AS start_date, arg_max(runs_out, i) AS supply_end,
       arg_max(runs_out, i) + 90 AS end_date, CAST(sum(gap) AS INTEGER) AS gap_days
FROM walk GROUP BY person_id, drug, epi_id"""


def _study_refresh() -> str:
    """The report's curves over records and extract lines, with the registry after its changes."""
    merged = f"registry AS ({REGISTRY_MERGE_SQL}), parsed_lines AS ({EXTRACT_FILLS_SQL}),"
    both = """fills AS (
  SELECT * FROM record_fills
  UNION ALL
  SELECT dispensing_id, person_id, disp_date, drug, num_pack, units_pack, ddd_pack, pharmacy_id, NULL AS recorded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY dispensing_id ORDER BY file_name DESC, line_no DESC) AS n FROM parsed_lines)
  WHERE n = 1 AND dispensing_id NOT IN (SELECT dispensing_id FROM dispensings)
),
demo AS ("""
    text = PERSISTENCE_REPORT_SQL.replace("\nfills AS (", "\nrecord_fills AS (", 1).replace("\ndemo AS (", "\n" + both, 1)
    return text.replace("  FROM patients\n)", "  FROM registry\n)", 1).replace("WITH ", "WITH " + merged, 1)


STUDY_REFRESH_SQL = _study_refresh()

# The current fills after each arrival day, listed for the days on which a record arrived, and compared.
FILL_CHANGE_LOG_SQL = r"""
WITH arrivals AS (
  SELECT DISTINCT dispensing_id, CAST(recorded_at AS DATE) AS load_date FROM dispensings
),
known AS (
  SELECT a.load_date, d.* REPLACE (upper(regexp_replace(drug, '^\s+|\s+$', '', 'g')) AS drug)
  FROM arrivals a JOIN dispensings d ON d.dispensing_id = a.dispensing_id AND CAST(d.recorded_at AS DATE) <= a.load_date
),
latest AS (
  SELECT *, row_number() OVER (
           PARTITION BY dispensing_id, load_date
           ORDER BY recorded_at DESC, num_pack DESC NULLS LAST, units_pack DESC NULLS LAST, ddd_pack DESC NULLS LAST,
                    disp_date DESC, pharmacy_id DESC NULLS LAST, person_id DESC, drug DESC) AS n
  FROM known
),
states AS (
  SELECT load_date, dispensing_id,
         CASE WHEN drug IN ('A', 'B') AND num_pack >= 1 AND units_pack IS NOT NULL
              THEN {'person_id': person_id, 'disp_date': disp_date, 'drug': drug, 'num_pack': num_pack, 'units_pack': units_pack,
                    'ddd_pack': ddd_pack, 'pharmacy_id': pharmacy_id, 'recorded_at': recorded_at} END AS fill
  FROM latest WHERE n = 1
),
compared AS (
  SELECT *, lag(fill) OVER (PARTITION BY dispensing_id ORDER BY load_date) AS old FROM states
),
changes AS (
  SELECT load_date, dispensing_id,
         CASE WHEN old IS NULL THEN 'added' WHEN fill IS NULL THEN 'removed' ELSE 'changed' END AS change,
         coalesce(fill, old) AS f
  FROM compared WHERE fill IS DISTINCT FROM old
)
SELECT load_date, dispensing_id, change, f.person_id, f.disp_date, f.drug, f.num_pack, f.units_pack, f.ddd_pack,
       f.pharmacy_id, f.recorded_at
FROM changes"""
