"""Salary statistics over the staff roster.

Department statistics are computed with one grouped aggregation (partial sums,
counts and variances combine on the map side) and joined back to the roster with a
size-checked broadcast, instead of a window over each department, so a department
holding a large share of all staff never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numbers import exact_mean
from tallyspark.functions.text import strip_ws
from tallyspark.operators.joins import lookup_join
from tallyspark.operators.topk import top_k_per_group
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import strip as _st
from tallyspark.sinks.reports import read_lines_back, write_fixed_width, write_table
from tallyspark.sources.tables import read_table

STAFF_COLUMNS = ["empno", "name", "dno", "salary", "state", "gender"]


def _paid(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("salary").isNotNull())


def _exact(value) -> Column:
    """A double as the decimal it is written as, so that limits are compared exactly."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(18,4)")


def _dept_aggregates(staff: DataFrame, extra: list = ()) -> DataFrame:
    """One grouped aggregation per department: salary count, rounded mean
    ``dept_avg``, deviation about the rounded mean ``dept_sd``, min and max (all over
    non-null salaries; null when a department has none) plus any ``extra``
    aggregates.

    ``sum((s - m)^2) = (n - 1) * var_samp + n * (mean - m)^2`` for the rounded mean
    ``m``, so the deviation needs no second pass. One salary gives 0.0.
    """
    agg = staff.groupBy("dno").agg(
        F.count("salary").alias("n"), exact_mean("salary").alias("_exact"), F.avg("salary").alias("_mean"),
        F.var_samp("salary").alias("_var"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"), *extra)
    m = F.round("_exact", 2).cast("double")
    sd = F.sqrt(F.col("_var") + F.col("n") / (F.col("n") - 1) * F.pow(F.col("_mean") - m, 2))
    n = F.col("n")
    return agg.select("*", m.alias("dept_avg"),
                      F.when(n > 1, F.round(sd, 2)).when(n == 1, F.lit(0.0)).alias("dept_sd"))


def dept_stats(staff: DataFrame) -> DataFrame:
    """Department salary statistics for departments with at least one salary."""
    return (_dept_aggregates(_paid(staff)).filter(F.col("n") > 0)
            .select("dno", "n", "dept_avg", "dept_sd", "min_salary", "max_salary"))


def employees_in_state(staff: DataFrame, state: str = "TX") -> DataFrame:
    """Exact, case-sensitive, untrimmed state match."""
    return staff.filter(F.col("state") == state).select("empno", "name")


def above_dept_average(staff: DataFrame, factor: float = 1.5) -> DataFrame:
    """Staff rows paid strictly more than ``factor`` times their department's rounded mean salary."""
    stats = dept_stats(staff).select("dno", "dept_avg")
    joined = lookup_join(_paid(staff), stats, "dno")
    return (joined.filter(_exact("salary") > _exact(F.lit(factor)) * _exact("dept_avg"))
            .select("empno", "name", "salary", "dept_avg"))


def state_headcount(staff: DataFrame) -> DataFrame:
    """Roster rows per state text exactly as written."""
    return staff.groupBy("state").agg(F.count(F.lit(1)).alias("n_employees"))


def salary_stddev(staff: DataFrame) -> DataFrame:
    """Sample standard deviation of all salaries, rounded half up to 2 places; null under two salaries."""
    return staff.agg(F.round(F.stddev_samp("salary"), 2).alias("salary_sd"))


def dept_salary_stddev(staff: DataFrame) -> DataFrame:
    """Per department, the sample deviation of salaries about the rounded department mean."""
    return dept_stats(staff).select("dno", "dept_sd")


def above_dept_stddev(staff: DataFrame, factor: float = 1.5) -> DataFrame:
    """Salary above ``factor`` times the department deviation; the mean is not
    subtracted (this is not a z-score)."""
    stats = dept_stats(staff).select("dno", "dept_sd")
    joined = lookup_join(_paid(staff), stats, "dno")
    return (joined.filter(_exact("salary") > _exact(F.lit(factor)) * _exact("dept_sd"))
            .select("empno", "dno", "name", "salary", "dept_sd"))


def dept_salary_offset(staff: DataFrame) -> DataFrame:
    """Rounded department mean minus the unrounded mean of all salaries.

    The company-wide mean is one number, computed by a global aggregation and used
    as a literal.
    """
    overall = staff.agg(exact_mean("salary")).first()[0]
    stats = dept_stats(staff)
    offset = (F.round(F.col("dept_avg").cast("decimal(30,10)") - F.lit(overall), 2)
              if overall is not None else F.lit(None))
    return stats.select("dno", "dept_avg", offset.cast("double").alias("avg_offset"))


def dept_salary_summary(staff: DataFrame) -> DataFrame:
    """Rows, distinct employees and salary statistics per department in a single
    grouped aggregation (one scan, no join)."""
    extra = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("empno").alias("n_distinct_empno")]
    return _dept_aggregates(staff, extra).select(
        "dno", "n_rows", "n_distinct_empno", "min_salary", "max_salary", "dept_avg", "dept_sd")


def normalised_state():
    """State code stripped and upper-cased, so ``tx`` and `` TX`` merge."""
    return F.upper(strip_ws("state"))


def state_dept_headcount(staff: DataFrame) -> DataFrame:
    """Roster rows per normalised state and department."""
    return (staff.groupBy(normalised_state().alias("state"), "dno")
            .agg(F.count(F.lit(1)).alias("n_employees")))


def state_salary_average(staff: DataFrame) -> DataFrame:
    """Rows and mean salary (rounded half up to 2 places) per normalised state."""
    return (staff.groupBy(normalised_state().alias("state"))
            .agg(F.count(F.lit(1)).alias("n_employees"),
                 F.round(exact_mean("salary"), 2).cast("double").alias("avg_salary")))


def salary_band_counts(staff: DataFrame, band: int = 10_000) -> DataFrame:
    """Rows per department and salary band of ``band`` (salary rounded down to a multiple of it)."""
    band_start = (F.floor(F.col("salary") / band) * band).cast("bigint")
    return (_paid(staff).groupBy("dno", band_start.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("n_employees")))


def approx_salary_quantiles_by_dept(staff: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per department from mergeable quantile sketches;
    the rank error is at most ``n / accuracy``."""
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (_paid(staff).groupBy("dno")
            .agg(F.count("salary").alias("n_salaries"), q.alias("_q"))
            .select("dno", "n_salaries", F.get("_q", 0).alias("p50_salary"),
                    F.get("_q", 1).alias("p90_salary")))


def top_earners_by_dept(staff: DataFrame, k: int = 3) -> DataFrame:
    """Per department, the ``k`` best-paid distinct employees.

    A person listed several times counts once, with the greatest salary and the
    smallest name among the rows carrying it.
    """
    per_person = (_paid(staff).groupBy("dno", "empno").agg(
        F.max("salary").alias("salary"),
        F.min_by("name", F.struct((-F.col("salary")).alias("s"), F.col("name").alias("n"))).alias("name")))
    ranked = top_k_per_group(per_person, ["dno"], k, [F.col("salary").desc(), F.col("empno").asc()])
    return ranked.select("dno", F.col("rank").cast("int").alias("rank"), "empno", "name", "salary")


def staff_record_check(staff: DataFrame) -> DataFrame:
    """Employee numbers on more than one row: ``repeat`` when all rows are identical,
    ``conflict`` otherwise. Rows are first collapsed to distinct versions with counts,
    so no group ever holds more than its distinct versions."""
    versions = staff.groupBy(*STAFF_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_emp = versions.groupBy("empno").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    return (per_emp.filter(F.col("n_rows") > 1)
            .select("empno", "n_rows", "n_versions",
                    F.when(F.col("n_versions") == 1, "repeat").otherwise("conflict").alias("kind"),
                    "min_salary", "max_salary"))


# ---------------------------------------------------------------- jobs

def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def employees_in_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employees_in_state(_staff(spark, data_dir))


def above_dept_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_dept_average(_staff(spark, data_dir))


def state_headcount_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "state_headcount", out_dir)
    table = write_table(state_headcount(_staff(spark, data_dir)), f"{out}/table")
    write_fixed_width(table, f"{out}/report", ["state", "n_employees"])
    return table


def fixed_width_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state headcount as fixed-width text lines, read back from the written files."""
    out = output_dir(spark, "fixed_width_report", out_dir)
    write_fixed_width(state_headcount(_staff(spark, data_dir)), f"{out}/report", ["state", "n_employees"])
    return read_lines_back(spark, f"{out}/report")


def salary_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_stddev(_staff(spark, data_dir))


def dept_salary_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_salary_stddev(_staff(spark, data_dir))


def above_dept_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_dept_stddev(_staff(spark, data_dir))


def dept_salary_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_salary_offset(_staff(spark, data_dir))


def dept_salary_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_salary_summary(_staff(spark, data_dir))


def state_dept_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_dept_headcount(_staff(spark, data_dir))


def state_salary_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_salary_average(_staff(spark, data_dir))


def salary_band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_band_counts(_staff(spark, data_dir))


def approx_salary_quantiles_by_dept_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_salary_quantiles_by_dept(_staff(spark, data_dir))


def top_earners_by_dept_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners_by_dept(_staff(spark, data_dir))


def staff_record_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_record_check(_staff(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_DEPT_SQL = """
dept AS (
  SELECT dno, count(salary) AS n, round(avg(salary)::DECIMAL(30,10), 2)::DOUBLE AS dept_avg, min(salary) AS min_salary,
         max(salary) AS max_salary
  FROM staff WHERE salary IS NOT NULL GROUP BY dno
),
dept_sd AS (
  SELECT d.dno, CASE WHEN d.n > 1 THEN round(sqrt(sum((s.salary - d.dept_avg) ^ 2) / (d.n - 1)), 2)
                     ELSE 0.0 END AS dept_sd
  FROM dept d JOIN staff s ON s.dno = d.dno AND s.salary IS NOT NULL GROUP BY d.dno, d.n
)"""

EMPLOYEES_IN_STATE_SQL = "SELECT empno, name FROM staff WHERE state = 'TX'"

ABOVE_DEPT_AVERAGE_SQL = f"""WITH {_DEPT_SQL}
SELECT s.empno, s.name, s.salary, d.dept_avg FROM staff s JOIN dept d ON s.dno = d.dno
WHERE s.salary::DECIMAL(18,4) > 1.5 * d.dept_avg::DECIMAL(18,4)"""

STATE_HEADCOUNT_SQL = "SELECT state, count(*) AS n_employees FROM staff GROUP BY state"

FIXED_WIDTH_REPORT_SQL = """
SELECT rpad(state, greatest(20, length(state))::INTEGER, ' ')
       || rpad(n::VARCHAR, greatest(20, length(n::VARCHAR))::INTEGER, ' ') AS line
FROM (SELECT state, count(*) AS n FROM staff GROUP BY state)"""

SALARY_STDDEV_SQL = "SELECT round(stddev_samp(salary), 2) AS salary_sd FROM staff"

DEPT_SALARY_STDDEV_SQL = f"WITH {_DEPT_SQL} SELECT dno, dept_sd FROM dept_sd"

ABOVE_DEPT_STDDEV_SQL = f"""WITH {_DEPT_SQL}
SELECT s.empno, s.dno, s.name, s.salary, d.dept_sd FROM staff s JOIN dept_sd d ON s.dno = d.dno
WHERE s.salary::DECIMAL(18,4) > 1.5 * d.dept_sd::DECIMAL(18,4)"""

DEPT_SALARY_OFFSET_SQL = f"""WITH {_DEPT_SQL}
SELECT dno, dept_avg, round(dept_avg::DECIMAL(30,10) - (SELECT avg(salary)::DECIMAL(30,10) FROM staff), 2)::DOUBLE AS avg_offset FROM dept"""

DEPT_SALARY_SUMMARY_SQL = f"""WITH {_DEPT_SQL}
SELECT c.dno, c.n_rows, c.n_distinct_empno, d.min_salary, d.max_salary, d.dept_avg, e.dept_sd
FROM (SELECT dno, count(*) AS n_rows, count(DISTINCT empno) AS n_distinct_empno FROM staff GROUP BY dno) c
LEFT JOIN dept d ON c.dno = d.dno LEFT JOIN dept_sd e ON c.dno = e.dno"""

STATE_DEPT_HEADCOUNT_SQL = f"""
SELECT upper({_st('state')}) AS state, dno, count(*) AS n_employees FROM staff GROUP BY 1, 2"""

STATE_SALARY_AVERAGE_SQL = f"""
SELECT upper({_st('state')}) AS state, count(*) AS n_employees, round(avg(salary)::DECIMAL(30,10), 2)::DOUBLE AS avg_salary
FROM staff GROUP BY 1"""

SALARY_BAND_COUNTS_SQL = """
SELECT dno, (floor(salary / 10000) * 10000)::BIGINT AS band_start, count(*) AS n_employees
FROM staff WHERE salary IS NOT NULL GROUP BY 1, 2"""

TOP_EARNERS_BY_DEPT_SQL = """
WITH best AS (
  SELECT dno, empno, max(salary) AS salary FROM staff WHERE salary IS NOT NULL GROUP BY 1, 2
),
named AS (
  SELECT b.dno, b.empno, b.salary, min(s.name) AS name FROM best b
  JOIN staff s ON s.dno = b.dno AND s.empno = b.empno AND s.salary = b.salary GROUP BY 1, 2, 3
)
SELECT dno, rank, empno, name, salary FROM (
  SELECT dno, row_number() OVER (PARTITION BY dno ORDER BY salary DESC, empno)::INTEGER AS rank,
         empno, name, salary FROM named) WHERE rank <= 3"""

STAFF_RECORD_CHECK_SQL = """
WITH v AS (SELECT empno, name, dno, salary, state, gender, count(*) AS c FROM staff GROUP BY ALL)
SELECT empno, sum(c)::BIGINT AS n_rows, count(*) AS n_versions,
       CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM v GROUP BY empno HAVING sum(c) > 1"""
