from tallyspark.plans import staff
from tests import rows

EMPLOYEES = [("1", "e1", "A", 100.0, "TX"), ("2", "e2", "A", 100.0, "tx"), ("3", "e3", "A", 400.0, "OR"),
             ("4", "e4", "B", 50.0, "OR"), ("5", "e5", "B", 150.0, "TX"), ("6", "e6", "C", 400.0, "OR")]


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_state_filter_and_headcount_are_exact_text(spark):
    df = rows.staff(spark, EMPLOYEES)
    assert _set(staff.employees_in_state(df)) == {("1", "e1"), ("5", "e5")}
    assert _set(staff.state_headcount(df)) == {("TX", 2), ("tx", 1), ("OR", 3)}


def test_above_average_is_strict(spark):
    df = rows.staff(spark, EMPLOYEES)
    assert _set(staff.above_dept_average(df)) == {("3", "e3", 400.0, 200.0)}


def test_deviation_reports(spark):
    df = rows.staff(spark, EMPLOYEES)
    assert staff.salary_stddev(df).first().salary_sd == 158.11
    assert _set(staff.dept_salary_stddev(df)) == {("A", 173.21), ("B", 70.71), ("C", 0.0)}
    assert {r.empno for r in staff.above_dept_stddev(df).collect()} == {"3", "5", "6"}
    assert _set(staff.dept_salary_offset(df)) == {("A", 200.0, 0.0), ("B", 100.0, -100.0), ("C", 400.0, 200.0)}


def test_deviation_is_taken_about_the_rounded_mean(spark):
    df = rows.staff(spark, [("1", "a", "D", 1.004, "TX"), ("2", "b", "D", 1.004, "TX")])
    assert staff.dept_salary_stddev(df).first().dept_sd == 0.01


def test_single_salary_gives_null_overall_deviation(spark):
    df = rows.staff(spark, [("1", "a", "D", 5.0, "TX"), ("2", "b", "D", None, "TX")])
    assert staff.salary_stddev(df).first().salary_sd is None


def test_bands_round_down_including_negatives(spark):
    df = rows.staff(spark, [("1", "a", "D", 19999.99, "TX"), ("2", "b", "D", 20000.0, "TX"),
                            ("3", "c", "D", -5.0, "TX"), ("4", "d", "D", None, "TX")])
    assert _set(staff.salary_band_counts(df)) == {("D", 10000, 1), ("D", 20000, 1), ("D", -10000, 1)}


def test_top_earners_count_each_person_once(spark):
    df = rows.staff(spark, [("1", "b", "D", 10.0, "TX"), ("1", "a", "D", 30.0, "TX"), ("1", "c", "D", 30.0, "TX"),
                            ("2", "x", "D", 30.0, "TX"), ("3", "y", "D", 20.0, "TX"), ("4", "z", "D", 5.0, "TX")])
    got = staff.top_earners_by_dept(df).orderBy("rank").collect()
    assert [(r.rank, r.empno, r.name, r.salary) for r in got] == [
        (1, "1", "a", 30.0), (2, "2", "x", 30.0), (3, "3", "y", 20.0)]


def test_record_check_tells_repeats_from_conflicts(spark):
    df = rows.staff(spark, [("1", "a", "D", 10.0, "TX"), ("1", "a", "D", 10.0, "TX"),
                            ("2", "b", "D", None, "TX"), ("2", "b", "D", None, "TX"), ("2", "b", "D", 12.0, "TX"),
                            ("3", "c", "D", 1.0, "TX")])
    assert _set(staff.staff_record_check(df)) == {("1", 2, 1, "repeat", 10.0, 10.0),
                                                  ("2", 3, 2, "conflict", 12.0, 12.0)}


def test_normalised_state_merges_case_and_padding(spark):
    df = rows.staff(spark, [("1", "a", "D", 10.0, "tx"), ("2", "b", "D", 20.0, " TX"), ("3", "c", "E", None, "TX")])
    assert _set(staff.state_salary_average(df)) == {("TX", 3, 15.0)}
    assert _set(staff.state_dept_headcount(df)) == {("TX", "D", 2), ("TX", "E", 1)}
