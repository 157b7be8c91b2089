from tallyspark.session import run_dir, shared_dir


def test_outputs_go_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_dir(spark, "report"), run_dir(spark, "report")
    assert first.startswith(base) and second.startswith(base) and first != second


def test_session_settings_for_skew_and_time_zone(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
