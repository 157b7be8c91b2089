from tallyspark.__main__ import jobs, main


def test_every_report_has_a_job():
    names = jobs()
    for expected in ["state_revenue", "monthly_traffic", "kmeans_centroids", "streaming_weblog_ingest",
                     "parse_catalog_lines", "top_earners_by_dept", "monthly_visits_moving_avg"]:
        assert expected in names


def test_runs_a_report_into_a_new_folder(spark, sf001, out_dir, capsys):
    main(["channel_order_counts", sf001, "--out", out_dir, "--show", "3"])
    assert "n_orders" in capsys.readouterr().out
    assert spark.read.text(f"{out_dir}/report").count() == spark.read.parquet(f"{out_dir}/table").count()
