import os

from rivulet.cli import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert "customer_spend_ranking" in names and "pos_watermark_totals" in names
    assert "pos_messages_validated_to" not in names and "start_pos_running_totals" not in names


def test_run_writes_result(spark, data_dir, scratch, capsys):
    assert main(["list"]) == 0
    assert "word_count_space_split" in capsys.readouterr().out
    out = f"{scratch}/spend"
    assert main(["run", "customer_spend_ranking", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_every_job_explains_itself():
    import inspect

    assert [name for name, fn in jobs().items() if not inspect.getdoc(fn)] == []
