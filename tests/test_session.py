from cabmetrics.session import new_run_dir, path_exists, remove_run_dirs


def test_only_folders_of_this_application_that_need_not_last_are_removed(spark):
    passing, lasting = new_run_dir(spark, "passing"), new_run_dir(spark, "lasting", lasting=True)
    never_written = new_run_dir(spark, "never-written")
    foreign = f"{lasting}-of-another-application"
    for path in (passing, lasting, foreign):
        spark.range(1).write.parquet(path)
    assert remove_run_dirs(spark) >= 1
    assert [path_exists(spark, p) for p in (passing, lasting, foreign, never_written)] == [False, True, True, False]
    assert remove_run_dirs(spark) == 0
