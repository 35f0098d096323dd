from stockyard.session import RECOMMENDED, ensure_settings, new_work_dir, shared_dir


def test_recommended_settings_keep_the_callers_choices(spark):
    session = spark.newSession()
    launched = spark.sparkContext.getConf()
    ensure_settings(session)
    for key, value in RECOMMENDED.items():
        if launched.contains(key):
            assert session.conf.get(key) == launched.get(key)
        else:
            assert session.conf.get(key) == value
    assert session.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")


def test_work_folders_are_fresh_and_below_the_shared_folder(spark):
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/")

