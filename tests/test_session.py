from refinery.session import input_bytes, run_dir, scale_settings, shared_dir


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024 * 1024)
    big = scale_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_shared_folder_comes_from_the_session(spark, sf001):
    base = shared_dir(spark)
    assert run_dir(spark, "x").startswith(base + "/x-")
    assert input_bytes(spark, sf001) > 0
