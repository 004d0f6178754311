from quayside.session import MB, sized_settings


def test_partitions_scale_with_input():
    small = sized_settings(10 * MB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sized_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * MB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
