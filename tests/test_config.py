from panelprep.config import recommended_conf


def test_partitions_follow_the_data():
    small = recommended_conf(8)
    big = recommended_conf(8000, shuffle_bytes=100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
