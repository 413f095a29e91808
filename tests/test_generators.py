import hashlib

from clusterloom.sources.generators import generate_points


def test_generated_points_follow_the_digest_rule(spark):
    rows = generate_points(spark, 50, 3, high=1000, seed=7, partitions=4).orderBy("point_id").collect()
    assert [r["point_id"] for r in rows] == list(range(50))
    for r in rows[:10]:
        want = [float(int(hashlib.md5(f"7:{r['point_id']}:{j}".encode()).hexdigest()[:8], 16) % 1000) for j in range(3)]
        assert r["features"] == want
    assert all(0 <= x < 1000 for r in rows for x in r["features"])


def test_generation_does_not_depend_on_partitioning(spark):
    a = generate_points(spark, 200, 2, partitions=1)
    b = generate_points(spark, 200, 2, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
