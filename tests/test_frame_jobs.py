import pytest

from stillwatch.plans import frame_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.valid_frames, J.VALID_FRAMES_SQL),
    (J.rejected_frames, J.REJECTED_FRAMES_SQL),
    (J.dedupe_frames, J.DEDUPE_FRAMES_SQL),
    (J.number_frames, J.NUMBER_FRAMES_SQL),
    (J.cap_frames, J.CAP_FRAMES_SQL),
    (J.frame_gaps, J.FRAME_GAPS_SQL),
    (J.frame_digests, J.FRAME_DIGESTS_SQL),
    (J.camera_registry_check, J.CAMERA_REGISTRY_CHECK_SQL),
    (J.feed_quality_report, J.FEED_QUALITY_REPORT_SQL),
    (J.camera_frame_rates, J.CAMERA_FRAME_RATES_SQL),
    (J.black_frames, J.BLACK_FRAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), d, sql)


def test_valid_plus_rejected_is_all(spark, odd):
    frames = spark.read.parquet(f"{odd}/frames.parquet")
    valid_rows = frames.join(J.valid_frames(spark, odd).select("camera_id", "frame_no"), ["camera_id", "frame_no"], "semi")
    from stillwatch.operators.validate import reject_reason
    from pyspark.sql import functions as F

    ok_rows = frames.where(reject_reason().isNull()).count()
    assert ok_rows + J.rejected_frames(spark, odd).count() == frames.count()
    assert valid_rows.count() <= ok_rows


def test_number_frames_dense(spark, odd):
    from pyspark.sql import functions as F

    got = J.number_frames(spark, odd).groupBy("camera_id").agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.countDistinct("seq").alias("d")
    )
    for r in got.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_position_across_many_buckets(spark):
    """Positions stay exact when one group spans many buckets."""
    from pyspark.sql import functions as F

    from stillwatch.operators.sequence import with_next, with_position

    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5003).alias("v"))
    pos = with_position(df, ["g"], [F.col("v")], F.floor(F.col("v") / 97), name="p").collect()
    by_g = {}
    for r in pos:
        by_g.setdefault(r.g, []).append((r.v, r.p))
    for g, rows in by_g.items():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))
    nxt = with_next(df, ["g"], "v", F.floor(F.col("v") / 97), name="n").collect()
    for g in by_g:
        vs = sorted(r.v for r in nxt if r.g == g)
        exp = dict(zip(vs, vs[1:] + [None]))
        for r in nxt:
            if r.g == g:
                assert r.n == exp[r.v]


def test_sum_before_across_buckets(spark):
    from pyspark.sql import functions as F

    from stillwatch.operators.sequence import with_sum_before

    df = spark.range(0, 3000).select((F.col("id") % 2).alias("g"), F.col("id").alias("o"), (F.col("id") % 7).alias("v"))
    got = {(r.g, r.o): r.s for r in with_sum_before(df, ["g"], "o", "v", F.floor(F.col("o") / 101), "s").collect()}
    run = {0: 0, 1: 0}
    for o in range(3000):
        g = o % 2
        assert got[(g, o)] == run[g]
        run[g] += o % 7
