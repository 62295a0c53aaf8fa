"""Physical plans: no row-at-a-time Python, keys-only shuffles for key jobs, few pixel shuffles."""

import contextlib
import io
import re

import pytest

from stillwatch.plans import frame_jobs, motion_jobs


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def exchanges(plan: str):
    """(header, input line) of every exchange node of a formatted plan."""
    out = []
    for block in plan.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and re.match(r"\(\d+\) (Exchange|BroadcastExchange)", lines[0]):
            out.append((lines[0], next((ln for ln in lines if ln.startswith("Input")), "")))
    return out


@pytest.mark.parametrize("job", [frame_jobs.frame_gaps, frame_jobs.number_frames, frame_jobs.cap_frames, frame_jobs.feed_quality_report])
def test_key_jobs_never_shuffle_pixels(spark, sf001, job):
    plan = formatted(job(spark, sf001))
    assert exchanges(plan)
    assert not [h for h, inp in exchanges(plan) if re.search(r"\bdata#", inp)]


def pixel_nodes(plan: str, node: str) -> list[str]:
    """Nodes of a kind that read or move the pixels of frames."""
    blocks = [b.strip().splitlines() for b in plan.split("\n\n")]
    return [b[0] for b in blocks if b and re.match(rf"\(\d+\) {node}", b[0]) and any(re.search(r"\bdata#", ln) for ln in b[1:3])]


@pytest.mark.parametrize("broadcast_bytes,shuffles", [("10MB", 1), ("-1", 2)])
def test_motion_reads_pixels_once_and_shuffles_them_little(spark, sf001, broadcast_bytes, shuffles):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, broadcast_bytes)
    try:
        plan = formatted(motion_jobs.motion_records(spark, sf001))
    finally:
        spark.conf.set(setting, before)
    assert "FlatMapGroupsInArrow" in plan and not re.search(r"\bBatchEvalPython\b", plan)
    assert len(pixel_nodes(plan, "Scan parquet")) == 1
    assert len(pixel_nodes(plan, "Exchange")) == shuffles


def test_scan_prunes_and_pushes_filters(spark, sf001):
    plan = formatted(frame_jobs.cap_frames(spark, sf001))
    assert "PushedFilters" in plan and "LessThanOrEqual(frame_no,100)" in plan


def test_episodes_detect_motion_once(spark, sf001):
    """Episodes are put in order from stored verdicts, so their plan holds no background stage."""
    assert "FlatMapGroupsInArrow" not in formatted(motion_jobs.motion_episodes(spark, sf001))
