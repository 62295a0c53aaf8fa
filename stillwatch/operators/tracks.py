"""Moving regions joined into tracks from frame to frame.

Every box of a frame is a sighting. Sightings in neighbouring frames whose boxes overlap are linked, and a
track is all that links connect, however long it is. Links are solved in groups of ``FAN`` frames of a camera; what
two neighbouring groups share becomes a link of the next round, over ``FAN`` times as many frames. So no task
holds a whole track or camera, and two or three rounds are enough for any number of frames.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.sequence import with_position
from stillwatch.session import run_folder

#: Frames, and then groups, that are solved in one go.
FAN = 4096
#: Sightings are numbered by frame position, then by box: room for every region of a working frame.
BOXES = 1 << 20


def _solve(links: pd.DataFrame) -> pd.DataFrame:
    """The smallest sighting that links of one group reach from each sighting."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := root.setdefault(top, top)) != top:
            top = up
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for a, b in zip(links["a"].tolist(), links["b"].tolist(), strict=True):
        lo, hi = sorted((find(a), find(b)))
        root[hi] = lo
    nodes = list(root)
    out = pd.DataFrame({"node": nodes, "root": [find(n) for n in nodes]})
    return out.assign(camera_id=links["camera_id"].iloc[0], at=links["at"].iloc[0])


def connected(links: DataFrame) -> DataFrame:
    """(camera_id, node, root) of all linked sightings, with the smallest sighting of each track as root.

    ``links`` has camera_id, the sightings ``a`` and ``b``, and ``at``, a number from 0 on; links that share
    a sighting must have equal or neighbouring ``at``.
    """
    grouped = links.withColumn("at", F.floor(F.col("at") / FAN))
    solved = grouped.groupBy("camera_id", "at").applyInPandas(_solve, "camera_id long, node long, root long, at long")
    folder = f"{run_folder(links.sparkSession, 'tracks')}/solved"
    solved.write.parquet(folder)
    solved = links.sparkSession.read.schema(solved.schema).parquet(folder)
    if not solved.agg(F.max("at")).first()[0]:
        return solved.drop("at")
    # A sighting in two groups has a root in each: they belong together.
    shared = solved.groupBy("camera_id", "node").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.min("at").alias("at"))
    higher = connected(shared.where("a != b").drop("node")).select("camera_id", F.col("root").alias("top"), F.col("node").alias("root"))
    joined = solved.join(higher, ["camera_id", "root"], "left")
    return joined.select("camera_id", "node", F.coalesce("top", "root").alias("root")).distinct()


def tracks(records: DataFrame) -> DataFrame:
    """One row per track of motion records (camera_id, frame_no, boxes), one record for every frame of a camera.

    Frames are neighbours when no other frame of the camera lies between them. ``track_no`` numbers a
    camera's tracks from 0 by first frame, then by the place of their first box in it.
    """
    spark = records.sparkSession
    placed = with_position(
        records.select("camera_id", "frame_no", "boxes"), ["camera_id"], [F.col("frame_no")], F.floor(F.col("frame_no") / 4096)
    )
    boxes = placed.select("camera_id", "frame_no", "pos", F.posexplode("boxes").alias("k", "box"))
    folder = f"{run_folder(spark, 'tracks')}/sightings"
    boxes.withColumn("node", F.col("pos") * BOXES + F.col("k")).write.parquet(folder)
    seen = spark.read.parquet(folder)

    earlier = seen.select("camera_id", "pos", F.col("node").alias("a"), F.col("box").alias("p"))
    later = seen.select("camera_id", (F.col("pos") - 1).alias("pos"), F.col("node").alias("b"), F.col("box").alias("q"))

    def overlap(start: str, size: str):
        p, q = (F.col(f"{side}.{start}") for side in "pq")
        return (p < q + F.col(f"q.{size}")) & (q < p + F.col(f"p.{size}"))

    links = earlier.join(later, ["camera_id", "pos"]).where(overlap("x", "w") & overlap("y", "h"))
    roots = connected(links.select("camera_id", "a", "b", F.col("pos").alias("at")))
    found = seen.join(roots, ["camera_id", "node"], "left").groupBy("camera_id", F.coalesce("root", "node").alias("root"))
    x, y = F.min("box.x"), F.min("box.y")
    found = found.agg(
        F.min("frame_no").alias("first_frame_no"),
        F.max("frame_no").alias("last_frame_no"),
        F.count(F.lit(1)).alias("sightings"),
        F.struct(
            x.alias("x"),
            y.alias("y"),
            (F.max(F.col("box.x") + F.col("box.w")) - x).alias("w"),
            (F.max(F.col("box.y") + F.col("box.h")) - y).alias("h"),
        ).alias("extent"),
    )
    # Sightings are numbered in time, so a track's root is its first box.
    numbered = with_position(found, ["camera_id"], [F.col("root")], F.floor(F.col("root") / (4096 * BOXES)), "track_no")
    return numbered.select(
        "camera_id", F.col("track_no").cast("int"), "first_frame_no", "last_frame_no", "sightings", "extent"
    )
